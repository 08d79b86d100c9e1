"""Match a page's element and text nodes against a wrapper to separate template text from prose."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from math import inf

from listenlake.llm import wrappers
from listenlake.llm.html_tokens import BoilerplateHint, Text, Token, read_label
from listenlake.llm.wrappers import ROOT_TAG, TEXT_LABEL, Term

# Text is part of the template if it appears on every page that has its wrapper node, and those
# pages reach this minimum count and share.
LITERAL_PAGES = 3
LITERAL_SHARE = 0.2

# Slots (nodes with varying text) need more pages, since a few articles can easily share a line.
LITERAL_PAGES_IN_SLOT = 6

MAX_LINK_SHARE = 0.7


@dataclass(eq=False, slots=True)
class Part:
    """An element or text node. `prose` is its character count, excluding template and link text."""

    label: str
    tag: str
    hint: BoilerplateHint
    place: Term
    parts: list["Part"] = field(default_factory=list)
    text: str = ""
    is_template: bool = False
    prose: int = 0

    def descendants(self) -> Iterator["Part"]:
        """Yield this node and all its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.parts))

    def texts(self) -> Iterator["Part"]:
        """Iterate over the text nodes in this subtree."""
        return (node for node in self.descendants() if node.text)


def match_page(
    tokens: Sequence[Token],
    wrapper: Term | None = None,
    rename: Callable[[str], str] = str,
) -> Part:
    """Build the page's node tree, dropping elements whose tags mark them as certain boilerplate.

    `rename` maps page labels to wrapper labels. If the page does not match, the wrapper is first
    generalized to cover it. If no wrapper is given, one is derived from the page itself.
    """
    if wrapper is None:
        return _try_match(tokens, wrappers.page_expression(tokens), str)
    if page := _try_match(tokens, wrapper, rename):
        return page
    page_wrapper = wrappers.renamed(wrappers.page_expression(tokens), rename)
    return _try_match(tokens, wrappers.generalize(wrapper, page_wrapper), rename)


def has_prose_slot(term: Term) -> bool:
    """Return whether `term` contains varying, non-link text outside of obvious boilerplate."""
    if term.label == TEXT_LABEL:
        return term.is_slot and term.link_chars <= MAX_LINK_SHARE * term.chars
    return read_label(term.label)[1] < BoilerplateHint.PLAIN and any(
        map(has_prose_slot, term.parts.values())
    )


def _try_match(
    tokens: Sequence[Token], wrapper: Term, rename: Callable[[str], str]
) -> Part | None:
    # If all of a host's pages are duplicates, even the article is literal, so skip template detection.
    min_pages = (
        max(LITERAL_PAGES, LITERAL_SHARE * wrapper.pages)
        if has_prose_slot(wrapper)
        else inf
    )
    stack = [Part(ROOT_TAG, *read_label(ROOT_TAG), wrapper)]
    for token in tokens:
        if token is None:
            node = stack.pop()
        else:
            label = TEXT_LABEL if isinstance(token, Text) else token
            if not (term := stack[-1].place.parts.get(rename(label))):
                return None
            node = Part(label, *read_label(label), term)
            if label != TEXT_LABEL:
                stack.append(node)
                continue
            node.text, node.is_template = token.text, _is_template(
                token.text, term, min_pages
            )
            is_link = (
                token.link_chars > MAX_LINK_SHARE * len(token.text)
                and stack[-1].tag != "h1"
            )
            node.prose = 0 if node.is_template or is_link else len(token.text)
        if node.hint != BoilerplateHint.CERTAIN and (node.text or node.parts):
            stack[-1].parts.append(node)
            stack[-1].prose += node.prose
    return stack[0]


def _is_template(text: str, term: Term, min_pages: float) -> bool:
    """Return whether `text` is template text at this wrapper node.

    If most texts in a slot are common to all pages, the pages are versions of the same article
    and those texts count as content.
    """
    if term.pages < min_pages or wrappers.literal_hash(text) not in term.literals:
        return False
    is_mostly_variable = 2 * len(term.literals) * term.pages <= term.occurrences
    return not term.is_slot or (
        is_mostly_variable and term.pages >= LITERAL_PAGES_IN_SLOT
    )
