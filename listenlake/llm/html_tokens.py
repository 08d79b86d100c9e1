"""Tokenize HTML, including malformed markup, into a balanced stream of block tags and text."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements whose content is never rendered as body text.
IGNORED_TAGS = "script style title noscript template textarea select button iframe object svg".split()

# Elements that start a new text block. Break tags are either empty or not worth a nesting level.
BREAK_TAGS = set("br hr html head body".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol p pre section summary"
    " table td th tr ul".split()
)

# The open elements that each start tag implicitly closes, in addition to `p`.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in an id, class or role that mark an advert, which may also be an inline element.
ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts sponsor sponsored".split()
)
ADVERT_TAGS = {"ins", "span"}

# Tags, and words in an id, class or role, that mark the boilerplate around an article.
BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = ADVERT_WORDS | set(
    "banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo"
    " cookie cookies copyright disclaimer disqus foot footer form header hidden masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo related replies reply"
    " respond share sharing sidebar signup social subscribe toolbar widget".split()
)

# Boilerplate words that are just as common in the labels of article content.
AMBIGUOUS_WORDS = set("header notice related share social".split())

# Added to the label of an element that is hidden by an attribute or inline style.
HIDDEN_MARKER = "#hidden"

# Number of outermost and of innermost nesting levels to keep. Levels in between only split the text.
MAX_DEPTH = 64

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"<(?:({'|'.join(IGNORED_TAGS)})(?=[\s>]){ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({ATTRIBUTE_LIST_PATTERN})(?:>|\Z)"
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{1,30}|[A-Z]{1,30}")
STATE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|is|tag|category|content(?=-sidebar))-\S*"
)
DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


class BoilerplateHint(IntEnum):
    """How strongly an element's tag and label words indicate boilerplate."""

    NONE = 0
    WEAK = 1  # A partial or ambiguous match, as in `market-share` or `share-bar`.
    PLAIN = 2  # All label words are boilerplate words.
    CERTAIN = 3  # The element has a boilerplate tag or is hidden.


class Text(NamedTuple):
    """A block's whitespace-normalized text and the number of its characters inside links."""

    text: str
    link_chars: int


# A start token is a label (the tag plus its id, class and role words). An end token is None.
Token = str | Text | None


@dataclass
class _Element:
    """An element's start index, subtree height and descendant tags."""

    start: int
    levels: int = 0
    tags: set[str] = field(default_factory=set)


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's tokens, dropping inline tags and closing any elements left open at the end."""
    depth, deep_tokens = 0, []
    for token in _balance_tags(html):
        depth += isinstance(token, str)
        if depth > MAX_DEPTH:
            deep_tokens.append(token)
        else:
            if deep_tokens:
                yield from _limit_depth(deep_tokens)
                deep_tokens = []
            yield token
        depth -= token is None


@lru_cache(4096)
def read_label(label: str) -> tuple[str, BoilerplateHint]:
    """Parse a label into its tag and boilerplate hint."""
    tag, *words = label.split()
    if tag in BOILERPLATE_TAGS or HIDDEN_MARKER in words:
        return tag, BoilerplateHint.CERTAIN
    if tag == "main" or BOILERPLATE_WORDS.isdisjoint([tag, *words]):
        return tag, BoilerplateHint.NONE
    label_words = {tag} if tag in BOILERPLATE_WORDS else set(words)
    is_unambiguous = (
        label_words <= BOILERPLATE_WORDS and not label_words <= AMBIGUOUS_WORDS
    )
    return tag, BoilerplateHint.PLAIN if is_unambiguous else BoilerplateHint.WEAK


def wraps_article(tag: str, inner_tags: set[str]) -> bool:
    """Return whether an element appears to contain the article.

    A form or `sidebar-layout` that wraps the whole page is not boilerplate.
    """
    return tag != "header" and ("main" in inner_tags or {"h1", "p"} <= inner_tags)


def _limit_depth(tokens: list[Token]) -> Iterator[Token]:
    """Remove elements with at least `MAX_DEPTH` levels of descendants from balanced `tokens`.

    Their content is preserved unless they are boilerplate.
    """
    output, stack = [], [_Element(0)]
    for token in tokens:
        if isinstance(token, str):
            stack.append(_Element(len(output)))
        output.append(token)
        if token is not None:
            continue
        element = stack.pop()
        parent, label = stack[-1], output[element.start]
        tag, hint = read_label(label)
        is_boilerplate = hint > (
            BoilerplateHint.PLAIN
            if wraps_article(tag, element.tags)
            else BoilerplateHint.WEAK
        )
        if element.levels >= MAX_DEPTH and is_boilerplate:
            del output[element.start :]
        elif element.levels >= MAX_DEPTH:
            output[element.start] = output[-1] = ""
        parent.levels = max(parent.levels, element.levels + 1)
        if not is_boilerplate:
            parent.tags |= element.tags | {tag}
    return (token for token in output if token != "")


def _balance_tags(html: str) -> Iterator[Token]:
    open_tags, open_counts = [], Counter()

    def close_element() -> Iterator[Token]:
        open_counts[open_tags.pop()] -= 1
        yield None

    for token in _scan_blocks(html):
        if isinstance(token, Text):
            yield token
            continue
        closing, tag, attributes = token
        if closing:
            remaining = open_counts[tag] - 1
            while open_counts[tag] > max(0, remaining):
                yield from close_element()
            continue
        while open_tags and (
            open_tags[-1] == "p" or open_tags[-1] in IMPLIED_END_TAGS.get(tag, ())
        ):
            yield from close_element()
        yield _build_label(tag, attributes) if attributes else tag
        open_tags.append(tag)
        open_counts[tag] += 1
    while open_tags:
        yield from close_element()


def _scan_blocks(html: str) -> Iterator[Text | tuple[str, str, str]]:
    """Yield text blocks and raw block tags, as (slash, name, attributes), in document order.

    Inline adverts are skipped up to their end tag, or to the end of the block if unclosed.
    """
    parts = MARKUP_PATTERN.split(html) + [None, "", "br", "", ""]
    fragments = [parts[0]]
    link_chars = 0
    in_link = False
    advert_depth = 0
    for closing, tag, attributes, trailing_text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS or tag in BREAK_TAGS:
            if fragments and (
                text := " ".join("".join(map(unescape, fragments)).split())
            ):
                yield Text(text, min(link_chars, len(text)))
            fragments, link_chars = [], 0
            if tag in BLOCK_TAGS:
                in_link, advert_depth = in_link and not closing, 0
                yield closing, tag, attributes
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in ADVERT_TAGS and advert_depth:
            advert_depth += -1 if closing else 1
        elif tag in ADVERT_TAGS and ADVERT_WORDS.intersection(
            _build_label(tag, attributes).split()
        ):
            advert_depth = 0 if attributes.endswith("/") else 1
        if trailing_text and not advert_depth:
            fragments.append(trailing_text)
            link_chars += in_link and len(trailing_text)


@lru_cache(4096)
def _build_label(tag: str, attributes: str) -> str:
    """Build an element's label from its tag and the words in its id, class and role.

    Digits are dropped so that `post-17` and `post-18` match the same template element. Heading ids
    are ignored because they reflect the heading's text rather than its position in the template.
    """
    words = []
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or (name == "id" and tag not in HEADING_TAGS):
            words += NAME_WORD_PATTERN.findall(STATE_CLASS_PATTERN.sub("", value))
        elif name == "hidden" or (
            name == "style" and DISPLAY_NONE_PATTERN.search(value)
        ):
            words.insert(0, HIDDEN_MARKER)
    return " ".join([tag, *words]).lower()
