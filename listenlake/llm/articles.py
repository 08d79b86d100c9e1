"""Extract a page's article text using the wrapper's per-node statistics.

The body is the element whose own slots hold the most prose on average. The article spans from its
title to the end of the element containing both title and body. Within that span, template literals
are treated as notices, repeated records as reader comments or teasers, and containers with a fixed
caption or a short slot as embedded widgets.

Element names are only a weak signal. A boilerplate keyword in a name lowers the element's score as
a body candidate, and decides cases where the wrapper is inconclusive.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise, zip_longest

from listenlake.llm.html_tokens import HEADING_TAGS, BoilerplateHint, wraps_article
from listenlake.llm.matching import Part, has_prose_slot
from listenlake.llm.wrappers import ROOT_TAG, TEXT_LABEL

# Headings that mark a container as boilerplate.
BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(\d+ |no |reader )?(comments?|replies)( \(\d+\))?:?|leave a (comment|reply)"
    r"|advertisement|sponsored( content| links)?|related (articles|posts|stories)",
    re.IGNORECASE,
)

# Article content tags, as opposed to layout containers.
BODY_TEXT_TAGS = {TEXT_LABEL, *"blockquote dd dl dt li ol p pre ul".split()}
FIGURE_AND_TABLE_TAGS = set(
    "caption details figcaption figure summary table td th tr".split()
)
ARTICLE_TAGS = ("article", "main")
SECTION_HEADINGS = ("h2", "h3")

# These labels are generic, so two elements that share one may serve different purposes.
GENERIC_CONTAINER_TAGS = ("div", "td", "tr")

# Score multipliers for prose inside one of `ARTICLE_TAGS`, and for each boilerplate hint.
ARTICLE_WEIGHT = 20
HINT_WEIGHTS = {
    BoilerplateHint.NONE: 1,
    BoilerplateHint.WEAK: 1 / 4,
    BoilerplateHint.PLAIN: 1 / 20,
}

# Comments follow the body and can outscore it, so an earlier container needs only this fraction of
# the best score.
EARLIER_BODY_SHARE = 0.4

# A slot is short if its mean text length is below both this limit and half a body paragraph.
SHORT_CHARS = 80

# Plain paragraphs count as replies only if shorter than this fraction of a body paragraph.
REPLY_LENGTH_SHARE = 0.75


def extract_article_blocks(page: Part) -> list[str]:
    """Return the article's text blocks in document order."""
    paths = list(_iter_container_paths([page]))
    scores = list(map(_score_container, paths))
    if not (best_score := max(scores))[0]:
        paths = [path for path in paths if path[-1].tag in (ROOT_TAG, *ARTICLE_TAGS)]
        return _Article(paths[-1]).blocks()
    threshold = EARLIER_BODY_SHARE * best_score[0]
    candidate_paths = (
        path
        for path, score in zip(paths, scores)
        if score == best_score
        or (score[0] >= threshold and _has_several_paragraphs(path[-1]))
    )
    return _Article(next(candidate_paths)).blocks()


class _Article:
    """Collects the article content for the body element at the end of `path`."""

    def __init__(self, path: list[Part]):
        self._path, self._body = path, path[-1]
        self._paragraph = max(
            _get_paragraphs(self._body), key=lambda p: p.prose, default=self._body
        )
        self._short_chars = min(SHORT_CHARS, _typical_text_length(self._paragraph) / 2)
        self._closing = _get_paragraphs(self._body)[-1:]
        self._parts = self._extent()
        self._kept: list[str] = []
        self._is_past_body = False

    def blocks(self) -> list[str]:
        self._keep(self._parts, with_links=False)
        return self._kept

    def _extent(self) -> list[Part]:
        """Return the elements that the article spans.

        Prefer an enclosing `<article>` or `<main>`. Otherwise use the body, its title, similar
        siblings and everything in between.
        """
        for tag in ARTICLE_TAGS:
            if tagged_parts := [part for part in self._path if part.tag == tag]:
                return tagged_parts[-1:]
        has_heading = any(map(_is_top_heading, self._path[0].descendants()))
        contains_title = _has_top_heading if has_heading else self._opens_like_a_title
        extent = [self._body]
        for parent, child in reversed(list(pairwise(self._path))):
            siblings, has_title = parent.parts, any(map(contains_title, extent))
            title_indices = [
                i for i in range(siblings.index(child)) if contains_title(siblings[i])
            ]
            if title_indices and not has_title:
                return siblings[title_indices[-1 if has_heading else 0] :]
            similar_indices = [
                i for i, part in enumerate(siblings) if _is_same_or_similar(part, child)
            ]
            if len(similar_indices) > 1:
                extent = siblings[similar_indices[0] : similar_indices[-1] + 1]
            elif parent.prose > child.prose and has_title:
                break
            elif (
                parent.prose > child.prose
                and extent == [self._body]
                and parent.tag != ROOT_TAG
            ):
                extent = [parent]
        return extent

    def _keep(self, parts: Sequence[Part], with_links: bool) -> None:
        for part, next_part in zip_longest(parts, parts[1:]):
            self._is_past_body |= part in self._closing
            if part.text:
                if part.prose or (with_links and not part.is_template):
                    self._kept.append(part.text)
            elif part in self._path:
                self._keep(part.parts, with_links=False)
            elif part.tag in HEADING_TAGS or _is_table_or_list_header(part):
                precedes_prose = (
                    next_part and next_part.tag in BODY_TEXT_TAGS and next_part.prose
                )
                allow_template = precedes_prose or _is_table_or_list_header(part)
                text_nodes = (
                    node
                    for node in part.texts()
                    if allow_template or not node.is_template
                )
                self._kept += [node.text for node in text_nodes]
            elif self._belongs(part, with_links):
                self._keep(
                    part.parts, part.tag in BODY_TEXT_TAGS | FIGURE_AND_TABLE_TAGS
                )
            elif not self._kept:
                self._keep(
                    list(filter(_is_top_heading, part.descendants())), with_links
                )

    def _belongs(self, part: Part, with_links: bool) -> bool:
        if (
            any(_is_same_or_similar(part, node) for node in self._path)
            and part.tag != "article"
        ):
            return not _has_boilerplate_caption(part)
        if (
            part.hint == BoilerplateHint.PLAIN
            or part.tag == "article"
            or _has_boilerplate_caption(part)
        ):
            return False
        if not part.prose:
            is_plain_list = part.label in BODY_TEXT_TAGS and bool(self._kept)
            return not part.hint and (with_links or part.tag == "p" or is_plain_list)
        if self._holds_records(part) or (part.hint and self._is_short(part)):
            return False
        return (
            part.tag in BODY_TEXT_TAGS | FIGURE_AND_TABLE_TAGS
            or not self._is_inserted(part)
        )

    def _holds_records(self, part: Part) -> bool:
        """Return whether `part` contains non-article records, such as comments or teasers.

        Records in the middle of the body count as content unless they link elsewhere. If the body
        is a single paragraph, a list of plain containers may be the rest of the article.
        """
        if self._kept and not self._is_past_body and not _has_link_block(part):
            return False
        prose_parts = [
            child
            for child in part.parts
            if child.prose and child.tag not in HEADING_TAGS
        ]
        is_list = bool(prose_parts) and all(map(_is_record, prose_parts))
        is_separate_list = is_list and (
            _has_several_paragraphs(self._body) or _is_reply(prose_parts[0])
        )
        return is_separate_list or _is_reply(part)

    def _is_inserted(self, container: Part) -> bool:
        """Return whether a container with prose is a template widget rather than article content."""
        differs_from_body = all(
            part.tag != self._paragraph.tag for part in container.descendants()
        )
        if container.hint and differs_from_body:
            return True
        if not self._kept:
            precedes_title = any(
                map(_has_top_heading, self._parts)
            ) and not _has_top_heading(container)
            return precedes_title and self._is_short(container)
        slots = list(filter(has_prose_slot, container.place.parts.values()))
        can_be_empty = (
            len(slots) == 1
            and slots[0].optional
            and container.label not in GENERIC_CONTAINER_TAGS
        )
        has_fixed_caption = (
            next(container.texts()).is_template and container.tag != "section"
        )
        is_short_note = (
            not container.place.repeated
            and _has_bare_text(container)
            and self._is_short(container)
        )
        return (
            can_be_empty
            or has_fixed_caption
            or is_short_note
            or self._is_appended_list(container)
        )

    def _is_appended_list(self, container: Part) -> bool:
        """Return whether this is a trailing body `<div>` of shorter paragraphs with no heading."""
        is_appended = (
            self._is_past_body
            and container.tag == "div"
            and container in self._body.parts
        )
        is_shorter = _typical_text_length(
            container
        ) < REPLY_LENGTH_SHARE * _typical_text_length(self._paragraph)
        return (
            is_appended
            and is_shorter
            and _has_several_paragraphs(container)
            and not _is_section(container)
        )

    def _is_short(self, part: Part) -> bool:
        lengths = (
            _typical_text_length(child)
            for child in part.parts
            if child.tag not in HEADING_TAGS
        )
        return max(lengths, default=0) < self._short_chars and not _is_section(part)

    def _opens_like_a_title(self, part: Part) -> bool:
        """Return whether the first prose is a heading or a short slot found once on every page."""
        while (
            part.prose
            and not part.hint
            and not part.text
            and part.tag not in HEADING_TAGS
        ):
            part = next(child for child in part.parts if child.prose)
        wrapper_node = part.place
        page_count = self._path[0].place.pages
        is_once_per_page = (
            wrapper_node.is_slot
            and wrapper_node.occurrences == wrapper_node.pages == page_count
        )
        is_shorter = _typical_text_length(part) < _typical_text_length(self._paragraph)
        return bool(part.prose) and (
            part.tag in HEADING_TAGS or (is_once_per_page and is_shorter)
        )


def _iter_container_paths(path: list[Part]) -> Iterator[list[Part]]:
    """Yield the path from the root to each layout container, in document order."""
    if path[-1].tag not in BODY_TEXT_TAGS | HEADING_TAGS:
        yield path
    for part in path[-1].parts:
        if part.parts:
            yield from _iter_container_paths([*path, part])


def _score_container(path: list[Part]) -> tuple[float, int]:
    """Return a container's weighted mean prose length and its prose length on this page.

    Only the container's own slots are counted.
    """
    container = path[-1]
    paragraphs = _get_paragraphs(path[-1])
    slots = {
        id(node.place): node.place
        for part in paragraphs
        for node in part.texts()
        if node.prose
    }
    score = (
        sum(slot.chars - slot.link_chars for slot in slots.values())
        / container.place.occurrences
    )
    if not score:
        return 0, 0
    hint = max(
        (part.hint for part in path if part.hint and not _is_article_wrapper(part)),
        default=BoilerplateHint.NONE,
    )
    if hint == BoilerplateHint.PLAIN and (
        _has_bare_text(container) or container.place.pages == 1
    ):
        return 0, 0
    if any(part.tag in ARTICLE_TAGS and not part.place.repeated for part in path):
        score *= ARTICLE_WEIGHT
    if any(map(_is_reply, path)) or all(map(_is_record, paragraphs)):
        hint = max(hint, BoilerplateHint.WEAK)
    return score * HINT_WEIGHTS[hint], sum(part.prose for part in paragraphs)


def _get_paragraphs(container: Part) -> list[Part]:
    """Return a container's paragraphs, including repeated, non-optional text-only children."""

    def is_paragraph(part: Part) -> bool:
        if part.tag in BODY_TEXT_TAGS:
            return not any(map(_is_reply, part.parts))
        is_leaf = (
            all(child.text for child in part.parts) and part.tag not in HEADING_TAGS
        )
        return is_leaf and part.place.repeated and not part.place.optional

    prose_parts = (
        part
        for part in container.parts
        if part.prose and part.hint < BoilerplateHint.PLAIN
    )
    return list(filter(is_paragraph, prose_parts))


def _has_several_paragraphs(container: Part) -> bool:
    return any(part.place.repeated for part in _get_paragraphs(container))


def _is_record(part: Part) -> bool:
    """Return whether `part` is a repeated container that is not an article section."""
    if (
        not part.place.repeated
        or part.tag in FIGURE_AND_TABLE_TAGS | HEADING_TAGS
        or _is_section(part)
    ):
        return False
    if part.tag == "li":
        return any(
            child.tag not in BODY_TEXT_TAGS | FIGURE_AND_TABLE_TAGS
            for child in part.parts
        )
    return part.tag not in BODY_TEXT_TAGS and part.parts[-1].tag not in {
        "pre",
        *FIGURE_AND_TABLE_TAGS,
    }


def _is_reply(part: Part) -> bool:
    """Return whether `part` is a record that has multiple required fields or is itself optional."""
    if not _is_record(part) or (
        part.label in GENERIC_CONTAINER_TAGS and _has_top_heading(part)
    ):
        return False
    required_fields = [
        field for field in part.place.parts.values() if not field.optional
    ]
    return len(required_fields) > 1 or (
        part.place.optional and part.label not in GENERIC_CONTAINER_TAGS
    )


def _is_section(part: Part) -> bool:
    if len(part.parts) < 2 or (heading := part.parts[0]).tag not in SECTION_HEADINGS:
        return False
    return bool(heading.prose) or next(heading.texts()).is_template


def _is_table_or_list_header(part: Part) -> bool:
    """Return whether `part` is a table or list header, which may be identical on every page."""
    return (
        all(map(_is_table_or_list_header, part.parts))
        if part.tag == "tr"
        else part.tag in ("dt", "th")
    )


def _is_same_or_similar(part: Part, other: Part) -> bool:
    is_similar = part.place is other.place and part.label not in GENERIC_CONTAINER_TAGS
    return part is other or (is_similar and bool(part.prose))


def _has_link_block(part: Part) -> bool:
    return any(not node.prose and not node.is_template for node in part.texts())


def _is_article_wrapper(part: Part) -> bool:
    return wraps_article(part.tag, {node.tag for node in part.descendants()})


def _has_bare_text(container: Part) -> bool:
    """Return whether a container's text has no paragraph, list, heading, figure or table markup."""
    content_tags = (BODY_TEXT_TAGS | HEADING_TAGS | FIGURE_AND_TABLE_TAGS) - {
        TEXT_LABEL
    }
    return not any(part.tag in content_tags for part in container.descendants())


def _has_boilerplate_caption(container: Part) -> bool:
    heading = container.parts[0]
    is_caption = heading.tag in HEADING_TAGS - {"h1"}
    return is_caption and all(
        BOILERPLATE_CAPTION_PATTERN.fullmatch(node.text) for node in heading.texts()
    )


def _is_top_heading(part: Part) -> bool:
    return part.tag == "h1" and bool(part.prose)


def _has_top_heading(part: Part) -> bool:
    """Return whether `part` is or contains an `<h1>` with prose.

    Under a boilerplate hint, the heading must be known to vary, or it could be the site name.
    """
    if _is_top_heading(part):
        return True
    if part.hint:
        return any(
            has_prose_slot(node.place)
            for node in part.descendants()
            if _is_top_heading(node)
        )
    return any(map(_has_top_heading, part.parts))


def _typical_text_length(part: Part) -> float:
    """Return the largest mean text length among the part's prose slots."""
    slots = (node.place for node in part.texts() if node.prose)
    return max((slot.chars / slot.occurrences for slot in slots), default=0)
