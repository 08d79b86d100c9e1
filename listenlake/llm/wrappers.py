"""Union-free regular expressions over page tokens (Crescenzi, Mecca and Merialdo, 2001).

Aligning two expressions produces a wrapper that matches the pages of both. A text mismatch turns a
literal into a slot, and a term present in only one expression becomes optional. When a token stream
revisits an earlier term, the terms in between become a repeated group of arbitrary length.

Labels are unique among siblings (Bex et al., 2006), so alignment is unambiguous. The properties
inferred for each position are therefore independent of page order, and wrappers from separate
tasks can be merged in the same way as pages.
"""

import json
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from listenlake.llm.html_tokens import Text, Token

ROOT_TAG = "html"
TEXT_LABEL = "#text"


class Term(NamedTuple):
    """A text or element node, with the statistics observed at its position.

    `tied` marks a term in the same repeated group as its previous sibling; a repetition may omit
    members of the group. `is_slot` marks a text node with at least two distinct values, and
    `literals` holds the hashes of the values that occur on all of its `pages`.
    """

    label: str
    parts: Mapping[str, "Term"]
    tied: bool = False
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    occurrences: int = 1
    chars: int = 0
    link_chars: int = 0
    is_slot: bool = False
    literals: frozenset[int] = frozenset()

    def size(self) -> int:
        """Return the number of terms in this subtree."""
        return 1 + sum(map(Term.size, self.parts.values()))

    def __str__(self) -> str:
        if self.label == TEXT_LABEL:
            return "#slot" if self.is_slot else "#literal"
        group_ids = accumulate(not part.tied for part in self.parts.values())
        groups = (
            list(group)
            for _, group in groupby(self.parts.values(), lambda _: next(group_ids))
        )
        return f"<{self.label}>{' '.join(map(_format_group, groups))}</>"


def literal_hash(text: str) -> int:
    """Return the hash that identifies a text literal in a wrapper."""
    return xxh3_64_intdigest(text.encode())


def page_expression(tokens: Iterable[Token]) -> Term:
    """Build the expression tree for a single page."""
    stack = [(ROOT_TAG, [])]
    for token in tokens:
        if isinstance(token, str):
            stack.append((token, []))
            continue
        if isinstance(token, Text):
            stats = {
                "chars": len(token.text),
                "literals": frozenset([literal_hash(token.text)]),
            }
            term = Term(TEXT_LABEL, {}, link_chars=token.link_chars, **stats)
        else:
            label, parts = stack.pop()
            term = Term(label, _align_sequences([parts], on_one_page=True))
        stack[-1][1].append(term)
    return Term(ROOT_TAG, _align_sequences([stack[0][1]], on_one_page=True))


def generalize(ours: Term, theirs: Term) -> Term:
    """Merge two terms with the same label into a wrapper that matches anything either matches."""
    return _merge_terms([ours, theirs], on_one_page=False)


def renamed(page: Term, rename: Callable[[str], str]) -> Term:
    """Relabel a single page's expression, merging siblings whose new labels collide."""
    parts = [renamed(part, rename) for part in page.parts.values()]
    return page._replace(
        label=rename(page.label), parts=_align_sequences([parts], on_one_page=True)
    )


def to_bytes(wrapper: Term) -> bytes:
    """Serialize a wrapper to compressed JSON."""

    def encode_term(term: Term) -> list:
        return [
            term.label,
            [*map(encode_term, term.parts.values())],
            *term[2:-1],
            sorted(term.literals),
        ]

    return zlib.compress(json.dumps(encode_term(wrapper)).encode())


def from_bytes(stored: bytes) -> Term:
    """Deserialize a wrapper written by `to_bytes`."""

    def decode_term(fields: list) -> Term:
        parts = {part[0]: decode_term(part) for part in fields[1]}
        return Term(fields[0], parts, *fields[2:-1], frozenset(fields[-1]))

    return decode_term(json.loads(zlib.decompress(stored)))


def _merge_terms(terms: Sequence[Term], on_one_page: bool) -> Term:
    if len(terms) == 1:
        return terms[0]
    by_field = Term(*zip(*terms))
    return Term(
        by_field.label[0],
        _align_sequences(
            [list(parts.values()) for parts in by_field.parts], on_one_page
        ),
        optional=any(by_field.optional),
        repeated=any(by_field.repeated),
        pages=1 if on_one_page else sum(by_field.pages),
        occurrences=sum(by_field.occurrences),
        chars=sum(by_field.chars),
        link_chars=sum(by_field.link_chars),
        is_slot=any(by_field.is_slot) or len(set(by_field.literals)) > 1,
        literals=(frozenset.union if on_one_page else frozenset.intersection)(
            *by_field.literals
        ),
    )


def _align_sequences(
    sequences: Sequence[Sequence[Term]], on_one_page: bool
) -> dict[str, Term]:
    """Return the child terms of an expression that matches all `sequences`, keyed by label."""
    if len(sequences) == 1 and len(sequences[0]) < 2 or not any(sequences):
        return {term.label: term for term in sequences[0]}
    terms_by_label = defaultdict(list)
    sequence_counts = Counter()
    for sequence in sequences:
        sequence_counts.update({term.label for term in sequence})
        for term in sequence:
            terms_by_label[term.label].append(term)
    ranks = _ranks(sequences)
    parts = {}
    for label, tied in zip(ranks, _shares_group_with_previous(sequences, ranks)):
        term = _merge_terms(terms_by_label[label], on_one_page)
        optional = term.optional or sequence_counts[label] < len(sequences)
        repeated = term.repeated or sequence_counts[label] < len(terms_by_label[label])
        parts[label] = Term(label, term.parts, tied, optional, repeated, *term[5:])
    return parts


def _ranks(sequences: Sequence[Sequence[Term]]) -> dict[str, int]:
    """Rank the labels, inserting each new label directly after the last matched one."""
    sort_keys = {}
    for sequence_index, sequence in enumerate(sequences):
        last_match_key = ()
        for position, term in enumerate(sequence):
            if term.label in sort_keys:
                last_match_key = sort_keys[term.label]
            else:
                sort_keys[term.label] = (*last_match_key, -sequence_index, position)
    return {
        label: rank for rank, label in enumerate(sorted(sort_keys, key=sort_keys.get))
    }


def _shares_group_with_previous(
    sequences: Sequence[Sequence[Term]], ranks: dict[str, int]
) -> list[bool]:
    """Return whether each rank is in the same repeated group as the previous rank.

    Two ranks share a group if a backward transition or an existing group spans both.
    """
    depth_deltas = [0] * (len(ranks) + 1)
    for term, next_term in (
        pair for sequence in sequences for pair in pairwise(sequence)
    ):
        start = ranks[term.label]
        end = ranks[next_term.label]
        if next_term.tied or end < start:
            depth_deltas[min(start, end) + 1] += 1
            depth_deltas[max(start, end) + 1] -= 1
    return [depth > 0 for depth in accumulate(depth_deltas)]


def _format_group(group: Sequence[Term]) -> str:
    inner = " ".join(map(str, group))
    optional = all(term.optional for term in group)
    repeated = len(group) > 1 or group[0].repeated
    quantifier = ["", "?", "+", "*"][optional + 2 * repeated]
    return f"({inner}){quantifier}" if quantifier else inner
