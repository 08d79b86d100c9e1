"""Layout signatures for grouping a host's pages when they are too varied for a single wrapper."""

from collections.abc import Collection, Iterator

from xxhash import xxh3_64_hexdigest

from listenlake.llm.wrappers import Term

# A page gets one signature per DOM depth limit, plus a final one for the full tree.
DEPTHS = (0, 1, 2, 3, 4, 6, 8, 16)


def name_words(term: Term) -> set[str]:
    """Collect the words in all element labels of an expression, excluding tag names."""
    return set(term.label.split()[1:]).union(*map(name_words, term.parts.values()))


def named_by(shared: Collection[str], label: str) -> str:
    """Return `label` reduced to its tag and the words that are in `shared`."""
    tag, *words = label.split()
    return " ".join([tag, *(word for word in words if word in shared)])


def compute_signatures(page: Term) -> list[str]:
    """Return the page's layout signatures from coarsest to finest.

    The first is the same for all pages. Pages that share the last have the same DOM paths, so
    their combined wrapper is no larger than that of a single page.
    """
    paths = sorted(_iter_path_hashes(page))
    signatures = [""]
    for level_paths in [
        [path for path in paths if path[0] <= depth] for depth in DEPTHS
    ] + [paths]:
        signatures.append(xxh3_64_hexdigest(f"{signatures[-1]} {level_paths}".encode()))
    return signatures[1:]


def _iter_path_hashes(
    term: Term, depth: int = 0, parent_hash: str = ""
) -> Iterator[tuple[int, str]]:
    """Yield the depth of each element and text node with a hash of its label path from the root."""
    path_hash = xxh3_64_hexdigest(f"{parent_hash} {term.label}".encode())
    yield depth, path_hash
    for child in term.parts.values():
        yield from _iter_path_hashes(child, depth + 1, path_hash)
