"""Hash words and their single-character edits in constant time per edit.

A word's hash is a polynomial in its code points, so the hash of an edit can be derived without
building the edited string. Collisions are possible, so hashes only select candidates for an exact
comparison.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from listenlake.llm import arrays

INVERSE_HASH_BASE = np.uint64(pow(arrays.HASH_BASE, -1, 1 << 64))


class FlattenedWords:
    """Non-empty `words` flattened into one array of code points.

    For each character, `owners` holds its word index and `places` its offset within that word.
    """

    def __init__(self, words: Sequence[str]):
        self.lengths = np.array(list(map(len, words)), np.int64)
        self.owners = np.repeat(np.arange(len(words)), self.lengths)
        self.places = arrays.concat_ranges(self.lengths)
        self._letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        powers = np.cumprod(
            np.full(self.lengths.max(initial=0), arrays.HASH_BASE, np.uint64)
        )
        self._powers = powers[self.places]
        self._terms = (self._letters + np.uint64(1)) * self._powers
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._terms))
        boundary_sums = prefix_sums[np.append(0, np.cumsum(self.lengths))]
        self._polynomials = np.diff(boundary_sums)
        self._before = prefix_sums[:-1] - boundary_sums[self.owners]

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return arrays.mix64(self._polynomials)

    def edits(self, alphabet: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield each replacement ("" for deletion), the indices it applies to, and the new hashes.

        Each pair of words at edit distance 1 is generated exactly once: a character is substituted
        only with a greater one, and deleted only at the start of a run of identical characters.
        """
        remaining_sums = self._polynomials[self.owners] - self._terms
        indices = np.flatnonzero(
            (self.places == 0) | (self._letters != np.roll(self._letters, 1))
        )
        prefix_sums = self._before[indices]
        yield "", indices, arrays.mix64(
            prefix_sums + (remaining_sums[indices] - prefix_sums) * INVERSE_HASH_BASE
        )
        for char in alphabet:
            indices = np.flatnonzero(self._letters < ord(char))
            edited_sums = (
                remaining_sums[indices]
                + np.uint64(ord(char) + 1) * self._powers[indices]
            )
            yield char, indices, arrays.mix64(edited_sums)
