"""Token ID encoding and sentence boundary detection using a byte-level BPE tokenizer file.

A byte-level BPE tokenizer pre-tokenizes text into words and encodes each independently. Texts can
therefore be split at guaranteed word boundaries, and each distinct fragment encoded only once.
"""

import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from listenlake.llm.tasks import concat_texts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

MAX_CACHED_FRAGMENTS = 1_000_000

BYTE_VALUES = np.arange(256)
IS_LETTER = np.isin(BYTE_VALUES, list(string.ascii_letters.encode()))
# UTF-8 lead byte of U+00C0 to U+00FF, all of which are letters except U+00D7 and U+00F7.
ACCENTED_LEAD_BYTE = 0xC3
ENDS_ACCENTED_LETTER = ~np.isin(BYTE_VALUES, ["×".encode()[1], "÷".encode()[1]])
# UTF-8 lead bytes that never start a whitespace character.
STARTS_VISIBLE = np.isin(
    BYTE_VALUES, [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# A fragment that the pre-tokenizer would not split further.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# A byte-level vocabulary maps these bytes to themselves, and the rest to code points from U+0100.
PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_TO_UNICODE = dict(zip(sorted({*range(0x100)} - PRINTABLE_BYTES), count(0x100)))
BYTE_TO_UNICODE |= {byte: byte for byte in PRINTABLE_BYTES}

# A full stop ends a sentence only before whitespace; a newline or ideographic stop always does.
WEAK_SENTENCE_END = re.compile(r"""[.!?…]["')\]»”’]*\Z""")
STRONG_SENTENCE_END = re.compile(r"[\n。！？]\Z")


def default_tokenizer_file() -> str:
    """Return the default tokenizer path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)


class _BoundedCache(dict):
    """A size-limited cache with much cheaper lookups than an LRU cache.

    Eviction retains the oldest half of the entries, which contains the most frequent keys.
    """

    def __init__(self, compute: Callable[[bytes], bytes]):
        self._compute = compute

    def __missing__(self, key: bytes) -> bytes:
        if len(self) >= MAX_CACHED_FRAGMENTS:
            oldest_entries = dict(islice(self.items(), MAX_CACHED_FRAGMENTS // 2))
            self.clear()
            self.update(oldest_entries)
        return self.setdefault(key, self._compute(key))


class Encoder:
    """A caching encoder equivalent to tokenizing whole texts without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = tokenizer = Tokenizer.from_file(path)
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        reserved_chars = set("".join(added_tokens))
        reserved_whitespace = reserved_chars & set(string.whitespace)
        if (
            not is_byte_level
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer
            or reserved_whitespace
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self._starts_word = STARTS_VISIBLE & ~np.isin(
            BYTE_VALUES, [token.encode()[0] for token in added_tokens]
        )
        self._ends_word = np.isin(
            BYTE_VALUES, list(map(ord, set(string.punctuation) - reserved_chars))
        )
        self._merge = tokenizer.model.tokenize
        self._remembered_ids = _BoundedCache(self._fragment_ids).__getitem__
        vocab_ids = [[token] for token in range(tokenizer.get_vocab_size())]
        decoded_tokens = tokenizer.decode_batch(vocab_ids, skip_special_tokens=False)
        self._weak_end = np.array(
            [bool(WEAK_SENTENCE_END.search(token)) for token in decoded_tokens]
        )
        self._strong_end = np.array(
            [bool(STRONG_SENTENCE_END.search(token)) for token in decoded_tokens]
        )
        self._starts_blank = np.array([token[:1].isspace() for token in decoded_tokens])

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the UTF-8 `texts` and each text's end offset."""
        data, offsets = concat_texts(texts)
        split_offsets = self._cuts(data, offsets)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        fragments = fragments.dictionary_encode()
        encoded = map(
            self._remembered_ids, fragments.dictionary.to_numpy(zero_copy_only=False)
        )
        _, ends, ids = (
            pa.array(list(encoded), pa.large_binary()).take(fragments.indices).buffers()
        )
        ends = (
            np.frombuffer(ends, np.int64)[np.searchsorted(split_offsets, offsets[1:])]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(ids, TOKEN_DTYPE, ends[-1]), ends

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the indices in `ids` that immediately follow the end of a sentence."""
        weak_ends = np.flatnonzero(self._weak_end.take(ids[:-1])) + 1
        strong_ends = np.flatnonzero(self._strong_end.take(ids[:-1])) + 1
        return np.sort(
            np.append(strong_ends, weak_ends[self._starts_blank[ids[weak_ends]]])
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which `data` can safely be split.

        Splits fall at text boundaries, before a word's leading space, on both sides of a newline
        that precedes a word, and between a letter and trailing punctuation.
        """
        starts_word = np.append(self._starts_word.take(data), False)
        starts_word[offsets] = False
        prev_bytes = data[:-1]
        precedes_word = starts_word[1:-1]
        is_line_break = precedes_word & (prev_bytes == ord("\n"))
        follows_letter = IS_LETTER.take(prev_bytes)
        accented_indices = np.flatnonzero(prev_bytes[:-1] == ACCENTED_LEAD_BYTE) + 1
        follows_letter[accented_indices] = ENDS_ACCENTED_LETTER[
            prev_bytes[accented_indices]
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = is_line_break | (precedes_word & (prev_bytes == ord(" ")))
        is_boundary[1:-1] |= is_line_break | (
            follows_letter & self._ends_word.take(data[1:])
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _fragment_ids(self, fragment: bytes) -> bytes:
        """Encode a fragment. Plain words skip pre-tokenization, which dominates encoding time."""
        text = fragment.decode()
        if PLAIN_WORD.fullmatch(text):
            byte_level_text = fragment.decode("latin-1").translate(BYTE_TO_UNICODE)
            return token_bytes([token.id for token in self._merge(byte_level_text)])
        return token_bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)


def token_bytes(ids: list[int]) -> bytes:
    """Serialize `ids` as a packed `TOKEN_DTYPE` array."""
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def encoder_for(path: str) -> Encoder:
    """Return the process-wide encoder for `path`, so that tasks share its fragment cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
