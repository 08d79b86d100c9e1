"""Count tokens in Arrow batches without returning the tokens themselves.

Tokenizer memory usage grows with input size, so texts are split at safe boundaries and the pieces
are encoded in batches of similar byte size, regardless of text length. A boundary is safe if no
token spans it. Identical pieces therefore have the same count and are deduplicated before encoding.
"""

import os
import re
from collections.abc import Callable, Sequence
from functools import cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listenlake.llm import arrays, tasks

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# A text may be split before one of these separators if it follows a visible character.
SEPARATORS = " \n"

# Control characters, whitespace, and the marker that some vocabularies use for a space.
INVISIBLE_CHARS = [
    *map(chr, [*range(0x21), 0x7F]),
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "᠎",
    "▁",
]

# Prepended to continuation pieces, because many tokenizers treat the start of a text specially.
DUMMY_PREFIX = "a"

# A separator is only safe if splitting on it preserves the token count for every pair of these.
PROBE_TEXTS = ["the", "Word", "é", "é", "́", "Σ", "42", "'s", ".", "?!", "漢字", "😀"]

# Short pieces repeat often, so each process caches their token counts, subject to these limits.
MAX_CACHED_PIECES = 1 << 20
MAX_CACHED_PIECE_LENGTH = 32

TokenLengthsFn = Callable[[list[str]], list[int]]


def count_tokens(
    documents: DataFrame, tokenizer_file: str | None = None, limit: int = 2048
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for each document (`doc_id`, `text`).

    Counts match tokenizing the whole text at once; see `token_count`. No shuffle is required.

    Null or empty text has zero bytes and tokens. A text of exactly `limit` tokens is not over the
    limit. Very long texts are counted across batches, but a span with no safe boundary is encoded
    in one piece. Duplicate rows and null IDs are preserved. Other columns are ignored, regardless
    of their names. Empty input produces empty output.
    """
    counts_df = documents.select(
        "doc_id",
        octet_length(tasks.sanitize_text()).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, "text", tokenizer_file).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def token_count(
    spark: SparkSession, text_col: str, tokenizer_file: str | None = None
) -> Column:
    """Return the token count of `text_col`, without added special tokens, truncation or padding.

    `tokenizer_file` is a tokenizers `.json` file or a SentencePiece `.model` file, and must exist
    on every executor. It defaults to `DEFAULT_TOKENIZER_FILE` in the `$TOKENIZER_DIR` directory.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE
    )
    if os.path.splitext(path)[1] not in LOADERS:
        raise ValueError(f"{path} does not end in {' or '.join(LOADERS)}")
    tasks.prepare_workers(spark)

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter_for(path).count(texts.to_pylist()))

    return n_tokens(tasks.sanitize_text(text_col).cast("binary"))


class TokenCounter:
    """Counts tokens using a tokenizer's `lengths_fn` and its decoded vocabulary, `spellings`."""

    def __init__(self, lengths_fn: TokenLengthsFn, spellings: Sequence[str]):
        self._lengths = lengths_fn
        self._remembered: dict[str, int] = {}
        (self._lead_in,) = lengths_fn([DUMMY_PREFIX])
        self.separators = [sep for sep in SEPARATORS if self._is_safe(sep, spellings)]

    def count(
        self, texts: Sequence[bytes], batch_bytes: int = tasks.BATCH_BYTES
    ) -> np.ndarray:
        """Return the number of tokens in each of the UTF-8 encoded `texts`."""
        data, offsets = tasks.concat_texts(texts)
        piece_offsets = arrays.distinct(np.append(self._boundaries(data), offsets))
        first_piece_indices = np.searchsorted(piece_offsets, offsets)
        is_continuation = np.ones(len(piece_offsets), bool)
        is_continuation[first_piece_indices] = False
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(piece_offsets) - 1, buffers
        )
        counts = np.zeros(len(pieces), np.int64)
        for start, end in pairwise(
            balanced_batch_boundaries(piece_offsets, batch_bytes)
        ):
            counts[start:end] = self._count_pieces(
                pieces[start:end], is_continuation[start:end]
            )
        return np.diff(np.append(0, counts.cumsum())[first_piece_indices])

    def _is_safe(self, sep: str, spellings: Sequence[str]) -> bool:
        if any(map(re.compile(rf"\S{sep}").search, spellings)):
            return False
        lefts, rights = zip(*product(PROBE_TEXTS, [*PROBE_TEXTS, "", *SEPARATORS]))
        joined_counts = self._lengths(
            [left + sep + right for left, right in zip(lefts, rights)]
        )
        right_counts = self._lengths([DUMMY_PREFIX + sep + right for right in rights])
        return np.array_equal(
            joined_counts,
            np.add(self._lengths(list(lefts)), right_counts) - self._lead_in,
        )

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            np.isin(data[2:], list(map(ord, self.separators)), kind="sort")
        )
        return (
            candidates[_visible_endings()[data[candidates], data[candidates + 1]]] + 2
        )

    def _count_pieces(
        self, pieces: pa.Array, is_continuation: np.ndarray
    ) -> np.ndarray:
        prefixed = pc.if_else(
            is_continuation, pc.binary_replace_slice(pieces, 0, 0, DUMMY_PREFIX), pieces
        )
        dict_encoded = prefixed.dictionary_encode()
        lengths = self._distinct_lengths(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return (
            lengths[dict_encoded.indices.to_numpy()] - self._lead_in * is_continuation
        )

    def _distinct_lengths(self, pieces: np.ndarray) -> np.ndarray:
        if len(self._remembered) > MAX_CACHED_PIECES:
            self._remembered.clear()
        lengths = np.array([self._remembered.get(piece, -1) for piece in pieces])
        cache_misses = pieces[lengths < 0].tolist()
        lengths[lengths < 0] = new_lengths = self._lengths(cache_misses)
        cacheable = (
            pair
            for pair in zip(cache_misses, new_lengths)
            if len(pair[0]) <= MAX_CACHED_PIECE_LENGTH
        )
        self._remembered.update(cacheable)
        return lengths


def balanced_batch_boundaries(offsets: np.ndarray, batch_bytes: int) -> np.ndarray:
    """Return indices into the sorted `offsets` that delimit even batches of about `batch_bytes`."""
    num_batches = -(-offsets[-1] // batch_bytes)
    return arrays.distinct(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_batches + 1))
    )


@cache
def counter_for(path: str) -> TokenCounter:
    """Load one counter per file and process, so tasks share its token count cache."""
    return LOADERS[os.path.splitext(path)[1]](path)


@cache
def _visible_endings() -> np.ndarray:
    """Return a lookup table of two-byte UTF-8 suffixes that guarantee a visible last character."""
    is_visible = np.ones((256, 256), bool)
    for *leading_bytes, last_byte in map(str.encode, INVISIBLE_CHARS):
        is_visible[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
            False
        )
    return is_visible


def _load_tokenizers_counter(path: str) -> TokenCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def get_token_lengths(texts: list[str]) -> list[int]:
        return list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    vocab_ids = [[token_id] for token_id in range(tokenizer.get_vocab_size())]
    return TokenCounter(
        get_token_lengths, tokenizer.decode_batch(vocab_ids, skip_special_tokens=False)
    )


def _load_sentencepiece_counter(path: str) -> TokenCounter:
    model = SentencePieceProcessor(model_file=path)

    def get_token_lengths(texts: list[str]) -> list[int]:
        return list(map(len, model.encode(texts, num_threads=1)))

    vocab = model.id_to_piece(list(range(len(model))))
    return TokenCounter(get_token_lengths, [token.replace("▁", " ") for token in vocab])


LOADERS = {".json": _load_tokenizers_counter, ".model": _load_sentencepiece_counter}
