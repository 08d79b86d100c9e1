import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from listenlake.llm import queries, token_counts
from listenlake.llm.token_counts import (
    balanced_batch_boundaries,
    count_tokens,
    counter_for,
)
from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
)

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Synthetic fragments that a tokenizer might merge across a space or line break.
FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0  　​﻿▁\x00",
    *[
        " ",
        " ",
        "\n",
        "a",
        "The",
        "'s",
        "'",
        "İ",
        "ΑΣ",
        "e",
        "́",
        "12",
        "...",
        "漢",
        "😀",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<s>", "</w>"],
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(path: str):
    """Return a function that counts tokens by encoding the full text without splitting it."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_texts_preserves_token_counts(name):
    counter = counter_for(get_tokenizer_path(name))
    reference_counter = make_reference_counter(get_tokenizer_path(name))
    assert " " in counter.separators

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)), st.integers(1, 50)
    )
    def assert_counts_match(texts, batch_bytes):
        counts = counter.count([text.encode() for text in texts], batch_bytes)
        assert counts.tolist() == list(map(reference_counter, texts))

    assert_counts_match()


def test_multiword_token_excludes_space_from_separators(tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[1]))
    path = str(tmp_path / "phrases.json")
    tokenizer.add_tokens(["of the"])
    tokenizer.enable_truncation(2)
    tokenizer.save(path)
    assert counter_for(path).separators == ["\n"]
    assert counter_for(path).count([b"of the\nof the"]).tolist() == [3]


def test_batches_are_balanced_by_bytes_regardless_of_text_length():
    offsets = np.cumsum([0, *[5] * 1000, *[50] * 100])
    assert (
        np.diff(offsets[balanced_batch_boundaries(offsets, 3000)]).tolist()
        == [2500] * 4
    )

    def count_words(texts: list[str]) -> list[int]:
        batch_sizes.append(sum(map(len, texts)))
        return [len(text.split()) for text in texts]

    batch_sizes = []
    counter = token_counts.TokenCounter(count_words, [])
    batch_sizes.clear()
    long_text = " ".join(f"{number:07}" for number in range(10_000)).encode()
    assert counter.count([b"short", long_text], 8000).tolist() == [1, 10_000]
    assert len(batch_sizes) == 11 and max(batch_sizes) < 1.01 * min(batch_sizes)


@pytest.mark.parametrize("name", [TOKENIZER_FILES[0], TOKENIZER_FILES[2]])
def test_counts_tokens_for_edge_case_rows(cramped_spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(0), 60_000),
        "z" * 30_000,
        "a a a",
        "a a a a",
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    counts_df = count_tokens(
        make_documents_df(cramped_spark, rows), get_tokenizer_path(name), limit=3
    )
    reference_counter = make_reference_counter(get_tokenizer_path(name))
    expected = [
        (
            n,
            len((text or "").encode()),
            reference_counter(text),
            reference_counter(text) > 3,
        )
        for n, text in rows
    ]
    assert sorted(map(tuple, counts_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_input_returns_no_rows_and_unsupported_tokenizer_format_raises(spark):
    assert count_tokens(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="does not end in"):
        count_tokens(make_documents_df(spark, []), "ranks.txt")


def test_query_tokenizes_each_document_once_without_shuffle(spark, small_folder):
    lengths_df = queries.document_lengths(spark, small_folder)
    plan = get_physical_plan(lengths_df)
    reference_counter = make_reference_counter(get_tokenizer_path(TOKENIZER_FILES[0]))
    assert "Exchange" not in plan and plan.count("n_tokens(") == 1
    expected = {
        row["doc_id"]: reference_counter(row["text"])
        for row in read_parquet_rows(small_folder)
    }
    actual = {
        doc_id: (row.n_tokens, row.over_limit)
        for doc_id, row in index_by_id(lengths_df).items()
    }
    assert actual == {doc_id: (n, n > 2048) for doc_id, n in expected.items()}
