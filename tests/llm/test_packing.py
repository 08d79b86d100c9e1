import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listenlake.llm import packing, queries
from listenlake.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack_documents,
    assemble_sequences,
)
from listenlake.llm.tokenizing import TOKEN_DTYPE, default_tokenizer_file, encoder_for
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_parquet_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "a",
    "'s",
    "é",
    "7",
    ".",
    "😀",
    "<|endoftext|>",
]
FRAGMENTS += ["×", "%", "'", "\u2003", "漢"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_fragment_encoding_matches_full_text_encoding(ids_of, texts):
    ids, end_offsets = encoder_for(default_tokenizer_file()).encode(
        [text.encode() for text in texts]
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, end_offsets[:-1])
    ] == list(map(ids_of, texts))


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=30)
)
def test_optimal_cuts_minimize_padding_plus_penalties(steps):
    positions = np.cumsum([0, *(gap for gap, _ in steps)]).tolist()
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    padding_cost = {
        size: 1 if size in (1, 2, 4, 8) else 10 - size for size in range(1, 11)
    }
    min_cost = {0: 0}
    for end in positions[1:]:
        candidate_costs = [
            cost + padding_cost[end - start]
            for start, cost in min_cost.items()
            if end - start <= 10
        ]
        min_cost[end] = min(candidate_costs) + penalties[end]
    config = PackingConfig(capacity=10, short_penalty=1)
    cuts = find_optimal_cuts(
        np.array(positions), np.array(list(penalties.values())), config
    )
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(map(padding_cost.get, np.diff(cuts))) + sum(map(penalties.get, cuts))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize(
    "layout", [PackingConfig(), PackingConfig(capacity=48, short_penalty=0)]
)
def test_cuts_are_independent_of_encoding_batch_size(monkeypatch, layout):
    def pack_with_batch_size(batch_bytes: int) -> list[dict]:
        monkeypatch.setattr(packing, "ENCODED_BYTES", batch_bytes)
        batches = packing._pack_ranges(
            iter([input_batch]), layout, default_tokenizer_file()
        )
        return pa.Table.from_batches(batches).to_pylist()

    rng = random.Random(2)
    texts = [prose(rng, rng.randint(0, 150)).encode() for _ in range(200)] + [
        b"same"
    ] * 50
    input_batch = pa.record_batch(
        {"stretch": [0] * 250, "doc_id": range(250), "text": texts}
    )
    assert (
        pack_with_batch_size(1)
        == pack_with_batch_size(5000)
        == pack_with_batch_size(10**9)
    )


def test_packing_query_covers_every_token_once_with_low_padding(
    spark, small_folder, ids_of
):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"]) + [0]
        for row in read_parquet_rows(small_folder)
    }
    pieces = (
        queries.packed_pieces(spark, small_folder)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(piece_tokens, TOKEN_DTYPE))
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert list(doc_offsets) == sorted(tokens_by_doc)
    assert max(sequence_lengths.values()) <= 1024
    assert sum(sequence_lengths.values()) > 0.96 * 1024 * len(sequence_lengths)


def test_edge_case_and_duplicate_rows_are_packed_in_doc_id_order(cramped_spark, ids_of):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "endless " * 20_000,
        *(prose(rng, 30) for _ in range(60)),
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts), (len(texts) - 1, texts[-1])]
    shuffled_df = make_documents_df(cramped_spark, rng.sample(rows, len(rows)))
    pieces_df = pack_documents(
        shuffled_df, PackingConfig(capacity=48, end_id=9), stretch_documents=16
    )
    token_stream = []
    for sequence in sorted(
        assemble_sequences(pieces_df, capacity=48, pad_id=5).collect()
    ):
        ids = np.frombuffer(sequence.ids, TOKEN_DTYPE).tolist()
        num_tokens = sum(sequence.lengths)
        assert ids[num_tokens:] == [5] * (48 - num_tokens) * (
            num_tokens.bit_count() > 1
        )
        token_stream += ids[:num_tokens]
    assert token_stream == [token for _, text in rows for token in ids_of(text) + [9]]


def test_skewed_doc_ids_are_split_across_ranges(cramped_spark):
    rows = [(doc_id, f"text {n}") for n in range(600) for doc_id in (None, 300, n)]
    pieces = pack_documents(
        make_documents_df(cramped_spark, rows), stretch_documents=64
    )
    pieces = pieces.orderBy("sequence_id", "offset").collect()
    assert [piece.doc_id for piece in pieces] == [None] * 600 + sorted(
        [300] * 600 + [*range(600)]
    )
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 200


def test_splits_document_at_sentence_boundaries(spark, ids_of):
    sentence = " One two three four."
    pieces = pack_documents(
        make_documents_df(spark, [(1, sentence * 9)]), PackingConfig(capacity=12)
    ).collect()
    assert len(pieces) == 5
    assert all(piece.start % len(ids_of(sentence)) == 0 for piece in pieces)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []
