import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listenlake.llm import spelling
from listenlake.llm.edits import FlattenedWords
from listenlake.llm.spelling import group_variants, word_occurrences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    prose,
    with_clashing_columns,
)


def is_near(a: str, b: str) -> bool:
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words: list[str], min_length: int, min_count: int, ratio: int) -> dict:
    """Group spelling variants by comparing every pair of words."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    top_neighbour = {
        w: min(neighbours[w], key=lambda other: (-counts[other], other))
        for w in counts
        if neighbours[w]
    }
    parents = {
        word: parent
        for word, parent in top_neighbour.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return {
        word: (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    }


def make_occurrences_df(spark, words: list[str | None]):
    words_df = make_documents_df(spark, list(enumerate(words))).withColumnRenamed(
        "text", "word"
    )
    return with_clashing_columns(words_df).withColumnsRenamed(
        {"lang": "n", "source": "near", "doc_id": "form"}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é😀", min_size=1, max_size=5), min_size=1, max_size=6))
def test_edit_hash_matches_hash_of_edited_word(words):
    flattened = FlattenedWords(words)
    for replacement, char_indices, hashes in flattened.edits("abé😀"):
        for char_index, edit_hash in zip(char_indices, hashes):
            word = words[flattened.owners[char_index]]
            offset = flattened.places[char_index]
            if edited := word[:offset] + replacement + word[offset + 1 :]:
                assert (
                    is_near(word, edited)
                    and FlattenedWords([edited]).hashes()[0] == edit_hash
                )


@pytest.mark.parametrize(
    ("letters_per_block", "blocks_per_broadcast"), [(192, 7), (10**6, 1000)]
)
def test_groups_match_brute_force_with_multiple_passes_or_saturated_bloom_filters(
    cramped_spark, monkeypatch, letters_per_block, blocks_per_broadcast
):
    monkeypatch.setattr("listenlake.llm.bloom.LETTERS_PER_BLOCK", letters_per_block)
    rng = random.Random(2)
    # The last two characters sort differently by code point than by UTF-16 code unit.
    vocabulary = {
        "".join(rng.choices("ab\x00é￮😀", k=rng.randint(1, 6))) for _ in range(1200)
    }
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 2, 2, 4, 8, 16]))
    ]
    occurrences_df = make_occurrences_df(cramped_spark, [*words, None, None, "", ""])
    grouped = index_by_id(group_variants(occurrences_df, 1, 2, 2, blocks_per_broadcast))
    assert {word: tuple(row) for word, row in grouped.items()} == brute_force(
        words, 1, 2, 2
    )
    assert any(row.form not in (None, row.root) for row in grouped.values())


def test_long_variant_chain_resolves_to_single_root(spark):
    words = [word for step in range(7) for word in ["a" * (step + 1)] * 2**step]
    grouped = group_variants(make_occurrences_df(spark, words), 1, 1, 2).collect()
    assert {row.root for row in grouped} == {"a" * 7} and len(grouped) == 7


def test_most_out_of_vocabulary_edits_are_pruned_before_join(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(5000)}
    vocabulary_df = spark.createDataFrame(
        [(word, 1) for word in words], "word string, n long"
    )
    # The vocabulary has about 340,000 possible edits in total.
    assert (
        spelling.find_candidate_edits(
            vocabulary_df, spelling.BLOCKS_PER_BROADCAST
        ).count()
        < 200
    )


def test_edge_case_documents_match_brute_force_on_full_text(cramped_spark):
    long_word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    # The complement of long_word has the same polynomial hash but is not a spelling variant.
    long_words = [long_word, long_word[1:], long_word.translate({97: 98, 98: 97}) + "c"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(4), 9000, "ka lo mi"),
        " ".join(long_words * 5),
    ]
    rows = [
        *enumerate(texts),
        *[(None, "KITTEN-kitten Éclair éclair1éclair kittén")] * 5,
    ]
    lowercased = (text.encode().lower().decode() for _, text in rows if text)
    words = [
        word
        for text in lowercased
        for word in re.findall(spelling.LATIN_WORD_PATTERN, text)
    ]
    grouped = index_by_id(
        group_variants(
            word_occurrences(make_documents_df(cramped_spark, rows)), ratio=2
        )
    )
    assert {word: tuple(row) for word, row in grouped.items()} == brute_force(
        words, 6, 5, 2
    )
    assert (grouped["kittén"].form, grouped["Éclair"].form) == ("kitten", "éclair")


def test_empty_input_returns_no_rows_and_ratio_must_exceed_one(spark):
    assert (
        group_variants(word_occurrences(make_documents_df(spark, []))).collect() == []
    )
    with pytest.raises(ValueError, match="ratio > 1"):
        group_variants(make_occurrences_df(spark, []), ratio=1)
