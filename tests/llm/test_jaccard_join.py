import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from listenlake.llm import queries
from listenlake.llm.cells import BOTH, Cell
from listenlake.llm.components import find_connected_components
from listenlake.llm.identities import normalize_documents
from listenlake.llm.jaccard_join import (
    assign_cell_members,
    find_similar_groups,
    find_spanning_edges,
)
from listenlake.llm.shingles import SimilarityConfig, profile_documents, shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    prose,
    read_parquet_rows,
)

CELL_COLUMNS = ["size", "array_max(reaches)", "prefixes", "text"]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows: list[tuple], similarity: SimilarityConfig) -> dict[int, tuple]:
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sorted(sets, key=lambda doc_id: len(sets[doc_id])), 2):
        if sets[a] and 100 * len(sets[a]) >= similarity.percent * len(sets[b]):
            overlap = len(sets[a] & sets[b])
            if 100 * overlap >= similarity.percent * (
                len(sets[a]) + len(sets[b]) - overlap
            ):
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sets
    }


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "new", prose(rng, 1)])
    return " ".join(words)


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate exact and near duplicates of one text, plus an edit chain with dissimilar ends."""
    base, chain = prose(rng, 80), [prose(rng, 80)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    return (
        [base] * 20
        + [apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(120)]
        + chain
    )


def test_near_duplicate_query_matches_brute_force(spark, small_folder):
    rows = [(row["doc_id"], row["text"]) for row in read_parquet_rows(small_folder)]
    assert index_by_id(queries.near_copies(spark, small_folder)) == brute_force(
        rows, SimilarityConfig(4, 85)
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=1, percent=90, orders=2)]
)
def test_tiled_join_matches_brute_force_on_large_groups_and_edge_cases(
    cramped_spark, similarity
):
    rng = random.Random(4)
    long_text = prose(rng, 40_000)
    texts = [
        *generate_near_duplicates(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\tB",
        "É",
        "é",
        long_text,
        long_text + " more",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-9))
    groups_df = find_similar_groups(
        make_documents_df(cramped_spark, rows), similarity, tile_documents=10
    )
    assert index_by_id(groups_df) == brute_force(rows, similarity)


def build_profiles(spark, rows: list[tuple], similarity: SimilarityConfig) -> tuple:
    texts_df = normalize_documents(make_documents_df(spark, rows))
    return texts_df, profile_documents(texts_df, similarity)[1]


def test_hash_collisions_do_not_affect_groups(spark):
    first, second = (
        "".join(pair[n.bit_count() % 2] for n in range(1024)) for pair in ("ab", "ba")
    )
    colliding_texts = ["order 6604009", "order 14144589", first, second]
    _, tokens = shingle_sets([text.encode() for text in colliding_texts], width=4)
    assert len(set(tokens)) == 2
    # The last two documents only reach the threshold if colliding shingles are counted separately.
    combined = f"a b c {first} a b c {second} a b c d e f g h i j k l"
    rows = list(enumerate([*colliding_texts, combined, f"{combined} x y z"]))
    actual = index_by_id(
        find_similar_groups(make_documents_df(spark, rows), SimilarityConfig(4, 85))
    )
    assert actual == brute_force(rows, SimilarityConfig(4, 85))
    assert [actual[n].component_id for n in range(6)] == [0, 1, 2, 3, 4, 4]


def test_templated_texts_are_only_compared_with_the_template(spark):
    template = " ".join(f"shared{n}" for n in range(100))
    similarity = SimilarityConfig(4, 85)
    rows = [
        (n, template + "".join(f" own{n}-{k}" for k in range(12))) for n in range(400)
    ]
    assert assign_cell_members(build_profiles(spark, rows, similarity)[1]).isEmpty()

    for num_shared, expected_groups in [(100, 1), (95, 401)]:
        template_doc = " ".join(
            template.split()[:num_shared] + ["more"] * (num_shared < 100)
        )
        texts_df, profiles_df = build_profiles(
            spark, [*rows, (400, template_doc)], similarity
        )
        members = (
            profiles_df.join(texts_df, "doc_id").selectExpr(*CELL_COLUMNS).collect()
        )
        cell = Cell(*zip(*members), similarity)
        assert (
            len(set(cell.roots(np.full(401, BOTH)))) == expected_groups
            and cell.comparisons <= 400
        )


def test_documents_not_matching_pivots_are_compared_across_tiles(cramped_spark):
    rng = random.Random(9)
    similarity = SimilarityConfig(width=1, percent=80)
    word_lists = [
        [
            *map(str, rng.sample(range(19), rng.randint(13, 17))),
            *(f"{n}-{k}" for k in range(n % 4)),
        ]
        for n in range(250)
    ]
    rows = list(enumerate(map(" ".join, word_lists)))
    expected = brute_force(rows, similarity)
    assert 50 < len({component for *_, component in expected.values()}) < 230
    assert (
        index_by_id(
            find_similar_groups(make_documents_df(cramped_spark, rows), similarity, 10)
        )
        == expected
    )


def test_large_near_duplicate_group_yields_one_distinct_edge_per_document(spark):
    rng = random.Random(5)
    base = prose(rng, 100)
    rows = [(n, f"{base} own{n}") for n in range(3000)]
    edges = find_spanning_edges(
        *build_profiles(spark, rows, SimilarityConfig()),
        SimilarityConfig(),
        tile_documents=100,
    )
    edges = edges.distinct().collect()
    assert {edge.source for edge in edges} == set(range(3000))
    assert len({edge.target for edge in edges}) == 1


def test_extra_token_orderings_prune_candidates_without_losing_matches(spark):
    rng = random.Random(6)
    rows = [(n, " ".join(map(str, rng.sample(range(80), 12)))) for n in range(150)]
    rows += [(n + 150, text + " 0") for n, text in rows[:20]]
    similarity = SimilarityConfig(width=1, percent=70)
    texts_df, profiles_df = build_profiles(spark, rows, similarity)
    members = list(
        zip(*profiles_df.join(texts_df, "doc_id").selectExpr(*CELL_COLUMNS).collect())
    )
    cell = Cell(*members, similarity)
    multi_order_mask = cell.candidates()
    single_order_mask = Cell(*members, SimilarityConfig(1, 70, orders=1)).candidates()
    assert multi_order_mask.sum() < 0.8 * single_order_mask.sum()
    all_indices = np.arange(len(multi_order_mask))
    assert all(
        multi_order_mask[i, cell.verified(i, all_indices)].all() for i in all_indices
    )


def test_inclusive_threshold_with_duplicate_and_null_ids(spark):
    rows = [
        (3, "a b c d"),
        (3, "a b c d"),
        (4, "a b c d e"),
        (5, "a b c"),
        (None, "z"),
        (6, "Z"),
    ]
    actual = index_by_id(
        find_similar_groups(
            make_documents_df(spark, rows), SimilarityConfig(width=1, percent=80)
        )
    )
    components = {doc_id: row.component_id for doc_id, row in actual.items()}
    assert components == {3: 3, 4: 3, 5: 5, None: None, 6: None}


def test_connected_components_labels_long_chain_with_min_node_id(spark):
    chain = random.Random(7).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (500, 500)], "source long, target long"
    )
    assert sorted(find_connected_components(edges_df).collect()) == [
        (node, 0) for node in range(1, 100)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(make_documents_df(spark, [])).collect() == []
