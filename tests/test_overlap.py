"""Compare the pruned set similarity searches with brute-force all-pairs results."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from listenlake.operators import neighbours, overlap
from tests.building import values


def make_sets_df(spark, sets: list[set[int]]):
    rows = [
        {"set": n, "member": member}
        for n, members in enumerate(sets)
        for member in members
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows + rows[::7]))


def random_sets(seed: int, count: int, members: int) -> list[set[int]]:
    """Generate sets skewed towards low member IDs, including exact and near duplicates."""
    rng = random.Random(seed)
    sets = [set(range(members))]
    while len(sets) < count:
        sampled = {int(members * rng.random() ** 3) for _ in range(rng.randint(1, 25))}
        near_duplicate = rng.choice(sets) ^ set(
            rng.sample(range(members), rng.randint(0, 3))
        )
        sets.append(rng.choice([sampled, near_duplicate or sampled]))
    return sets


def brute_force_top_k(sets: list[set[int]], k: int, min_shared: int) -> list[tuple]:
    expected = []
    for i, a in enumerate(sets):
        overlaps = [(j, len(a & b), len(b)) for j, b in enumerate(sets) if j != i]
        ranked = sorted(
            (-n / (len(a) + size - n), j, n)
            for j, n, size in overlaps
            if n >= min_shared
        )
        expected += [
            (i, rank, j, n) for rank, (_, j, n) in enumerate(ranked[:k], start=1)
        ]
    return expected


@pytest.fixture
def joined_rows(monkeypatch) -> list[int]:
    """Record the output row count of each join that generates candidate pairs."""
    counts = []

    def patch_join(module, name: str) -> None:
        original_join = getattr(module, name)

        def join_and_count(*args):
            matches = original_join(*args)
            counts.append(matches.count())
            return matches

        monkeypatch.setattr(module, name, join_and_count)

    patch_join(overlap, "tiled_self_join")
    patch_join(neighbours, "tiled_self_join")
    patch_join(neighbours, "look_up")
    return counts


@pytest.mark.parametrize(("threshold", "min_size"), [(0.3, 1), (0.5, 5), (0.8, 4)])
def test_find_similar_sets_matches_brute_force(salting_spark, threshold, min_size):
    sets = random_sets(seed=min_size, count=150, members=60)
    expected = [
        (i, j, len(a & b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= min_size and len(a & b) / len(a | b) >= threshold
    ]
    result = overlap.find_similar_sets(
        make_sets_df(salting_spark, sets), threshold, min_size
    )
    assert values(result, "a", "b", "shared") == expected


@pytest.mark.parametrize("broad_above", [0, 40, 1000])
def test_frequent_member_threshold_does_not_affect_ranking(spark, broad_above):
    sets = random_sets(seed=broad_above, count=120, members=110)
    result = neighbours.top_k_similar_sets(make_sets_df(spark, sets), 4, 3, broad_above)
    assert values(result, "set", "rank", "partner", "shared") == brute_force_top_k(
        sets, 4, 3
    )


def test_frequent_member_bit_collisions_do_not_affect_ranking(spark):
    sets = random_sets(seed=8, count=200, members=700)
    result = neighbours.top_k_similar_sets(
        make_sets_df(spark, sets), 4, 1, broad_above=0
    )
    assert values(result, "set", "rank", "partner", "shared") == brute_force_top_k(
        sets, 4, 1
    )


def test_candidate_count_scales_linearly_for_dense_sets(spark, monkeypatch):
    original_verify = neighbours._with_shared
    candidate_counts = []

    def count_and_verify(pairs, frequent_members):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, frequent_members)

    def count_candidates(count: int) -> int:
        rng = random.Random(count)
        sets = [
            {member for member in range(30) if rng.random() < 0.5} for _ in range(count)
        ]
        candidate_counts.clear()
        result = neighbours.top_k_similar_sets(
            make_sets_df(spark, sets), 5, 3, broad_above=100
        )
        assert values(result, "set", "rank", "partner", "shared") == brute_force_top_k(
            sets, 5, 3
        )
        return sum(candidate_counts)

    monkeypatch.setattr(neighbours, "_with_shared", count_and_verify)
    assert count_candidates(1000) < 2.5 * count_candidates(500)


def test_members_common_to_all_sets_do_not_cause_all_pairs_join(spark, joined_rows):
    sets = [{-1, -2, -3, *range(4 * n, 4 * n + 6)} for n in range(2000)]
    top_k = neighbours.top_k_similar_sets(
        make_sets_df(spark, sets), k=5, min_shared=3, broad_above=200
    )
    assert values(top_k.filter("set = 1000"), "rank", "partner") == list(
        enumerate([999, 1001, 0, 1, 2], start=1)
    )
    # On the frequent members, each set joins only to the first six sets overall.
    assert max(joined_rows) <= 6 * len(sets)
    joined_rows.clear()
    assert overlap.find_similar_sets(make_sets_df(spark, sets), 0.5, 5).isEmpty()
    # The threshold search joins each set only to the next, on the two rare members they share.
    assert max(joined_rows) == 2 * (len(sets) - 1)


def test_join_rows_scale_linearly_with_long_tail_and_many_frequent_members(
    spark, joined_rows
):
    def count_joined_rows(count: int) -> int:
        rng = random.Random(count)
        sets = []
        for n in range(count):
            # Each group of ten sets shares a pool of rare members. Frequent members appear in the
            # first (most popular) sets and in 2% of the long tail.
            rare_members = rng.sample(
                range(1000 + n // 10 * 30, 1030 + n // 10 * 30), 20
            )
            inclusion_prob = max(0.02, 10 / (n + 1))
            sets.append(
                {
                    *rare_members,
                    *(member for member in range(100) if rng.random() < inclusion_prob),
                }
            )
        joined_rows.clear()
        assert (
            neighbours.top_k_similar_sets(make_sets_df(spark, sets), 5, 3, 20).count()
            == 5 * count
        )
        return sum(joined_rows)

    assert count_joined_rows(1000) < 2.5 * count_joined_rows(500)
