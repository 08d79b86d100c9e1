"""Fixed-size set signatures for similarity search: bitmaps and MinHash buckets.

Bitmaps give a cheap upper bound on the overlap of two sets (Sandes, Teodoro and Melo, 2020).
MinHash prefix buckets yield a few likely near neighbours (Bawa, Condie and Ganesan, 2005). Both
are only used to prune candidates for an exact search and do not affect its results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    col,
    expr,
    floor,
    lit,
    when,
    xxhash64,
)

from listenlake.operators.cumulative import running_total
from listenlake.operators.overlap import descending_frequency_band
from listenlake.operators.skew import salted_join

BITMAP_WORDS = 4

# Each set is assigned one bucket per combination of MinHash sequence and prefix length.
SEQUENCES = 4
PREFIX_LENGTHS = (1, 3, 4, 5, 6, 8)


def compute_set_signatures(members: DataFrame, set_key: str) -> DataFrame:
    """Compute the `bitmap` and `buckets` per `set_key` from the `member` and `count` columns.

    Bit positions are assigned to members round-robin, most frequent first. A set's bitmap is the
    XOR of its members' bits.
    """
    member_counts = members.select("member", "count").distinct()
    ranked_members = running_total(
        member_counts, [], descending_frequency_band(), ["member"], lit(1)
    )
    member_bits = ranked_members.select(
        "member",
        (floor(col("running") / 64) % BITMAP_WORDS).alias("word"),
        expr("shiftleft(1L, int(running % 64))").alias("bit"),
    )
    words = [
        bit_xor(when(col("word") == word, col("bit")).otherwise(0))
        for word in range(BITMAP_WORDS)
    ]
    max_length = max(PREFIX_LENGTHS)
    minhashes = [
        F.min(xxhash64(lit(seed), "member")) for seed in range(SEQUENCES * max_length)
    ]
    buckets = [
        xxhash64(*minhashes[offset : offset + length])
        for offset in range(0, len(minhashes), max_length)
        for length in PREFIX_LENGTHS
    ]
    grouped = salted_join(
        members.select(set_key, "member"), member_bits, ["member"]
    ).groupBy(set_key)
    return grouped.agg(array(*words).alias("bitmap"), array(*buckets).alias("buckets"))


def symmetric_difference_lower_bound(bitmap_a: str, bitmap_b: str) -> Column:
    """Return the Hamming distance between the bitmaps of two sets.

    Each member flips a single bit, so this is a lower bound on the symmetric difference size.
    """
    xor_words = (
        col(bitmap_a)[word].bitwiseXOR(col(bitmap_b)[word])
        for word in range(BITMAP_WORDS)
    )
    return sum(map(bit_count, xor_words))
