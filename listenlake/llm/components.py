"""Connected components for graphs whose components are already close to star-shaped.

Edges always point to the smaller node. Each iteration redirects every edge to its target's minimum
parent, then links each node's other parents to its minimum parent (large-star and small-star;
Kiveris et al., 2014). The edge count never grows, and stars converge in a single iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    pmod,
    when,
    xxhash64,
)

from listenlake.scratch import materialize, materialize_with_metrics


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`least`), omitting self-mappings.

    `edges_df` must have `source` and `target` columns.
    """
    links_df = edges_df.filter("source != target").select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("parent"),
    )
    is_extra_parent = col("parent") != col("least")
    while True:
        redirected_df = _with_min_parent(links_df, of="parent").select(
            "node",
            coalesce("least", "parent").alias("parent"),
            isnotnull("least").alias("rose"),
        )
        merged_df = _with_min_parent(materialize(redirected_df), of="node").select(
            when(is_extra_parent, col("parent")).otherwise(col("node")).alias("node"),
            "least",
            (is_extra_parent | col("rose")).alias("moved"),
        )
        deduplicated_df = merged_df.groupBy("node", "least").agg(
            bool_or("moved").alias("moved")
        )
        stars_df, metrics = materialize_with_metrics(
            deduplicated_df, moved=count_if("moved")
        )
        if not metrics["moved"]:
            return stars_df.drop("moved")
        links_df = stars_df.select("node", col("least").alias("parent"))


def _with_min_parent(links_df: DataFrame, of: str) -> DataFrame:
    """Add a `least` column with the minimum parent of the node in column `of`, or null if none.

    The centre of a star is inherently a hot key, so the join is always salted across all partitions
    to avoid skew. Each lookup row is replicated only for the salts that occur with its key.
    """
    num_partitions = int(links_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = links_df.withColumn(
        "salt", pmod(xxhash64("node", "parent"), num_partitions)
    )
    min_parents_df = links_df.groupBy("node").agg(F.min("parent")).toDF(of, "least")
    lookup_df = salted_df.select(of, "salt").distinct().join(min_parents_df, of)
    return salted_df.join(lookup_df, [of, "salt"], "left").drop("salt")
