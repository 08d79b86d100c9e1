"""Exact Jaccard self-join of shingle sets, with prefix filtering under multiple global orderings.

Two sets that meet the similarity threshold share a prefix token under any token ordering. A pair is
therefore only verified if it passes the prefix filter under each of several orderings (Rong et al.,
2013).

Candidate pairs are never materialized as rows. Documents that share a prefix token under the first
ordering are grouped into the cell keyed by that token's `leader`. Each cell intersects the filters,
verifies candidates against their words, and emits only the edges needed to connect its documents.

Positional filtering bounds a pair's overlap by the position of its first common token (Xiao et al.,
2008). The smaller document of a pair must be a host (`is_host`): one with enough tokens remaining at
that position to match a document of its own size. Documents that fill a shared template with a few
unique words are not hosts, so they are not compared with each other.

Oversized cells are split into tiles, and a few pivot documents are replicated to every tile.
Documents connected to the same pivot are already in one component, so only the rest are compared
across tiles. A duplicate group of any size thus takes linear work, without losing connectivity.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from listenlake.llm import tasks
from listenlake.llm.cells import (
    BOTH,
    LEFT,
    RIGHT,
    Cell,
    all_tile_ids,
    map_cells,
    assign_tile,
    required_tile_count,
)
from listenlake.llm.components import find_connected_components
from listenlake.llm.identities import normalize_documents, restore_null_id
from listenlake.llm.shingles import SimilarityConfig, profile_documents
from listenlake.operators.skew import HotKeys, find_hot_keys, salted_join

PIVOTS = 8


def find_similar_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = 512,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for all `documents` (`doc_id`, `text`).

    `component_id` is the smallest id in the document's connected component. Text is ASCII-lowercased
    and split on ASCII whitespace. The result is exact, since hashes are only used to generate
    candidates. `documents` is scanned several times, so it should be a materialized table.

    A text shorter than the shingle size forms a single shingle. Null or blank text has no shingles
    and matches nothing. Long texts are not truncated. The threshold is inclusive. Rows are
    deduplicated by id, keeping the greatest text, and a null id sorts below all other ids. Other
    columns are ignored, regardless of name. Empty input produces empty output.
    """
    texts = normalize_documents(documents)
    shingle_counts, profiles = profile_documents(texts, similarity)
    edges = find_spanning_edges(texts, profiles, similarity, tile_documents)
    components = shingle_counts.join(
        find_connected_components(edges).toDF("doc_id", "least"), "doc_id", "left"
    )
    components = components.withColumn("component_id", coalesce("least", "doc_id"))
    return components.select(
        restore_null_id("doc_id"), "n_shingles", restore_null_id("component_id")
    )


def assign_cell_members(profiles: DataFrame) -> DataFrame:
    """Return `doc_id`, `size`, `reach` and `is_host` for the candidates in each `leader`'s cell."""
    cells = inline(arrays_zip("leaders", "reaches")).alias("leader", "reach")
    members = profiles.select(cells, "doc_id", "size").selectExpr(
        "*", "size <= reach AS is_host"
    )
    bounds = members.groupBy("leader").agg(
        count("*").alias("members"),
        F.min(_size_if_host()).alias("smallest"),
        F.max("reach").alias("largest"),
    )
    candidates = salted_join(
        members, tasks.settle(bounds.filter("members > 1").dropna()), ["leader"]
    )
    return candidates.filter("smallest <= reach AND size <= largest").select(
        *members.columns
    )


def find_spanning_edges(
    texts: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    tile_documents: int,
) -> DataFrame:
    """Return edges (`source`, `target`) with the same connected components as the similarity graph."""
    members = tasks.settle(assign_cell_members(profiles))
    # `members` grows with the corpus, so never broadcast it. A shuffle hash join avoids sorting texts.
    candidate_texts = texts.join(members.hint("shuffle_hash"), "doc_id", "left_semi")
    contents = tasks.settle(
        candidate_texts.join(profiles.select("doc_id", "prefixes"), "doc_id")
    )
    oversized_cells = members.groupBy("leader").agg(
        count_if("is_host").alias("hosts"),
        required_tile_count(col("size"), tile_documents).alias("tiles"),
        required_tile_count(_size_if_host(), tile_documents).alias("host_tiles"),
    )
    oversized_cells = tasks.settle(oversized_cells.filter("tiles > 1"))
    hot_keys = find_hot_keys(members, "leader")

    is_pivot = col("is_host") & (pmod(F.hash("doc_id"), col("hosts")) < PIVOTS)
    tile_ids = when(is_pivot, all_tile_ids("tiles")).otherwise(
        array(assign_tile("tiles"))
    )
    tiled_members = hot_keys.join(members, oversized_cells, "left").fillna(
        {"tiles": 1, "hosts": 1}
    )
    tiled_members = tiled_members.withColumn("row", explode(tile_ids))
    cells = tiled_members.withColumns(
        {"column": col("row"), "side": lit(BOTH), "late": ~is_pivot}
    )
    cell_roots = tasks.settle(_find_cell_roots(cells, contents, similarity))
    edges = cell_roots.select("doc_id", "root")
    if not oversized_cells.isEmpty():
        main_members = _filter_to_main_root(
            hot_keys.join(cell_roots, oversized_cells, "left_semi"), hot_keys
        )
        oversized_cell_members = hot_keys.join(members, oversized_cells)
        unresolved_members = tasks.settle(
            oversized_cell_members.join(main_members, ["leader", "doc_id"], "left_anti")
        )
        cross_tile_roots = _find_cell_roots(
            _build_comparison_grids(
                unresolved_members, oversized_cell_members, hot_keys, tile_documents
            ),
            contents,
            similarity,
        )
        edges = edges.union(
            tasks.settle(
                cross_tile_roots.select("doc_id", "root").filter("doc_id != root")
            )
        )
    return edges.toDF("source", "target")


def _size_if_host() -> Column:
    return when(col("is_host"), col("size"))


def _filter_to_main_root(cell_roots: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep the documents connected to the most common root in their cell."""
    root_counts = cell_roots.groupBy("leader", "root").count()
    main_roots = root_counts.groupBy("leader").agg(
        F.max(struct("count", "root")).root.alias("main")
    )
    return hot_keys.join(cell_roots, tasks.settle(main_roots)).filter("root = main")


def _build_comparison_grids(
    unresolved_members: DataFrame,
    members: DataFrame,
    hot_keys: HotKeys,
    tile_documents: int,
) -> DataFrame:
    """Build cells comparing hosts in `unresolved_members` with all `members`, and the rest with all hosts."""
    row_count = required_tile_count(col("size"), tile_documents).alias("rows")
    grids = tasks.settle(
        unresolved_members.groupBy("leader", col("is_host").alias("of_hosts")).agg(
            row_count
        )
    )
    column_count = when(col("of_hosts"), col("tiles")).otherwise(col("host_tiles"))

    def assign_to_grid(
        documents: DataFrame, condition: str, side: int, **coordinates: Column
    ) -> DataFrame:
        grid_members = (
            hot_keys.join(documents, grids)
            .filter(condition)
            .withColumn("columns", column_count)
        )
        return grid_members.withColumns(
            {**coordinates, "side": lit(side), "late": lit(False)}
        )

    all_columns = explode(all_tile_ids("columns"))
    all_rows = explode(all_tile_ids("rows"))
    left = assign_to_grid(
        unresolved_members,
        "is_host = of_hosts",
        LEFT,
        row=assign_tile("rows"),
        column=all_columns,
    )
    right = assign_to_grid(
        members,
        "is_host OR of_hosts",
        RIGHT,
        row=all_rows,
        column=assign_tile("columns"),
    )
    interleaved_row = 2 * col("row") + col("of_hosts").cast("int")
    return left.unionByName(right).withColumn("row", interleaved_row)


def _find_cell_roots(
    cells: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find each document's component `root` within each cell, ordering `late` documents last."""

    def find_roots(
        leaders, rows, columns, late_flags, doc_ids, sides, *documents
    ) -> Iterator[tuple]:
        roots = (
            Cell(*documents, similarity).roots(np.array(sides))
            if len(sides) > 1
            else [0]
        )
        return zip(leaders, doc_ids, (doc_ids[root] for root in roots))

    members = contents.join(cells.hint("shuffle_hash"), "doc_id").select(
        "leader",
        "row",
        "column",
        "late",
        "doc_id",
        "side",
        "size",
        "reach",
        "prefixes",
        "text",
    )
    return map_cells(
        members, ["late", "doc_id"], find_roots, "leader", "doc_id", "root"
    )
