"""Main text extraction from web pages using per-host wrapper induction.

Each task aligns its pages into one partial wrapper per host. Only these small wrappers are shuffled,
and they are merged in two stages, so any amount of host skew is tolerated. Each page is then matched
against its wrapper to separate the template from the content.

If a host's wrapper exceeds the size limit, inference is rerun without the label words that appear on
only a page or two. The host's pages are split by increasingly specific signatures from
`layouts.compute_signatures` until each group's wrapper fits. Every page therefore contributes to
exactly one wrapper, and is matched against that wrapper.
"""

from collections.abc import Callable, Iterable
from functools import lru_cache, partial, reduce
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_extract,
    sha2,
    unhex,
    xxhash64,
)

from listenlake.llm import layouts, tasks, wrappers
from listenlake.llm.articles import extract_article_blocks
from listenlake.llm.html_tokens import tokenize
from listenlake.llm.matching import LITERAL_PAGES, match_page
from listenlake.llm.wrappers import Term
from listenlake.operators.skew import salted_join

# A host whose wrapper exceeds this size gets one wrapper per layout. A layout is split further when
# its wrapper exceeds the size of the host's largest page by more than this many terms.
MAX_TERMS = 4000

WRAPPERS_PER_BATCH = 256
PARTIAL_MERGES = 64

HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
DEFAULT_LAYOUT = ""
WRAPPER_KEY = ["host", "layout"]
PAGE_KEY = ["host", "digest"]

# `room` is the maximum number of terms in a wrapper. `wrapper` is null if that limit was exceeded.
WRAPPER_SCHEMA = "host string, layout string, room long, wrapper binary"
WRAPPER_ARROW_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "layout": pa.string(),
        "room": pa.int64(),
        "wrapper": pa.binary(),
    }
)
PARSED_PAGE_TYPE = pa.struct(
    {"page": pa.binary(), "terms": pa.int64(), "words": pa.list_(pa.string())}
)
PAGE_SIGNATURES_TYPE = pa.struct(
    {"page": pa.binary(), "layouts": pa.list_(pa.string())}
)


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a `wrapper` for each `host` and `layout` from all `pages` (`url`, `html`).

    Deserialize wrappers with `wrappers.from_bytes`. Most hosts have only `DEFAULT_LAYOUT`. Hosts
    split by layout also get one row, with null layout and wrapper, for each `word` that their
    wrappers use to identify elements.
    """
    host_pages = pages.select(_extract_host(), tasks.sanitize_text("html"))
    keyed_pages = host_pages.withColumns(
        {"layout": lit(DEFAULT_LAYOUT), "room": lit(MAX_TERMS)}
    )
    host_wrappers = _learn_wrappers(keyed_pages, "html")
    valid_wrappers = host_wrappers.filter(isnotnull("wrapper")).withColumn(
        "word", lit(None).cast("string")
    )
    oversized_hosts = host_wrappers.filter(isnull("wrapper")).select("host")
    if oversized_hosts.isEmpty():
        return valid_wrappers
    return valid_wrappers.unionByName(
        _learn_layout_wrappers(
            salted_join(host_pages, oversized_hosts, ["host"], "left_semi")
        )
    )


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each of `pages` (`page_id`, `url`, `html`).

    Blocks are joined with newlines, character references are decoded, and whitespace is collapsed.
    Wrappers are inferred from `pages` unless precomputed `host_wrappers` are provided.

    Null or empty HTML, or HTML with no article, produces an empty string. Long pages are not
    truncated. Pages without a host are grouped as one host. If a page's host or layout has no
    wrapper, its text is extracted without one. Ties between article candidates go to the first.
    Duplicate rows are preserved. Other columns are ignored, regardless of name. Empty input
    produces empty output.
    """
    tasks.prepare_workers(pages.sparkSession)
    if host_wrappers is None:
        host_wrappers = infer_wrappers(pages)
    if "layout" not in host_wrappers.columns:
        host_wrappers = host_wrappers.withColumn("layout", lit(DEFAULT_LAYOUT))

    @arrow_udf("string")
    def extract(html: pa.Array, stored: pa.Array, shared: pa.Array) -> pa.Array:
        texts = map(main_text, html.to_pylist(), stored.to_pylist(), shared.to_pylist())
        return pa.array(texts, pa.string())

    host_pages = pages.select(
        "page_id", "url", tasks.sanitize_text("html"), _extract_host()
    )
    pages_with_wrappers = _with_wrappers(host_pages, host_wrappers)
    return pages_with_wrappers.select(
        "page_id", "url", extract("html", "wrapper", "shared").alias("text")
    )


def main_text(
    html: str, stored_wrapper: bytes | None = None, shared: Iterable[str] | None = None
) -> str:
    """Extract a page's article text. Per-layout wrappers require the page's `shared` label words."""
    rename = str if shared is None else _make_label_renamer(shared)
    page = match_page(
        list(tokenize(html)),
        stored_wrapper and _deserialize_wrapper(stored_wrapper),
        rename,
    )
    return "\n".join(extract_article_blocks(page))


def _make_label_renamer(shared: Iterable[str]) -> Callable[[str], str]:
    return partial(layouts.named_by, set(shared))


def _extract_host() -> Column:
    return lower(regexp_extract(tasks.sanitize_text("url"), HOST_PATTERN, 1)).alias(
        "host"
    )


def _html_digest() -> Column:
    return unhex(sha2("html", 256)).alias("digest")


def _learn_wrappers(keyed_pages: DataFrame, page: str) -> DataFrame:
    """Infer a `wrapper` per `WRAPPER_KEY` from the column named by `page`; null if it exceeds `room`."""
    merged_wrappers = tasks.map_arrow_batches(
        keyed_pages.select(*WRAPPER_KEY, "room", page),
        _infer_partial_wrappers,
        WRAPPER_SCHEMA,
    )
    for salt in ([pmod(xxhash64("wrapper"), lit(PARTIAL_MERGES))], []):
        sorted_wrappers = merged_wrappers.repartition(
            *WRAPPER_KEY, *salt
        ).sortWithinPartitions(*WRAPPER_KEY, "wrapper")
        merged_wrappers = tasks.map_arrow_batches(
            sorted_wrappers, _merge, WRAPPER_SCHEMA
        )
    return tasks.settle(merged_wrappers.drop("room"))


def _learn_layout_wrappers(host_pages: DataFrame) -> DataFrame:
    """Build the `infer_wrappers` rows for hosts whose single wrapper exceeded the size limit."""
    parsed_pages = _parse_pages(host_pages)
    page_words = parsed_pages.select(
        *PAGE_KEY, explode("words").alias("word")
    ).distinct()
    word_counts = page_words.groupBy("host", "word").count()
    vocabulary = tasks.settle(
        word_counts.filter(col("count") >= LITERAL_PAGES).drop("count")
    )
    term_limits = parsed_pages.groupBy("host").agg(
        (F.max("terms") + MAX_TERMS).alias("room")
    )
    pending_pages = tasks.settle(
        _with_layout_signatures(
            salted_join(parsed_pages, term_limits, ["host"]), vocabulary
        )
    )
    result = vocabulary
    for level in count():
        keyed_pages = pending_pages.withColumn("layout", col("layouts")[level])
        layout_wrappers = _learn_wrappers(keyed_pages, "page")
        result = layout_wrappers.filter(isnotnull("wrapper")).unionByName(
            result, allowMissingColumns=True
        )
        oversized_layouts = layout_wrappers.filter(isnull("wrapper")).select(
            *WRAPPER_KEY
        )
        if oversized_layouts.isEmpty():
            return result
        pending_pages = tasks.settle(
            salted_join(keyed_pages, oversized_layouts, WRAPPER_KEY, "left_semi")
        )


def _with_wrappers(host_pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Join each page to its `wrapper`, adding its `shared` label words for per-layout wrappers."""
    layout_keys = host_wrappers.filter(col("layout") != DEFAULT_LAYOUT).select(
        *WRAPPER_KEY
    )
    if layout_keys.isEmpty():
        pages_with_wrappers = salted_join(
            host_pages, host_wrappers.select("host", "wrapper"), ["host"], "left"
        )
        return pages_with_wrappers.withColumn("shared", lit(None).cast("array<string>"))
    layout_pages = salted_join(
        host_pages, layout_keys.select("host").distinct(), ["host"], "left_semi"
    )
    page_signatures = _with_layout_signatures(
        _parse_pages(layout_pages),
        host_wrappers.filter(isnotnull("word")).select("host", "word"),
    )
    candidates = tasks.settle(
        page_signatures.select(*PAGE_KEY, "shared", "layouts").dropDuplicates(PAGE_KEY)
    )
    candidates = candidates.select(
        *PAGE_KEY, "shared", explode("layouts").alias("layout")
    )
    matches = tasks.settle(
        salted_join(candidates, layout_keys, WRAPPER_KEY, "left_semi")
    )
    matches = salted_join(
        matches, host_wrappers.select(*WRAPPER_KEY, "wrapper"), WRAPPER_KEY
    ).drop("layout")
    default_wrappers = host_wrappers.filter(col("layout") == DEFAULT_LAYOUT).select(
        "host", "wrapper"
    )
    default_pages = salted_join(
        host_pages, layout_keys.select("host").distinct(), ["host"], "left_anti"
    )
    return salted_join(
        layout_pages.select("*", _html_digest()), matches, PAGE_KEY, "left"
    ).unionByName(
        salted_join(default_pages, default_wrappers, ["host"], "left"),
        allowMissingColumns=True,
    )


def _parse_pages(host_pages: DataFrame) -> DataFrame:
    """Return each page's `PAGE_KEY`, serialized expression (`page`), size (`terms`) and label `words`."""

    @arrow_udf("page binary, terms long, words array<string>")
    def parse(html: pa.Array) -> pa.Array:
        rows = [
            (wrappers.to_bytes(page), page.size(), sorted(layouts.name_words(page)))
            for page in map(_to_expression, html.to_pylist())
        ]
        return pa.array(rows, PARSED_PAGE_TYPE)

    parsed_pages = host_pages.select(
        "host", _html_digest(), parse("html").alias("parsed")
    )
    return tasks.settle(parsed_pages.select(*PAGE_KEY, "parsed.*"))


def _with_layout_signatures(
    parsed_pages: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Restrict the labels in each `page` to its host's `vocabulary` and compute layout signatures.

    Adds the retained words as `shared` and the signatures as `layouts`.
    """

    @arrow_udf("page binary, layouts array<string>")
    def compute_page_signatures(stored: pa.Array, shared: pa.Array) -> pa.Array:
        expressions = map(wrappers.from_bytes, stored.to_pylist())
        pages = map(
            wrappers.renamed, expressions, map(_make_label_renamer, shared.to_pylist())
        )
        rows = [
            (wrappers.to_bytes(page), layouts.compute_signatures(page))
            for page in pages
        ]
        return pa.array(rows, PAGE_SIGNATURES_TYPE)

    page_words = parsed_pages.select(*PAGE_KEY, explode("words").alias("word"))
    shared_words = salted_join(page_words, vocabulary, ["host", "word"], "left_semi")
    words_by_page = shared_words.groupBy(*PAGE_KEY).agg(
        collect_set("word").alias("shared")
    )
    joined_pages = salted_join(
        parsed_pages.drop("terms", "words"), words_by_page, PAGE_KEY, "left"
    )
    joined_pages = joined_pages.withColumn(
        "shared", coalesce("shared", array().cast("array<string>"))
    )
    page_signatures = joined_pages.withColumn(
        "signed", compute_page_signatures("page", "shared")
    ).drop("page")
    return page_signatures.select("*", "signed.*").drop("signed")


def _to_expression(page: str | bytes) -> Term:
    """Build a page expression from raw HTML or serialized bytes."""
    if isinstance(page, bytes):
        return wrappers.from_bytes(page)
    return wrappers.page_expression(tokenize(page))


def _infer_partial_wrappers(batches: tasks.Batches) -> tasks.Batches:
    wrappers_by_key: dict[tuple, Term | None] = {}
    for host, layout, max_terms, page in tasks.iter_rows(batches):
        key = host, layout, max_terms
        if key not in wrappers_by_key:
            wrappers_by_key[key] = _wrapper_if_fits(_to_expression(page), max_terms)
        elif wrappers_by_key[key] is not None:
            wrappers_by_key[key] = _merge_wrappers(
                wrappers_by_key[key], _to_expression(page), max_terms
            )
        if len(wrappers_by_key) == WRAPPERS_PER_BATCH:
            yield _serialize_wrappers(wrappers_by_key.items())
            wrappers_by_key = {}
    yield _serialize_wrappers(wrappers_by_key.items())


def _merge(batches: tasks.Batches) -> tasks.Batches:
    def merge_group(key: tuple, rows: Iterable[tuple]) -> tuple[tuple, Term | None]:
        terms = (
            serialized and wrappers.from_bytes(serialized) for *_, serialized in rows
        )
        return key, reduce(partial(_merge_wrappers, room=key[-1]), terms)

    merged_wrappers = (
        merge_group(*group)
        for group in groupby(tasks.iter_rows(batches), itemgetter(0, 1, 2))
    )
    return map(
        _serialize_wrappers,
        tasks.chunk_by_size(merged_wrappers, lambda pair: 1, WRAPPERS_PER_BATCH),
    )


def _merge_wrappers(wrapper: Term | None, other: Term | None, room: int) -> Term | None:
    """Merge two wrappers, or return None if their pages must be split and inference rerun."""
    return (
        wrapper
        and other
        and _wrapper_if_fits(wrappers.generalize(wrapper, other), room)
    )


def _wrapper_if_fits(wrapper: Term, room: int) -> Term | None:
    return wrapper if wrapper.size() <= room else None


def _serialize_wrappers(by_key: Iterable[tuple[tuple, Term | None]]) -> pa.RecordBatch:
    rows = ((*key, term and wrappers.to_bytes(term)) for key, term in by_key)
    return tasks.rows_to_batch(rows, WRAPPER_ARROW_SCHEMA)


@lru_cache(WRAPPERS_PER_BATCH)
def _deserialize_wrapper(stored: bytes) -> Term:
    return wrappers.from_bytes(stored)
