"""Change data capture for playlists: detect new versions and extract their entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from listenlake.functions.times import try_parse_utc
from listenlake.functions.tracks import track_columns
from listenlake.operators.lookups import (
    RESPONSE_ORDER,
    get_latest_successful,
    is_successful,
)
from listenlake.operators.ranking import last_per_key
from listenlake.operators.skew import find_hot_keys, join_on_values
from listenlake.schemas import PLAYLIST_KEY

# Identifies a playlist version. The snapshot id is nullable, so joins on this key are null-safe.
VERSION_KEY = (*PLAYLIST_KEY, "snapshot_id")

# Deduplication order for listings of the same playlist; the last one is current.
LISTING_ORDER = (*RESPONSE_ORDER, "position")

# Maximum number of items the service returns per playlist page.
ITEMS_PER_PAGE = 100


def listed_playlists(listings: DataFrame) -> DataFrame:
    """Explode successful listings into one row per listed playlist, with an `owned` flag."""
    items = listings.filter(is_successful()).select(
        "*", posexplode("items").alias("position", "item")
    )
    return items.select(
        "listener_id",
        col("item.id").alias("playlist_id"),
        col("item.name").alias("playlist_name"),
        "item.snapshot_id",
        col("item.owner.id").eqNullSafe(col("profile_id")).alias("owned"),
        *LISTING_ORDER,
    ).dropna(subset="playlist_id")


def playlist_states(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each playlist's latest listing with its `state`: not_owned, unchanged, new or changed.

    Snapshot ids are unordered, so any difference counts as a change. A playlist that was never
    synced and is listed without a snapshot id counts as unchanged, because both ids are null.
    """
    current = last_per_key(listed_playlists(listings), PLAYLIST_KEY, LISTING_ORDER)
    stored = snapshots.select(
        *PLAYLIST_KEY, col("snapshot_id").alias("stored_snapshot_id"), "last_updated"
    )
    state = (
        when(~col("owned"), "not_owned")
        .when(col("snapshot_id").eqNullSafe(col("stored_snapshot_id")), "unchanged")
        .when(isnull("last_updated"), "new")
        .otherwise("changed")
    )
    return current.join(stored, list(PLAYLIST_KEY), "left").select(
        *PLAYLIST_KEY,
        "playlist_name",
        "snapshot_id",
        "stored_snapshot_id",
        state.alias("state"),
    )


def changed_playlists(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the listed version and name of every owned playlist that is new or has changed."""
    states = playlist_states(listings, snapshots)
    return states.filter(col("state").isin("new", "changed")).select(
        *VERSION_KEY, "playlist_name"
    )


def latest_pages(pages: DataFrame, *payload: Column) -> DataFrame:
    """Return `payload` from the latest successful response for each page of each version."""
    return get_latest_successful(
        pages.filter("page_no >= 0"), [*VERSION_KEY, "page_no"], *payload
    )


def page_extents(pages: DataFrame) -> DataFrame:
    """Return each version's contiguous page count, `pages_read`, and whether it is `complete`.

    Reading starts at page 0 and stops at the first page number that is missing or follows a final
    page. Each page emits a marker for its own number and the next one, so the stopping point is a
    min aggregate and needs no sort.
    """
    is_final = coalesce("next_url", lit("")) == ""
    landed_pages = latest_pages(pages, is_final.alias("is_final"))

    def build_marker(
        page_no: Column, has_landed: bool, follows_final: Column
    ) -> Column:
        return struct(
            page_no.cast("bigint").alias("number"),
            lit(has_landed).alias("has_landed"),
            follows_final.alias("follows_final"),
        )

    page_marker = build_marker(col("page_no"), True, lit(False))
    next_marker = build_marker(
        col("page_no").cast("bigint") + 1, False, col("is_final")
    )
    start_marker = build_marker(lit(0), False, lit(False))
    markers = landed_pages.select(
        *VERSION_KEY, inline(array(page_marker, next_marker))
    ).unionByName(pages.select(*VERSION_KEY, inline(array(start_marker))))
    page_statuses = markers.groupBy(*VERSION_KEY, "number").agg(
        bool_or("has_landed").alias("has_landed"),
        bool_or("follows_final").alias("follows_final"),
    )
    stop_pages = page_statuses.filter("follows_final OR NOT has_landed")
    return stop_pages.groupBy(*VERSION_KEY).agg(
        min_by("follows_final", "number").alias("complete"),
        F.min("number").alias("pages_read"),
    )


def readable_pages(pages: DataFrame, extents: DataFrame, *payload: Column) -> DataFrame:
    """Return `payload` from the pages within `extents`, joined to their version's `extents` row.

    The extents are joined to the page keys first, so the payload is shuffled only once.
    """
    pages = pages.filter("page_no >= 0").withColumn(
        "_page", struct(*VERSION_KEY, "page_no")
    )
    page_keys = pages.select("_page").distinct().select("_page", "_page.*")
    hot_versions = find_hot_keys(pages, *VERSION_KEY, weight=ITEMS_PER_PAGE)
    readable_keys = hot_versions.join(page_keys, extents, null_safe=True).filter(
        "page_no < pages_read"
    )
    return readable_keys.join(
        get_latest_successful(pages, ["_page"], *payload), "_page"
    ).drop("_page")


def is_track_id(track_id: Column) -> Column:
    """Check whether an item is a catalogue track. Local files have a null or empty id."""
    return track_id != ""


def playlist_entries(
    playlists: DataFrame, pages: DataFrame, complete_only: bool = False
) -> DataFrame:
    """Return the entries of the versions in `playlists`, with their `snapshot_id`.

    Duplicate entries are kept. An incomplete version is read up to its first missing page, or
    skipped if `complete_only` is set.
    """
    extents = join_on_values(page_extents(pages), playlists, VERSION_KEY)
    if complete_only:
        extents = extents.filter("complete")
    items = readable_pages(pages, extents, col("items")).select(
        *VERSION_KEY, "playlist_name", inline("items")
    )
    columns = {"added_at": try_parse_utc("added_at"), **track_columns("item")}
    # Entries store only the list of artist names; the table's `artist_name` stays null.
    entries = items.withColumns(columns).drop("item", "artist_name")
    return entries.filter(is_track_id(col("track_id")))


def synced_versions(entries: DataFrame) -> DataFrame:
    """Return the version, name and `entries` count of each playlist that has entries."""
    return entries.groupBy(*VERSION_KEY, "playlist_name").agg(
        count("*").alias("entries")
    )


def advance_snapshots(
    snapshots: DataFrame, synced: DataFrame, now: Column
) -> DataFrame:
    """Build state rows for the `synced` playlists. Existing playlists keep their stored name."""
    stored = snapshots.select(*PLAYLIST_KEY, struct("playlist_name").alias("stored"))
    name = coalesce("stored", struct("playlist_name"))["playlist_name"]
    return synced.join(stored, list(PLAYLIST_KEY), "left").select(
        *PLAYLIST_KEY,
        name.alias("playlist_name"),
        "snapshot_id",
        now.alias("last_updated"),
    )
