"""SQL UDF equivalents of the column functions, with the same names and results.

Spark inlines them during query planning, so they run in the JVM with no call overhead.
"""

from collections.abc import Collection

from pyspark.sql import SparkSession

from listenlake import schemas
from listenlake.functions.durations import SECONDS_DECIMAL_TYPE
from listenlake.functions.payloads import STRICT_JSON
from listenlake.functions.times import DAY_S, HOUR_S, INSTANT_PATTERN
from listenlake.functions.tracks import RELEASE_DATE_PATTERN

ARTIST_TYPE = "STRUCT<id: STRING, name: STRING>"
PARSE_TIMESTAMP_SQL = (
    f"CASE WHEN text RLIKE r'{INSTANT_PATTERN}' THEN try_cast(text AS TIMESTAMP) END"
)
UTC_DATE_SQL = f"date_from_unix_date(floor(unix_seconds(instant) / {DAY_S})::INT)"
JSON_OPTIONS = ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON.items())
PARSE_BODY_SQL_TEMPLATE = (
    "(CASE WHEN json_array_length('[' || body || ']') = 1"
    f" THEN from_json(body, '{{}}', map({JSON_OPTIONS})) END)"
)
PARSE_SONG_SQL = PARSE_BODY_SQL_TEMPLATE.format(schemas.SONG_BODY.simpleString())
PARSE_AUDIENCE_SQL = PARSE_BODY_SQL_TEMPLATE.format(
    schemas.AUDIENCE_BODY.simpleString()
)

# Maps each function signature to its SQL body.
SCALAR_FUNCTIONS = {
    "track_id_of(uri STRING)": "substring_index(uri, ':', -1)",
    "join_list(pieces ARRAY<STRING>)": "concat_ws(',', pieces)",
    "split_list(joined STRING)": "array_distinct(array_remove(split(joined, ','), ''))",
    f"primary_artist(artists ARRAY<{ARTIST_TYPE}>)": "get(artists, 0)",
    "release_decade(release_date STRING)": (
        f"CASE WHEN release_date RLIKE r'{RELEASE_DATE_PATTERN}'"
        " THEN try_cast(left(release_date, 3) AS INT) * 10 END"
    ),
    "try_parse_utc(text STRING)": PARSE_TIMESTAMP_SQL,
    "parse_utc(text STRING)": (
        f"coalesce({PARSE_TIMESTAMP_SQL}, raise_error(format_string('not a UTC instant: %s', text)))"
    ),
    "epoch_ms(instant TIMESTAMP)": "unix_millis(instant)",
    "hour_of_day(instant TIMESTAMP, zone STRING DEFAULT 'UTC')": (
        f"pmod(floor(unix_seconds(from_utc_timestamp(instant, zone)) / {HOUR_S}), 24)::INT"
    ),
    "utc_date(instant TIMESTAMP)": UTC_DATE_SQL,
    "utc_month(instant TIMESTAMP)": f"trunc({UTC_DATE_SQL}, 'month')",
    "listened_seconds(ms BIGINT)": "coalesce(ms, 0) / 1000",
    "track_seconds(ms BIGINT)": "replace(format_number(coalesce(ms, 0) / 1000, 1), ',')::DOUBLE",
    "exact_seconds(seconds DOUBLE)": (
        f"CASE WHEN abs(seconds) < double('inf') THEN seconds::{SECONDS_DECIMAL_TYPE} END"
    ),
    f"to_hours(seconds {SECONDS_DECIMAL_TYPE})": f"round(seconds / {HOUR_S}, 2)::DECIMAL(38,2)",
    "song_uuid(body STRING)": f"nullif({PARSE_SONG_SQL}.object.uuid, '')",
    "first_plot_value(body STRING)": f"get(get({PARSE_AUDIENCE_SQL}.items, 0).plots, 0).value",
}


def register_scalar_functions(
    spark: SparkSession, only: Collection[str] | None = None
) -> None:
    """Register all scalar functions, or those named in `only`, as temporary SQL functions."""
    for signature, body in SCALAR_FUNCTIONS.items():
        if only is None or signature.partition("(")[0] in only:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
