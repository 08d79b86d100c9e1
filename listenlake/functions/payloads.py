"""Column expressions for parsing the popularity provider's JSON response bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    nullif,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from listenlake import schemas
from listenlake.functions import ColumnOrName
from listenlake.functions.times import try_parse_day

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: ColumnOrName, schema: StructType) -> Column:
    """Parse `body` into a struct, or return null if it is not exactly one well-formed JSON value.

    On its own, `from_json` ignores trailing content and can return partial results after a syntax
    error. Validating the body as a single-element JSON array catches both cases.
    """
    return when(_is_single_json_value(body), from_json(body, schema, STRICT_JSON))


def song_uuid(body: ColumnOrName) -> Column:
    """Extract the provider's song id, or null if it is missing or empty."""
    return nullif(parse_body(body, schemas.SONG_BODY)["object"]["uuid"], lit(""))


def first_plot_value(body: ColumnOrName) -> Column:
    """Extract the latest stream count, `items[0].plots[0].value`, from an audience response."""
    latest_item = get(parse_body(body, schemas.AUDIENCE_BODY)["items"], 0)
    return get(latest_item["plots"], 0)["value"]


def parse_daily_stream_counts(body: ColumnOrName) -> Column:
    """Extract each audience response item's `day` and `stream_count`, null if missing or invalid.

    The body is parsed as a variant so that a type mismatch in one item does not affect the others.
    """

    def parse_item(item: Column) -> Column:
        day = try_parse_day(try_variant_get(item, "$.date", "string"))
        value = try_variant_get(item, "$.plots[0].value", "variant")
        count = when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
        return struct(day.alias("day"), count.alias("stream_count"))

    items = try_variant_get(try_parse_json(body), "$.items", "array<variant>")
    return when(_is_single_json_value(body), transform(items, parse_item))


def _is_single_json_value(body: ColumnOrName) -> Column:
    return json_array_length(concat(lit("["), body, lit("]"))) == 1
