"""Column functions for timestamps and calendar periods.

Spark's date functions interpret timestamps in the session time zone. These use epoch arithmetic
instead, so day and month boundaries are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
    year,
)

from listenlake.functions import ColumnOrName, as_column

HOUR_S = 3600
DAY_S = 24 * HOUR_S
MICROS_PER_S = 1_000_000

# YYYY-MM-DDThh:mm:ss[.fff]Z, the only timestamp format used in the source data.
INSTANT_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z\z"
DAY_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def try_parse_utc(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DDThh:mm:ss[.fff]Z timestamp, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_utc(text: ColumnOrName) -> Column:
    """Parse `text` as a UTC timestamp, failing the job on invalid input."""
    error_message = format_string("not a UTC instant: %s", text)
    return coalesce(try_parse_utc(text), raise_error(error_message))


def try_parse_day(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD date, returning null for other formats or invalid dates."""
    text = as_column(text)
    return when(text.rlike(DAY_PATTERN), text.try_cast("date"))


def format_utc(instant: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DDThh:mm:ss.fffZ, truncated to milliseconds."""
    ms_of_day = pmod(epoch_ms(instant), DAY_S * 1000)
    time_parts = [floor(ms_of_day / 1000 / seconds) % 60 for seconds in (HOUR_S, 60, 1)]
    date_str = utc_date(instant).cast("string")
    return format_string(
        "%sT%02d:%02d:%02d.%03dZ", date_str, *time_parts, ms_of_day % 1000
    )


def load_timestamp(now: datetime | str | None = None) -> Column:
    """Return a constant load timestamp column for `now`, defaulting to the time of this call."""
    if isinstance(now, str):
        return parse_utc(lit(now))
    if now is not None and now.tzinfo is None:
        raise ValueError("a run time needs a time zone")
    return lit(now or datetime.now(UTC))


def epoch_ms(instant: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    return unix_millis(instant)


def to_micros(length: timedelta) -> int:
    """Convert a duration to microseconds, Spark's internal timestamp unit."""
    return length // timedelta(microseconds=1)


def add_duration(instant: ColumnOrName, length: timedelta) -> Column:
    """Add an exact duration to a timestamp, regardless of DST or other UTC offset changes."""
    return timestamp_micros(unix_micros(instant) + to_micros(length))


def time_bucket(instant: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width `seconds` containing `instant`."""
    return floor(unix_seconds(instant) / seconds)


def time_bucket_start(instant: ColumnOrName, seconds: int) -> Column:
    """Return the start timestamp of the time bucket containing `instant`."""
    return timestamp_seconds(time_bucket(instant, seconds) * seconds)


def is_within_seconds(
    earlier: ColumnOrName, later: ColumnOrName, seconds: int
) -> Column:
    """Check whether `later` is at most `seconds` after `earlier`, with microsecond precision."""
    return unix_micros(later) - unix_micros(earlier) <= seconds * MICROS_PER_S


def hour_of_day(instant: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the hour of day (0-23) in time zone `zone`."""
    local_ts = instant if zone == "UTC" else from_utc_timestamp(instant, zone)
    return pmod(time_bucket(local_ts, HOUR_S), 24).cast("int")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the calendar date in UTC."""
    return date_from_unix_date(time_bucket(instant, DAY_S).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the first day of the week (Monday) in UTC."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the month in UTC."""
    return trunc(utc_date(instant), "month")


def utc_year(instant: ColumnOrName) -> Column:
    """Return the year in UTC."""
    return year(utc_date(instant))
