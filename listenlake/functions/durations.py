"""Duration conversions for playback time, track length and total hours."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_number, lit, replace, when

from listenlake.functions import ColumnOrName, as_column
from listenlake.functions.times import HOUR_S

# The precision is low enough that Spark keeps eight decimal places when converting to hours. With
# the six that a decimal(38,3) gets, 17.999 s would be rounded twice and come out as 0.01 h.
SECONDS_DECIMAL_TYPE = "decimal(33,3)"


def listened_seconds(ms: ColumnOrName) -> Column:
    """Convert milliseconds to seconds without rounding, treating null as 0."""
    return coalesce(ms, lit(0)) / 1000


def track_seconds(ms: ColumnOrName) -> Column:
    """Convert milliseconds to seconds rounded to one decimal place, treating null as 0.

    Stored track lengths round the binary floating-point value, so 200350 ms is 200.3 s.
    `format_number` matches this, whereas `round` and `bround` use the decimal representation.
    """
    formatted = format_number(listened_seconds(ms), 1)
    return replace(formatted, lit(",")).cast("double")


def finite_or_null(value: ColumnOrName) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), as_column(value))


def exact_seconds(seconds: ColumnOrName) -> Column:
    """Cast seconds to a decimal rounded to the millisecond, so sums are order-independent."""
    return finite_or_null(seconds).cast(SECONDS_DECIMAL_TYPE)


def to_hours(seconds: ColumnOrName) -> Column:
    """Convert exact seconds to hours, rounded half up to two decimal places."""
    return F.round(as_column(seconds).cast(SECONDS_DECIMAL_TYPE) / HOUR_S, 2).cast(
        "decimal(38,2)"
    )
