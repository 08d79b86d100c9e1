"""Exact fraction comparison, avoiding false ties from floating-point precision loss."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    lit,
    struct,
)

from listenlake.functions import ColumnOrName, as_column

# A remainder has at most 19 digits, so multiplying it by 10^BASE_DIGITS cannot overflow a decimal.
BASE_DIGITS = 18
BIGINT_DIGITS = 19


def fraction_sort_key(numerator: ColumnOrName, *denominators: ColumnOrName) -> Column:
    """Return an exact array sort key for `numerator` divided by the product of `denominators`.

    All inputs are bigints; the numerator must be non-negative and the denominators positive. The
    array holds the long-division quotient, to twice as many digits as the combined denominator can
    have. This is enough because distinct fractions a/b and c/d differ by at least 1 / (b * d).
    """
    scale = math.ceil(2 * BIGINT_DIGITS * len(denominators) / BASE_DIGITS)
    digits = array(as_column(numerator).cast("long"), *[lit(0)] * scale)
    for denominator in denominators:
        digits = _long_divide(digits, as_column(denominator).cast("long"))
    return digits


def _long_divide(digits: Column, divisor: Column) -> Column:
    def make_state(remainder: Column, quotient: Column) -> Column:
        return struct(remainder, quotient).cast(
            "struct<rest decimal(19,0), digits array<long>>"
        )

    def divide_step(acc: Column, digit: Column) -> Column:
        dividend = acc["rest"] * lit(10**BASE_DIGITS).cast("decimal(19,0)") + digit
        quotient = array_append(acc["digits"], call_function("div", dividend, divisor))
        return make_state(dividend % divisor, quotient)

    return aggregate(digits, make_state(lit(0), array()), divide_step)["digits"]
