"""Numeric parsing for untrusted strings, and arithmetic with exact tie handling."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    least,
    lit,
    ltrim,
    octet_length,
    pmod,
    regexp_replace,
    rint,
    signum,
    when,
)

_INT_LIMIT = 2**31

# A plain cast to double would also accept NaN, 5d, 5f and 0x1p3.
_DECIMAL_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"

# Significant digits a double preserves. The pattern matches each excess digit and captures the
# text leading up to it.
_SAFE_DIGITS = 15
_EXCESS_DIGIT_PATTERN = (
    rf"(?<before>^[^1-9eE]*+(?:\d\.?+){{{_SAFE_DIGITS}}}|\G(?!^)\.?+)\d"
)

# At or above this magnitude, adjacent doubles are more than 0.01 apart, so rounding is a no-op.
_TWO_DECIMAL_PRECISION_LIMIT = 2.0**46


def decimal_number(text: Column) -> Column:
    """Parse a decimal as a double (whitespace, fraction and exponent allowed); null if invalid."""
    return when(_is_decimal(text), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer (sign and whitespace allowed); null if invalid, including '2.0'."""
    return text.try_cast("bigint")


def parse_bounded_int(text: Column, minimum: int) -> Column:
    """Parse a decimal string as a 32-bit integer, truncating toward zero.

    Returns null if the result overflows or is below `minimum`, which must be non-negative. Digits
    beyond double precision are zeroed first so that 299.99999999999999999 does not round to 300.
    """
    zeroed = regexp_replace(text, _EXCESS_DIGIT_PATTERN, "${before}0")
    number = (
        when(octet_length(text) > _SAFE_DIGITS, zeroed)
        .otherwise(text)
        .try_cast("double")
    )
    # Map out-of-range values to -1, which is faster than a failing cast.
    clamped = least(greatest(number, lit(-1)), lit(_INT_LIMIT)).cast("bigint")
    wrapped = ((clamped + 1) % (_INT_LIMIT + 1) - 1).cast("int")
    return when(_is_decimal(text), when(wrapped >= minimum, wrapped))


def round_hundredths(value: Column) -> Column:
    """Round a double to two decimal places using its exact binary value, with ties to even.

    Spark's `round` and `bround` use the shortest decimal representation, so they treat 2.675 as a
    tie although the double is slightly smaller. Multiplying by 100 can create the same false tie.
    The product's rounding error, recovered exactly using 100 = 64 + 32 + 4, breaks that tie.
    """
    scaled = value * 100
    residual = value * 64 - scaled + value * 32 + value * 4
    nearest = rint(scaled)
    is_false_tie = (F.abs(scaled - nearest) == 0.5) & (residual != 0)
    hundredths = when(is_false_tie, scaled + signum(residual) / 2).otherwise(nearest)
    return when(F.abs(value) >= _TWO_DECIMAL_PRECISION_LIMIT, value).otherwise(
        hundredths / 100
    )


def sortable_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts with enough precision that distinct ratios never sort as equal."""
    return numerator.cast("decimal(25, 12)") / denominator.cast("decimal(13, 0)")


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer toward negative infinity to a multiple of `step`."""
    return value - pmod(value, lit(step))


def _is_decimal(text: Column) -> Column:
    """Check decimal syntax up front to avoid slow failing casts. Plain digits skip the regex."""
    is_digits = (ltrim(text, lit(string.digits)) == "") & (text != "")
    return is_digits | text.rlike(_DECIMAL_PATTERN)
