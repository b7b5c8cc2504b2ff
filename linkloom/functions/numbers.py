"""Column expressions for parsing, comparing and formatting ranks."""

import math
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    lit,
    rpad,
    substring_index,
    translate,
    when,
)

Rounding = Literal["half_even", "half_up"]

# Reports use ten decimal places, with a decimal point and no thousands separator.
HALF_EVEN_PATTERN = "0.0000000000"
HALF_UP_PATTERN = "%.10f"

_DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# At or above this magnitude, Java may print more digits than a double needs to round-trip.
_EXCESS_DIGITS_THRESHOLD = 1e16
# This double is just above the rounding midpoint, but Java's formatter treats it as a tie.
_INEXACT_ROUNDING_TIE = 5e-11


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite. Never returns null."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def parse_rank(text: Column) -> Column:
    """Parse a finite decimal with optional exponent and surrounding spaces, or return null."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & is_finite(value), value)


def round_for_comparison(rank: Column) -> Column:
    """Round a rank to remove floating-point noise that depends on summation order."""
    return F.round(rank, 9)


def format_rank(rank: Column, rounding: Rounding) -> Column:
    """Format a rank with ten decimal places, independent of locale.

    The shortest round-trip decimal representation is zero-padded if it has at most ten places.
    Otherwise `half_even` rounds the binary value, ties to even, and `half_up` rounds that decimal,
    ties away from zero.
    """
    if rounding == "half_even":
        adjusted = when(F.abs(rank) == _INEXACT_ROUNDING_TIE, rank * 2).otherwise(rank)
        text = call_function("format_number", adjusted, lit(HALF_EVEN_PATTERN))
    elif rounding == "half_up":
        text = format_string(HALF_UP_PATTERN, rank)
    else:
        raise ValueError(f"Unknown rounding {rounding!r}")
    is_large = is_finite(rank) & (F.abs(rank) >= _EXCESS_DIGITS_THRESHOLD)
    return when(is_large, _format_large_integer(rank)).otherwise(text)


def _format_large_integer(rank: Column) -> Column:
    """Format a large double with the fewest digits that round-trip, right-padded with zeros."""
    candidates = [format_string(f"%.{decimals}e", rank) for decimals in (14, 15, 16)]
    shortest = coalesce(
        *(when(text.cast("double") == rank, text) for text in candidates)
    )
    digits = translate(substring_index(shortest, "e", 1), ".", "")
    width = substring_index(shortest, "e", -1).cast("int") + 1 + (rank < 0).cast("int")
    return concat(rpad(digits, width, "0"), lit(HALF_EVEN_PATTERN[1:]))
