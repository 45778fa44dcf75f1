"""Column helpers for parsing numbers from raw text and rounding published rates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, nanvl, rint, try_divide, when

from caregrid.functions.columns import ColumnOrName, as_column, fill_null

# Spark's cast also accepts 'NaN', 'inf', '1d' and hexadecimal, none of which is valid input here.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite doubles with null.

    A value modulo infinity is unchanged if finite and NaN otherwise. Unlike a comparison, this
    references the value only once, which keeps generated code for wide rows small enough to compile.
    """
    return nanvl(as_column(value) % math.inf, lit(None))


def number(text: ColumnOrName) -> Column:
    """Parse decimal text as a finite double; null for blank or malformed input such as '1,204'."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def integer(text: ColumnOrName) -> Column:
    """Parse a whole number that fits in 32 bits, so '3.0' and '03' become 3; otherwise null."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(
        text.rlike(_DECIMAL_PATTERN) & (rint(value) == value), value.try_cast("int")
    )


def round_half_even(value: Column, decimals: int = 1) -> Column:
    """Round to ``decimals`` places by scaling, rounding half to even and scaling back.

    ``bround`` uses the double's decimal representation, so it differs on values such as 0.15.
    """
    scale = float(10**decimals)
    return rint(value * scale) / scale


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100`` to one decimal; null if ``denominator`` is 0."""
    return round_half_even(try_divide(numerator, denominator) * 100.0)


def rate(
    numerator: ColumnOrName, denominator: ColumnOrName, per: int, decimals: int = 1
) -> Column:
    """Return ``per * numerator / denominator``, rounded; null if ``denominator`` is 0.

    Unlike :func:`percent`, this scales before dividing, which can change the last digit.
    """
    return round_half_even(
        try_divide(as_column(numerator) * float(per), denominator), decimals
    )


def percent_half_up(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded half up to one decimal, matching how maps display it."""
    return floor(try_divide(as_column(numerator) * 1000.0, denominator) + 0.5) / 10.0


def total(value: ColumnOrName) -> Column:
    """Sum the column, returning 0 instead of null for empty or all-null input."""
    return fill_null(F.sum(value), 0)
