"""Column helpers for cleaning raw text and building join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    substring,
    trim,
)

from caregrid.functions.columns import ColumnOrName, as_column, fill_null


def is_not_blank(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-space character; null for null input."""
    return trim(text) != ""


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def parse_flag(text: ColumnOrName, *true_values: str) -> Column:
    """Return whether the text exactly matches one of ``true_values``; never null."""
    return fill_null(as_column(text).isin(*true_values), False)


def zero_pad(code: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates a longer code."""
    return lpad(code, greatest(length(code), lit(width)), "0")


def county_fips(state: ColumnOrName, county: ColumnOrName) -> Column:
    """Build the five-digit county FIPS code from the state and county codes."""
    return concat(zero_pad(state, 2), zero_pad(county, 3))


def zip5(zip_code: ColumnOrName) -> Column:
    """Return the five-digit ZIP code, dropping any ZIP+4 extension."""
    return substring(zip_code, 1, 5)


def contract_plan_key() -> Column:
    """Build the composite key shared by all segments of a plan."""
    return concat("contract_id", lit("_"), "plan_id").alias("contract_plan")


def plan_key() -> Column:
    """Build the composite key that identifies a single plan segment."""
    sep = lit("_")
    return concat("contract_id", sep, "plan_id", sep, "segment_id").alias("plan_key")
