"""Parse dates from raw strings. Invalid dates return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace, when

from caregrid.functions.columns import ColumnOrName, as_column

_ISO_DATE_PATTERN = r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2})"
_US_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"


def leading_iso_date(text: ColumnOrName) -> Column:
    """Parse a leading YYYY-MM-DD date, ignoring any trailing text."""
    date_str = regexp_extract(text, _ISO_DATE_PATTERN, 1)
    return when(~date_str.startswith("0000"), date_str.try_cast("date"))


def us_date(text: ColumnOrName) -> Column:
    """Parse a date formatted exactly as MM/DD/YYYY."""
    text = as_column(text)
    iso_str = regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return when(text.rlike(_US_DATE_PATTERN), leading_iso_date(iso_str))
