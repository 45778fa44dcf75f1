"""Helpers for column references, literals, code lookups and null handling."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    transform,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a list or mapping of any size to a single literal of ``data_type``."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def decode(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a code in ``mapping``, returning null for unknown codes."""
    return try_element_at(
        typed_literal(dict(mapping), "map<string,string>"), as_column(code)
    )


def lookup_label(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up a code's label, falling back to the code itself."""
    code_str = as_column(code).cast("string")
    return coalesce(decode(code_str, labels), code_str)


def fill_null(column: ColumnOrName, default: object) -> Column:
    """Replace nulls with the constant ``default``."""
    return coalesce(column, lit(default))


def fill_null_array(column: ColumnOrName) -> Column:
    """Replace null arrays with empty arrays."""
    return coalesce(column, array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every reference inside a higher-order function, and
    for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]
