"""Strict JSON parsing with no size limits and consistent behavior across Spark sessions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    format_string,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from caregrid.functions.columns import ColumnOrName, as_column, let

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxNestingDepth": _NO_LIMIT,
}


def is_valid_json(text: ColumnOrName) -> Column:
    """Check whether the entire string is a single valid JSON value. Never returns null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(elements(wrapped), 1).eqNullSafe(sentinel)


def elements(text: ColumnOrName, member: str | None = None) -> Column:
    """Parse a JSON array, or an object's array field ``member``, into strings; otherwise null."""
    if member is None:
        return from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
    return from_json(text, f"struct<{member}: array<string>>", _STRICT_JSON_OPTIONS)[
        member
    ]


def parse_json_strict(
    text: ColumnOrName, data_type: str, sentinel_template: str
) -> Column:
    """Parse JSON as ``data_type`` in one pass, returning null on invalid JSON or schema mismatch.

    As in :func:`is_valid_json`, sentinels detect trailing content. Here they must also match
    ``data_type``, so they are built from ``sentinel_template``: JSON of that type with a ``%s``
    placeholder inside a string.
    """
    sentinel = format_string(sentinel_template, xxhash64(text))
    wrapped = concat(
        lit('{"all": ['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    parsed = from_json(
        wrapped, f"struct<all: array<{data_type}>, fault: string>", options
    )

    def unwrap_if_valid(record: Column) -> Column:
        first, value, last = (get(record["all"], i) for i in range(3))
        sentinels_match = (first == last) & (first == from_json(sentinel, data_type))
        return when(record["fault"].isNull() & sentinels_match, value)

    return let(parsed, unwrap_if_valid)


def parse_json_lenient(text: ColumnOrName, data_type: str) -> Column:
    """Parse valid JSON as ``data_type``. Mismatched values become null; the last duplicate key wins.

    The variant parser nulls only the mismatched field, but fails on duplicate keys and very large
    values. Those cases fall back to ``from_json``.
    """
    if data_type.startswith("map"):
        return let(
            map_entries(from_json(text, data_type, _STRICT_JSON_OPTIONS)),
            _deduplicate_map_keys,
        )
    variant_result = try_variant_get(try_parse_json(as_column(text)), "$", data_type)
    return coalesce(variant_result, from_json(text, data_type, _STRICT_JSON_OPTIONS))


def _deduplicate_map_keys(entries: Column) -> Column:
    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(entries["key"], index + 2, size(entries)), entry["key"]
        )

    return map_from_entries(F.filter(entries, is_last_occurrence))
