"""Parse records from saved pages of API responses.

Records come from the payload itself if it is a JSON array, otherwise from its ``results`` array,
falling back to its ``studies`` array. Any other page, such as an error page or a truncated
download, is marked bad and yields no records. A valid page is never rejected because of its size.
All functions also support streaming DataFrames.

A job that needs both statuses and records should persist the output of :func:`split_pages` and
pass it in place of the raw pages to avoid parsing the payloads again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    forall,
    get,
    lit,
    ltrim,
    posexplode,
    substring,
    transform,
    when,
)

from caregrid.functions.columns import let, fill_null
from caregrid.functions.json_text import (
    elements,
    parse_json_strict,
    is_valid_json,
    parse_json_lenient,
)

_LOCATION = (
    "struct<facility:string, city:string, state:string, zip:string, country:string>"
)

# The record schema for each dataset. Missing fields are read as null.
RECORD_TYPES = {
    "payments": """struct<
        record_id:string, covered_recipient_npi:string, covered_recipient_specialty_1:string,
        recipient_state:string, total_amount_of_payment_usdollars:string, date_of_payment:string
    >""",
    "affiliations": "struct<npi:string, facility_type:string, facility_id:string>",
    "studies": f"""struct<protocolSection:struct<
        identificationModule:struct<nctId:string, briefTitle:string>,
        statusModule:struct<overallStatus:string>,
        contactsLocationsModule:struct<locations:array<{_LOCATION}>>
    >>""",
    # No fixed schema: drug_spend gains columns every year, and age_bands has a header row.
    "drug_spend": "map<string,string>",
    "age_bands": "array<string>",
}
# The JSON object fields that may contain the record array, in order of precedence.
_RECORD_LIST_FIELDS = ("results", "studies")
_RECORD_TEXTS_COLUMN = "record_texts"
# The dataset whose payloads :func:`parse_matrices` reads.
SURVEY_DATASET = "age_bands"


def split_pages(pages_df: DataFrame) -> DataFrame:
    """Replace each payload with an array of raw JSON records and apply :func:`with_page_status`.

    Bad pages and survey pages retain their payload.
    """
    split_df = with_page_status(
        pages_df.withColumn(
            _RECORD_TEXTS_COLUMN, _prevent_inlining(_extract_record_texts(pages_df))
        )
    )
    keep_payload = col(_RECORD_TEXTS_COLUMN).isNull() | (
        col("dataset") == SURVEY_DATASET
    )
    return split_df.withColumn("payload", when(keep_payload, col("payload")))


def records(pages_df: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's records with their ``page_id`` and 1-based ``record_no`` within the page.

    Struct fields become columns; a dataset without a fixed schema gets a ``record`` column.
    """
    record_type = RECORD_TYPES[dataset]
    records_df = parse_records(pages_df.filter(col("dataset") == dataset), record_type)
    fields = "record.*" if record_type.startswith("struct") else "record"
    return records_df.select("page_id", "record_no", fields)


def parse_records(pages_df: DataFrame, record_type: str) -> DataFrame:
    """Explode pages into one ``record`` of ``record_type`` per row; 'string' keeps the raw JSON."""
    record_array = _extract_record_texts(pages_df)
    if record_type != "string":
        record_array = transform(
            record_array, lambda text: parse_json_lenient(text, record_type)
        )
    return (
        pages_df.select(
            "page_id", "dataset", posexplode(record_array).alias("place", "record")
        )
        .withColumn("record_no", col("place").cast("long") + 1)
        .select("page_id", "dataset", "record_no", "record")
    )


def with_page_status(pages_df: DataFrame) -> DataFrame:
    """Add ``page_status`` ('ok', 'empty' or 'bad') and ``n_records`` to each page."""
    size = col("size")
    status = when(size.isNull(), "bad").when(size == 0, "empty").otherwise("ok")
    n_records = fill_null(size, 0).cast("long").alias("n_records")
    sized_df = pages_df.withColumn(
        "size", _prevent_inlining(array_size(_extract_record_texts(pages_df)))
    )
    return sized_df.select(*pages_df.columns, status.alias("page_status"), n_records)


def parse_matrices(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id`` and the parsed ``matrix`` for payloads that are arrays of arrays."""
    rows = when(is_valid_json("payload"), elements("payload"))
    matrix = _prevent_inlining(transform(rows, lambda row: elements(row))).alias(
        "matrix"
    )
    return pages_df.select("page_id", matrix).filter(
        forall("matrix", lambda row: row.isNotNull())
    )


def explode_matrix_rows(pages_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode matrices that start with a header row into data rows with a 1-based ``row_no``.

    Columns are resolved against each page's header; those missing from a page or row are null.
    """
    header = get("matrix", 0)
    column_indices = array(*(array_position(header, column) - 1 for column in columns))
    rows_df = (
        parse_matrices(pages_df)
        .withColumn("places", column_indices.cast("array<int>"))
        .select("page_id", "places", posexplode("matrix").alias("row_no", "cells"))
        .filter(col("row_no") > 0)
    )
    cells = (
        get("cells", col("places")[i]).alias(column) for i, column in enumerate(columns)
    )
    return rows_df.select("page_id", col("row_no").cast("long"), *cells)


def _extract_record_texts(pages_df: DataFrame) -> Column:
    """Return each page's records as an array of JSON strings, or null for a bad page.

    The fast path validates and splits common payload shapes in a single parse. Only the remaining
    pages fall back to trying each supported shape in turn.
    """
    if _RECORD_TEXTS_COLUMN in pages_df.columns:
        return col(_RECORD_TEXTS_COLUMN)
    fields_ddl = ", ".join(f"{field}: array<string>" for field in _RECORD_LIST_FIELDS)
    parsed_object = parse_json_strict(
        "payload", f"struct<{fields_ddl}>", f'{{"{_RECORD_LIST_FIELDS[0]}": ["%s"]}}'
    )
    object_records = let(
        parsed_object,
        lambda page: coalesce(*(page[field] for field in _RECORD_LIST_FIELDS)),
    )
    is_object = ltrim(substring("payload", 1, 64), lit(" \t\r\n")).startswith("{")
    fast_path = when(is_object, object_records).otherwise(
        parse_json_strict("payload", "array<string>", '["%s"]')
    )
    fallbacks = (elements("payload", field) for field in (None, *_RECORD_LIST_FIELDS))
    return coalesce(fast_path, when(is_valid_json("payload"), coalesce(*fallbacks)))


def _prevent_inlining(expr: Column) -> Column:
    """Prevent predicate pushdown from duplicating a parse expression in downstream filters."""
    return explode(array(expr))
