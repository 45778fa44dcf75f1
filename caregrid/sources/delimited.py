"""Read comma-, tab- or pipe-delimited files, matching columns by header."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caregrid.errors import LayoutError
from caregrid.sources.files import HadoopFolder, literal_path
from caregrid.sources.schemas import build_raw_schema
from caregrid.sources.unzip import header_key

log = logging.getLogger(__name__)

# Maps column names to source headers in the 340B (drug discount program) covered entity export.
ENTITY_HEADERS = {
    "usps": "state",
    "entity_id": "340b_id",
    "entity_name": "entity_name",
    "participating": "participating",
    "zip_code": "zip_code",
}


def read_delimited(
    spark: SparkSession,
    path: str,
    headers: Mapping[str, str],
    delimiter: str = ",",
    encoding: str = "UTF-8",
    line_breaks: bool = False,
) -> DataFrame:
    """Read a quoted, delimited file. ``headers`` maps output column names to source headers.

    Values are read as strings, and empty fields are null. Set ``line_breaks`` only if fields can
    contain newlines, because Spark cannot split a multiline file across tasks.
    """
    df = spark.read.options(
        header=True, sep=delimiter, encoding=encoding, escape='"', multiLine=line_breaks
    ).csv(literal_path(path))
    actual_headers = [header_key(header) for header in df.columns]
    missing = [
        header
        for header in headers.values()
        if header_key(header) not in actual_headers
    ]
    if missing:
        raise LayoutError(
            f"{path} lacks the columns {missing}; it has {actual_headers}"
        )
    indexes = {
        column: actual_headers.index(header_key(header))
        for column, header in headers.items()
    }
    positional_df = df.toDF(*(f"field_{index}" for index in range(len(actual_headers))))
    return positional_df.select(
        *(col(f"field_{index}").alias(column) for column, index in indexes.items())
    )


def resolve_source_file(
    spark: SparkSession, primary_path: str | None, fallback_folder: str | None
) -> str | None:
    """Return ``primary_path`` if it exists, else the last fallback CSV by name, else ``None``."""
    if primary_path is not None:
        parent, _, name = primary_path.rstrip("/").rpartition("/")
        if HadoopFolder(spark, parent or ".").holds(name):
            return primary_path
    if fallback_folder is not None:
        folder = HadoopFolder(spark, fallback_folder)
        csv_names = [name for name in folder.names() if name.lower().endswith(".csv")]
        if csv_names:
            return folder.path_of(csv_names[-1])
    return None


def read_entities(
    spark: SparkSession,
    primary_path: str | None,
    fallback_folder: str | None,
    delimiter: str = ",",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read the entity export, which is often missing, from the first available source.

    If there is none, log a data gap and return an empty DataFrame so the build can continue.
    """
    path = resolve_source_file(spark, primary_path, fallback_folder)
    if path is None:
        log.warning(
            "data gap: no entity file at %s or in %s", primary_path, fallback_folder
        )
        return spark.createDataFrame([], build_raw_schema(ENTITY_HEADERS)).limit(0)
    log.info("reading entities from %s", path)
    return read_delimited(
        spark, path, ENTITY_HEADERS, delimiter, encoding, line_breaks=True
    )
