"""Read tables from zip archives of any size.

Reads are planned from the archives' central directories, which tasks fetch from the end of each
file. This produces a DataFrame of members, which Spark filters to those required. Each member is
then read by a single task that seeks to it, then decompresses and parses it in blocks. Members of
one archive therefore load in parallel, unused members are never fetched, and memory usage is
independent of file size.

Tasks open the archives directly (see :mod:`caregrid.sources.task_files`). If only Spark can access
the file system, it must ship each whole archive to the tasks, which limits archives to 2 GB.
"""

from __future__ import annotations

import math
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    format_string,
    length,
    lit,
    lower,
    min_by,
    raise_error,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregrid.errors import LayoutError
from caregrid.functions.numbers import total
from caregrid.operators.lineage import materialize, materialize_and_measure
from caregrid.sources import task_files, unzip
from caregrid.sources.files import HadoopFolder, literal_path

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(unzip)

# Vocabulary file layout: member suffix, field count and indexes of the fields in use.
VOCABULARY_SUFFIX = "CONSO.RRF"
VOCABULARY_WIDTH = 19
VOCABULARY_FIELD_INDEXES = {
    "rxcui": 0,
    "sab": 11,
    "tty": 12,
    "drug_name": 14,
    "suppress": 16,
}

_ZIP_GLOB = "*.[zZ][iI][pP]"
_MEMBERS_SCHEMA = (
    f"archive string, inner_zip {unzip.ENTRY_TYPE}, member {unzip.ENTRY_TYPE}"
)
# Once every core has a task, small members are packed into tasks of about this uncompressed size.
_BYTES_PER_TASK = 64 * 2**20


class ZipArchiveSource:
    """Reader for a zip file or a folder of zip files. The path need not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._is_reachable = task_files.is_reachable(HadoopFolder(spark, path).url)
        if HadoopFolder(spark, path).holds(""):
            files = spark.read.load(
                literal_path(path), "binaryFile", pathGlobFilter=_ZIP_GLOB
            )
        else:
            files = spark.createDataFrame([], "path string, content binary").limit(0)
        self._files = files.select(col("path").alias("archive"), "content")

    def members(self, nested: bool = False) -> DataFrame:
        """List the ``member`` directory entries of each ``archive``, with null for an empty one.

        With ``nested``, also list the members of nested zips, identified by ``inner_zip``.
        """

        def list_entries(source: dict, archive: BinaryIO) -> Iterator[dict]:
            entries = unzip.read_central_directory(archive) or [None]
            yield {name: [source[name]] * len(entries) for name in source} | {
                "member": entries
            }

        null_inner_zip = lit(None).cast(unzip.ENTRY_TYPE).alias("inner_zip")
        outer_members = self._visit(
            self._files.select("archive", null_inner_zip), list_entries, _MEMBERS_SCHEMA
        )
        if not nested:
            return outer_members
        outer_members = materialize(outer_members)
        zip_members = self._dealt(
            outer_members.where(lower("member.filename").endswith(".zip"))
        )
        inner_zips = zip_members.select("archive", col("member").alias("inner_zip"))
        return outer_members.union(
            self._visit(inner_zips, list_entries, _MEMBERS_SCHEMA)
        )

    def first_members(self, suffix: str | None) -> DataFrame:
        """Select each archive's first member ending in ``suffix``, ignoring case; fail if none."""
        has_suffix = lower("member.filename").endswith((suffix or "").lower())
        error_message = concat(
            "archive", lit(f" has no member ending in '{suffix or ''}'")
        )
        first = coalesce(
            F.min(when(has_suffix, col("member"))), raise_error(error_message)
        )
        by_archive = self.members().groupBy("archive", "inner_zip")
        return self._dealt(by_archive.agg(first.alias("member")))

    def table_members(self, tokens: Sequence[str]) -> DataFrame:
        """Select one CSV member per ``token`` from each archive and each directly nested zip.

        Related tables extend the base table's name, so the shortest full filename containing the
        token is selected. Ties are broken alphabetically.
        """
        filename = col("member.filename")
        csv_members = self.members(nested=True).where(lower(filename).endswith(".csv"))
        candidates = csv_members.withColumn("token", explode(lit(list(tokens))))
        matches = candidates.where(lower(filename).contains(col("token")))
        shortest = min_by("member", struct(length(filename), filename, "member.place"))
        by_table = matches.groupBy("archive", "inner_zip", "token")
        return self._dealt(by_table.agg(shortest.alias("member")))

    def read(
        self,
        members: DataFrame,
        columns: Sequence[str],
        parse: Callable[[zipfile.ZipExtFile], Iterator[list[pa.Array]]],
    ) -> DataFrame:
        """Parse ``members`` into string ``columns``, adding ``archive`` and ``row_no``."""

        def read_batches(source: dict, archive: BinaryIO) -> Iterator[dict]:
            rows_read = 0
            for arrays in parse(unzip.open_member(archive, source["member"])):
                row_numbers = rows_read + 1 + np.arange(len(arrays[0]))
                metadata = {
                    "archive": pa.repeat(source["archive"], len(row_numbers)),
                    "row_no": row_numbers,
                }
                yield metadata | dict(zip(columns, arrays))
                rows_read += len(row_numbers)

        schema = ", ".join(
            ["archive string", "row_no bigint", *(f"`{c}` string" for c in columns)]
        )
        return self._visit(members, read_batches, schema)

    def header_counts(
        self, members: DataFrame, headers: Sequence[str], delimiter: str, encoding: str
    ) -> tuple[int, dict[str, int]]:
        """Return the number of CSV members and how many of them contain each header."""

        def match_headers(member: zipfile.ZipExtFile) -> Iterator[list[pa.Array]]:
            actual_headers = unzip.header(member, delimiter, encoding)
            values = (
                header if unzip.header_key(header) in actual_headers else None
                for header in headers
            )
            yield [pa.array([value], pa.string()) for value in values]

        header_cols = [f"header_{index}" for index in range(len(headers))]
        matches = self.read(members, header_cols, match_headers)
        n_members, *counts = matches.agg(count("*"), *map(count, header_cols)).first()
        return n_members, dict(zip(headers, counts))

    def _dealt(self, members: DataFrame) -> DataFrame:
        """Materialize the selected members and repartition them across tasks."""
        members, n_members, total_bytes = materialize_and_measure(
            members, count("*"), total("member.file_size")
        )
        target_partitions = max(
            math.ceil(total_bytes / _BYTES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        return members.repartition(max(min(n_members, target_partitions), 1))

    def _visit(
        self,
        sources: DataFrame,
        func: Callable[[dict, BinaryIO], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each row and its open ``archive``, or its ``inner_zip`` if set."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def open_archive(path: str, content: bytes | None) -> pa.NativeFile:
            if content is not None:
                return pa.BufferReader(content)
            filesystem, fs_path = task_files.resolve_filesystem(path)
            return filesystem.open_input_file(fs_path)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for source in (row for batch in batches for row in batch.to_pylist()):
                with open_archive(
                    source["archive"], source.pop("content", None)
                ) as file:
                    inner_zip = source["inner_zip"]
                    archive = (
                        unzip.open_inner_archive(file, inner_zip) if inner_zip else file
                    )
                    for columns in func(source, archive):
                        yield from pa.table(columns, arrow_schema).to_batches()

        if not self._is_reachable:
            sources = sources.join(self._files, "archive")
        return sources.mapInArrow(process_partition, schema)


def read_member_lines(
    spark: SparkSession, folder: str, suffix: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Read each ``line`` of every archive's first member, filtering members by ``suffix`` if set.

    ``archive`` and ``row_no`` identify each line's source. The job fails if an archive has no
    matching member.
    """
    archives = ZipArchiveSource(spark, folder)
    parse = partial(unzip.lines, encoding=encoding)
    return archives.read(archives.first_members(suffix), ["line"], parse)


def read_member_table(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str],
    delimiter: str = ",",
    encoding: str = "UTF-8",
    suffix: str | None = None,
) -> DataFrame:
    """Like :func:`read_member_lines`, but read CSV columns via the ``headers`` name-to-header map.

    Headers are validated eagerly, and a missing header raises ``LayoutError``.
    """
    archives = ZipArchiveSource(spark, folder)
    required_headers = list(headers.values())
    members = archives.first_members(suffix)
    n_members, header_counts = archives.header_counts(
        members, required_headers, delimiter, encoding
    )
    if missing := sorted(
        header for header in required_headers if header_counts[header] < n_members
    ):
        raise LayoutError(f"{folder} lacks the columns {missing}")
    parse = partial(
        unzip.csv_columns,
        columns=required_headers,
        delimiter=delimiter,
        encoding=encoding,
    )
    return archives.read(members, list(headers), parse)


def read_vocabulary(
    spark: SparkSession, folder: str, suffix: str | None = VOCABULARY_SUFFIX
) -> DataFrame:
    """Read the drug vocabulary, which has no header or quoting. No value is parsed as null."""
    lines = read_member_lines(spark, folder, suffix)
    df = lines.select("archive", "row_no", split("line", r"\|").alias("fields"))
    error_message = format_string(
        f"line %d of %s does not have {VOCABULARY_WIDTH} fields", "row_no", "archive"
    )
    has_expected_width = size("fields") == VOCABULARY_WIDTH
    fields = when(has_expected_width, col("fields")).otherwise(
        raise_error(error_message)
    )
    selected_cols = (
        fields[index].alias(name) for name, index in VOCABULARY_FIELD_INDEXES.items()
    )
    return df.select("archive", "row_no", *selected_cols)


def read_nested_tables(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, Sequence[str]],
    delimiter: str = ",",
    encoding: str = "ISO-8859-1",
    expected: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read and union each table across all archives and their directly nested zips.

    ``tables`` maps each token (see :meth:`ZipArchiveSource.table_members`) to the columns to read.
    Columns are matched by header; missing columns and empty fields are null. Field length is
    unlimited. A table is empty if there are no archives or matching files. If a token matches files
    but none has its ``expected`` column (e.g. with the wrong delimiter), ``LayoutError`` is raised.
    """
    archives = ZipArchiveSource(spark, folder)
    selected_members = archives.table_members(list(tables))
    members = {token: selected_members.where(col("token") == token) for token in tables}
    for token, column in (expected or {}).items():
        n_members, header_counts = archives.header_counts(
            members[token], [column], delimiter, encoding
        )
        if n_members and not header_counts[column]:
            raise LayoutError(
                f"no '{token}' file in {folder} has the column {column}; "
                f"is their delimiter really {delimiter!r}?"
            )

    def read_table(token: str, columns: Sequence[str]) -> DataFrame:
        parse = partial(
            unzip.csv_columns, columns=columns, delimiter=delimiter, encoding=encoding
        )
        return archives.read(members[token], columns, parse).select(*columns)

    return {token: read_table(token, columns) for token, columns in tables.items()}
