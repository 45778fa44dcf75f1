"""Versioned table storage for job outputs.

Each write creates a numbered version, ``<folder>/<name>/v000001``, and commits it with a manifest.
Readers use the latest version that has a manifest. As a result, a rerun replaces a table
atomically, an interrupted run leaves the previous version intact, and a job can replace a table it
is reading. Nothing is ever deleted: expire old versions with storage lifecycle rules.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count
from pyspark.sql.types import DoubleType, StructType

from caregrid.errors import MissingInputError
from caregrid.functions.numbers import finite_or_null
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.documents import (
    ENTRIES_PER_BUCKET,
    Documents,
    bucket_count,
    document_bucket,
)
from caregrid.operators.joins import enrich
from caregrid.sources.files import HadoopFolder, literal_path

BUCKET_COLUMN = "bucket"
# A document set is gzipped when its combined header and entry count exceeds this threshold.
PLAIN_ENTRIES = 50_000

_MANIFEST_FILE = "_manifest.json"
# Table locations cannot be escaped, so globbing is disabled to support paths like 'tables [1]'.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class Version:
    """Metadata for one committed version of a table."""

    number: int
    path: str
    schema: StructType
    rows: int
    notes: Mapping[str, Any]


class TableStore:
    """A store of named, versioned Parquet tables. Each table supports one writer at a time."""

    file_format = "parquet"
    write_options: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, folder)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Write a new table version and read it back. ``notes`` are saved in its manifest.

        The ``compression`` note also sets the codec. If ``clustered_by`` names a column, the table
        is bucketed by that column into ``buckets`` buckets, for use with :meth:`open_clustered`.
        """
        version_number = max(self._numbers(name), default=0) + 1
        version_path = _build_version_path(name, version_number)
        path = self.folder.path_of(version_path)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write
        writer = writer.format(self.file_format).options(**self.write_options)
        if "compression" in notes:
            writer = writer.option("compression", notes["compression"])
        if "clustered_by" in notes:
            writer = writer.bucketBy(notes["buckets"], notes["clustered_by"])
            writer = writer.option(_GLOB_PATHS_OPTION, False)
            with _temp_table_name(self.spark) as temp_table:
                url = f"{self.folder.url}/{version_path}"
                writer.saveAsTable(temp_table, partitionBy=list(partition_by), path=url)
        else:
            writer.save(path, partitionBy=list(partition_by))
        row_count = observation.get["rows"]
        manifest = {"rows": row_count, "notes": notes, "schema": df.schema.jsonValue()}
        self.folder.add_file(f"{version_path}/{_MANIFEST_FILE}", json.dumps(manifest))
        return self.load(Version(version_number, path, df.schema, row_count, notes))

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.write, *item) for item in tables.items())
        )

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return each table's row count from its manifest."""
        return {name: self.current(name).rows for name in names}

    def read(self, name: str) -> DataFrame:
        """Read the table's current version using the schema it was written with."""
        return self.load(self.current(name))

    def current(self, name: str) -> Version:
        """Return the version visible to readers."""
        return self.newest(name)

    def newest(self, name: str) -> Version:
        """Return the table's latest committed version."""
        version = next(self.versions(name), None)
        if version is None:
            raise MissingInputError(
                f"there is no table '{name}' in {self.folder.path}; run the stage that writes it"
            )
        return version

    def versions(self, name: str) -> Iterator[Version]:
        """Yield the table's committed versions, newest first."""
        for version_number in sorted(self._numbers(name), reverse=True):
            if self.folder.holds(
                f"{_build_version_path(name, version_number)}/{_MANIFEST_FILE}"
            ):
                yield self.version(name, version_number)

    def version(self, name: str, version_number: int) -> Version:
        """Load a committed version's metadata from its manifest."""
        version_path = _build_version_path(name, version_number)
        manifest = json.loads(
            self.folder.first_line(f"{version_path}/{_MANIFEST_FILE}")
        )
        path = self.folder.path_of(version_path)
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            version_number, path, schema, manifest["rows"], manifest["notes"]
        )

    def load(self, version: Version) -> DataFrame:
        """Read the given version as a DataFrame."""
        path = literal_path(version.path)
        return self.spark.read.load(path, self.file_format, version.schema)

    def buckets_of(self, version: Version) -> set[int]:
        """Return the non-empty buckets of a version partitioned by ``BUCKET_COLUMN``."""
        return {
            int(name.partition("=")[2])
            for name in HadoopFolder(self.spark, version.path).names()
        }

    def load_buckets(self, version: Version, buckets: Collection[int]) -> DataFrame:
        """Read the given bucket partitions without listing files in any other partition."""
        existing_buckets = sorted(self.buckets_of(version).intersection(buckets))
        paths = [
            literal_path(f"{version.path}/{BUCKET_COLUMN}={bucket}")
            for bucket in existing_buckets
        ]
        schema = StructType(
            [field for field in version.schema if field.name != BUCKET_COLUMN]
        )
        return self.spark.read.load(paths, self.file_format, schema)

    @contextmanager
    def open_clustered(
        self, name: str, version_by_bucket: Mapping[int, int]
    ) -> Iterator[DataFrame]:
        """Open a bucketed table, reading each bucket from its version in ``version_by_bucket``.

        The table must have been written with ``clustered_by``. Spark knows the bucketing, so
        grouping by that column needs no shuffle. The DataFrame is valid only inside the ``with``
        block.
        """
        version = self.version(name, max(version_by_bucket.values()))
        url = self.folder.url
        schema = self.load_buckets(version, ()).schema.toDDL()
        partition_clauses = " ".join(
            f"PARTITION ({BUCKET_COLUMN} = {bucket}) LOCATION "
            + _quote_sql_string(
                f"{url}/{_build_version_path(name, version_number)}/{BUCKET_COLUMN}={bucket}"
            )
            for bucket, version_number in version_by_bucket.items()
        )
        with _temp_table_name(self.spark) as temp_table:
            self.spark.sql(
                f"CREATE TABLE {temp_table} ({schema}, {BUCKET_COLUMN} INT) USING {self.file_format} "
                f"OPTIONS ('{_GLOB_PATHS_OPTION}' = 'false') "
                f"PARTITIONED BY ({BUCKET_COLUMN}) CLUSTERED BY (`{version.notes['clustered_by']}`) "
                f"INTO {version.notes['buckets']} BUCKETS "
                f"LOCATION {_quote_sql_string(f'{url}/{_build_version_path(name, version.number)}')}"
            )
            self.spark.sql(f"ALTER TABLE {temp_table} ADD {partition_clauses}")
            yield self.spark.table(temp_table).drop(BUCKET_COLUMN)

    def _numbers(self, name: str) -> list[int]:
        entries = self.folder.names(name)
        return [int(entry[1:]) for entry in entries if re.fullmatch(r"v[0-9]+", entry)]


class JsonTables(TableStore):
    """A table store that writes strict UTF-8 JSON Lines with explicit nulls."""

    file_format = "json"
    write_options = {"ignoreNullFields": "false"}

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Write a new version, nulling NaN and infinity (invalid in JSON) in double columns."""
        double_columns = [
            field.name for field in df.schema if field.dataType == DoubleType()
        ]
        sanitized_df = df.withColumns(
            {column: finite_or_null(column) for column in double_columns}
        )
        return super().write(name, sanitized_df, partition_by, **notes)


class JsonStore(JsonTables):
    """A store of published JSON. Readers see the latest release, but no writes made after it.

    Artifacts reference each other by position, so a release pins a consistent set of versions.
    A client that resolves paths from the latest file in ``releases`` never mixes runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, release: str | None = None
    ) -> None:
        super().__init__(spark, folder)
        self._release = release

    def write_documents(
        self, name: str, documents: Documents, bucket_entries: int = ENTRIES_PER_BUCKET
    ) -> DataFrame:
        """Write a document set, hash-partitioned for lookup by key, and read it back.

        One file per key would create millions of files. Instead, each document is stored in the
        partition ``bucket=<CRC-32 of its key modulo buckets>``, which clients can compute from the
        manifest. The bucket count scales with the data, so lookup cost stays roughly constant.

        Every entry repeats its field names, so large sets are written as ``.json.gz``. The
        manifest's ``compression`` is 'gzip' or 'none'.
        """
        size = documents.count + documents.n_entries
        num_buckets = bucket_count(size, bucket_entries)
        bucketed_df = documents.rows.withColumn(
            BUCKET_COLUMN, document_bucket(documents.key, num_buckets)
        )
        if num_buckets != documents.buckets:
            bucketed_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
        notes = {
            "key": documents.key,
            "buckets": num_buckets,
            "documents": documents.count,
        }
        notes["compression"] = "gzip" if size > PLAIN_ENTRIES else "none"
        return self.write(name, bucketed_df, [BUCKET_COLUMN], **notes).drop(
            BUCKET_COLUMN
        )

    def release(self, names: Sequence[str]) -> dict[str, int]:
        """Publish the latest versions of these tables and return their document or row counts."""
        versions = {name: self.newest(name) for name in names}
        version_paths = {
            name: _build_version_path(name, version.number)
            for name, version in versions.items()
        }
        release_numbers = (
            int(entry.removesuffix(".json")) for entry in self.folder.names("releases")
        )
        self.folder.add_file(
            f"releases/{max(release_numbers, default=0) + 1:06d}.json",
            json.dumps(version_paths),
        )
        return {
            name: version.notes.get("documents", version.rows)
            for name, version in versions.items()
        }

    def pinned(self) -> JsonStore:
        """Return a store pinned to the current release, unaffected by later releases."""
        releases = [self._release] if self._release else self.folder.names("releases")
        if not releases:
            raise MissingInputError(f"nothing has been released in {self.folder.path}")
        return JsonStore(self.spark, self.folder.path, releases[-1])

    def current(self, name: str) -> Version:
        """Return the table's version in the current release."""
        release_path = f"releases/{self.pinned()._release}"
        version_paths = json.loads(self.folder.first_line(release_path))
        if name not in version_paths:
            raise MissingInputError(
                f"there is no '{name}' in {self.folder.path_of(release_path)}"
            )
        return self.version(name, int(version_paths[name].rpartition("/v")[2]))

    def document(self, name: str, key: str) -> DataFrame:
        """Return one document's header and part rows, reading only its bucket."""
        version = self.current(name)
        bucket_df = self.load_buckets(
            version, [zlib.crc32(key.encode()) % version.notes["buckets"]]
        )
        return bucket_df.filter(col(version.notes["key"]) == key)

    def documents(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Look up documents as in :meth:`document`, given a single-column DataFrame of keys."""
        version = self.current(name)
        key_column = version.notes["key"]
        lookup_df = keys_df.toDF(key_column)
        buckets = lookup_df.agg(
            collect_set(document_bucket(key_column, version.notes["buckets"]))
        ).first()[0]
        return enrich(
            self.load_buckets(version, buckets), lookup_df, key_column, "left_semi"
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    name = f"caregrid_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"([\\'])", r"\\\1", text) + "'"


def _build_version_path(name: str, version_number: int) -> str:
    return f"{name}/v{version_number:06d}"
