"""A stored table that supports batch upserts by key."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from caregrid.errors import MissingInputError
from caregrid.operators.lineage import materialize_as_parquet
from caregrid.operators.rows import union_all
from caregrid.session import SKEW_SETTINGS, STATE_SETTINGS, apply_default_settings
from caregrid.sources.store import BUCKET_COLUMN, TableStore

NUM_BUCKETS_CONF = "spark.caregrid.liveTable.buckets"
# Target rows per bucket for auto-sized tables, which are rebucketed once they far exceed it.
BUCKET_ROWS = 200_000
_MAX_GROWTH_FACTOR = 8
_MIN_BUCKETS = 16


@dataclass(frozen=True)
class LiveTable:
    """A stored table with a unique, non-null key, hash-bucketed by the first key column.

    A batch is merged into the buckets it affects, and those are rewritten in full as a new
    version. Its manifest references the versions that hold the other buckets. Each bucket is
    therefore a single directory of plain Parquet, and each batch is committed atomically.

    Only the batch is shuffled; stored rows are read and written by their bucket's task.

    The bucket count grows with the table unless it is fixed at the first batch by ``buckets`` or
    by the session setting ``spark.caregrid.liveTable.buckets``. More buckets mean less to
    rewrite for a small batch. ``hidden`` columns are used only for merging and dropped on read.
    """

    store: TableStore
    name: str
    key: Sequence[str]
    buckets: int | None = None
    hidden: Sequence[str] = ()

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, at most one per key. The operation is idempotent."""

        def replace_by_key(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            tagged = [
                incoming.withColumn("_age", lit(0)),
                stored.withColumn("_age", lit(1)),
            ]
            row_number = F.row_number().over(
                Window.partitionBy(*self.key).orderBy("_age")
            )
            return (
                union_all(tagged)
                .withColumn("_age", row_number)
                .filter("_age = 1")
                .drop("_age")
            )

        self.merge(changes, batch_id, replace_by_key)

    def merge(
        self,
        rows: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        repeatable: bool = False,
    ) -> None:
        """Overwrite the buckets affected by ``rows`` with ``merge_fn(stored, incoming)``.

        If those buckets have no rows, ``stored`` is empty and has the incoming schema. A union of
        ``incoming`` and ``stored``, in that order, can be grouped by key without a shuffle. The
        rows are materialized first unless ``repeatable``: deterministic and cheap to read again.
        """
        rows = rows if repeatable else materialize_as_parquet(rows, "batch")
        latest = next(self.store.versions(self.name), None)
        bucket_versions = self._homes()
        prev_metadata = latest.notes if latest else {}
        n_stored = latest.rows + prev_metadata.get("untouched_rows", 0) if latest else 0
        layout = self._layout(prev_metadata, n_stored + rows.count())
        n_buckets = layout["buckets"]
        bucket_key = self.key[0]
        bucket_expr = pmod(F.hash(bucket_key), lit(n_buckets))
        incoming = rows.repartition(n_buckets, bucket_key)

        def commit(
            stored: DataFrame, untouched: Mapping[int, int], n_untouched: int
        ) -> None:
            metadata = {
                "untouched": sorted(untouched.items()),
                "untouched_rows": n_untouched,
            }
            merged = merge_fn(stored, incoming).withColumn(BUCKET_COLUMN, bucket_expr)
            metadata |= {"batch_id": batch_id, "compression": "zstd", **layout}
            self.store.write(self.name, merged, [BUCKET_COLUMN], **metadata)

        if bucket_versions and any(
            prev_metadata.get(name) != layout[name]
            for name in ("buckets", "clustered_by")
        ):
            commit(
                self._load(bucket_versions).repartition(n_buckets, bucket_key), {}, 0
            )
            return
        affected_buckets = (
            rows.agg(collect_set(bucket_expr)).first()[0] if bucket_versions else []
        )
        stale_buckets = {
            b: bucket_versions.pop(b) for b in affected_buckets if b in bucket_versions
        }
        if not stale_buckets:
            commit(incoming.limit(0), bucket_versions, n_stored)
            return
        with self.store.open_clustered(self.name, stale_buckets) as stored:
            commit(
                stored,
                bucket_versions,
                n_stored - stored.count() if bucket_versions else 0,
            )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if self.last_batch() is None:
            raise MissingInputError(f"no batch has reached '{self.name}' yet")
        bucket_versions = self._homes()
        stored = (
            self._load(bucket_versions)
            if bucket_versions
            else self.store.read(self.name)
        )
        return stored.drop(BUCKET_COLUMN, *self.hidden)

    def last_batch(self) -> int | None:
        """Return the id of the last committed batch, if any."""
        latest = next(self.store.versions(self.name), None)
        return latest and latest.notes["batch_id"]

    def _layout(self, prev_metadata: Mapping[str, Any], n_rows: int) -> dict[str, Any]:
        """Choose a bucket layout for up to ``n_rows`` rows from the previous version's metadata."""
        configured = self.buckets or int(
            self.store.spark.conf.get(NUM_BUCKETS_CONF, "0")
        )
        n_buckets = prev_metadata.get("buckets", configured)
        is_fixed = prev_metadata.get("fixed", bool(configured))
        if not is_fixed and n_rows >= n_buckets * BUCKET_ROWS * _MAX_GROWTH_FACTOR:
            n_buckets = max(math.ceil(n_rows / BUCKET_ROWS), _MIN_BUCKETS)
        return {"buckets": n_buckets, "fixed": is_fixed, "clustered_by": self.key[0]}

    def _homes(self) -> dict[int, int]:
        """Map each non-empty bucket to the version that holds it."""
        latest = next(self.store.versions(self.name), None)
        if latest is None:
            return {}
        rewritten = dict.fromkeys(self.store.buckets_of(latest), latest.number)
        return dict(latest.notes["untouched"]) | rewritten

    def _load(self, bucket_versions: Mapping[int, int]) -> DataFrame:
        buckets_by_version = defaultdict(list)
        for bucket, version_no in bucket_versions.items():
            buckets_by_version[version_no].append(bucket)
        return union_all(
            self.store.load_buckets(self.store.version(self.name, version_no), buckets)
            for version_no, buckets in buckets_by_version.items()
        )


def build_upsert_writer(
    stream: DataFrame,
    table: LiveTable,
    batch_fn: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Build an unstarted writer that upserts changed rows or passes them to ``batch_fn``.

    The checkpoint is stored alongside the table, so a restarted query resumes where it stopped.
    Also sets the session's state store to RocksDB unless one is already configured.
    """
    apply_default_settings(stream.sparkSession, STATE_SETTINGS | SKEW_SETTINGS)
    checkpoint_path = table.store.folder.path_of(f"progress/{table.name}")
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(batch_fn or table.upsert)
