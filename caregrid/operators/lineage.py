"""Checkpointing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from caregrid.errors import CaregridError
from caregrid.session import overridden

# Environment variable that sets the scratch directory in local mode.
SCRATCH_DIR_ENV_VAR = "CAREGRID_SCRATCH_DIR"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups, size-checked from the first row, keep tables with very wide rows readable.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out. It then uses the folder that
    ``CAREGRID_SCRATCH_DIR`` names, or else one in its warehouse.
    """
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(
                _CHECKPOINT_DIR_KEY, None
            ) or _get_local_folder(spark)
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_local_folder(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise CaregridError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    return os.environ.get(SCRATCH_DIR_ENV_VAR) or f"{warehouse_dir}/scratch"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path on shared storage for the outputs of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that all consumers see the same rows without recomputing them."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """:func:`materialize` a DataFrame and observe aggregate metrics without an extra job."""
    observation = Observation()
    metrics = {f"measure_{i}": aggregate for i, aggregate in enumerate(aggregates)}
    stored = materialize(
        df.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    return stored, *map(observation.get.get, metrics)


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """:func:`materialize` a large DataFrame as Parquet, which is smaller and allows column pruning.

    Unlike :func:`store`, this changes no session config, so other jobs can run concurrently.
    """
    path = new_scratch_folder(df.sparkSession, prefix)
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = (), **options: object
) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back, in place of :func:`materialize`.

    The output is compressed and allows column pruning. Upstream shuffle files are cleaned up
    immediately, so a multi-step job only needs enough disk space for its largest step.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, prefix)
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.options(**_PARQUET_OPTIONS | options).partitionBy(
            *partition_by
        ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_and_measure(
    df: DataFrame, prefix: str, aggregate: Column
) -> tuple[DataFrame, Any]:
    """:func:`store` a DataFrame and observe an aggregate metric without an extra job."""
    observation = Observation()
    stored = store(df.observe(observation, aggregate.alias("measure")), prefix)
    return stored, observation.get["measure"]


def store_bucketed(
    dfs: Iterable[DataFrame], prefix: str, key: str, n_buckets: int
) -> DataFrame:
    """:func:`store` DataFrames as one bucketed table, so that grouping by ``key`` needs no shuffle.

    Spark keeps bucketing metadata in the catalog. The entry is only needed to load the table and
    is dropped afterwards.
    """
    name = f"caregrid_{uuid.uuid4().hex}"
    for df in dfs:
        spark = df.sparkSession
        options = {
            **_PARQUET_OPTIONS,
            "path": f"{get_shared_folder(spark)}/{prefix}-{name}",
        }
        with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.bucketBy(n_buckets, key).saveAsTable(
                name, "parquet", "append", **options
            )
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored
