"""Data skew handling that prevents hot keys from overloading a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from caregrid.functions.columns import ColumnOrName
from caregrid.operators.joins import enrich
from caregrid.operators.lineage import materialize_and_measure

# Maximum number of rows from one group to process in a single task.
MAX_GROUP_ROWS = 200_000
# Target number of narrow rows a task sorts or groups in memory, and the minimum to justify a task.
TASK_ROWS = 500_000
_MIN_ROWS_PER_TASK = 10_000


class GroupSizes(NamedTuple):
    """A materialised DataFrame with the row ``count`` of each group, and the maximum count."""

    counts: DataFrame
    largest: int


def repartition_for_fanout(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition ahead of an operation that fans out rows.

    AQE sizes tasks by their input and would otherwise coalesce all rows into one partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys)


def estimate_task_count(df: DataFrame, n_rows: int) -> int:
    """Estimate the number of tasks needed for ``n_rows`` rows to use all cores and fit in memory."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    usable_cores = min(parallelism, math.ceil(n_rows / _MIN_ROWS_PER_TASK))
    return max(math.ceil(n_rows / TASK_ROWS), usable_cores, 2)


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: ColumnOrName
) -> DataFrame:
    """Repartition by key, scaling the partition count with the approximate row count ``n_rows``.

    The session's shuffle partition count is fixed, and AQE sizes partitions by compressed bytes, so
    neither bounds task memory. Grouping by these keys afterwards needs no further shuffle.
    """
    return df.repartition(estimate_task_count(df, n_rows), *keys)


def compute_group_sizes(df: DataFrame, by: Sequence[ColumnOrName]) -> GroupSizes:
    """Count the rows of each group."""
    counts, max_size = materialize_and_measure(df.groupBy(*by).count(), F.max("count"))
    return GroupSizes(counts, max_size or 0)


def split_skewed_groups(
    df: DataFrame,
    by: Sequence[str],
    limit: int = MAX_GROUP_ROWS,
    sizes: GroupSizes | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into ``(regular, skewed)`` by whether their group has more than ``limit`` rows.

    ``skewed`` is ``None`` if no group does. Unless ``sizes`` is given, the groups are counted
    eagerly, so ``df`` should be materialised or cheap to compute. Null is treated as a regular key.
    """
    if sizes is not None and sizes.largest <= limit:
        return df, None
    key = struct(*by)
    counts = df.groupBy(*by).count() if sizes is None else sizes.counts
    oversized = counts.filter(col("count") > limit)
    hot_keys, n_hot = materialize_and_measure(
        oversized.select(key.alias("_hot")), count("*")
    )
    if n_hot == 0:
        return df, None
    flagged = enrich(df, hot_keys, key == col("_hot"))
    is_hot_key = col("_hot").isNotNull()
    return flagged.filter(~is_hot_key).drop("_hot"), flagged.filter(is_hot_key).drop(
        "_hot"
    )
