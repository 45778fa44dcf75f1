"""Row filtering, deduplication and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, row_number, struct

from caregrid.functions.columns import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def keep_first(
    df: DataFrame, key_cols: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order`` and dropping that column.

    Uses an aggregation, so rows are partially deduplicated map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, order)]
    first_row = min_by(struct(*value_cols), order).alias("_first")
    return df.groupBy(*key_cols).agg(first_row).select(*key_cols, "_first.*")


def filter_latest_vintage(df: DataFrame, vintage: Column) -> DataFrame:
    """Filter to the latest vintage overall. Keys missing from it do not fall back to older ones."""
    return df.filter(vintage == df.agg(F.max(vintage)).scalar())


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, for use in expressions on another DataFrame."""
    return df.agg(count("*")).scalar()


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit map-side before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives a whole large group.
    """
    row_no = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output_col, row_no).filter(col(output_col) <= n)
