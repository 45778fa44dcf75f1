"""Exact positions, row numbers and percentile ranks for tables and groups of any size.

A window function sorts each window partition in a single task, so windows are only used for groups
within a size limit. Whole tables and larger groups use a distributed sort and are numbered per
partition. To rank a large group, only the histogram of its distinct values is sorted.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    first,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from caregrid.functions.columns import ColumnOrName, as_column, typed_literal
from caregrid.functions.numbers import round_half_even, total
from caregrid.operators.joins import enrich
from caregrid.operators.lineage import materialize, materialize_and_measure
from caregrid.operators.skew import MAX_GROUP_ROWS, GroupSizes, split_skewed_groups

NEUTRAL_SCORE = 50.0


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order``, beginning at ``start``. The result is materialised.

    Each partition of a distributed sort numbers its own rows, and only the partition sizes are
    collected. Spark samples the range boundaries, so the partitions are materialised before they
    are counted; recomputing them could produce different boundaries.
    """
    temp_cols = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = df.orderBy(*order).withColumns(temp_cols)
    partitioned, max_partition_id = materialize_and_measure(sorted_df, F.max("_slice"))
    if not max_partition_id:
        return partitioned.withColumn(output_col, col("_serial") + start).drop(
            *temp_cols
        )
    stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (max_partition_id + 1)
    for partition_id, first_row_id, n_rows in stats:
        offsets[partition_id] = start - first_row_id
        start += n_rows
    row_no = col("_serial") + get(typed_literal(offsets, "array<bigint>"), "_slice")
    return partitioned.withColumn(output_col, row_no).drop(*temp_cols)


def with_running_total(
    df: DataFrame, order: Sequence[ColumnOrName], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column ``value_col``. ``order`` must have no ties.

    As in :func:`with_global_row_number`, each partition of a distributed sort processes its own
    rows, offset by the total of the preceding partitions.
    """
    partitioned = materialize(
        df.orderBy(*order).withColumn("_slice", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_slice").agg(total(value_col)).collect())
    preceding = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    offset = get(
        typed_literal([0, *itertools.accumulate(preceding)], "array<bigint>"), "_slice"
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col, offset + F.sum(value_col).over(window)
    ).drop("_slice")


def number_large_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within groups that are too large for a single task.

    Rows that tie in ``order`` go to the same partition, so it should end with a unique column.
    """
    numbered = with_global_row_number(df, [*by, *order], output_col).withColumn(
        "_group", struct(*by)
    )
    group_starts = numbered.groupBy("_group").agg(F.min(output_col).alias("_start"))
    group_row_no = (col(output_col) - col("_start") + 1).alias(output_col)
    return enrich(numbered, group_starts, "_group").select(*df.columns, group_row_no)


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "row_no",
    limit: int = MAX_GROUP_ROWS,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group. Scans ``df`` twice unless ``sizes`` gives upper bounds."""
    regular, skewed = split_skewed_groups(df, by, limit, sizes)
    row_no = row_number().over(Window.partitionBy(*by).orderBy(*order))
    numbered = regular.withColumn(output_col, row_no.cast("long"))
    if skewed is None:
        return numbered
    return numbered.unionByName(number_large_groups(skewed, by, order, output_col))


def with_ranks(
    df: DataFrame,
    key: str,
    values: Mapping[str, ColumnOrName],
    within: Mapping[str, str] | None = None,
    limit: int = MAX_GROUP_ROWS,
    n_rows: int | None = None,
) -> DataFrame:
    """Rank the rows by several values at once, adding one column for each name in ``values``.

    A ranking is global unless ``within`` maps its name to a grouping column. Read the
    new columns with :func:`percentile`, :func:`neutral_score` or :func:`rank_from_top`.
    ``key`` must be unique. Null and NaN values are unranked. Passing an ``n_rows`` within
    ``limit`` skips materialising and counting the input.
    """
    group_keys = {
        name: col(column).cast("string") for name, column in (within or {}).items()
    }
    null_value = lit(None)
    entries = [
        struct(
            lit(name).alias("_ranking"),
            group_keys.get(name, lit("")).alias("_pool"),
            nanvl(as_column(value).cast("double"), null_value).alias("_value"),
        )
        for name, value in values.items()
    ]
    # Attach the source row to just one of its unpivoted entries to avoid joining back to the input.
    is_first_ranking = col("_ranking") == next(iter(values))
    if n_rows is None or n_rows > limit:
        df, n_rows = materialize_and_measure(df, F.count("*"))
    unpivoted = df.select("*", inline(array(*entries))).select(
        key,
        "_ranking",
        "_pool",
        "_value",
        when(is_first_ranking, struct(*df.columns)).alias("_row"),
    )

    by = ["_ranking", "_pool"]
    regular, skewed = (
        split_skewed_groups(unpivoted, by, limit)
        if n_rows > limit
        else (unpivoted, None)
    )
    ranked = _rank_in_windows(regular, by)
    if skewed is not None:
        ranked = ranked.unionByName(_rank_large_groups(skewed, by))

    ranks = [
        first(when(col("_ranking") == name, col("_rank")), ignorenulls=True).alias(name)
        for name in values
    ]
    source_row = first("_row", ignorenulls=True).alias("_row")
    return ranked.groupBy(key).agg(source_row, *ranks).select("_row.*", *values)


def ranked_histogram(
    df: DataFrame, by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's distinct values with their ``count`` and a rank as in :func:`with_ranks`.

    Ranks are derived from the cumulative counts, so the input rows are never sorted.
    """
    count, cum_count = col("count"), col("_up_to")
    histogram = df.groupBy(*by, col(value_col).alias("_value")).count()
    cumulative = with_running_total(
        histogram, [*by, asc_nulls_last("_value")], "count", "_up_to"
    )
    cumulative = materialize(cumulative.withColumn("_group", struct(*by)))
    stats = cumulative.groupBy("_group").agg(
        F.min(cum_count - count).alias("_before"),
        total(when(col("_value").isNotNull(), count)).alias("n_ranked"),
        F.min("_value").eqNullSafe(F.max("_value")).alias("uniform"),
    )
    max_rank = cum_count - col("_before")
    rank = _rank_struct(
        max_rank - count + 1, max_rank, col("n_ranked"), col("uniform")
    ).alias(output_col)
    return enrich(cumulative, stats, "_group").select(
        *by, col("_value").alias(value_col), count, rank
    )


def percentile(rank: str) -> Column:
    """Return the rank, averaged over ties, as a fraction of the ranked rows.

    The values 10, 20, 20, 40 give 0.25, 0.625, 0.625, 1, which differs from both ``percent_rank``
    and ``cume_dist``.
    """
    rank_col = col(rank)
    return try_divide(
        (rank_col["lowest"] + rank_col["highest"]) / 2.0, rank_col["n_ranked"]
    )


def neutral_score(rank: str) -> Column:
    """Return the percentile from 0 to 100, or 50 for every row if a group's values are all equal."""
    score = round_half_even(100.0 * percentile(rank))
    return when(col(rank)["uniform"], NEUTRAL_SCORE).otherwise(score)


def rank_from_top(rank: str) -> Column:
    """Return one plus the number of rows with a greater value, so that ties share a rank."""
    rank_col = col(rank)
    return rank_col["n_ranked"] - rank_col["highest"] + 1


def _rank_struct(
    min_rank: Column, max_rank: Column, n_ranked: Column, is_uniform: Column
) -> Column:
    """Build a struct with a value's min and max ascending rank among ties, plus group statistics."""
    is_ranked = col("_value").isNotNull()
    return struct(
        when(is_ranked, min_rank.cast("long")).alias("lowest"),
        when(is_ranked, max_rank).alias("highest"),
        n_ranked.alias("n_ranked"),
        is_uniform.alias("uniform"),
    ).alias("_rank")


def _rank_in_windows(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("_value"))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.count("_value")
    is_uniform = (
        F.min("_value").over(full_window).eqNullSafe(F.max("_value").over(full_window))
    )
    rank = _rank_struct(
        F.rank().over(window), count.over(window), count.over(full_window), is_uniform
    )
    return entries.select("*", rank)


def _rank_large_groups(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    join_key = struct(*by, "_value").alias("_run")
    ranks = ranked_histogram(entries, by, "_value", "_rank").select(join_key, "_rank")
    return enrich(entries.select("*", join_key), ranks, "_run").drop("_run")
