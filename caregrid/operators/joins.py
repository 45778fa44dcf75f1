"""Fact-to-dimension joins that handle any table size and skewed join keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, octet_length, struct

from caregrid.functions.numbers import total
from caregrid.operators.lineage import materialize_and_measure

JoinKey = str | list[str] | Column

# Broadcast size threshold, and the assumed per-row overhead when estimating table size.
BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64
_MAX_PARTITION_COUNT = 2**30


def lookup(
    facts: DataFrame, dimension: DataFrame, on: JoinKey, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension that grows with them, preserving skew join optimisation.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime. Otherwise it
    splits skewed partitions, but only when both sides come directly from a shuffle, which is not
    the case for a dimension just aggregated on the join key. The ``coalesce`` moves no data; it
    only hides the dimension's output partitioning from the planner.
    """
    return facts.join(dimension.coalesce(_MAX_PARTITION_COUNT), on, how)


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    on: JoinKey,
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join facts to a derived dimension that is likely small enough to broadcast.

    Spark overestimates the size of derived tables and shuffles the facts before runtime statistics
    are available. To avoid that shuffle, the dimension is materialised and measured first. It is
    broadcast if it fits within ``broadcast_bytes``; otherwise this falls back to :func:`lookup`.
    """
    dimension, size_bytes = materialize_and_measure(dimension, estimate_table_bytes())
    if size_bytes <= broadcast_bytes:
        return facts.join(broadcast(dimension), on, how)
    return lookup(facts, dimension, on, how)


def estimate_table_bytes() -> Column:
    """Return an aggregate expression that estimates a table's in-memory broadcast size in bytes."""
    return total(octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES)
