"""Cluster units into peer groups with similar need and supply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from caregrid.operators.clustering import refine_clusters
from caregrid.operators.ranking import percentile, with_ranks

PEER_METRICS = ("pop65", "svi", "ma_pct", "rucc", "providers_per_10k")
# Median splits on the first three metrics produce the eight initial clusters.
_NUM_SPLITS = 3


def assign_peer_groups(scores: DataFrame) -> DataFrame:
    """Cluster the units with complete metrics into at most eight groups.

    Features are scaled to percentiles so that population does not dominate the other metrics.
    """
    complete = scores.select("unit_id", *PEER_METRICS).dropna()
    rank_cols = {f"{name}_rank": name for name in PEER_METRICS}
    features = with_ranks(complete, "unit_id", rank_cols).select(
        "unit_id", array(*map(percentile, rank_cols)).alias("point")
    )
    initial_label = sum(
        (col("point")[i] > 0.5).cast("int") * 2**i for i in range(_NUM_SPLITS)
    )
    clusters = refine_clusters(features, "point", len(PEER_METRICS), initial_label)
    return clusters.select(
        "unit_id", col("label").alias("peer_group"), "group_size", "distance"
    )
