"""K-means initialized from existing cluster assignments."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from caregrid.functions.columns import typed_literal
from caregrid.operators.lineage import materialize

log = logging.getLogger(__name__)

_CLUSTERS_TYPE = "array<struct<label:int,size:bigint,mean:array<double>>>"


def refine_clusters(
    df: DataFrame,
    features_col: str,
    n_dimensions: int,
    initial_label: Column,
    tolerance: float = 0.02,
    max_iterations: int = 100,
) -> DataFrame:
    """Refine the integer ``initial_label`` with Lloyd's algorithm on the ``features_col`` array.

    Adds ``label``, ``group_size`` and ``distance`` to the centroid. Iteration stops once the
    fraction of points closer to another centroid is at most ``tolerance``. The squared error never
    increases, so the result is at least as compact as ``initial_label``, and it is deterministic;
    MLlib's k-means only supports random initialization and guarantees neither. Each iteration runs
    one aggregation and collects one row per cluster.
    """
    df = materialize(df)
    centroid = array(*(avg(col(features_col)[axis]) for axis in range(n_dimensions)))

    def summarize_clusters(label: Column, prev_label: Column) -> tuple[Column, float]:
        """Return the cluster statistics for ``label`` and the fraction of points reassigned."""
        n_reassigned = count_if(col("label") != col("before"))
        rows = (
            df.select(features_col, label.alias("label"), prev_label.alias("before"))
            .groupBy("label")
            .agg(
                count("*").alias("size"),
                centroid.alias("mean"),
                n_reassigned.alias("moved"),
            )
            .collect()
        )
        fraction = sum(row["moved"] for row in rows) / max(
            sum(row["size"] for row in rows), 1
        )
        return typed_literal([row.asDict() for row in rows], _CLUSTERS_TYPE), fraction

    def squared_distance(cluster: Column) -> Column:
        squared_diffs = zip_with(
            features_col, cluster["mean"], lambda x, y: F.pow(x - y, 2)
        )
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    def find_nearest_cluster(clusters: Column) -> Column:
        candidates = transform(
            clusters,
            lambda cluster: struct(
                squared_distance(cluster), cluster["label"].alias("label")
            ),
        )
        return array_min(candidates)["label"]

    label = initial_label
    clusters, _ = summarize_clusters(label, label)
    for _ in range(max_iterations):
        new_label = find_nearest_cluster(clusters)
        new_clusters, reassigned_fraction = summarize_clusters(new_label, label)
        if reassigned_fraction <= tolerance:
            break
        label, clusters = new_label, new_clusters
    else:
        log.warning("the groups have not settled after %d passes", max_iterations)

    assigned_cluster = get(
        F.filter(clusters, lambda cluster: cluster["label"] == col("label")), 0
    )
    return (
        df.withColumn("label", label)
        .withColumn("group_size", assigned_cluster["size"])
        .withColumn("distance", sqrt(squared_distance(assigned_cluster)))
    )
