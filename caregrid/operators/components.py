"""Connected components of an undirected graph."""

from __future__ import annotations

import itertools
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from caregrid.operators.joins import lookup
from caregrid.operators.lineage import materialize, materialize_and_measure
from caregrid.operators.skew import MAX_GROUP_ROWS


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Assign a ``component`` ID to each ``vertex`` in the edge list ``(a, b)``.

    Vertices are strings or 64-bit integers. A component's ID is one of its vertices.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration maps every
    vertex to the vertex with the lowest hash among itself and its neighbours. The graph shrinks
    by a constant factor regardless of topology, so even a long chain needs a logarithmic number
    of iterations, and the neighbours of a high-degree vertex are only ever reduced by an
    aggregation. Once at most ``max_local_edges`` edges remain, a single task runs union-find on
    them and the labels are propagated back through the mappings.
    """
    edges = materialize(edges)
    mappings = []
    for seed in itertools.count():
        mapping = materialize(_choose_contraction_targets(edges, seed))
        edges, n_edges = materialize_and_measure(
            _contract_edges(edges, mapping), count("*")
        )
        mappings.append(mapping)
        if n_edges <= max_local_edges:
            break

    labels = _finish_with_union_find(edges)
    for mapping in reversed(mappings):
        labelled = lookup(
            mapping, labels.withColumnRenamed("vertex", "target"), "target"
        )
        component = coalesce("component", "target").alias("component")
        labels = materialize(labelled.select("vertex", component))
    return labels


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_key(col: str) -> Column:
        return struct(
            xxhash64(lit(seed), col).alias("hash"), F.col(col).alias("target")
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("vertex"),
        least(hash_key("a"), hash_key("b")).alias("lower_end"),
    )
    return endpoints.groupBy("vertex").agg(F.min("lower_end")["target"].alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    endpoints = least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias(
        "b"
    )
    return edges.select(*endpoints).filter(F.col("a") != F.col("b")).distinct()


def _finish_with_union_find(edges: DataFrame) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[Hashable, Hashable] = {}

        def find_root(vertex: Hashable) -> Hashable:
            while parent.setdefault(vertex, vertex) != vertex:
                parent[vertex] = parent[parent[vertex]]
                vertex = parent[vertex]
            return vertex

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parent[find_root(a)] = find_root(b)
        if parent:
            vertices = list(parent)
            yield pa.record_batch(
                {"vertex": vertices, "component": list(map(find_root, vertices))}
            )

    id_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"vertex {id_type}, component {id_type}"
    )
