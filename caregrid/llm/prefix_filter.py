"""Exact set-similarity join across clusters using prefix filtering, comparing each pair at most once.

With shingles sorted by ascending frequency, two sets that meet the overlap threshold must share a
shingle in their prefixes (Chaudhuri, Ganti and Kaushik, ICDE 2006), and that shingle lies in an even
shorter prefix of the smaller set (Xiao et al., WWW 2008). Shingles unique to one cluster sort first
and cannot match, so a set with many of them is pruned immediately.

The remaining sets are packed into blocks of bounded size. Each pair belongs to one *tile*, defined
by its two blocks, and a set is sent only to tiles where its prefix overlaps that of a set in another
cluster. Within a tile, pairs with overlapping prefixes pass through a bitmap filter that has no
false negatives, and are then verified on their full sets. Clusters already merged within a tile are
not compared again in that tile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from caregrid.llm.corpus import coalesce_for_write
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store
from caregrid.operators.ranking import with_running_total
from caregrid.operators.skew import repartition_for_fanout

_BITMAP_BITS = 2048
# Target shingles per block. Each set adds a fixed overhead to limit the number of tiny sets per block.
_BLOCK_SHINGLES = 2**18
_SET_OVERHEAD = 256


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference. See Sandes, Teodoro and Melo, Information Systems 2020.
    """
    counts_per_bit = np.bincount(
        shingles.view(np.int64) % _BITMAP_BITS, minlength=_BITMAP_BITS
    )
    return np.packbits(counts_per_bit.astype(np.uint8) & 1).view(np.int64)


def meets_jaccard_threshold(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sets is at least ``min_percent`` percent."""
    n_shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * n_shared >= min_percent * (len(a) + len(b) - n_shared)


def compare_clusters(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each tile's ``n_compared`` pair count and the ``links`` (``a``, ``b``) that merge clusters.

    ``sets`` is a materialized table of ``doc_id``, ``class_id``, ``class_size`` and ``shingles``.
    Sets with the same ``neighbourhood`` are packed together, which reduces the number of tiles
    without affecting the result.
    """
    with_prefixes = sets.join(_compute_prefixes(sets, min_percent), "doc_id")
    weighted = with_prefixes.withColumn("weight", F.size("shingles") + _SET_OVERHEAD)
    sort_keys = ["neighbourhood", desc("class_size"), "class_id", "doc_id"]
    with_offsets = with_running_total(
        store(coalesce_for_write(weighted), "prefixes"), sort_keys, "weight", "block"
    )
    blocked_sets = with_offsets.withColumn(
        "block", floor(col("block") / _BLOCK_SHINGLES)
    )
    blocked_sets = store(coalesce_for_write(blocked_sets), "blocks")

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile.sort_by("doc_id"), min_percent)

    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tile_rows = (
        _find_candidate_blocks(blocked_sets)
        .join(blocked_sets, "doc_id")
        .withColumns(tile_keys)
    )
    schema = "n_compared long, links array<struct<a: long, b: long>>"
    return (
        repartition_for_fanout(tile_rows, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(process_tile, schema)
    )


def _compute_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Compute each set's ``prefix`` of cross-cluster shingles and its short prefix length, ``n_short``."""
    size = F.size("shingles").cast("long").alias("size")
    exploded = sets.select(
        "doc_id", "class_id", size, explode("shingles").alias("shingle")
    )
    is_shared = (F.min("class_id") != F.max("class_id")).alias("is_shared")
    counts = exploded.groupBy("shingle").agg(count("*").alias("count"), is_shared)
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    shared = lookup(exploded, counts.filter("is_shared"), "shingle", "inner")
    ordered = shared.groupBy("doc_id", "size").agg(rarest_first.alias("shared"))

    def prefix_length(numerator: int, denominator: int) -> Column:
        """Return the prefix length, excluding unshared shingles, for the required overlap fraction."""
        return F.size("shared") - ceil(numerator * col("size") / denominator) + 1

    return ordered.filter(prefix_length(min_percent, 100) > 0).select(
        "doc_id",
        F.slice("shared", 1, prefix_length(min_percent, 100).cast("int")).alias(
            "prefix"
        ),
        greatest(prefix_length(2 * min_percent, 100 + min_percent), lit(0)).alias(
            "n_short"
        ),
    )


def _find_candidate_blocks(blocked_sets: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``other`` blocks where its prefix may overlap another cluster's.

    Sets in a shingle's largest cluster are never joined to each other, however many there are.
    """
    rank = struct("class_size", "class_id").alias("rank")
    exploded_prefix = posexplode("prefix").alias("place", "shingle")
    postings = blocked_sets.select("doc_id", "block", "n_short", rank, exploded_prefix)
    ranks = postings.groupBy("shingle").agg(F.min("rank"), F.max("rank"))
    shared_shingles = ranks.toDF("shingle", "smallest", "largest").filter(
        "smallest != largest"
    )
    postings = lookup(postings, shared_shingles, "shingle", "inner").selectExpr(
        "doc_id",
        "block",
        "shingle",
        "place < n_short AS is_short",
        "rank = largest AS in_largest",
    )
    postings = store(coalesce_for_write(postings), "prefix-postings")

    joinable_flags = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    targets = postings.withColumn("in_largest", explode(joinable_flags))
    targets = targets.groupBy("shingle", "in_largest", col("block").alias("other"))
    block_index = targets.agg(bool_or("is_short").alias("any_short"))
    matches = lookup(postings, block_index, ["shingle", "in_largest"], "inner")
    return matches.filter("is_short OR any_short").select("doc_id", "other").distinct()


def _compare_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    doc_ids = tile["doc_id"].to_pylist()
    cluster_ids = tile["class_id"].to_numpy().copy()
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    sizes = np.array(list(map(len, sets)))
    bitmaps = np.array(list(map(bitmap, sets))).view(np.uint64)

    edges, n_compared = [], 0
    for row, candidates in _iter_candidates(tile):
        candidates = candidates[cluster_ids[candidates] != cluster_ids[row]]
        n_compared += len(candidates)
        hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        distance = np.maximum(hamming_distance, np.abs(sizes[candidates] - sizes[row]))
        passes_filter = (100 + min_percent) * distance <= (100 - min_percent) * (
            sizes[candidates] + sizes[row]
        )
        for other in candidates[passes_filter][np.argsort(distance[passes_filter])]:
            if cluster_ids[other] != cluster_ids[row] and meets_jaccard_threshold(
                sets[row], sets[other], min_percent
            ):
                edges.append((doc_ids[row], doc_ids[other]))
                cluster_ids[cluster_ids == cluster_ids[other]] = cluster_ids[row]
    edge_type = pa.struct({"a": pa.int64(), "b": pa.int64()})
    return pa.table(
        {"n_compared": [n_compared], "links": pa.array([edges], pa.list_(edge_type))}
    )


def _iter_candidates(tile: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each row index with the earlier rows in the tile's other block whose prefixes overlap its own."""
    # Inverted indexes of the full and short prefixes, mapping (block, shingle) to a bitset of rows.
    full_index = defaultdict(int)
    short_index = defaultdict(int)
    columns = tile.select(["block", "other", "prefix", "n_short"]).to_pydict().values()
    for row, (block, other_block, prefix, n_short) in enumerate(zip(*columns)):
        candidate_bits = 0
        for position, shingle in enumerate(prefix):
            candidate_bits |= (full_index if position < n_short else short_index).get(
                (other_block, shingle), 0
            )
            full_index[block, shingle] |= 1 << row
            if position < n_short:
                short_index[block, shingle] |= 1 << row
        if candidate_bits:
            packed = np.frombuffer(
                candidate_bits.to_bytes(row // 8 + 1, "little"), np.uint8
            )
            yield row, np.flatnonzero(np.unpackbits(packed, bitorder="little"))
