"""Cluster near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs independent minhashes for every hash table. Here each document gets a few
short *half keys*, and every pair of them forms a table key (Andoni and Indyk, FOCS 2006), so 60
minhashes cover 190 tables that would otherwise need 1,140. The false negative rate is about 1 in
75,000 for a pair with Jaccard similarity 0.8, and 1 in five million at 0.85.

Buckets are never expanded into all their pairs. Exact duplicates are excluded first. Each document
is then compared with one central member of its buckets, which clusters even a very large group of
near duplicates with one comparison per member. Documents whose buckets still span multiple clusters
go through an exact prefix filter, which compares each pair once regardless of how many buckets it
shares (see :mod:`caregrid.llm.prefix_filter`). Every edge is verified on the full shingle sets.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import total
from caregrid.llm import blocks
from caregrid.llm.corpus import (
    join_derived,
    deduplicate_documents,
    coalesce_for_write,
    texts,
)
from caregrid.llm.prefix_filter import bitmap, compare_clusters, meets_jaccard_threshold
from caregrid.operators.components import connected_components
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store, store_and_measure

log = logging.getLogger(__name__)

_WORD_HASH_CONFIG = blocks.build_translation_table(fold_case=True)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard threshold and LSH parameters for near-duplicate detection."""

    shingle_words: int = 5
    # Two documents match if 100 * |intersection| >= min_percent * |union|.
    min_percent: int = 80
    # A pair is a candidate if two half keys match. At similarity s, each matches with probability
    # s ** key_hashes.
    half_keys: int = 20
    key_hashes: int = 3


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    The input first goes through :func:`deduplicate_documents`. Each document is represented by its
    distinct shingles as 64-bit hashes, with A-Z lowercased. Text shorter than the shingle size
    yields one shingle. Null or blank text yields none and matches nothing. ``component_id`` is the
    smallest ID in the connected component, and only that document is marked ``kept``.
    """
    docs = deduplicate_documents(texts(docs))
    sketches = store(_compute_sketches(docs, config), "sketches")
    non_empty = sketches.filter(col("n_shingles") > 0)
    originals = non_empty.groupBy("digest").agg(F.min("doc_id").alias("original"))
    matched = lookup(non_empty.select("doc_id", "digest"), originals, "digest")
    duplicates = _coalesce_and_store(
        matched.filter(col("doc_id") != col("original")).drop("digest"), "copies"
    )

    members = _with_shared_halves(
        join_derived(non_empty, duplicates, "doc_id", "left_anti")
    )
    bitmaps = sketches.select("doc_id", struct("n_shingles", "bitmap").alias("sketch"))
    clusters = _build_clusters(docs, members, bitmaps, config)

    sizes = sketches.select("doc_id", "n_shingles").join(duplicates, "doc_id", "left")
    with_original = sizes.withColumn("original", coalesce("original", "doc_id"))
    labelled = lookup(
        with_original, clusters.withColumnRenamed("doc_id", "original"), "original"
    )
    component_id = coalesce("class_id", "original")
    is_canonical = col("doc_id") == component_id
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _shingle_sets(column: pa.ChunkedArray, shingle_size: int) -> list[np.ndarray]:
    words = blocks.hash_words(blocks.to_utf8_bytes(column), _WORD_HASH_CONFIG)
    shingles = blocks.rolling_hashes(words.hashes, shingle_size)

    def build_shingle_set(start: int, end: int) -> np.ndarray:
        if end - start >= shingle_size:
            return blocks.sorted_distinct(shingles[start : end - shingle_size + 1])
        return blocks.rolling_hashes(words.hashes[start:end], max(end - start, 1))

    return list(map(build_shingle_set, words.bounds[:-1], words.bounds[1:]))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, digest, half keys and parity bitmap of each document's shingle set."""
    shape = config.half_keys, config.key_hashes
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=shape, dtype=np.uint32) | 1
    )

    def compute_half_keys(sets: list[np.ndarray]) -> np.ndarray:
        padded = [
            shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets
        ]
        values = (np.concatenate(padded) >> 32).astype(np.uint32)
        starts = blocks.offsets([len(shingles) for shingles in padded])[:-1]
        keys = np.tile(np.arange(len(multipliers), dtype=np.uint64), (len(sets), 1))
        for (key_idx, _), multiplier in np.ndenumerate(multipliers):
            minhashes = np.minimum.reduceat(values * multiplier, starts)
            keys[:, key_idx] = blocks.combine_hashes(keys[:, key_idx], minhashes)
        return keys.view(np.int64)

    def sketch_block(block: pa.Table) -> blocks.Columns:
        sets = _shingle_sets(block["text"], config.shingle_words)
        return {
            "doc_id": block["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "half_keys": list(compute_half_keys(sets)),
            "bitmap": [bitmap(shingles) for shingles in sets],
        }

    array_fields = "half_keys array<long>, bitmap array<long>"
    return blocks.map_blocks(
        docs,
        sketch_block,
        f"doc_id long, n_shingles long, digest binary, {array_fields}",
    )


def _with_shared_halves(sketches: DataFrame) -> DataFrame:
    """Return the documents that may share a bucket, with their shared half keys in ``halves``.

    A table key can collide only if both of its half keys do. ``centrality`` is the total number of
    occurrences of a document's shared half keys.
    """
    half_keys = sketches.select("doc_id", explode("half_keys").alias("half"))
    shared_keys = half_keys.groupBy("half").count().filter(col("count") > 1)
    per_doc = (
        join_derived(half_keys, shared_keys, "half", "inner")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list("half")).alias("halves"),
            F.sum("count").alias("centrality"),
        )
    )
    return _coalesce_and_store(per_doc.filter(size("halves") > 1), "shared-halves")


def _explode_buckets(members: DataFrame) -> DataFrame:
    """Return one row per document and ``bucket``, where each pair of shared half keys is a bucket."""
    remaining_keys = F.slice("halves", col("place") + 2, size("halves"))
    first_keys = members.select("*", posexplode("halves").alias("place", "first"))
    key_pairs = first_keys.withColumn("second", explode(remaining_keys))
    return key_pairs.withColumn("bucket", xxhash64("first", "second"))


def _build_clusters(
    docs: DataFrame, members: DataFrame, bitmaps: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for documents with at least one match."""
    bitmaps = join_derived(bitmaps, members.select("doc_id"), "doc_id", "left_semi")
    bitmaps = _coalesce_and_store(bitmaps, "member-sketches")
    edges = _verify_candidate_pairs(
        docs, _find_closest_centres(members, bitmaps, config), config
    )
    clusters = _label_components(edges)

    unresolved = _with_shingles(docs, _filter_mixed_buckets(members, clusters), config)
    sets, n_sets = store_and_measure(
        coalesce_for_write(unresolved), "undecided-sets", count("*")
    )
    if not n_sets:
        return clusters
    tiles = coalesce_for_write(compare_clusters(sets, config.min_percent))
    metrics = array(total("n_compared"), total(size("links")))
    tiles, (n_compared, n_edges) = store_and_measure(tiles, "tiles", metrics)
    log.info(
        "%d undecided documents: %d pairs compared, %d links",
        n_sets,
        n_compared,
        n_edges,
    )
    return (
        _label_components(edges.union(tiles.select(inline("links"))))
        if n_edges
        else clusters
    )


def _find_closest_centres(
    members: DataFrame, bitmaps: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each document ``a`` with the closest ``b`` that is the centre of two or more of its half keys."""
    half_keys = members.select("doc_id", "centrality", explode("halves").alias("half"))
    centre = F.max(struct("centrality", "doc_id"))["doc_id"].alias("centre")
    grouped = join_derived(
        half_keys, half_keys.groupBy("half").agg(centre), "half"
    ).groupBy("doc_id", "centre")
    pairs = (
        grouped.count()
        .filter("count > 1 AND doc_id != centre")
        .drop("count")
        .toDF("a", "b")
    )
    for id_col in ("a", "b"):
        pairs = lookup(pairs, bitmaps.toDF(id_col, f"sketch_{id_col}"), id_col, "inner")
    closest = F.min(struct("distance", "b"))["b"].alias("b")
    return _coalesce_and_store(
        _prune_candidate_pairs(pairs, config).groupBy("a").agg(closest), "spokes"
    )


def _filter_mixed_buckets(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the members that share a bucket with another cluster.

    ``neighbourhood`` is the smallest cluster ID across those buckets.
    """
    singleton_defaults = {
        "class_id": coalesce("class_id", "doc_id"),
        "class_size": fill_null("class_size", 1),
    }
    labelled = _coalesce_and_store(
        members.join(clusters, "doc_id", "left").withColumns(singleton_defaults),
        "labelled",
    )
    bucketed = _explode_buckets(labelled).select(
        "bucket", "doc_id", "class_id", "class_size"
    )
    buckets = bucketed.groupBy("bucket").agg(F.min("class_id"), F.max("class_id"))
    mixed_buckets = (
        buckets.toDF("bucket", "least", "greatest")
        .filter("least != greatest")
        .drop("greatest")
    )
    grouped = join_derived(bucketed, mixed_buckets, "bucket", "inner").groupBy(
        "doc_id", "class_id", "class_size"
    )
    return grouped.agg(F.min("least").alias("neighbourhood"))


def _with_shingles(
    docs: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add a ``shingles`` column to ``members``, whose existing columns must all be of type long."""
    columns = members.columns

    def append_shingles(block: pa.Table) -> pa.Table:
        sets = _shingle_sets(block["text"], config.shingle_words)
        column = blocks.to_list_array(
            np.concatenate(sets), blocks.offsets(list(map(len, sets)))
        )
        return block.select(columns).append_column("shingles", column)

    schema = ", ".join([*(f"{name} long" for name in columns), "shingles array<long>"])
    return blocks.map_blocks(
        join_derived(docs, members, "doc_id", "inner"), append_shingles, schema
    )


def _prune_candidate_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Filter pairs by set size and bitmap, adding ``distance``, a lower bound on their symmetric difference."""
    bitmap_xor = zip_with(
        "sketch_a.bitmap", "sketch_b.bitmap", lambda a, b: a.bitwiseXOR(b)
    )
    hamming_distance = aggregate(
        bitmap_xor, lit(0), lambda acc, bits: acc + bit_count(bits)
    )
    size_a = col("sketch_a.n_shingles")
    size_b = col("sketch_b.n_shingles")
    distance = greatest(hamming_distance, F.abs(size_a - size_b))
    min_percent = config.min_percent
    is_candidate = (100 + min_percent) * distance <= (100 - min_percent) * (
        size_a + size_b
    )
    return pairs.filter(is_candidate).select("a", "b", distance.alias("distance"))


def _verify_candidate_pairs(
    docs: DataFrame, pairs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose full shingle sets meet the Jaccard threshold. Only candidate texts are shuffled."""

    def verify_block(block: pa.Table) -> pa.Table:
        sets = (
            _shingle_sets(block[text_col], config.shingle_words)
            for text_col in text_cols
        )
        return block.select(["a", "b"]).filter(
            [meets_jaccard_threshold(a, b, min_percent) for a, b in zip(*sets)]
        )

    text_cols = ["text_a", "text_b"]
    min_percent = config.min_percent
    candidate_ids = pairs.select(explode(array("a", "b")).alias("doc_id")).distinct()
    candidate_texts = store(
        join_derived(docs, candidate_ids, "doc_id", "left_semi"), "candidate-texts"
    )
    for id_col, text_col in zip("ab", text_cols):
        pairs = lookup(pairs, candidate_texts.toDF(id_col, text_col), id_col, "inner")
    return _coalesce_and_store(
        blocks.map_blocks(pairs, verify_block, "a long, b long", text_cols), "links"
    )


def _label_components(edges: DataFrame) -> DataFrame:
    components = connected_components(edges)
    summary = components.groupBy("component").agg(
        F.min("vertex").alias("class_id"), count("*").alias("class_size")
    )
    labelled = lookup(components, summary, "component")
    return labelled.select(col("vertex").alias("doc_id"), "class_id", "class_size")


def _coalesce_and_store(df: DataFrame, name: str) -> DataFrame:
    return store(coalesce_for_write(df), name)
