"""Deduplicate repeated byte strings using merged Burrows-Wheeler transforms (BWTs).

Each shard of text is sorted once to build its BWT. Shards are merged by interleave refinement,
which also yields the longest common prefixes of adjacent suffixes (see :mod:`caregrid.llm.bwt`).
In an interval of suffixes that share ``width`` bytes, all but the earliest are duplicates.

A single BWT of the whole corpus would have to be merged in one task. The *windows* of ``width``
bytes are therefore first partitioned into bounded-size buckets, with equal windows co-located:

1. A window's *anchor* (its minimizer) is the smallest hash among its byte n-grams. A window whose
   anchor occurs only once cannot be a duplicate and is filtered out.
2. All windows with the same anchor share a partition key, ``home``, derived from one of the
   anchor's locations. The anchors of a copied passage resolve to the same keys, so the passage is
   shuffled as long contiguous segments.
3. A skewed key is salted into parts. Merging a part removes its own duplicates and leaves its
   earliest windows unresolved. Those are repartitioned, this time by the hash of the full window.

Hashes only control partitioning. Every removal comes from a suffix interval, so it is exact.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from caregrid.functions.columns import fill_null_array
from caregrid.functions.numbers import total
from caregrid.llm import blocks, bwt
from caregrid.llm.corpus import join_derived, deduplicate_documents, texts
from caregrid.operators.lineage import store, store_and_measure
from caregrid.operators.rows import union_all

WINDOW_BYTES = 100

_ANCHOR_BYTES = 32
# Maximum windows per hashed chunk of a text, per partition key region, and per shuffled segment.
_WINDOWS_PER_CHUNK = 2**18
_WINDOWS_PER_REGION = 768
_WINDOWS_PER_SEGMENT = 864
_SHARDS_PER_BUCKET = 8


def remove_repeated_bytes(
    docs: DataFrame, width: int = WINDOW_BYTES, bucket_bytes: int = 384 * 2**10
) -> DataFrame:
    """Apply :func:`deduplicate_documents`, then remove byte strings that also occur earlier.

    A byte of the UTF-8 text is removed if it lies in a window of ``width`` bytes that also starts
    in a document with a smaller id, or earlier in the same document, even if the two overlap.
    Comparisons always use the original input. The result has ``doc_id``, ``n_bytes``,
    ``n_removed``, the maximal ``removed`` ranges (end exclusive) and the ``kept`` bytes, which may
    split a multi-byte character. A null text has no bytes, and a text shorter than ``width`` is
    unchanged. Each merge processes about ``bucket_bytes`` of text.
    """
    docs = deduplicate_documents(texts(docs)).select(
        "doc_id", col("text").cast("binary")
    )
    repeats = find_repeated_ranges(docs, width, bucket_bytes)
    ranges = sort_array(collect_list(struct("start", "end"))).alias("ranges")
    with_ranges = join_derived(docs, repeats.groupBy("doc_id").agg(ranges), "doc_id")
    schema = (
        "doc_id long, n_bytes long, n_removed long, "
        "removed array<struct<start: int, end: int>>, kept binary"
    )
    return blocks.map_blocks(
        with_ranges.withColumn("ranges", fill_null_array("ranges")),
        _remove_byte_ranges,
        schema,
    )


def find_repeated_ranges(docs: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of repeats in binary texts. Ranges may overlap."""
    last_window = length("text") - width
    chunk_offsets = explode(
        sequence(lit(0), last_window, lit(_WINDOWS_PER_CHUNK))
    ).alias("base")
    chunk_text = substring("text", col("base") + 1, _WINDOWS_PER_CHUNK + width - 1)
    chunks = (
        docs.filter(last_window >= 0)
        .select("doc_id", chunk_offsets, "text")
        .withColumn("text", chunk_text)
    )

    repeat_dfs = []
    for iteration in itertools.count():
        segments = _find_candidate_segments(
            chunks, width, width if iteration else min(_ANCHOR_BYTES, width)
        )
        transforms = _shard_transforms(segments, bucket_bytes, iteration)
        merged = transforms.groupBy("bucket").applyInArrow(
            lambda shards: _resolve_bucket(shards, width),
            "doc_id long, start int, end int, text binary",
        )
        ranges, n_unresolved = store_and_measure(merged, "intervals", count("text"))
        repeat_dfs.append(ranges.filter(col("text").isNull()).drop("text"))
        if not n_unresolved:
            return union_all(repeat_dfs)
        chunks = ranges.dropna().select("doc_id", col("start").alias("base"), "text")


def _find_candidate_segments(
    chunks: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Return ``home``, ``doc_id``, ``start`` and ``text`` of window runs with repeated anchors."""

    def extract_segments(block: pa.Table) -> blocks.Columns:
        run_lists = block["runs"].combine_chunks()
        row_idx = run_lists.value_parent_indices().to_numpy()
        start, n_windows, partition_key = (
            field.to_numpy() for field in run_lists.flatten().flatten()
        )
        is_contiguous = (
            (np.diff(row_idx) == 0)
            & (np.diff(partition_key) == 0)
            & (np.diff(start) == n_windows[:-1])
        )
        first_runs = np.flatnonzero(np.append(True, ~is_contiguous))
        ends = start[first_runs] + np.add.reduceat(n_windows, first_runs)

        n_segments = -((start[first_runs] - ends) // _WINDOWS_PER_SEGMENT)
        run_idx = np.repeat(first_runs, n_segments)
        starts = start[run_idx] + _WINDOWS_PER_SEGMENT * blocks.concat_ranges(
            np.zeros_like(n_segments), n_segments
        )
        stops = (
            np.minimum(starts + _WINDOWS_PER_SEGMENT, np.repeat(ends, n_segments))
            + width
            - 1
        )
        chunk_texts = blocks.to_utf8_bytes(block["text"])
        return {
            "home": partition_key[run_idx],
            "doc_id": block["doc_id"].take(row_idx[run_idx]),
            "start": block["base"].to_numpy()[row_idx[run_idx]] + starts,
            "text": [
                chunk_texts[i][a:b]
                for i, a, b in np.c_[row_idx[run_idx], starts, stops].tolist()
            ],
        }

    schema = (
        "anchor long, doc_id long, base int, start int, n_windows int, n_anchors int"
    )
    anchor_runs = blocks.map_blocks(
        chunks,
        lambda block: _find_anchor_runs(block, width, anchor_bytes),
        schema,
        block_bytes=2**18,
    )
    runs = store(anchor_runs, "anchor-runs")
    region_id = shiftleft(xxhash64("doc_id", "base"), 10) + floor(
        col("start") / _WINDOWS_PER_REGION
    )
    anchors = runs.groupBy("anchor").agg(
        F.min(region_id).alias("home"), F.sum("n_anchors").alias("n")
    )
    keyed_runs = join_derived(
        runs, anchors.filter("n > 1").drop("n"), "anchor", "inner"
    )
    sorted_runs = sort_array(collect_list(struct("start", "n_windows", "home"))).alias(
        "runs"
    )
    join_keys = ["doc_id", "base"]
    candidates = join_derived(
        chunks, keyed_runs.groupBy(*join_keys).agg(sorted_runs), join_keys, "inner"
    )
    return blocks.map_blocks(
        candidates, extract_segments, "home long, doc_id long, start int, text binary"
    )


def _find_anchor_runs(block: pa.Table, width: int, anchor_bytes: int) -> blocks.Columns:
    """Find runs of windows that share an anchor. In periodic text, it recurs within the run."""
    chunks = blocks.to_utf8_bytes(block["text"])
    bounds = blocks.offsets(list(map(len, chunks)))
    ngram_hashes = blocks.rolling_byte_hashes(b"".join(chunks), anchor_bytes)
    anchors = blocks.sliding_min(ngram_hashes, width - anchor_bytes + 1)

    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    is_run_start[bounds[:-1]] = is_run_start[bounds[1:-1] - width + 1] = True
    run_starts = np.flatnonzero(is_run_start)
    anchor_repeats = np.flatnonzero(
        (ngram_hashes[: len(anchors)] == anchors)[:-1] & ~is_run_start[1:]
    )
    n_anchors = 1 + np.diff(
        np.searchsorted(anchor_repeats, run_starts), append=len(anchor_repeats)
    )

    row_idx = np.searchsorted(bounds, run_starts, "right") - 1
    within_chunk = run_starts + width <= bounds[row_idx + 1]
    columns = {
        "anchor": anchors[run_starts].view(np.int64),
        "doc_id": block["doc_id"].to_numpy()[row_idx],
        "base": block["base"].to_numpy()[row_idx],
        "start": run_starts - bounds[row_idx],
        "n_windows": np.diff(run_starts, append=len(anchors)),
        "n_anchors": n_anchors,
    }
    return {name: values[within_chunk] for name, values in columns.items()}


def _shard_transforms(stretches: DataFrame, bucket_bytes: int, seed: int) -> DataFrame:
    """Return one row per shard of each ``bucket``, with its BWT and its strings' source offsets."""

    def build_transform(shard: pa.Table) -> pa.Table:
        symbols, heads = bwt.transform(blocks.to_utf8_bytes(shard["text"]))
        origins = shard.select(["doc_id", "start", "length", "is_part"])
        strings = (
            origins.append_column("head", [heads]).to_struct_array().combine_chunks()
        )
        string_lists = pa.ListArray.from_arrays([0, len(heads)], strings)
        bucket = shard["bucket"][:1]
        return pa.table(
            {"bucket": bucket, "symbols": [symbols.tobytes()], "strings": string_lists}
        )

    with_length = stretches.withColumn("length", length("text"))
    stretches, n_bytes = store_and_measure(with_length, "stretches", total("length"))
    part_counts = stretches.groupBy("home").agg(
        ceil(F.sum("length") / bucket_bytes).alias("n_parts")
    )
    salt = xxhash64(lit(seed), "doc_id", "start")
    salted_key = xxhash64("home", pmod(salt, "n_parts"))
    bucketed = join_derived(
        stretches, part_counts.filter("n_parts > 1"), "home"
    ).withColumns(
        {
            "bucket": pmod(salted_key, lit(max(math.ceil(n_bytes / bucket_bytes), 1))),
            "shard": pmod(xxhash64(salt), lit(_SHARDS_PER_BUCKET)),
            "is_part": col("n_parts").isNotNull(),
        }
    )
    string_struct = (
        "struct<doc_id: long, start: int, length: int, is_part: boolean, head: int>"
    )
    schema = f"bucket long, symbols binary, strings array<{string_struct}>"
    output_schema = blocks.arrow_schema(schema)
    shards = bucketed.groupBy("bucket", "shard")
    return shards.applyInArrow(
        lambda shard: build_transform(shard).cast(output_schema), schema
    )


def _resolve_bucket(shards: pa.Table, width: int) -> pa.Table:
    """Return a bucket's repeated ranges (null ``text``) and unresolved ranges (with ``text``)."""
    string_lists = shards["strings"].combine_chunks()
    fields = (
        field.to_numpy(zero_copy_only=False)
        for field in string_lists.flatten().flatten()
    )
    doc_ids, starts, lengths, is_part, heads = fields
    symbols = (
        np.frombuffer(shard, np.uint8)
        for shard in blocks.to_utf8_bytes(shards["symbols"])
    )
    shard_heads = np.split(heads, np.cumsum(string_lists.value_lengths())[:-1])
    merged = bwt.MergedTransform(
        list(map(bwt.BurrowsWheelerTransform, symbols, shard_heads)), width
    )

    # With strings in corpus order, an interval's smallest suffix offset is its first occurrence.
    order = np.lexsort((starts, doc_ids))
    bounds = blocks.offsets(lengths[order] + 1)
    suffixes, text = merged.unwind(bounds[np.argsort(order)], lengths)
    interval_starts = np.flatnonzero(merged.common < width)
    is_repeat = np.ones(len(text), bool)
    is_repeat[np.minimum.reduceat(suffixes, interval_starts)] = False
    is_salted = np.zeros(len(text), bool)
    is_salted[
        blocks.concat_ranges(bounds[:-1], ((lengths - width + 1) * is_part)[order])
    ] = True

    def mask_to_ranges(window_mask: np.ndarray, with_text: bool) -> pa.Table:
        edges = np.flatnonzero(np.diff(window_mask, prepend=False))
        start, end = edges[::2], edges[1::2] + width - 1
        string_idx = np.searchsorted(bounds, start, "right") - 1
        shift = starts[order[string_idx]] - bounds[string_idx]
        range_texts = [
            text[a:b].tobytes() if with_text else None for a, b in zip(start, end)
        ]
        return pa.table(
            {
                "doc_id": doc_ids[order[string_idx]],
                "start": pa.array(start + shift, pa.int32()),
                "end": pa.array(end + shift, pa.int32()),
                "text": pa.array(range_texts, pa.binary()),
            }
        )

    return pa.concat_tables(
        [mask_to_ranges(is_repeat, False), mask_to_ranges(is_salted & ~is_repeat, True)]
    )


def _remove_byte_ranges(block: pa.Table) -> blocks.Columns:
    doc_texts = blocks.to_utf8_bytes(block["text"])
    doc_ranges = (
        [(r["start"], r["end"]) for r in ranges]
        for ranges in block["ranges"].to_pylist()
    )
    removed = list(map(blocks.merged_ranges, doc_ranges))
    cleaned_texts = [
        b"".join(blocks.slices_outside_ranges(text, ranges))
        for text, ranges in zip(doc_texts, removed)
    ]
    return {
        "doc_id": block["doc_id"],
        "n_bytes": list(map(len, doc_texts)),
        "n_removed": [
            len(text) - len(cleaned) for text, cleaned in zip(doc_texts, cleaned_texts)
        ],
        "removed": removed,
        "kept": cleaned_texts,
    }
