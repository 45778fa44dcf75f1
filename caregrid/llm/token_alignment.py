"""Align the tokens of two tokenizers to transfer labels or logits between models.

A text is split into *groups* at the byte offsets where both an A token and a B token end (see
:mod:`caregrid.llm.token_spans`). Every A token is *linked* to every B token in its group.
Link counts over a corpus show which B token ids correspond to each A token id.

Tokens outnumber words several times over, so each text's tokens are packed into one binary value
of little-endian 32-bit codes. Only id pair counts are shuffled, never the tokens themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft

from caregrid.llm import blocks
from caregrid.llm.corpus import texts
from caregrid.llm.token_spans import (
    Aligner,
    TokenizerPair,
    to_binary_array,
    to_buffer_and_offsets,
)
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store, store_and_measure

_ID_BITS = 21
_ID_MASK = 2**_ID_BITS - 1
_PAIR_MASK = 2 ** (2 * _ID_BITS) - 1
_SCORE_COLUMNS = ["n_links", "n_best", "count_sum"]


class _EncodedBlock(NamedTuple):
    """One tokenizer's codes for a block of texts, with the start offset of each text."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> _EncodedBlock:
        packed = blocks.to_utf8_bytes(column)
        bounds = blocks.offsets([len(codes) // 4 for codes in packed])
        return cls(np.frombuffer(b"".join(packed), "<i4"), bounds)

    def group_bounds(self) -> np.ndarray:
        """Return the start offset of each group, followed by the end offset of the last."""
        return np.append(0, np.flatnonzero((self.codes & 1).astype(bool)) + 1)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count for each distinct id within a group."""
        groups = blocks.offsets(self.codes & 1)[:-1]
        keys = np.sort(groups << _ID_BITS | self.codes >> 1)
        run_starts = np.flatnonzero(np.diff(keys, prepend=-1) > 0)
        keys = keys[run_starts]
        return (
            keys >> _ID_BITS,
            keys & _ID_MASK,
            np.diff(run_starts, append=len(groups)),
        )


def align(
    docs: DataFrame, tokenizer_pair: TokenizerPair, with_digest: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and the codes ``a`` and ``b`` for each row.

    A encodes the text with a leading space, while B adds that space itself. Special token strings
    are treated as plain text. A text has no tokens if it is null or empty, or if it does not
    round-trip through both tokenizers. Duplicate rows and null ids are preserved.

    ``with_digest`` adds ``groups_sha256``, the hash of the ids serialized as ``a1,a2|b1;a3|b2,b3``.
    It is empty for a text without tokens.
    """
    # Workers reuse a broadcast across tasks, so the aligner and its word cache are stored in it.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"files": tuple(tokenizer_pair)}
    )

    def align_block(block: pa.Table) -> blocks.Columns:
        if "aligner" not in broadcast_state.value:
            broadcast_state.value["aligner"] = Aligner(*broadcast_state.value["files"])
        aligned = broadcast_state.value["aligner"].align(
            blocks.to_utf8_bytes(block["text"])
        )
        a, b = (_EncodedBlock(*side) for side in aligned)
        return {
            "doc_id": block["doc_id"],
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(np.searchsorted(a.group_bounds(), a.bounds)),
            "a": to_binary_array(a.codes.astype("<i4"), 4 * a.bounds),
            "b": to_binary_array(b.codes.astype("<i4"), 4 * b.bounds),
        } | ({"groups_sha256": _compute_digests(a, b)} if with_digest else {})

    schema = "doc_id long, n_a long, n_b long, n_groups long, a binary, b binary"
    schema += ", groups_sha256 string" if with_digest else ""
    return blocks.map_blocks(texts(docs), align_block, schema, block_bytes=2 * 2**20)


def explode_token_groups(
    aligned: DataFrame, tokenizer_pair: TokenizerPair
) -> DataFrame:
    """Return one row per group: ``doc_id``, ``start``, ``end``, ``a_ids`` and ``b_ids``.

    Offsets are in bytes and include the added leading space. ``end`` is exclusive.
    """
    token_lengths = np.diff(
        to_buffer_and_offsets(Aligner(*tokenizer_pair).token_bytes[0])[1]
    )

    def explode_block(block: pa.Table) -> blocks.Columns:
        a = _EncodedBlock.of(block["a"])
        b = _EncodedBlock.of(block["b"])
        group_bounds = a.group_bounds()
        byte_offsets = blocks.offsets(token_lengths[a.codes >> 1])
        rows = np.searchsorted(a.bounds, group_bounds[:-1], "right") - 1
        return {
            "doc_id": block["doc_id"].take(rows),
            "start": byte_offsets[group_bounds[:-1]] - byte_offsets[a.bounds[rows]],
            "end": byte_offsets[group_bounds[1:]] - byte_offsets[a.bounds[rows]],
            "a_ids": blocks.to_list_array(a.codes >> 1, group_bounds),
            "b_ids": blocks.to_list_array(b.codes >> 1, b.group_bounds()),
        }

    schema = "doc_id long, start long, end long, a_ids array<int>, b_ids array<int>"
    return blocks.map_blocks(
        aligned.select("doc_id", "a", "b"), explode_block, schema, ["a", "b"]
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of rows containing each linked pair of ``a_id`` and ``b_id``.

    ``is_best`` flags the pair with the highest count for each ``a_id``, including ties.
    """

    def count_block_links(block: pa.Table) -> blocks.Columns:
        rows, pairs, _ = _extract_links(block)
        row_distinct_pairs = (
            blocks.sorted_distinct(rows << 2 * _ID_BITS | pairs) & _PAIR_MASK
        )
        pairs, counts = np.unique(row_distinct_pairs, return_counts=True)
        return {"a_id": pairs >> _ID_BITS, "b_id": pairs & _ID_MASK, "count": counts}

    schema = "a_id int, b_id int, count long"
    partial_counts = blocks.map_blocks(
        aligned.select("a", "b"), count_block_links, schema, ["a", "b"], 2 * 2**20
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    # Each window partition is bounded by B's vocabulary size.
    max_count = F.max("count").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", col("count") == max_count)


def score_links(aligned: DataFrame, max_broadcast_pairs: int = 2_000_000) -> DataFrame:
    """Replace each aligned row's codes with scores based on corpus-wide link frequency.

    ``n_links`` is the row's number of links, ``n_best`` is how many :func:`count_links` flags as
    best, and ``count_sum`` is the sum of the counts of all its links. The counts are broadcast if
    there are at most ``max_broadcast_pairs`` of them, and joined otherwise.
    """
    aligned = store(
        aligned.withColumn("row_no", monotonically_increasing_id()), "aligned"
    )
    pair_key = (shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")).alias(
        "pair"
    )
    keyed_counts = count_links(aligned).select(
        pair_key, "count", col("is_best").cast("long")
    )
    counts, n_pairs = store_and_measure(keyed_counts, "link-counts", F.count("*"))
    score_fn = _score_by_broadcast if n_pairs <= max_broadcast_pairs else _score_by_join
    return score_fn(aligned, counts).drop("row_no")


def _score_by_broadcast(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    pairs, *pair_stats = (column.to_numpy() for column in counts.toArrow().columns)
    broadcast_counts = aligned.sparkSession.sparkContext.broadcast(
        (pd.Index(pairs), *pair_stats)
    )
    other_fields = aligned.drop("a", "b").dtypes

    def score_block(block: pa.Table) -> blocks.Columns:
        index, count, is_best = broadcast_counts.value
        rows, pairs, n_links = _extract_links(block)
        indices = index.get_indexer(pairs)
        bounds = np.searchsorted(rows, np.arange(len(block) + 1))
        terms = n_links, n_links * is_best[indices], n_links * count[indices]
        sums = (np.diff(blocks.offsets(values)[bounds]) for values in terms)
        return {name: block[name] for name, _ in other_fields} | dict(
            zip(_SCORE_COLUMNS, sums)
        )

    schema = ", ".join(
        map(" ".join, [*other_fields, *((name, "long") for name in _SCORE_COLUMNS)])
    )
    return blocks.map_blocks(aligned, score_block, schema, ["a", "b"])


def _score_by_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    def sum_links(block: pa.Table) -> pa.Table:
        rows, pairs, n_links = _extract_links(block)
        links = pa.table(
            {"row_no": block["row_no"].take(rows), "pair": pairs, "times": n_links}
        )
        totals = links.group_by(["row_no", "pair"], use_threads=False).aggregate(
            [("times", "sum")]
        )
        return totals.rename_columns({"times_sum": "times"})

    links = blocks.map_blocks(
        aligned, sum_links, "row_no long, pair long, times long", ["a", "b"]
    )
    terms = col("times"), col("times") * col("is_best"), col("times") * col("count")
    sums = lookup(links, counts, "pair").groupBy("row_no").agg(*map(F.sum, terms))
    scored = aligned.drop("a", "b").join(
        sums.toDF("row_no", *_SCORE_COLUMNS), "row_no", "left"
    )
    return scored.fillna(0, _SCORE_COLUMNS)


def _extract_links(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, packed pair and link count for each distinct id pair within a group.

    Ids are deduplicated first, since a long run of one character can form a single group with many
    tokens but few distinct ids.
    """
    a = _EncodedBlock.of(block["a"])
    b = _EncodedBlock.of(block["b"])
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct(),
        b.distinct(),
    )
    b_ids_per_group = np.bincount(b_groups)
    n_matches = b_ids_per_group[a_groups]
    b_indices = blocks.concat_ranges(
        blocks.offsets(b_ids_per_group)[a_groups], n_matches
    )
    pairs = np.repeat(a_ids << _ID_BITS, n_matches) | b_ids[b_indices]

    row_offsets = np.searchsorted(a_groups, np.searchsorted(a.group_bounds(), a.bounds))
    rows = np.repeat(
        np.arange(len(block)), np.diff(blocks.offsets(n_matches)[row_offsets])
    )
    return rows, pairs, np.repeat(a_counts, n_matches) * b_counts[b_indices]


def _compute_digests(a: _EncodedBlock, b: _EncodedBlock) -> Sequence[str]:
    """Return the SHA-256 digest of each text's delimited token ids, serialized group by group."""
    group_sizes = np.stack([np.diff(side.group_bounds()) for side in (a, b)], axis=1)
    is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
    entries = np.empty(len(is_b), np.int32)
    entries[np.flatnonzero(~is_b)], entries[np.flatnonzero(is_b)] = (
        2 * a.codes,
        2 * b.codes + 1,
    )

    encoded = pa.array(entries).dictionary_encode()
    formatted = [
        b"%d%c" % (entry >> 2, b",,|;"[entry & 3])
        for entry in encoded.dictionary.to_pylist()
    ]
    buffer, starts = to_buffer_and_offsets(
        pa.array(formatted, pa.large_binary()).take(encoded.indices)
    )
    text_offsets = starts[a.bounds + b.bounds].tolist()
    return [
        hashlib.sha256(buffer[start : end - 1]).hexdigest() if start < end else ""
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
