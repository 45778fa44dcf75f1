"""Executor-side construction and merging of Burrows-Wheeler transforms (BWTs) for small shards.

A *row* is a suffix, identified by its index in sorted order. Every string ends with a unique
sentinel that sorts before any byte, so the first rows are the empty suffixes and no match extends
past the end of a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from caregrid.llm.blocks import offsets


class BurrowsWheelerTransform(NamedTuple):
    """The byte preceding each row's suffix, omitting ``heads`` (the rows of the full strings)."""

    symbols: np.ndarray
    heads: np.ndarray


def transform(strings: Sequence[bytes]) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard (at most two million bytes) by generalized prefix doubling."""
    bounds = offsets([len(string) + 1 for string in strings])
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    n_rows = len(text)
    row_bits = len(text).bit_length()
    if 3 * row_bits > 64:
        raise ValueError(f"a shard of {n_rows} bytes is too large to sort")
    ranks = text + np.uint64(len(strings))
    ranks[bounds[1:] - 1] = np.arange(len(strings))

    # Each sort key packs as many consecutive prefix ranks as fit, followed by the suffix offset.
    starts = np.arange(n_rows, dtype=np.uint64)
    depth = 1
    max_rank = len(strings) + 255
    while depth == 1 or max_rank < n_rows - 1:
        n_packed = (64 - row_bits) // max_rank.bit_length()
        keys = ranks.copy()
        for offset in range(depth, min(n_packed * depth, n_rows), depth):
            keys <<= max_rank.bit_length()
            keys[:-offset] |= ranks[offset:]
        keys = np.sort(keys << row_bits | starts)
        suffixes = (keys & (2**row_bits - 1)).view(np.int64)
        new_ranks = _dense_rank(keys >> row_bits)
        ranks[suffixes] = new_ranks
        depth = n_packed * depth
        max_rank = int(new_ranks[-1])

    heads = ranks[bounds[:-1]].astype(np.int32)
    return BurrowsWheelerTransform(np.delete(text[suffixes - 1], heads), heads)


class MergedTransform:
    """A merge of several BWTs, with rows sorted by at least their first ``depth`` bytes.

    Rows are numbered consecutively across shards. ``interleave`` lists them in merged order, and
    ``common`` is the longest common prefix (LCP) array for that order, capped at ``depth``.

    The interleave is initialized from each row's first byte and refined iteratively (Holt and
    McMillan, Bioinformatics 2014). Each block of tied rows is split by the block ids of their
    successor rows. The successor mapping is composed with itself, so each pass doubles the depth.
    Row order within a shard never changes, so a pass only merges runs that are already sorted.
    The pass that separates two rows bounds their LCP (Egidi and Manzini, SPIRE 2017).
    """

    def __init__(self, shards: Sequence[BurrowsWheelerTransform], depth: int) -> None:
        self._link(shards)
        block_ids = self._first_symbols
        successors = self._following
        passes = []
        while not passes or 2 ** len(passes) < depth:
            passes.append((block_ids, successors))
            keys = block_ids.astype(np.int64) << 32 | block_ids.take(successors)
            self.interleave = np.argsort(keys, kind="mergesort")
            merged_block_ids = _dense_rank(keys.take(self.interleave))
            block_ids = np.empty_like(block_ids)
            successors = successors.take(successors)
            block_ids[self.interleave] = merged_block_ids

        boundaries = np.flatnonzero(merged_block_ids[1:] != merged_block_ids[:-1])
        left = self.interleave[boundaries]
        right = self.interleave[boundaries + 1]
        lcp = np.zeros(len(boundaries), np.int32)
        for level, (block_ids, successors) in reversed(list(enumerate(passes))):
            tied = np.flatnonzero(block_ids.take(left) == block_ids.take(right))
            lcp[tied] += 2**level
            left[tied], right[tied] = successors.take(left[tied]), successors.take(
                right[tied]
            )
        self.common = np.full(len(block_ids), depth, np.int32)
        self.common[0], self.common[boundaries + 1] = 0, np.minimum(lcp, depth)

    def unwind(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Recover the suffix array and text, with sentinel-terminated strings placed at ``starts``."""
        longest_first = np.argsort(-lengths)
        rows = self._heads[longest_first]
        starts = starts[longest_first]
        n_active = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max() + 1), "right"
        )
        positions = np.empty(len(self._following), np.int64)
        for offset, n_strings in enumerate(n_active.tolist()):
            rows = rows[:n_strings]
            positions.put(rows, starts[:n_strings] + offset)
            rows = self._following.take(rows)
        text = np.empty(len(positions), np.uint8)
        text[positions] = self._first_symbols - len(lengths)
        return positions.take(self.interleave), text

    def _link(self, shards: Sequence[BurrowsWheelerTransform]) -> None:
        """Compute each row's first symbol and successor row (the inverse LF mapping)."""
        row_bounds = offsets(
            [len(shard.symbols) + len(shard.heads) for shard in shards]
        )
        sentinel_bounds = offsets([len(shard.heads) for shard in shards])
        first_symbols, successors, heads = [], [], []
        for i, shard in enumerate(shards):
            rows = np.arange(*row_bounds[i : i + 2], dtype=np.int32)
            symbol_order = np.argsort(shard.symbols, kind="stable")
            sentinels = np.arange(*sentinel_bounds[i : i + 2])
            first_symbols += (
                sentinels,
                shard.symbols[symbol_order] + sentinel_bounds[-1],
            )
            successors += (
                rows[: len(shard.heads)],
                np.delete(rows, shard.heads)[symbol_order],
            )
            heads.append(rows[shard.heads])
        self._first_symbols = np.concatenate(first_symbols, dtype=np.int32)
        self._following, self._heads = np.concatenate(successors), np.concatenate(heads)


def _dense_rank(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each element of a sorted array."""
    ranks = np.zeros(len(sorted_values), np.int32)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=ranks[1:])
    return ranks.cumsum(out=ranks)
