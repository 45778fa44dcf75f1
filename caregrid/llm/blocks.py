"""Executor-side text utilities: size-bounded Arrow blocks and 64-bit word hashing."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# Estimated per-row overhead on top of the text size, so blocks of very short texts stay small too.
_ROW_OVERHEAD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
# Hashing uses ten times the input size in memory, so texts are processed in small batches.
_TEXT_BATCH_SIZE = 128


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.Table], Columns | pa.Table],
    schema: str,
    size_cols: Sequence[str] = ("text",),
    block_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``func`` to each partition in blocks of about ``block_bytes`` of ``size_cols`` data.

    Memory usage then depends on the block size or the longest text, not on the number of rows in
    Spark's Arrow batches. ``func`` must return the columns of ``schema``, keyed by name.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches, size_cols, block_bytes):
            yield from pa.table(func(block), output_schema).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Release unused Arrow memory after a task, since the worker stays alive and is often idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size_cols: Sequence[str], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup record batches into blocks of about ``block_bytes``, measured on ``size_cols``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in size_cols
        )
        start = 0
        for end, size in enumerate(sizes.tolist(), start=1):
            remaining_bytes -= size + _ROW_OVERHEAD_BYTES
            if remaining_bytes <= 0:
                yield pa.Table.from_batches([*pending, batch[start:end]])
                pending = []
                remaining_bytes = block_bytes
                start = end
        if start < len(batch):
            pending.append(batch[start:])
    if pending:
        yield pa.Table.from_batches(pending)


def to_utf8_bytes(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """Convert a string column to a list of UTF-8 bytes, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def build_translation_table(
    fold_case: bool, separators: str = string.whitespace
) -> bytes:
    """Build a :func:`hash_words` table mapping ASCII separators to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


class Words(NamedTuple):
    """Word hashes for a batch of texts; text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.bounds[:-1], n_windows
        )


def hash_words(texts: Sequence[bytes], table: bytes) -> Words:
    """Tokenize with a :func:`build_translation_table` table and hash each word in 8-byte chunks."""
    starts = range(0, max(len(texts), 1), _TEXT_BATCH_SIZE)
    batches = [
        _hash_word_batch(texts[start : start + _TEXT_BATCH_SIZE], table)
        for start in starts
    ]
    counts = np.concatenate([batch.counts for batch in batches])
    return Words(np.concatenate([batch.hashes for batch in batches]), offsets(counts))


def _hash_word_batch(texts: Sequence[bytes], table: bytes) -> Words:
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = combine_hashes(lengths.view(np.uint64), prefixes)
    long_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[long_words] - offset
        chunk = (
            uint64_view[starts[long_words] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_words] = combine_hashes(hashes[long_words], chunk)
        long_words = long_words[remaining > 8]
    for i in long_words:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])

    text_starts = offsets([len(text) + 1 for text in texts])
    return Words(hashes, np.searchsorted(starts, text_starts))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window ``hashes[i:i + width]``."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return _splitmix64_mix(window_hashes)


def rolling_byte_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash every full sliding window ``data[i:i + width]``."""
    current_width = min(width, 8)
    uint64_view = np.ndarray(
        len(data) - current_width + 1, "<u8", data + bytes(8), strides=(1,)
    )
    hashes = uint64_view & _LOW_BYTE_MASKS[current_width]
    while current_width < width:
        step = min(current_width, width - current_width)
        mixed = hashes[:-step] * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(23 + current_width.bit_length())
        hashes = np.add(mixed, hashes[step:], out=mixed)
        current_width = current_width + step
    return _splitmix64_mix(hashes)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every full sliding window ``values[i:i + width]``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two uint64 arrays element-wise into order-sensitive hashes."""
    return _splitmix64_mix(first * _HASH_MULTIPLIER + second)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def merged_ranges(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent (start, end) ranges and return them in sorted order."""
    merged = []
    for start, end in sorted(pairs):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def slices_outside_ranges(
    items: Sequence, pairs: Sequence[tuple[int, int]]
) -> list[Sequence]:
    """Return the slices of ``items`` not covered by ``pairs``, the output of :func:`merged_ranges`."""
    bounds = [0, *(bound for pair in pairs for bound in pair), len(items)]
    return [
        items[start:end] for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def argsort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort unsigned hashes and the start offset of each run of equal hashes.

    Packing the index into the low bits and sorting is several times faster than ``argsort``.
    """
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits
    keys <<= index_bits
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= 2**index_bits - 1
    order = keys.view(np.int64)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = np.argsort(sorted_hashes, kind="stable")
        order = order.take(correction)
        sorted_hashes = sorted_hashes.take(correction)
    return order, np.flatnonzero(
        np.append(len(hashes) > 0, sorted_hashes[1:] != sorted_hashes[:-1])
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is faster than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose ``i``-th element is ``values[bounds[i]:bounds[i + 1]]``."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), signed)


def packed(values: np.ndarray) -> bytes:
    """Compress a numeric array. Integers are byte-shuffled first, since high bytes are mostly 0."""
    width = values.itemsize if values.dtype.kind != "f" else 1
    planes = values.view(np.uint8).reshape(-1, width).T
    return values.nbytes.to_bytes(8) + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unpack_array(data: bytes, dtype: str) -> np.ndarray:
    """Decompress an array serialized by :func:`packed`."""
    planes = np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd"), np.uint8
    )
    width = np.dtype(dtype).itemsize if np.dtype(dtype).kind != "f" else 1
    return np.stack(planes.reshape(width, -1), axis=1).ravel().view(dtype)


def flattened(column: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(column).to_numpy()
