"""Byte-level BPE encoding and decoding.

Encoding is vectorized across words. Each task collects the distinct words in a block of several
megabytes and indexes every adjacent token pair by the merge that applies to it. Merges are then
applied in rank order, each at all of its positions at once, and only the pairs next to a merged
position are reindexed. No shuffle is required, and the cost per word is linear rather than
quadratic in its length.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from caregrid.errors import LayoutError
from caregrid.llm.blocks import Columns, to_list_array, map_blocks, offsets
from caregrid.llm.corpus import texts
from caregrid.llm.split_pattern import SplitPattern, pinned

# GPT-2 pre-tokenization pattern, which splits text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary with each token's bytes and the id pair merged to form it (-1 for one byte)."""

    tokens: pa.LargeBinaryArray
    parts: np.ndarray
    byte_ids: np.ndarray
    pattern: SplitPattern


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a ``.tiktoken`` ranks file, defaulting to ``RANKS_FILE`` in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return vocabulary_from_ranks(ranks, pattern)


def vocabulary_from_ranks(
    ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Reconstruct the merges from token ranks, raising ``LayoutError`` if no merge order fits."""
    tokens = sorted(ranks, key=ranks.get)
    single_bytes = [bytes([value]) for value in range(256)]
    if (
        sorted(ranks.values()) != list(range(len(tokens)))
        or set(single_bytes) - ranks.keys()
    ):
        raise LayoutError("ranks must count up from 0 and include every single byte")
    parts = [
        _find_last_merge(token, ranks) if len(token) > 1 else (-1, -1)
        for token in tokens
    ]
    byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
    token_bytes = pa.array(tokens, pa.large_binary())
    return Vocabulary(token_bytes, np.array(parts), byte_ids, pinned(pattern))


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    token_rank = ranks[token]
    pieces = [bytes([value]) for value in token]
    while len(pieces) > 2:
        pairs = enumerate(itertools.pairwise(pieces))
        rank, i = min(
            (ranks.get(left + right, token_rank), i) for i, (left, right) in pairs
        )
        if rank >= token_rank:
            raise LayoutError(
                f"token {token_rank} is not a merge of two tokens of lower rank"
            )
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return ranks[pieces[0]], ranks[pieces[1]]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates and null ids.

    Null or empty text produces no tokens. Special tokens are not recognized and are encoded as
    ordinary text. If a merge matches at overlapping positions, the leftmost takes precedence.
    ``with_decoded`` adds a ``decoded`` column with the decoded bytes for round-trip validation.
    """

    def encode_block(block: pa.Table) -> Columns:
        token_ids = _encoded(block["text"].to_pylist(), vocabulary)
        extra_cols = (
            {"decoded": _decode_tokens(token_ids, vocabulary)} if with_decoded else {}
        )
        return {"doc_id": block["doc_id"], "token_ids": token_ids, **extra_cols}

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_blocks(texts(docs), encode_block, schema, block_bytes=_BLOCK_BYTES)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` for every row.

    The output is binary because a token sequence may end mid-character. A null array, or one
    containing a null, decodes to null. An out-of-vocabulary id raises an error.
    """

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoded = _decode_tokens(batch["token_ids"], vocabulary)
        return pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    typed_df = encoded_df.selectExpr(
        "CAST(doc_id AS long)", "CAST(token_ids AS array<int>)"
    )
    return typed_df.mapInArrow(
        lambda batches: map(decode_batch, batches), "doc_id long, decoded binary"
    )


def _encoded(block: Sequence[str], vocabulary: Vocabulary) -> pa.ListArray:
    split = vocabulary.pattern.split
    word_to_id = defaultdict(itertools.count().__next__)
    word_ids = [
        np.fromiter(map(word_to_id.__getitem__, split(text)), np.int32)
        for text in block
    ]
    tokens_by_word = _MergeState(
        [word.encode() for word in word_to_id], vocabulary
    ).run()
    ordered_tokens = tokens_by_word.take(np.concatenate(word_ids))
    bounds = ordered_tokens.offsets.take(offsets([len(ids) for ids in word_ids]))
    return pa.ListArray.from_arrays(bounds, ordered_tokens.values)


def _decode_tokens(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    bounds = pa.array(
        offsets(token_ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    token_bytes = vocabulary.tokens.take(token_ids.flatten())
    pieces = pa.ListArray.from_arrays(bounds, token_bytes, mask=token_ids.is_null())
    return pc.binary_join(pieces, pa.scalar(b"", token_bytes.type)).cast(pa.binary())


class _MergeState:
    """A doubly linked list of all words' tokens, with an inverted index from merge to positions.

    A position is a byte offset and identifies the pair starting there. The sentinel id ``blank``
    is never merged; it separates words and marks positions consumed by a merge. Stale index
    entries are not removed eagerly, but are filtered out when their merge is applied.
    """

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary) -> None:
        self.parts = vocabulary.parts
        self.blank = len(self.parts)
        self.merged_ids = np.flatnonzero(self.parts[:, 0] >= 0)
        self.merges = pd.Index(self._pair_keys(*self.parts[self.merged_ids].T))

        self.gaps = offsets([len(word) + 1 for word in words])
        self.token = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self.token[self.gaps] = self.blank
        positions = np.arange(len(self.token), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1

        self.postings: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._index(positions[:-1])

    def run(self) -> pa.ListArray:
        """Apply the merges, lowest rank first, and return the token ids of each word."""
        while self.due:
            rank = heapq.heappop(self.due)
            self._merge(rank, np.concatenate(self.postings.pop(rank)))
        token_positions = np.flatnonzero(self.token != self.blank)
        return to_list_array(
            self.token[token_positions], np.searchsorted(token_positions, self.gaps)
        )

    def _merge(self, rank: int, pos: np.ndarray) -> None:
        left, right = self.parts[rank]
        pos = pos[(self.token[pos] == left) & (self.token[self.after[pos]] == right)]
        if not len(pos):
            return
        if left == right:
            pos = self._every_other(np.unique(pos))
        right_pos = self.after[pos]
        self.token[pos], self.token[right_pos] = rank, self.blank
        self.after[pos] = self.after[right_pos]
        self.before[self.after[pos]] = pos
        self._index(np.concatenate([self.before[pos], pos]))

    def _every_other(self, pos: np.ndarray) -> np.ndarray:
        """Resolve overlaps in runs of equal tokens by keeping every other pair, from the first."""
        indices = np.arange(len(pos))
        is_run_start = np.concatenate([[True], self.after[pos[:-1]] != pos[1:]])
        return pos[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    def _index(self, pos: np.ndarray) -> None:
        merge_idx = self.merges.get_indexer(
            self._pair_keys(self.token[pos], self.token[self.after[pos]])
        )
        has_merge = merge_idx >= 0
        entries = np.sort(self.merged_ids[merge_idx[has_merge]] << 32 | pos[has_merge])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.postings:
                heapq.heappush(self.due, rank)
            self.postings.setdefault(rank, []).append(positions[start:end])

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.blank + 1) + right
