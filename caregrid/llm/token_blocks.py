"""A pre-tokenized corpus for jobs that make multiple passes over the data.

Each block of documents stores its vocabulary, and its texts as ids into that vocabulary. Tokens are
64-bit hashes of ASCII-lowercased words, with an end marker after each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, monotonically_increasing_id

from caregrid.llm import blocks
from caregrid.llm.corpus import texts
from caregrid.llm.spelling_model import WORD_HASH_CONFIG
from caregrid.operators.lineage import store_and_measure

_END_MARKER = np.uint64(1)
_BLOCK_BYTES = 6 * 2**20


class TokenBlocks(NamedTuple):
    """A materialized table with one row per ``block`` id, and its block count."""

    rows: DataFrame
    n_blocks: int


def tokenize(
    docs: DataFrame | TokenBlocks, for_training: Column | bool = True
) -> TokenBlocks:
    """Split texts into words unless already tokenized. ``for_training`` flags the training rows."""
    if isinstance(docs, TokenBlocks):
        return docs

    def tokenize_block(block: pa.Table) -> blocks.Columns:
        normalized = (
            text.translate(WORD_HASH_CONFIG)
            for text in blocks.to_utf8_bytes(block["text"])
        )
        pieces = pc.split_pattern(pa.array(normalized, pa.binary()), b" ")
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        words = pieces.values.filter(is_word).dictionary_encode()
        vocab = pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary)
        return {
            "doc_ids": [block["doc_id"].to_pylist()],
            "for_training": [block["for_training"].fill_null(False).to_pylist()],
            "lengths": [np.diff(blocks.offsets(is_word)[pieces.offsets])],
            "words": [
                blocks.packed(
                    np.frombuffer(pc.binary_join(vocab, b" ")[0].as_py(), "u1")
                )
            ],
            "ids": [blocks.packed(words.indices.to_numpy())],
        }

    flagged_docs = texts(docs, lit(for_training).alias("for_training"))
    per_text_fields = (
        "doc_ids array<long>, for_training array<boolean>, lengths array<long>"
    )
    schema = f"{per_text_fields}, words binary, ids binary"
    tokenized = blocks.map_blocks(
        flagged_docs, tokenize_block, schema, block_bytes=_BLOCK_BYTES
    )
    with_block_ids = tokenized.withColumn("block", monotonically_increasing_id())
    return TokenBlocks(*store_and_measure(with_block_ids, "token-blocks", count("*")))


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of a :class:`TokenBlocks` partition, one dict at a time."""
    return (
        batch[row : row + 1].to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


class TokenStream:
    """A block's tokens as a single stream of ids. The end marker has the highest id.

    Each end marker also starts the next text, and the stream begins with an extra marker.
    """

    def __init__(self, block: dict, training_only: bool = False) -> None:
        self.words = blocks.unpack_array(block["words"], "u1").tobytes()
        self.hashes = np.append(
            blocks.hash_words([self.words], WORD_HASH_CONFIG).hashes, _END_MARKER
        )
        ids = blocks.unpack_array(block["ids"], "<i4")
        lengths = np.array(block["lengths"])
        if training_only:
            is_training = np.array(block["for_training"])
            ids = ids[np.repeat(is_training, lengths)]
            lengths = lengths[is_training]
        self.stream = np.insert(ids, blocks.offsets(lengths), len(self.hashes) - 1)
        self.per_text = lengths + 1

    def word_counts(self) -> np.ndarray:
        """Count the occurrences of each token id."""
        return np.bincount(self.stream[1:], minlength=len(self.hashes))

    def has_gram(self, order: int) -> np.ndarray | slice:
        """Select the tokens with enough context in their text to end an n-gram of this order."""
        if order <= 2:
            return slice(None)
        return (
            blocks.concat_ranges(np.zeros_like(self.per_text), self.per_text)
            >= order - 2
        )

    def halves(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each n-gram's context (all but the last token) and suffix (all but the first).

        Order 1 has one entry per id. Higher orders have one entry per token that ends an n-gram.
        """
        context = np.zeros_like(self.hashes)
        suffix = self.hashes
        if order == 1:
            return context, suffix
        suffix = blocks.combine_hashes(context, suffix).take(self.stream)
        for _ in range(order - 2):
            suffix = blocks.combine_hashes(np.roll(suffix, 1), suffix)
        ends_ngram = self.has_gram(order)
        return suffix[:-1][ends_ngram], suffix[1:][ends_ngram]

    def grams(self, order: int) -> np.ndarray:
        """Return the full n-gram hash for each entry of :meth:`halves`."""
        return blocks.combine_hashes(*self.halves(order))

    def per_token(self, order: int, figures: np.ndarray) -> np.ndarray:
        """Map values aligned with :meth:`grams` to tokens, using zero where no n-gram ends."""
        if order == 1:
            return figures.take(self.stream[1:])
        token_values = np.zeros(len(self.stream) - 1, figures.dtype)
        token_values[self.has_gram(order)] = figures
        return token_values
