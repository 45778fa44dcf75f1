"""Executor-side logic for finding the token boundaries shared by two tokenizers.

Both libraries report a span for each token, which gives coarse boundaries. These are imprecise
inside a multi-byte character: ``tokenizers`` assigns the whole character to each of its tokens,
and ``sentencepiece`` assigns it to the last byte-fallback token. Such boundaries are refined
using the decoded byte length of each token.

A token is stored as a *code*: twice its id, plus one if it ends a group.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from caregrid.errors import CaregridError
from caregrid.llm.blocks import to_list_array, offsets

_SPACE_MARK = "▁"
_WHITE_SPACE = tuple(
    c.encode() for c in map(chr, range(0x3001)) if c.isspace() or c == "\u180e"
)
# Prepended before encoding, so that words need not start with the space that B adds.
_DUMMY_PREFIX = b" a"
_WORD_BATCH_SIZE = 256
_REMEMBERED_WORDS = 1_000_000
_CODES_TYPE = pa.list_(pa.int32())


class TokenizerPair(NamedTuple):
    """Serialized tokenizers: A is a ``tokenizers`` byte-level BPE, B a ``sentencepiece`` model."""

    a_json: str
    b_model: bytes

    @classmethod
    def load(
        cls, a_file: str | None = None, b_file: str | None = None
    ) -> TokenizerPair:
        """Load the tokenizer files, by default from the ``TOKENIZER_DIR`` directory.

        Neither tokenizer may merge the end of a word with the whitespace that follows it.
        """
        a_file = a_file or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
        b_file = b_file or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
        pair = cls(Path(a_file).read_text("utf-8"), Path(b_file).read_bytes())
        pre_tokenizer = json.loads(pair.a_json)["pre_tokenizer"] or {}
        b = sentencepiece.SentencePieceProcessor(model_proto=pair.b_model)
        pieces = (
            b.id_to_piece(i).replace(_SPACE_MARK, " ") for i in range(b.vocab_size())
        )
        splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if not splits_words or any(re.search(r"\S[ \n]", piece) for piece in pieces):
            raise CaregridError(f"{a_file} and {b_file} must both keep words apart")
        return pair


class Aligner:
    """Aligns texts word by word, using a bounded LRU cache of encoded words."""

    def __init__(self, a_json: str, b_model: bytes) -> None:
        self._a = tokenizers.Tokenizer.from_str(a_json)
        self._a.encode_special_tokens = True
        self._a.post_processor = tokenizers.processors.ByteLevel(trim_offsets=False)
        self._a.no_truncation()
        self._b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self._is_fallback = np.array(
            [self._b.is_byte(i) for i in range(self._b.vocab_size())]
        )
        self.token_bytes = _decode_byte_level_vocab(
            self._a
        ), _decode_sentencepiece_vocab(self._b)
        self._known = self._encoded([])

    def align(self, texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Encode each text with a leading space, returning codes and per-text offsets for A and B.

        A text has no codes if it is empty or does not round-trip through both tokenizers.
        """
        words, bounds = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        word_codes = self._entries(dict_encoded.dictionary)
        a, b = (
            word_codes[side].combine_chunks().take(dict_encoded.indices)
            for side in "ab"
        )
        n_failed_words = np.diff(offsets(a.value_lengths().to_numpy() == 0)[bounds])
        if n_failed_words.any():
            in_valid_text = np.repeat(n_failed_words == 0, np.diff(bounds))
            a, b = a.filter(in_valid_text), b.filter(in_valid_text)
            bounds = offsets(in_valid_text)[bounds]
        return [
            (side.values.to_numpy(), side.offsets.to_numpy()[bounds]) for side in (a, b)
        ]

    def _entries(self, words: pa.Array) -> pa.Table:
        """Look up or encode distinct words. A full cache evicts the least recently used."""
        word_indices = pc.index_in(self._known["word"], words)
        is_hit = word_indices.is_valid()
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._encoded(words.take(miss_indices).to_pylist())
        entries = pa.concat_tables(
            [self._known.filter(is_hit), new_entries]
        ).combine_chunks()
        unused_entries = self._known.filter(pc.invert(is_hit))
        self._known = pa.concat_tables([entries, unused_entries])[:_REMEMBERED_WORDS]
        return entries.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _encoded(self, words: Sequence[bytes]) -> pa.Table:
        """Encode words in concatenated batches. A word ending in whitespace must end its batch."""
        forced_splits = (
            i + 1 for i, word in enumerate(words) if word.endswith(_WHITE_SPACE)
        )
        bounds = sorted(
            {*range(0, len(words), _WORD_BATCH_SIZE), *forced_splits, len(words)}
        )
        batches = [
            self._joined(words[start:end]) for start, end in zip(bounds, bounds[1:])
        ]
        codes = (
            pa.chunked_array([batch[side] for batch in batches], _CODES_TYPE)
            for side in (0, 1)
        )
        return pa.table(
            [pa.array(words, pa.large_binary()), *codes], ["word", "a", "b"]
        )

    def _joined(self, words: Sequence[bytes]) -> list[pa.ListArray]:
        """Return each word's A and B codes, both empty if either tokenizer alters the word."""
        data = b"".join([_DUMMY_PREFIX, *words])
        text = data.decode(errors="replace")
        spans = self._a_spans(text), self._b_spans(text)
        decoded = [
            vocab.take(ids) for vocab, (ids, _, _) in zip(self.token_bytes, spans)
        ]
        if any(
            to_buffer_and_offsets(tokens)[0].tobytes() != data for tokens in decoded
        ):
            if len(words) == 1:
                return [pa.array([[]], _CODES_TYPE)] * 2
            halves = map(
                self._joined, (words[: len(words) // 2], words[len(words) // 2 :])
            )
            return list(map(pa.concat_arrays, zip(*halves)))

        token_ends = [
            _refine_end_offsets(*span[1:], to_buffer_and_offsets(t)[1])
            for span, t in zip(spans, decoded)
        ]
        end_counts = np.bincount(np.concatenate(token_ends))
        word_ends = len(_DUMMY_PREFIX) + offsets(list(map(len, words)))
        return [
            to_list_array(
                2 * ids + (end_counts[ends] == 2),
                np.searchsorted(ends, word_ends, "right"),
            )
            for (ids, _, _), ends in zip(spans, token_ends)
        ]

    def _a_spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return A's ids, coarse end offsets in bytes and a mask of tokens ending mid-character."""
        encoding = self._a.encode(text, add_special_tokens=False)
        starts, ends = (np.array(side) for side in zip(*encoding.offsets))
        data = np.frombuffer(text.encode() + b" ", np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        ends_mid_character = np.append(starts[1:] < ends[:-1], False)
        return (
            np.array(encoding.ids, np.int32),
            character_starts[ends],
            ends_mid_character,
        )

    def _b_spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return B's ids, coarse end offsets in bytes and a mask of byte-fallback tokens."""
        pieces = list(self._b.encode(text[1:], out_type="proto").pieces)
        ids = np.array([piece.id for piece in pieces], np.int32)
        return (
            ids,
            1 + np.array([piece.end for piece in pieces]),
            self._is_fallback[ids],
        )


def to_buffer_and_offsets(values: pa.LargeBinaryArray) -> tuple[memoryview, np.ndarray]:
    """Return the contiguous data buffer and value offsets of a newly built (unsliced) array."""
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(values) + 1)
    return memoryview(data)[: bounds[-1]], bounds


def to_binary_array(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Wrap ``data`` in a zero-copy binary array, split at the given byte offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _refine_end_offsets(
    coarse_ends: np.ndarray, is_inexact: np.ndarray, decoded: np.ndarray
) -> np.ndarray:
    """Recompute each inexact end offset as the last exact one plus the bytes decoded since."""
    last_exact = np.maximum.accumulate(
        np.where(is_inexact, 0, np.arange(1, len(coarse_ends) + 1))
    )
    return np.append(0, coarse_ends)[last_exact] + decoded[1:] - decoded[last_exact]


def _split_words(texts: Sequence[bytes]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Split space-prefixed texts at each space or newline that follows non-whitespace."""
    padding = bytes(3)
    data = b" ".join([padding, *filter(None, texts)])
    text_starts = len(padding) + offsets([len(text) + bool(text) for text in texts])
    values = np.frombuffer(data, np.uint8)
    is_boundary = np.append((values == ord(" ")) | (values == ord("\n")), False)

    space_offsets = np.flatnonzero(is_boundary)
    byte_windows = np.ndarray(len(data) - len(padding), ">u4", data, strides=(1,))
    preceding_bytes = byte_windows[space_offsets - len(padding)] >> 8
    for size in (1, 2, 3):
        whitespace = [
            int.from_bytes(space) for space in _WHITE_SPACE if len(space) == size
        ]
        is_boundary[
            space_offsets[np.isin(preceding_bytes & (256**size - 1), whitespace)]
        ] = False
    is_boundary[text_starts] = True
    word_bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_bounds), np.searchsorted(word_bounds, text_starts)


def _decode_byte_level_vocab(tokenizer: tokenizers.Tokenizer) -> pa.LargeBinaryArray:
    """Decode each token to bytes. Printable bytes map to themselves; the rest start at U+0100."""
    alphabet = set(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    char_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), start=256)
    )
    tokens = (tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size()))
    decoded = [
        token.translate(char_to_byte).encode("latin-1", "replace") for token in tokens
    ]
    return pa.array(decoded, pa.large_binary())


def _decode_sentencepiece_vocab(
    model: sentencepiece.SentencePieceProcessor,
) -> pa.LargeBinaryArray:
    def decode_piece(piece_id: int) -> bytes:
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace(_SPACE_MARK, " ").encode()

    return pa.array(map(decode_piece, range(model.vocab_size())), pa.large_binary())
