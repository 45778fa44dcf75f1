"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from caregrid.errors import LayoutError
from caregrid.llm import bpe, queries
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    prose,
    sha256,
)
from tests.support import rows, table

RNG = random.Random(2)
TEXTS = [
    "Hello, world! It's 2024; they've DONE'S  it\n\n\n  twice.\t ",
    "aaaaaaa ======= 0000000 abababab ....... !!!!!",
    "<|endoftext|> naïve 你好，世界 🙂🙂 \x00\x1c\x1f\x85\xa0\u2028\ufeff ½ Ⅷ",
    *("".join(RNG.choices("ab e\n'st1é.=-", k=300)) for _ in range(40)),
    "".join(map(chr, range(0x0, 0x800))),
    "\u0558's \U000323b0's a\u0558 1\U00011de0",
    prose(RNG, 20_000),
    *BLANK_TEXTS,
]


def load_reference_encoder(path):
    lines = Path(path).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoder = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.mark.parametrize("file", [bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, tmp_path, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encode = load_reference_encoder(path)
    texts = [text or "" for text in TEXTS]
    expected = {
        doc_id: (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for doc_id, (text, ids) in enumerate(zip(texts, map(encode, texts)))
    }
    sf_dir = write_tables(tmp_path, documents=documents(spark, TEXTS))
    result = queries.token_digests(spark, sf_dir, path)
    assert collect_by_id(result, "n_tokens ids_sha256 decoded_sha256") == expected


def test_pretokenization_matches_tiktoken_for_every_code_point(vocabulary):
    # Define a merge across each boundary, so the tokens reveal whether the pattern split there.
    byte_pairs = [bytes([prefix, byte]) for prefix in b"a1" for byte in range(256)]
    tokens = dict.fromkeys(
        [*(bytes([byte]) for byte in range(256)), b"'s", *byte_pairs]
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference_encoder = tiktoken.Encoding(
        "probe", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    presplit_encoder = tiktoken.Encoding(
        "whole", pat_str="[^\0]+", mergeable_ranks=ranks, special_tokens={}
    )
    for start in (n for n in range(0, 0x110000, 0x800) if n != 0xD800):
        text = "".join(
            f"a{c}'s1{c}" for c in map(chr, range(max(start, 1), start + 0x800))
        )
        pieces = vocabulary.pattern.split(text)
        assert presplit_encoder.encode_ordinary(
            "\0".join(pieces)
        ) == reference_encoder.encode_ordinary(text)


def test_round_trip_preserves_edge_case_rows_and_very_long_words(spark, vocabulary):
    docs = with_edge_cases(documents(spark, ["Grüße", "a" * 1_000_001, None]))
    decoded = bpe.decode(bpe.encode(docs, vocabulary), vocabulary)
    assert rows(decoded) == [
        (i, (text or "").encode()) for i, text in rows(docs, "doc_id text")
    ]


def test_null_token_ids_decode_to_null(spark, vocabulary):
    data = [(1, None), (2, []), (3, [15496, None]), (4, [15496])]
    encoded = table(spark, "doc_id long, token_ids array<int>", data).coalesce(1)
    assert rows(bpe.decode(encoded, vocabulary)) == [
        (1, None),
        (2, b""),
        (3, None),
        (4, b"Hello"),
    ]


@pytest.mark.parametrize("texts", [[], [""]])
def test_encode_handles_empty_input(spark, vocabulary, texts):
    assert rows(bpe.encode(documents(spark, texts), vocabulary, True)) == [
        (0, [], b"")
    ] * len(texts)


def test_rejects_invalid_merge_ranks():
    single_bytes = {bytes([value]): value for value in range(256)}
    for ranks in ({b"a": 0}, {**single_bytes, b"abc": 256, b"ab": 257}):
        with pytest.raises(LayoutError):
            bpe.vocabulary_from_ranks(ranks)
