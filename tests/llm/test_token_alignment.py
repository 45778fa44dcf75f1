"""Test span- and word-level token alignment against a full-text, byte-offset reference."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from caregrid.errors import CaregridError
from caregrid.llm import queries, token_spans
from caregrid.llm.corpus import read_table
from caregrid.llm.token_alignment import (
    align,
    count_links,
    score_links,
    explode_token_groups,
)
from caregrid.llm.token_spans import Aligner, TokenizerPair
from tests.llm.support import (
    BLANK_TEXTS,
    documents,
    prose,
    sha256,
    with_conflicting_columns,
)
from tests.support import sort_rows, rows

COLUMNS = "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\r\n",
    "\t",
    "\xa0",
    " ",
    "\u3000",
    "\x85",
    "\x1c",
    "\0",
    "the",
    "Word",
    "it's",
    "'ll",
    "12345",
    ".",
    ";",
    "é",
    "ß",
    "漢字",
    "𓀀",
    "😀",
    "\ufffd",
    "e\u0301",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "\u200b",
    "\u180e",
]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.load()


@pytest.fixture(scope="module")
def groups_of(pair):
    a_tokenizer = tokenizers.Tokenizer.from_str(pair.a_json)
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=pair.b_model)

    def get_piece_bytes(token_id: int) -> bytes:
        piece = b_tokenizer.id_to_piece(token_id)
        if b_tokenizer.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def compute_groups(text: str | None) -> list[tuple[int, int, list[int], list[int]]]:
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        a_lengths = map(len, encoding.tokens)
        a_ends = {end: n for n, end in enumerate(itertools.accumulate(a_lengths), 1)}
        b_lengths = (len(get_piece_bytes(token_id)) for token_id in b_ids)
        b_ends = {end: n for n, end in enumerate(itertools.accumulate(b_lengths), 1)}
        boundaries = [
            (0, 0, 0),
            *((end, a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
        ]
        return [
            (start, end, a_ids[i:j], b_ids[k:m])
            for (start, i, k), (end, j, m) in itertools.pairwise(boundaries)
        ]

    return compute_groups


def brute_force_alignment(
    texts: list[tuple], groups_of
) -> tuple[list[tuple], list[tuple]]:
    groups_by_doc = [[group[2:] for group in groups_of(text)] for _, text in texts]
    links_by_doc = [
        Counter(p for a, b in groups for p in itertools.product(a, b))
        for groups in groups_by_doc
    ]
    doc_freq = Counter(pair for doc_links in links_by_doc for pair in doc_links)
    max_doc_freq = defaultdict(int)
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)
    scores = []
    for (doc_id, _), groups, doc_links in zip(texts, groups_by_doc, links_by_doc):
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        scores.append(
            (
                doc_id,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                doc_links.total(),
                sum(
                    n
                    for pair, n in doc_links.items()
                    if doc_freq[pair] == max_doc_freq[pair[0]]
                ),
                sum(n * doc_freq[pair] for pair, n in doc_links.items()),
                sha256(serialized) if groups else "",
            )
        )
    return sort_rows(scores), sorted(
        (*p, n, n == max_doc_freq[p[0]]) for p, n in doc_freq.items()
    )


def generate_edge_case_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(count)]


def test_word_alignment_matches_full_text_regardless_of_cache_state(
    pair, groups_of, monkeypatch
):
    monkeypatch.setattr(token_spans, "_REMEMBERED_WORDS", 500)
    aligner = Aligner(*pair)
    for seed in range(5):
        texts = [
            *generate_edge_case_texts(1000, seed),
            "a ▁ b",
            "kept",
            "end▁",
            " next",
            "",
        ]
        for side, (codes, bounds) in enumerate(
            aligner.align([text.encode() for text in texts])
        ):
            for text, start, end in zip(texts, bounds, bounds[1:]):
                ids = [group[2 + side] for group in groups_of(text)]
                expected = [
                    2 * i + (n == len(g)) for g in ids for n, i in enumerate(g, start=1)
                ]
                assert codes[start:end].tolist() == expected, text


def test_invalid_utf8_yields_no_tokens(pair):
    (_, bounds), _ = Aligner(*pair).align([b"a \xff b", b"b"])
    assert bounds.tolist() == [0, 0, 1]


@pytest.mark.parametrize("broadcast_pairs", [0, 10**6])
def test_edge_case_scores_match_with_and_without_broadcast(
    spark, pair, groups_of, broadcast_pairs
):
    long_texts = [prose(random.Random(0), 30_000), "=" * 3001 + "a" * 2000, "▁"]
    texts = list(
        enumerate([*generate_edge_case_texts(200, 7), *BLANK_TEXTS, *long_texts])
    )
    docs_df = documents(spark, dict(texts))
    docs_df = docs_df.union(docs_df.filter("doc_id = 0")).union(
        documents(spark, {None: "no id"})
    )
    expected, _ = brute_force_alignment([*texts, texts[0], (None, "no id")], groups_of)
    scores_df = score_links(
        align(with_conflicting_columns(docs_df), pair, with_digest=True),
        broadcast_pairs,
    )
    assert rows(scores_df, COLUMNS) == expected


def test_groups_have_byte_ranges_and_tied_links_are_all_marked_best(
    spark, pair, groups_of
):
    texts = list(enumerate([None, *generate_edge_case_texts(50, 3), "", "12345"]))
    aligned_df = align(documents(spark, dict(texts)), pair)
    expected = [(doc_id, *group) for doc_id, text in texts for group in groups_of(text)]
    assert rows(explode_token_groups(aligned_df, pair)) == expected
    counts = rows(count_links(aligned_df))
    assert counts == brute_force_alignment(texts, groups_of)[1]
    assert max(Counter(a_id for a_id, _, _, is_best in counts if is_best).values()) > 1


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, pair, texts):
    scores_df = score_links(align(documents(spark, texts), pair, with_digest=True))
    assert rows(scores_df, COLUMNS) == [
        (i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(CaregridError, match="keep words apart"):
        TokenizerPair.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_tokenizer_agreement_query_matches_reference(spark, small_tables, groups_of):
    texts = rows(read_table(spark, small_tables, "documents"), "doc_id text")
    result = queries.tokenizer_agreement(spark, small_tables)
    assert rows(result, COLUMNS) == brute_force_alignment(texts, groups_of)[0]
