"""Test Burrows-Wheeler transform merging and byte deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest

from caregrid.llm import bwt, queries, repeated_bytes
from caregrid.llm.blocks import offsets
from caregrid.llm.corpus import read_table
from caregrid.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    prose,
)


def brute_force_byte_dedup(
    texts: dict[int, str | None], width: int
) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removal_mask),
            (b"\0" + removal_mask).count(b"\0\1"),
            kept_bytes,
        )
    return results


def run_byte_dedup(docs_df, *args) -> dict[int, tuple]:
    results = collect_by_id(
        remove_repeated_bytes(docs_df, *args), "n_bytes n_removed removed kept"
    )
    return {
        i: (n_bytes, n_removed, len(spans), bytes(kept))
        for i, (n_bytes, n_removed, spans, kept) in results.items()
    }


def generate_random_shards(seed: int) -> list[list[bytes]]:
    rng = random.Random(seed)
    alphabet = rng.choice([b"a", b"ab", b"\x00\xff", bytes(range(256))])
    return [
        [
            bytes(rng.choices(alphabet, k=rng.randrange(40)))
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(rng.randint(1, 4))
    ]


def sorted_suffixes(strings: list[bytes]) -> list[tuple[bytes, int, int]]:
    return sorted(
        (s[pos:], i, pos) for i, s in enumerate(strings) for pos in range(len(s) + 1)
    )


@pytest.mark.parametrize("seed", range(30))
def test_bwt_returns_bytes_preceding_sorted_suffixes(seed):
    strings = generate_random_shards(seed)[0]
    suffixes = sorted_suffixes(strings)
    symbols, start_rows = bwt.transform(strings)
    assert symbols.tobytes() == bytes(
        strings[i][pos - 1] for _, i, pos in suffixes if pos
    )
    assert [suffixes[row][1:] for row in start_rows] == [
        (i, 0) for i in range(len(strings))
    ]


@pytest.mark.parametrize("seed", range(30))
def test_merged_bwt_yields_global_suffix_and_lcp_arrays(seed):
    shards = generate_random_shards(seed)
    strings = [string for shard in shards for string in shard]
    lengths = np.array(list(map(len, strings)))
    starts = offsets(lengths + 1)[:-1]
    suffixes = sorted_suffixes(strings)

    merged_bwt = bwt.MergedTransform(list(map(bwt.transform, shards)), 64)
    suffix_array, text = merged_bwt.unwind(starts, lengths)
    assert suffix_array.tolist() == [starts[i] + pos for _, i, pos in suffixes]
    assert [text[pos : pos + n].tobytes() for pos, n in zip(starts, lengths)] == strings
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert merged_bwt.common.tolist() == [0, *lcp_lengths]
    depth_limited_bwt = bwt.MergedTransform(list(map(bwt.transform, shards)), 5)
    assert depth_limited_bwt.common.tolist() == [0, *(min(n, 5) for n in lcp_lengths)]


def test_dedup_handles_duplicates_overlaps_and_edge_cases(spark):
    rng = random.Random(1)
    passage = prose(rng, 60)
    long_passage = prose(rng, 400)
    texts = dict(
        enumerate(
            [
                f"{prose(rng, 30)} {passage}",
                f"{passage} é{passage}",
                "x" + passage[:99] + "\0",
                "y" + passage[:100] + "\0",
                long_passage[:60],
                long_passage[60:],
                long_passage,
                "ab" * 51,
                "😀é" * 300,
                prose(rng, 50_000) + long_passage + "z" * 300_000,
                *BLANK_TEXTS,
            ]
        )
    )
    texts[-5] = passage[150:]
    expected = brute_force_byte_dedup(texts, 100)
    assert [expected[i][1] for i in (2, 3, 7)] == [0, 100, 100]
    assert run_byte_dedup(with_edge_cases(documents(spark, texts))) == expected


@pytest.mark.parametrize("width", [1, 12, 45])
def test_binary_alphabet_dedup_matches_reference_across_widths(spark, width):
    rng = random.Random(width)
    motifs = ["".join(rng.choices("ab", k=rng.randint(1, 30))) for _ in range(6)]
    texts = {i: "".join(rng.choices(motifs, k=rng.randrange(20))) for i in range(60)}
    assert run_byte_dedup(documents(spark, texts), width) == brute_force_byte_dedup(
        texts, width
    )


def test_high_frequency_passage_does_not_skew_buckets(scattered, monkeypatch):
    rng, max_bucket_sizes = random.Random(2), []
    passage = prose(rng, 25)
    texts = {i: f"{prose(rng, 9, 3)} {passage} {prose(rng, 9)}" for i in range(1500)}
    original_shard_transforms = repeated_bytes._shard_transforms

    def spy_shard_transforms(*args):
        transforms_df = original_shard_transforms(*args)
        sizes_df = (
            transforms_df.selectExpr("bucket", "length(symbols) AS n")
            .groupBy("bucket")
            .sum("n")
        )
        max_bucket_sizes.append(
            max((size for _, size in sizes_df.collect()), default=0)
        )
        return transforms_df

    monkeypatch.setattr(repeated_bytes, "_shard_transforms", spy_shard_transforms)
    assert run_byte_dedup(
        documents(scattered, texts), 100, 20_000
    ) == brute_force_byte_dedup(texts, 100)
    assert (
        len(max_bucket_sizes) > 1
        and max(max_bucket_sizes) < len(passage) * len(texts) / 2
    )


def test_empty_input_returns_no_rows(spark):
    assert run_byte_dedup(documents(spark, [])) == {}


def test_byte_removals_query_matches_reference(spark, small_tables):
    texts = dict(
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = {
        doc_id: (*metrics, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (*metrics, kept_bytes) in brute_force_byte_dedup(texts, 100).items()
    }
    result = queries.byte_removals(spark, small_tables)
    assert collect_by_id(result, "n_bytes n_removed n_spans kept_sha256") == expected
