"""Test the shared corpus helpers and the command-line interface."""

import random
import re
from collections import Counter

import pytest

from caregrid.llm import blocks, corpus
from caregrid.llm.__main__ import main
from tests.llm.support import DOCUMENTS_SCHEMA, documents, ascii_lower, words
from tests.support import get_physical_plan, rows, table


def test_word_hashes_match_iff_words_are_equal():
    rng = random.Random(1)
    alphabet = ["a"] * 30 + [
        "A",
        "b",
        "É",
        "é",
        "\x00",
        "\xa0",
        "\x1c",
        " ",
        "\n",
        "\x0b",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(500)]
    hashed = blocks.hash_words(
        [text.encode() for text in texts],
        blocks.build_translation_table(fold_case=True),
    )
    tokenized = [words(ascii_lower(text)) for text in texts]
    assert hashed.counts.tolist() == list(map(len, tokenized))
    pairs = set(zip(sum(tokenized, []), hashed.hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.hashes))


def test_map_blocks_bounds_block_size_and_preserves_all_rows(spark):
    docs_df = documents(spark, ["x" * 436] * 5 + ["x" * 5000] + [None] * 20).coalesce(1)
    sizes_df = blocks.map_blocks(
        docs_df, lambda block: {"n": [len(block)]}, "n int", block_bytes=1000
    )
    assert [row.n for row in sizes_df.collect()] == [2, 2, 2, 16, 4]


def test_deduplication_keeps_max_text_per_id_and_breaks_ties_on_other_columns(spark):
    input_rows = [
        (1, "b", "de", None, 1),
        (1, "b", "en", None, 1),
        (1, "a", "fr", None, 1),
    ]
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [*input_rows, (None, "c", None, None, 1), (2, *[None] * 4)] * 2,
    )
    assert rows(corpus.deduplicate_documents(docs_df)) == [
        input_rows[1],
        (2, None, None, None, None),
    ]


@pytest.mark.parametrize("n_rows, is_broadcast", [(10, True), (1_000_000, False)])
def test_broadcasts_only_small_tables(scattered, n_rows, is_broadcast):
    joined_df = corpus.join_derived(scattered.range(5), scattered.range(n_rows), "id")
    strategy = "BroadcastHashJoin" if is_broadcast else "SortMergeJoin"
    assert re.findall(r"(\w+Join) .*LeftOuter", get_physical_plan(joined_df)) == [
        strategy
    ]


@pytest.mark.parametrize("n_words", [1, 2**20])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join_even_when_saturated(
    spark, monkeypatch, how, n_words
):
    monkeypatch.setattr(corpus, "_BROADCAST_BYTES", -1)
    monkeypatch.setattr(corpus, "_FILTER_WORDS", n_words)
    large_df = spark.range(900, numPartitions=2).selectExpr(
        "id AS filter_bits",
        "CAST(nullif(id % 400, 8) AS int) AS n",
        "string(id % 3) AS host",
    )
    derived_df = spark.range(0, 1500, 2, 2).selectExpr(
        "nullif(id % 300, 8) AS n", "string(id % 3) AS host", "array(id) AS found"
    )
    result_df = corpus.join_derived(large_df, derived_df, ["n", "host"], how)
    expected_df = large_df.join(derived_df, ["n", "host"], how)
    assert result_df.dtypes == expected_df.dtypes
    assert Counter(map(repr, result_df.collect())) == Counter(
        map(repr, expected_df.collect())
    )


def test_bloom_filter_rejects_most_unmatched_rows_at_ten_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "_FILTER_WORDS", 100)
    candidates_df, unmatched_df = corpus.split_by_bloom_filter(
        spark.range(100_000), spark.range(1000), ["id"]
    )
    assert candidates_df.filter("id < 1000").count() == 1000
    assert 92_000 < unmatched_df.count() == 100_000 - candidates_df.count()


def test_cli_writes_query_result(spark, small_tables, tmp_path):
    main(["main_texts", small_tables, f"{tmp_path}/out"])
    pages_df = corpus.read_table(spark, small_tables, "pages")
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "page_id") == rows(
        pages_df, "page_id"
    )
