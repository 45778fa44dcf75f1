"""Test benchmark matching against a brute-force scan, and check the inverted index layout."""

import random
import re
from collections import Counter

import pytest

from caregrid.llm import decontamination, queries
from tests.llm import support
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    prose,
    sha256,
)
from tests.support import get_physical_plan, rows, table

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", support.ascii_lower(text))


def brute_force_contamination(text, items):
    doc_terms = tokenize_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_terms = tokenize_terms(item_text)
        for offset in range(max(len(item_terms) - 9, bool(item_terms))):
            window = item_terms[offset : offset + 10]
            for start, term in enumerate(doc_terms):
                if (
                    term == window[0]
                    and doc_terms[start : start + len(window)] == window
                ):
                    hit_positions.update(range(start, start + len(window)))
                    matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_terms),
        len(hit_positions),
        len(sorted_ids),
        sha256(",".join(sorted_ids)),
        bool(hit_positions),
    )


def test_exact_search_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    item_text = prose(rng, 25)
    common_text = prose(rng, 14, vocabulary=2)
    items = [
        (2, item_text),
        (10, item_text),
        (2, item_text),
        (3, common_text),
        (4, "Ça va, Émile?"),
        (5, "solo"),
        (6, "la " * 12),
        (7, "?!"),
        (8, None),
        (None, "no id here"),
        (9, "never seen at all"),
    ]
    nine_gram, ten_gram = (" ".join(item_text.split()[3:end]) for end in (12, 13))
    texts = [
        f"{prose(rng, 8)} {item_text.upper().replace(' ', ', ')} {prose(rng, 8)}",
        nine_gram,
        f"{ten_gram}_{ten_gram}",
        "ça va émile",
        "ÇA VA\nÉMILE 🙂 solo",
        "solos",
        "la " * 9,
        "la " * 40,
        "No id here.",
        f"{prose(rng, 40_000)} {item_text}",
        *(prose(rng, 200, vocabulary=2) for _ in range(10)),
        *BLANK_TEXTS,
    ]
    benchmark_df = support.with_conflicting_columns(
        table(spark, BENCHMARK_SCHEMA, items)
    )
    data_dir = write_tables(
        tmp_path,
        documents=with_edge_cases(documents(spark, texts)),
        benchmark=benchmark_df,
    )
    actual = collect_by_id(
        queries.benchmark_overlap(spark, data_dir),
        "n_words n_hit n_items items_sha256 contaminated",
    )
    assert actual == {
        doc_id: brute_force_contamination(text, items)
        for doc_id, text in enumerate(texts)
    }


def test_proximity_search_allows_insertions_and_swaps(scattered, monkeypatch):
    monkeypatch.setattr("caregrid.llm.corpus._BROADCAST_BYTES", -1)
    texts = [
        "x rare b c d",
        "rare b x c d",
        "rare c b d",
        "rare b x x c d",
        "b c d b c d",
    ]
    index = decontamination.build_index(documents(scattered, texts))
    phrases_df = decontamination.extract_benchmark_phrases(
        table(scattered, BENCHMARK_SCHEMA, [(1, "rare b c d")])
    )
    matches_df = decontamination.find_matches(index, phrases_df, slop=1)
    assert rows(matches_df, "doc_id start positions distance") == [
        (0, 1, [1, 2, 3, 4], 0),
        (1, 0, [0, 1, 3, 4], 1),
        (2, 0, [0, 1, 2, 3], 1),
    ]


def test_proximity_search_matches_brute_force_anchored_on_first_rarest_term(spark):
    rng = random.Random(5)
    tokenized = [rng.choices("abcde", [1, 2, 3, 4, 5], k=40) for _ in range(10)] + [
        list("xyaycx")
    ]
    phrases = ["dcab", "eae", "xy", "yx"]
    counts = Counter(word for doc_terms in tokenized for word in doc_terms)
    expected = []
    for item_id, phrase in enumerate(phrases):
        anchor = min(range(len(phrase)), key=lambda offset: counts[phrase[offset]])
        for doc_id, doc_terms in enumerate(tokenized):
            for start in (
                pos - anchor
                for pos, word in enumerate(doc_terms)
                if word == phrase[anchor]
            ):
                nearest = [
                    min(
                        (abs(pos - target_pos) if word == term else 99, pos)
                        for pos, word in enumerate(doc_terms)
                    )
                    for target_pos, term in enumerate(phrase, start)
                ]
                if (distance := max(nearest)[0]) <= 2:
                    positions = sorted({pos for _, pos in nearest})
                    expected.append(([item_id], doc_id, start, positions, distance))

    index = decontamination.build_index(documents(spark, map(" ".join, tokenized)))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, phrases)))
    phrases_df = decontamination.extract_benchmark_phrases(benchmark_df)
    matches_df = decontamination.find_matches(index, phrases_df, slop=2).join(
        phrases_df, "phrase_id"
    )
    assert rows(matches_df, "item_ids doc_id start positions distance") == sorted(
        expected
    )


def test_term_lookup_prunes_partitions_and_row_groups(spark):
    rng = random.Random(6)
    texts = [prose(rng, 2000) for _ in range(100)]
    index = decontamination.build_index(documents(spark, texts), row_group_bytes=8192)
    counts = Counter(" ".join(texts).split())
    assert rows(index.lexicon, "count") == sorted((count,) for count in counts.values())

    word_df = table(spark, "word string", [["keba"]])
    postings_df = index.postings_of(word_df.selectExpr("xxhash64(word) AS term"))
    assert len(postings_df.collect()) == counts["keba"]
    plan = get_physical_plan(postings_df)
    assert (
        re.search(r"PartitionFilters: \[[^]]*partition#", plan)
        and "EqualTo(term" in plan
    )
    scan_metrics = (
        postings_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
    )
    assert scan_metrics.apply("numPartitions").value() == 1
    assert (
        scan_metrics.apply("numOutputRows").value()
        < counts.total() / index.n_partitions / 2
    )


@pytest.mark.parametrize("texts, items", [([], [(1, "a")]), (["a"], [])])
def test_empty_tables(spark, texts, items):
    result_df = decontamination.measure_contamination(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert rows(result_df) == [(0, 1, 0, [], False)] * len(texts)
