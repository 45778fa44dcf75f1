"""Test quality metrics and per-host boilerplate removal against Python reference implementations."""

import random
import re
from collections import Counter

from caregrid.llm import queries
from caregrid.llm.quality import QualityThresholds, assess_quality
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    prose,
    words,
)
from tests.support import rows, table


def brute_force_quality_metrics(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    lines = [line for line in text.split("\n") if words(line)]
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    n_duplicates = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_duplicates,
        len(repeated_positions),
        failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rng = random.Random(9)
    texts = [
        "a b\n\n \n\na b\na b\r\n🙂 <é> #1 a\xa0b\na b",
        "x x x",
        "x x x x",
        prose(rng, 49),
        prose(rng, 50),
        f"{prose(rng, 15)} " * 2 + prose(rng, 30),
        f"{prose(rng, 15)} " * 2 + prose(rng, 29),
        "\n".join(prose(rng, 3, vocabulary=40) for _ in range(20_000)),
        *(prose(rng, 90, vocabulary=size) for size in range(2, 12)),
        *BLANK_TEXTS,
    ]
    data_dir = write_tables(
        tmp_path, documents=with_edge_cases(documents(spark, texts))
    )
    metric_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
    )
    expected = [brute_force_quality_metrics(text or "") for text in texts]
    assert collect_by_id(queries.quality_verdicts(spark, data_dir), metric_columns) == {
        doc_id: (*metrics, not metrics[-1]) for doc_id, metrics in enumerate(expected)
    }


def test_removes_frequent_lines_per_host(scattered, monkeypatch):
    monkeypatch.setattr("caregrid.llm.corpus._BROADCAST_BYTES", -1)
    docs = [
        (1, "a", "Page 1 of 9\nred green blue pink\n\ntwice only\ntwice only"),
        (2, "a", "one two three four\n\n PAGE\t22  of 90\r"),
        (3, "a", "twice only\n\npage 3 of 9"),
        (4, "b", "Page 1 of 9"),
        *((doc_id, None, "no host") for doc_id in (5, 6, 7)),
        *(
            (doc_id, "large", "too rare here" if doc_id < 12 else "")
            for doc_id in range(10, 40)
        ),
    ]
    thresholds = QualityThresholds(min_words=1, max_line_documents=2)
    result = assess_quality(
        table(scattered, "doc_id long, site string, text string", docs),
        "site",
        thresholds,
    )
    assert rows(result.filter("doc_id <= 10"), "doc_id text n_removed_words kept") == [
        (1, "red green blue pink\n\ntwice only\ntwice only", 4, True),
        (2, "one two three four\n", 4, True),
        (3, "twice only\n", 4, False),
        (4, "Page 1 of 9", 0, True),
        *((doc_id, "", 2, False) for doc_id in (5, 6, 7)),
        (10, "too rare here", 0, True),
    ]


def test_line_removal_matches_reference(spark):
    rng = random.Random(2)
    formatters = [
        str,
        str.upper,
        lambda line: f" {line}\t{rng.randrange(99)} ",
        lambda _: " ",
    ]
    lines = [
        [rng.choice(formatters)(prose(rng, 2, 4)) for _ in range(6)] for _ in range(90)
    ]
    docs = [
        (doc_id, f"host {doc_id % 3}", "\n".join(doc_lines))
        for doc_id, doc_lines in enumerate(lines)
    ]

    def line_key(doc_id, line):
        return doc_id % 3, re.sub("[0-9]+", "0", " ".join(words(line))).lower()

    doc_freq = Counter(
        k
        for i, doc_lines in enumerate(lines)
        for k in {line_key(i, line) for line in doc_lines}
    )
    expected = {}
    for doc_id, _, text in docs:
        cleaned_text = "\n".join(
            x
            for x in lines[doc_id]
            if not words(x) or doc_freq[line_key(doc_id, x)] <= 4
        )
        expected[doc_id] = cleaned_text, 2 * len(words(cleaned_text)) < len(words(text))
    result = assess_quality(
        table(spark, "doc_id long, source string, text string", docs)
    )
    assert collect_by_id(result, "text depleted") == expected
    assert {depleted for _, depleted in expected.values()} == {True, False}


def test_line_frequency_threshold_is_independent_of_host_size(spark):
    texts = ["in five\nin four"] * 4 + ["in five"]
    docs = [("small", text) for text in texts] + [
        ("large", text) for text in texts + [""] * 3000
    ]
    docs_with_ids = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    result = assess_quality(
        table(spark, "doc_id long, source string, text string", docs_with_ids)
    )
    expected_per_host = [("in four", 1, False)] * 4 + [("", 1, True)]
    actual = collect_by_id(
        result.filter("n_words > 0"), "text n_removed_lines depleted"
    )
    assert actual == dict(enumerate(expected_per_host * 2))


def test_empty_input_returns_no_rows(spark):
    assert rows(assess_quality(documents(spark, []))) == []
