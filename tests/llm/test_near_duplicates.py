"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np

from caregrid.llm import prefix_filter, queries
from caregrid.llm.near_duplicates import cluster_near_duplicates
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    ascii_lower,
    prose,
    words,
)
from tests.support import rows, table


def brute_force_clusters(texts, width):
    def get_shingles(text):
        tokens = words(ascii_lower(text))
        return {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = [get_shingles(text) for text in texts]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)):
            labels_to_merge = labels[i], labels[j]
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return {
        i: (len(shingles), labels[i], labels[i] == i)
        for i, shingles in enumerate(shingle_sets)
    }


def apply_random_edits(rng, text, n_edits):
    tokens = text.split()
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = prose(rng, 1)
    return " ".join(tokens)


def test_clustering_handles_threshold_boundary_transitive_matches_and_short_texts(
    spark, tmp_path
):
    rng = random.Random(6)
    chain_tokens = prose(rng, 400).split()
    boundary_tokens = prose(rng, 103).split()
    long_text = prose(rng, 30_000)
    texts = [
        *(" ".join(chain_tokens[start : start + 100]) for start in range(0, 200, 8)),
        " ".join(boundary_tokens),
        " ".join(boundary_tokens[:83]),
        " ".join(boundary_tokens[21:]),
        "Just Two",
        "just\n two",
        "two just",
        "É",
        "é",
        "a a a a",
        "a a a a a a",
        "a a a",
        long_text,
        apply_random_edits(rng, long_text, 500),
        apply_random_edits(rng, long_text, 1200),
        *BLANK_TEXTS,
        *BLANK_TEXTS,
    ]
    expected = brute_force_clusters(texts, 4)
    assert [expected[doc_id][1] for doc_id in (24, 26, 27)] == [0, 25, 27]
    data_dir = write_tables(
        tmp_path, documents=with_edge_cases(documents(spark, texts))
    )
    result_df = queries.near_duplicate_classes(spark, data_dir)
    assert collect_by_id(result_df, "n_shingles component_id kept") == expected


def test_large_group_split_into_small_blocks_loses_no_edges(scattered, monkeypatch):
    monkeypatch.setattr(prefix_filter, "_BLOCK_SHINGLES", 3000)
    monkeypatch.setattr("caregrid.llm.corpus._BROADCAST_BYTES", -1)
    rng = random.Random(66)
    texts = [prose(rng, 120)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    texts += [f"{texts[0][:500]} {prose(rng, rng.randrange(25))}" for _ in range(60)]
    rng.shuffle(texts)
    result_df = cluster_near_duplicates(documents(scattered, texts))
    assert collect_by_id(
        result_df, "n_shingles component_id kept"
    ) == brute_force_clusters(texts, 5)


def test_compares_only_pairs_with_overlapping_prefixes_exactly_once(
    scattered, monkeypatch
):
    monkeypatch.setattr(prefix_filter, "_BLOCK_SHINGLES", 4000)
    rng = random.Random(3)
    shingle_sets = [rng.sample(range(300), rng.randrange(20, 60)) for _ in range(120)]
    counts = Counter(itertools.chain(*shingle_sets))

    def get_prefix(shingles, numerator, denominator):
        length = len(shingles) + (-numerator * len(shingles) // denominator) + 1
        return set(
            sorted(shingles, key=lambda shingle: (counts[shingle], shingle))[:length]
        )

    prefixes = [
        (get_prefix(shingles, 4, 5), get_prefix(shingles, 8, 9))
        for shingles in shingle_sets
    ]
    n_candidate_pairs = sum(
        bool(a[0] & b[1] or a[1] & b[0]) for a, b in itertools.combinations(prefixes, 2)
    )
    schema = "doc_id long, class_id long, class_size long, neighbourhood long, shingles array<long>"
    input_df = table(
        scattered,
        schema,
        [(i, i, 1, 0, shingles) for i, shingles in enumerate(shingle_sets)],
    )
    tiles = rows(prefix_filter.compare_clusters(input_df, 80))
    assert len(tiles) > 20 and not any(edges for _, edges in tiles)
    assert (
        sum(n_compared for n_compared, _ in tiles) == n_candidate_pairs < 120 * 119 / 2
    )


def test_clustering_many_templated_pages_matches_brute_force(spark, caplog):
    rng = random.Random(7)
    slot_values = np.array([rng.choices(range(4), k=20) for _ in range(5000)], np.int8)
    texts = [
        " ".join(
            f"w{pos}" if pos % 15 != 7 else f"v{pos}-{row[pos // 15]}"
            for pos in range(300)
        )
        for row in slot_values
    ]
    # Each differing slot changes 5 of a text's 296 shingles, so matches differ in at most six slots.
    labels = np.arange(len(texts))
    for row in slot_values:
        labels_to_merge = labels[(slot_values != row).sum(axis=1) <= 6]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

    with caplog.at_level("INFO", "caregrid.llm.near_duplicates"):
        actual = rows(
            cluster_near_duplicates(documents(spark, texts)), "doc_id component_id"
        )
    assert actual == list(enumerate(labels)) and len(set(labels)) < 4900
    (n_sets, n_compared, _), *_ = (
        r.args for r in caplog.records if "compared" in r.msg
    )
    assert n_compared <= n_sets * (n_sets - 1) / 2


def test_empty_table(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
