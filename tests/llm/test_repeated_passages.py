"""Test passage deduplication against a brute-force sliding-window reference."""

import random

import pytest

from caregrid.llm import queries, repeated_passages
from caregrid.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    prose,
    sha256,
    words,
)
from tests.support import rows


def brute_force_passage_dedup(texts, width):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        kept_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed_positions
        )
        results[doc_id] = len(tokens), len(removed_positions), kept_text
    return results


def test_dedup_keeps_first_occurrence(spark, tmp_path):
    rng = random.Random(7)
    passage = prose(rng, 60)
    short_text = prose(rng, 19)
    long_text = prose(rng, 30_000)
    texts = [
        f"{prose(rng, 30)} {passage}\n{prose(rng, 5)}",
        passage.replace(" ", " \n\t"),
        passage.upper(),
        f"x{passage}x",
        f"{short_text} één",
        f"{short_text} twee",
        f"{short_text} één",
        "la " * 21,
        "do re mi " * 4000,
        long_text,
        f"{long_text[:90_000]} changed {long_text[90_000:]} {long_text[:500]}",
        *BLANK_TEXTS,
    ]
    texts_by_id = {**dict(enumerate(texts)), -5: f"{passage[:200]} {prose(rng, 9)}"}
    data_dir = write_tables(
        tmp_path, documents=with_edge_cases(documents(spark, texts_by_id))
    )
    expected = {
        i: (n_words, n_removed, sha256(kept))
        for i, (n_words, n_removed, kept) in brute_force_passage_dedup(
            texts_by_id, 20
        ).items()
    }
    assert (
        collect_by_id(
            queries.passage_removals(spark, data_dir), "n_words n_removed kept_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("width, vocabulary", [(3, 12), (11, 2)])
def test_removes_overlapping_repeats_across_many_small_automata(
    scattered, monkeypatch, width, vocabulary
):
    monkeypatch.setattr(repeated_passages, "_AUTOMATON_BYTES", 600)
    monkeypatch.setattr("caregrid.llm.corpus._BROADCAST_BYTES", -1)
    rng = random.Random(width)
    texts = {
        doc_id: prose(rng, rng.randrange(70), vocabulary)
        for doc_id in rng.sample(range(99), 60)
    }
    result = remove_repeated_passages(documents(scattered, texts), width)
    assert collect_by_id(result, "n_words n_removed text") == brute_force_passage_dedup(
        texts, width
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert rows(remove_repeated_passages(documents(spark, texts))) == [
        (0, 0, 0, [], "")
    ] * len(texts)
