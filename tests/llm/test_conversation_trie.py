"""Test the prefix trie against a tuple-based reference. All conversation turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from caregrid.llm import queries
from caregrid.llm.conversation_trie import (
    number_turns,
    build_prefix_trie,
    with_ending_digests,
)
from caregrid.llm.spilling_queue import SpillingQueue
from tests.llm.support import write_tables, sha256, with_conflicting_columns
from tests.support import sort_rows, rows, table

CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256"
)


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    leaf_counts = defaultdict(int)
    saved_bytes = defaultdict(int)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].add(prefix)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_bytes[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return sort_rows(
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_bytes[prefix],
            sha256(
                ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
            ),
        )
        for prefix, ids in ids_by_prefix.items()
    )


def create_conversations_df(spark, conversations):
    turn_rows = [
        (i, 10 * n, *turn)
        for i, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return table(spark, CONVERSATIONS_SCHEMA, turn_rows)


@pytest.mark.parametrize(
    "settings",
    [{}, {"fan_out": 5}, {"fan_out": 64, "section_turns": 3, "queue_entries": 3}],
)
def test_totals_do_not_depend_on_shards_sections_or_spills(scattered, settings):
    rng = random.Random(4)
    sample_turns = [
        ("user", "hi"),
        ("user", "hi"),
        ("user", "é😀"),
        ("bot", "hi"),
        ("us", "erhi"),
    ]
    conversations = {
        i: rng.choices(sample_turns, k=rng.randrange(8)) for i in range(-20, 400)
    }
    conversations |= {i: sample_turns[:2] for i in range(1000, 1200)}
    conversations |= {
        2000: sample_turns * 40,
        2001: sample_turns * 30 + [("bot", "x" * 200_000)],
    }
    ids_df = table(scattered, "conv_id long", [[i] for i in conversations])
    turns_df = number_turns(
        create_conversations_df(scattered, conversations), limit=100
    )
    trie = build_prefix_trie(turns_df, ids_df, **settings)
    assert rows(with_ending_digests(trie), COLUMNS) == brute_force_trie(conversations)


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    input_rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (1, 0, "bot", "z"),
        (2, 5, "", ""),
        (2, 6, "bot", "z"),
        (2, 6, "bot", "z"),
        (None, 0, "user", "lost"),
    ]
    expected = {
        1: [("", ""), ("bot", "z"), ("user", "a"), ("user", "b")],
        2: [("", ""), ("bot", "z"), ("bot", "z")],
    }
    trie = build_prefix_trie(
        number_turns(
            with_conflicting_columns(table(spark, CONVERSATIONS_SCHEMA, input_rows))
        )
    )
    assert rows(with_ending_digests(trie), COLUMNS) == brute_force_trie(expected)


def test_empty_input_has_no_root_and_empty_conversations_end_at_root(spark):
    turns_df = number_turns(table(spark, CONVERSATIONS_SCHEMA, []))
    assert rows(with_ending_digests(build_prefix_trie(turns_df)), COLUMNS) == []
    trie = build_prefix_trie(
        turns_df, table(spark, "conv_id long", [[10], [9], [9], [None]])
    )
    assert rows(with_ending_digests(trie), COLUMNS) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]


def test_shared_prefixes_returns_turn_text_for_each_node(spark, tmp_path):
    conversations = {
        7: [("user", "hello"), ("bot", "yes")],
        8: [("user", "hello"), ("bot", "no")],
    }
    data_dir = write_tables(
        tmp_path, conversations=create_conversations_df(spark, conversations)
    )
    assert rows(
        queries.shared_prefixes(spark, data_dir), "depth conv_id text saved_bytes"
    ) == [
        (0, 7, None, 5),
        (1, 7, "hello", 5),
        (2, 7, "yes", 0),
        (2, 8, "no", 0),
    ]


def test_spilling_queue_preserves_order_and_deletes_spill_files(tmp_path):
    rng, pushed, popped = random.Random(0), [], []
    with SpillingQueue(str(tmp_path), capacity=8) as queue:
        for now in range(200):
            due_entries = list(queue.pop_through(now))
            assert all(entry[0] == now for entry in due_entries)
            popped += due_entries
            for _ in range(3):
                pushed.append([now + rng.randint(1, 30), rng.random()])
                queue.push(pushed[-1])
        assert queue.n_runs == len(list(tmp_path.iterdir())) > 10
    assert sorted(popped) == sorted(entry for entry in pushed if entry[0] < 200)
    assert not any(tmp_path.iterdir())
