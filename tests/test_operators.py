"""Tests for the generic DataFrame operators, compared with brute-force implementations."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import bit_or, col, desc, when

from caregrid.errors import QualityError
from caregrid.operators import bitsets, quality
from caregrid.operators.clustering import refine_clusters
from caregrid.operators.components import connected_components
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.conditions import (
    Condition,
    Rule,
    all_of,
    evaluate_rules,
    explode_predicate_matches,
)
from caregrid.operators.documents import assemble_documents
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import store_bucketed
from caregrid.operators.rows import (
    union_all,
    keep_first,
    filter_latest_vintage,
    top_n_per_group,
)
from caregrid.operators.skew import split_skewed_groups
from tests.support import get_physical_plan, rows, table


def test_keep_first_keeps_entire_row_including_nulls(spark):
    values = [(9, "a", "late", "x"), (2, "a", None, "y"), (5, "b", "only", None)]
    df = table(spark, "line_no long, key string, p string, q string", values)
    assert rows(keep_first(df, ["key"])) == [("a", None, "y"), ("b", "only", None)]


def test_filter_latest_vintage_uses_global_maximum(spark):
    df = table(
        spark, "key string, year int", [("a", 4), ("a", 5), ("b", 4), ("c", None)]
    )
    assert rows(filter_latest_vintage(df, col("year"))) == [("a", 5)]


def test_union_all_matches_columns_by_name(spark):
    batches = [
        table(spark, "a int, b int", [(1, 2)] * 2),
        table(spark, "c int, a int", [(3, 4)]),
    ]
    assert rows(union_all(batches)) == [(1, 2, None), (1, 2, None), (4, None, 3)]


def test_top_n_per_group_applies_limit_before_shuffle(scattered):
    df = scattered.range(100, numPartitions=3).withColumn("parity", col("id") % 2)
    top_df = top_n_per_group(df, ["parity"], [desc("id")], 2, "place")
    assert sorted(map(tuple, top_df.collect())) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_skewed_groups_include_null_key(spark):
    df = table(spark, "key string", [(None,)] * 3 + [("hot",)] * 3 + [("cold",)] * 2)
    regular_df, skewed_df = split_skewed_groups(df, ["key"], limit=2)
    assert (rows(regular_df), rows(skewed_df)) == (
        [("cold",)] * 2,
        [(None,)] * 3 + [("hot",)] * 3,
    )
    assert split_skewed_groups(df, ["key"], limit=3)[1] is None


def test_lookup_on_aggregates_uses_skew_join_unlike_plain_join(scattered):
    session = scattered.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    key = when(col("id") % 50 == 0, col("id")).otherwise(0).alias("key")
    facts_df = session.range(50_000, numPartitions=4).select("id", key)
    counts_df = facts_df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert len(joined_df.collect()) == 50_000
        return "skew=true" in get_physical_plan(joined_df)

    assert uses_skew_join(lookup(facts_df, counts_df, "key"))
    assert not uses_skew_join(facts_df.join(counts_df, "key", "left"))


@pytest.mark.parametrize(
    ("limit", "join"), [(1_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_enrich_broadcasts_dimension_only_below_size_threshold(scattered, limit, join):
    dim_df = table(scattered, "id long, name string", [(1, "long name" * 20)])
    joined_df = enrich(scattered.range(2), dim_df, "id", broadcast_bytes=limit)
    assert rows(joined_df) == [(0, None), (1, "long name" * 20)]
    assert join in get_physical_plan(joined_df)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]


class TestConditions:
    @pytest.mark.parametrize(
        ("op", "value", "expected"),
        [
            ("=", "a_c", ["a_c"]),
            ("contains", "_", ["A_C", "a_c"]),
            ("LIKE", "a_c", ["a\nc", "a\\c", "a_c"]),
            ("LIKE", "a\\%", ["a\\c"]),
            (">", "a_c", ["abbc"]),
        ],
    )
    def test_operators(self, spark, op, value, expected):
        texts = [None, "a_c", "A_C", "a\\c", "a\nc", "abbc"]
        df = table(spark, "text string", [(text,) for text in texts])
        actual = rows(df.filter(all_of([Condition("text", op, value)])))
        assert actual == [(text,) for text in expected]

    def test_unknown_operator_raises(self, spark):
        with pytest.raises(ValueError, match="unknown operators"):
            all_of([Condition("text", "~", "x")])

    def test_emits_one_row_per_matching_predicate(self, spark):
        df = table(spark, "n int", [(1,), (5,), (None,)])
        matches_df = explode_predicate_matches(
            df, [col("n") > 0, col("n") > 9, col("n") > 2], "no"
        )
        assert rows(matches_df) == [(1, 1), (1, 5), (3, 5)]
        assert rows(explode_predicate_matches(df, [], "no")) == []

    def test_rules_never_match_missing_metrics_and_always_match_without_conditions(
        self, spark
    ):
        rules = [
            Rule.from_dict(
                {
                    "rule_no": 1,
                    "role": "r",
                    "conditions": [["x", ">=", 70]],
                    "action": " Go.\n",
                }
            ),
            Rule(2, "r", [Condition("unknown", "<", 1)], "Never."),
            Rule(3, "r", [], "Always."),
        ]
        df = table(spark, "id int, x double", enumerate([70.0, 69.9, None, math.nan]))
        matches_by_id = dict(df.select("id", evaluate_rules(df, rules)).collect())
        unconditional_match = (3, "r", "Always.", [])
        assert matches_by_id.pop(0) == [
            (1, "r", "Go.", [("x", 70.0)]),
            unconditional_match,
        ]
        assert list(matches_by_id.values()) == [[unconditional_match]] * 3
        assert df.select(evaluate_rules(df, [])).first()[0] == []


class TestDocuments:
    @pytest.mark.parametrize("part_entries", [100, 4])
    def test_lists_are_complete_sorted_and_independent(self, scattered, part_entries):
        headers_df = table(
            scattered, "key string, name string", [("a", "A"), ("b", None), ("c", "C")]
        )
        numbers = (
            [("a", n) for n in (5, 1, 1, 1, 1, 1, None, 3)]
            + [("b", 2)]
            + [("lost", 0)] * 9
        )
        lists = {
            "numbers": table(scattered, "key string, n int", numbers),
            "words": table(scattered, "key string, w string", [("a", "y"), ("a", "x")]),
        }
        assembled = assemble_documents(headers_df, "key", lists, part_entries)
        parts = assembled.rows.orderBy("key", "part").collect()
        assert [
            (h.key, h.name, h.n_parts, *h.n_entries) for h in parts if h.part == 0
        ] == [
            ("a", "A", -(-10 // part_entries), 8, 2),
            ("b", None, 1, 1, 0),
            ("c", "C", 0, 0, 0),
        ]
        assert assembled.count == 3

        documents = {}
        for part in parts:
            numbers, words = documents.setdefault(part.key, ([], []))
            assert part.entry_offset == (
                len(numbers) + len(words) if part.part else None
            )
            assert len(part.numbers) + len(part.words) <= (
                part_entries if part.part else 0
            )
            numbers += [entry.n for entry in part.numbers]
            words += [entry.w for entry in part.words]
        assert documents == {
            "a": ([None, 1, 1, 1, 1, 1, 3, 5], ["x", "y"]),
            "b": ([2], []),
            "c": ([], []),
        }


@pytest.mark.parametrize(
    "tile", [bitsets.TileSize(), bitsets.TileSize(owners=3, sets=400, words=1)]
)
def test_weighted_member_counts_match_zero_filled_join_and_sum(scattered, tile):
    rng = random.Random(5)
    weights = {(f"o{rng.randrange(5)}", rng.randrange(1_500)): n for n in range(12_000)}
    weights["lonely", -1] = 7
    members = [0, 1, 62, 63, 128, 129]
    memberships = {(rng.randrange(1_600), rng.choice(members)) for _ in range(4_000)}
    words_df = (
        table(scattered, "s int, member long", memberships)
        .groupBy("s", bitsets.word_index("member"))
        .agg(bit_or(bitsets.bit_mask("member")).alias("hits"))
    )
    weights_df = table(
        scattered, "o string, s int, w long", [(*k, w) for k, w in weights.items()]
    )
    counts_df = bitsets.weighted_member_counts(
        weights_df, words_df, 131, owner="o", set_id="s", weight="w", tile=tile
    )

    expected = []
    for owner in sorted({owner for owner, _ in weights}):
        set_weights = {
            set_id: weight for (o, set_id), weight in weights.items() if o == owner
        }
        for member in range(131):
            hits = sum(
                weight
                for set_id, weight in set_weights.items()
                if (set_id, member) in memberships
            )
            expected.append((owner, member, sum(set_weights.values()), hits))
    assert rows(counts_df) == expected


@pytest.mark.parametrize("finish_at", [10_000, 20])
def test_connected_components_handles_long_chains_and_star_graphs(spark, finish_at):
    chain = [f"chain {n * 37 % 200}" for n in range(200)]
    edges = [*itertools.pairwise(chain), *(("star 0", f"star {n}") for n in range(150))]
    edges += [("loop 0", "loop 0"), ("pair 0", "pair 1"), ("pair 1", "pair 0")]
    labels = rows(
        connected_components(table(spark, "a string, b string", edges), finish_at)
    )
    assert [vertex for vertex, _ in labels] == sorted(
        {endpoint for edge in edges for endpoint in edge}
    )
    subgraph_labels = {(vertex.split()[0], component) for vertex, component in labels}
    assert sorted(
        (subgraph, component.split()[0]) for subgraph, component in subgraph_labels
    ) == [
        ("chain", "chain"),
        ("loop", "loop"),
        ("pair", "pair"),
        ("star", "star"),
    ]


def test_refine_clusters_corrects_initial_assignment(spark):
    points = [([x, 0.0],) for x in (0.0, 1.0, 2.0, 10.0, 12.0)]
    initial_label = (col("point")[0] > 0.5).cast("int")
    clusters_df = refine_clusters(
        table(spark, "point array<double>", points), "point", 2, initial_label
    )
    assert rows(clusters_df, "label group_size distance") == [
        (0, 3, 0.0),
        (0, 3, 1.0),
        (0, 3, 1.0),
        (1, 2, 1.0),
        (1, 2, 1.0),
    ]


class TestQuality:
    def test_bounds_are_inclusive_and_raise_only_in_strict_mode(self, caplog):
        bounds = quality.Bounds(2, 3)
        assert quality.enforce_checks(
            [bounds.check("low", 2), bounds.check("high", 3)], strict=True
        )
        assert not quality.enforce_checks([bounds.check("rows", 4)], strict=False)
        assert "check failed: rows (4, expected 2 to 3)" in caplog.text
        with pytest.raises(QualityError, match="rows"):
            quality.enforce_checks([bounds.check("rows", 1)], strict=True)

    @pytest.mark.parametrize(
        ("ids", "expected"),
        [
            ([], (0, 0, 1.0, True, "")),
            (["9", "ok", "10", "2"], (4, 1, 0.25, False, "10,2")),
        ],
    )
    def test_match_rate_report_lists_first_unmatched_ids(self, spark, ids, expected):
        df = table(spark, "id string", [(value,) for value in ids])
        report_df = quality.match_rate_report(
            "ids",
            df,
            "id",
            col("id") == "ok",
            lambda rate, _: rate >= 0.5,
            n_examples=2,
        )
        assert rows(report_df) == [("ids", *expected)]

    def test_unique_key_check_ignores_nulls_and_raises_in_strict_mode(self, spark):
        keys = [("a", "1")] * 3 + [("a", "2"), ("b", None), ("b", None)]
        df = table(spark, "p string, q string", keys)
        report_df = quality.unique_key_report("k", df, ["p", "q"])
        assert rows(report_df) == [("k", 2, 1, 2, False, "a|1")]
        with pytest.raises(QualityError, match=r"a\|1"):
            quality.enforce_report(report_df, strict=True)


def test_bucketed_table_aggregates_without_shuffle_and_leaves_no_catalog_entry(
    scattered,
):
    dfs = [
        scattered.range(start, start + 50).selectExpr("id % 5 AS key")
        for start in (0, 50)
    ]
    counts_df = store_bucketed(dfs, "numbers", "key", 3).groupBy("key").count()
    assert rows(counts_df) == [(key, 20) for key in range(5)]
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and not scattered.catalog.listTables()
    )
