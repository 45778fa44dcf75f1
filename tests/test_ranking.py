"""Tests for row numbers and ranks on the window and distributed paths, compared with pandas."""

import random
import re

import pandas as pd
import pytest
from pyspark.sql.functions import desc

from caregrid.operators import paging, ranking
from tests.support import recorded_plans, rows, table

ALL_IN_WINDOWS = 10_000
SOME_DISTRIBUTED = 100
ALL_DISTRIBUTED = 0
LIMITS = [ALL_IN_WINDOWS, SOME_DISTRIBUTED, ALL_DISTRIBUTED]


@pytest.fixture(scope="module")
def sample():
    """Rows with many ties and nulls, a hot key (half the rows), a null key and two constant groups."""
    rng = random.Random(3)
    groups = ["hot"] * 4 + [None, None, "a", "b"]
    values = [None, 0.0, -0.0, 7.0, 7.0, 7.0, *(rng.uniform(-9, 9) for _ in range(9))]
    pairs = [(rng.choice(groups), rng.choice(values)) for _ in range(500)]
    pairs += [("same", 1.0), ("same", 1.0), ("same", None), ("nulls", None)]
    return [(row_id, *pair) for row_id, pair in enumerate(pairs)]


def test_global_row_numbers_are_contiguous_across_partitions(scattered):
    keys = [f"{n * 7919 % 1000:x}" for n in range(1_000)]
    df = table(scattered, "key string", [(key,) for key in keys])
    numbered_df = ranking.with_global_row_number(df, [desc("key")], "no", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert rows(numbered_df, "no key") == list(
        enumerate(sorted(keys, reverse=True), start=1)
    )


def test_global_row_number_adds_column_to_empty_dataframe(spark):
    numbered_df = ranking.with_global_row_number(
        table(spark, "key string", []), ["key"], "no"
    )
    assert (numbered_df.dtypes, rows(numbered_df)) == (
        [("key", "string"), ("no", "bigint")],
        [],
    )


@pytest.mark.parametrize("limit", LIMITS)
def test_row_numbers_restart_per_group_and_stay_unique_for_ties(
    scattered, sample, limit
):
    pairs = [(group, abs(value or 0.0)) for _, group, value in sample]
    df = table(scattered, "pool string, value double", pairs)
    numbered_df = ranking.with_row_number(df, ["pool"], ["value"], limit=limit)
    expected = {
        (group, row_no, value)
        for group in {group for group, _ in pairs}
        for row_no, value in enumerate(
            sorted(v for g, v in pairs if g == group), start=1
        )
    }
    actual = rows(numbered_df, "pool row_no value")
    assert len(actual) == len(pairs) and set(actual) == expected


@pytest.mark.parametrize("limit", LIMITS)
def test_ranks_match_pandas(scattered, sample, limit):
    df = table(scattered, "id int, pool string, value double", sample)
    ranked_df = ranking.with_ranks(
        df, "id", {"overall": "value", "pooled": "value"}, {"pooled": "pool"}, limit
    )
    result_df = ranked_df.select(
        "id",
        ranking.percentile("overall").alias("pct"),
        ranking.neutral_score("pooled").alias("score"),
        ranking.rank_from_top("overall").cast("double").alias("top"),
    )

    pdf = pd.DataFrame(sample, columns=["id", "pool", "value"]).set_index("id")
    grouped = pdf.groupby("pool", dropna=False)["value"]
    score = (
        (100 * grouped.rank(pct=True))
        .round(1)
        .where(grouped.transform("nunique") > 1, 50.0)
    )
    desc_rank = pdf["value"].rank(method="min", ascending=False)
    expected = pd.DataFrame(
        {"pct": pdf["value"].rank(pct=True), "score": score, "top": desc_rank}
    )
    actual = result_df.toPandas().set_index("id").sort_index()
    pd.testing.assert_frame_equal(
        actual, expected, check_exact=True, check_index_type=False
    )


def test_ranking_large_group_sorts_only_distinct_values(scattered):
    df = scattered.range(20_000).selectExpr("id AS row_key", "id % 4 AS value")
    with recorded_plans(scattered) as plans:
        ranked_df = ranking.with_ranks(df, "row_key", {"r": "value"}, limit=100)
        actual = rows(ranked_df.select("value", "r.lowest", "r.highest").distinct())
    assert actual == [
        (value, 5000 * value + 1, 5000 * (value + 1)) for value in range(4)
    ]
    shuffle_inputs = re.findall(
        r"Input \S+ (.*)\nArguments: rangepartitioning", "".join(plans)
    )
    assert shuffle_inputs and all(
        "count" in cols and "row_key" not in cols for cols in shuffle_inputs
    )


def test_running_totals_continue_across_partitions(scattered):
    df = scattered.range(1000).selectExpr("id", "id % 7 AS amount")
    totals_df = ranking.with_running_total(df, [desc("id")], "amount", "so_far")
    expected = [(n, sum(i % 7 for i in range(n, 1000))) for n in range(1000)]
    assert rows(totals_df, "id so_far") == expected
    assert (
        rows(ranking.with_running_total(df.limit(0), ["id"], "amount", "so_far")) == []
    )


def test_percentile_averages_ties_and_is_null_for_nan(spark):
    values = [10.0, 20.0, 20.0, 40.0, float("nan")]
    df = table(spark, "id int, x double", enumerate(values))
    ranked_df = ranking.with_ranks(df, "id", {"r": "x"})
    actual = rows(ranked_df.select("id", ranking.percentile("r")))
    assert actual == list(enumerate([0.25, 0.625, 0.625, 1.0, None]))


def test_page_numbers_are_clamped(scattered):
    df = table(scattered, "n int", [(n,) for n in range(5)])
    pages_df = paging.paginate(df, ["n"], [-3, 1, 99], page_size=2)
    assert rows(pages_df, "requested_page page_no n") == [
        (-3, 0, 0),
        (-3, 0, 1),
        (1, 1, 2),
        (1, 1, 3),
        (99, 2, 4),
    ]
    assert set(rows(pages_df, "n_rows n_pages")) == {(5, 3)}


@pytest.mark.parametrize("descending", [False, True])
def test_missing_names_sort_last_in_both_directions(spark, descending):
    sorted_names = [" ", "Élite 7", "gold 2", "GOLD-10"]
    df = table(spark, "name string", [(name,) for name in ["", *sorted_names, None]])
    order = paging.nulls_last(paging.name_sort_key("name"), descending)
    actual = [row.name for row in df.orderBy(order, "name").collect()]
    assert actual == [*(sorted_names[::-1] if descending else sorted_names), None, ""]
