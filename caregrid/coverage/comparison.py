"""Side-by-side comparisons of two to four plans.

The functions process any number of comparisons at once, given a DataFrame of selected plans in
which the ``by`` column identifies the comparison and ``slot`` is the plan's 1-based position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from caregrid.coverage.costs import (
    COST_TERM_COLUMNS,
    filter_monthly_fills,
    with_retail_terms,
)
from caregrid.coverage.plans import FORMULARY_METRICS
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.rows import union_all, top_n_per_group

MAX_PLANS = 4
TEXT_METRICS = ("plan_key", "plan_type", "snp")
NUMERIC_METRICS = ("premium", "deductible", *FORMULARY_METRICS, "n_excluded")


def select_plans_by_key(
    plans: DataFrame, comparisons: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Select plans by key, adding the ``comparison`` name and ``slot`` of each."""
    slots = []
    for name, keys in comparisons.items():
        if not 2 <= len(set(keys)) == len(keys) <= MAX_PLANS:
            raise ValueError(
                f"comparison '{name}' needs 2 to {MAX_PLANS} different plans"
            )
        slots += [(key, name, slot) for slot, key in enumerate(keys, start=1)]
    schema = "plan_key string, comparison string, slot int"
    return enrich(
        plans, plans.sparkSession.createDataFrame(slots, schema), "plan_key", "inner"
    )


def select_user_picked_plans(
    plans: DataFrame, picks: DataFrame, by: str = "comparison_id"
) -> DataFrame:
    """Select the first four distinct, known plans from each user-supplied ``plan_keys`` array.

    Comparisons with fewer than two such plans are dropped.
    """
    keys = picks.select(by, posexplode("plan_keys").alias("place", "plan_key"))
    distinct_keys = keys.groupBy(by, "plan_key").agg(F.min("place").alias("place"))
    return _select_top_plans(
        lookup(distinct_keys, plans, "plan_key", "inner"), by, ["place"]
    ).drop("place")


def select_cheapest_plans(plans: DataFrame, by: str = "contract_id") -> DataFrame:
    """Select up to four lowest-premium plans from each group of at least two plans."""
    return _select_top_plans(plans, by, [asc_nulls_last("premium"), "plan_key"])


def _select_top_plans(
    plans: DataFrame, by: str, order: Sequence[Column | str]
) -> DataFrame:
    selected = top_n_per_group(plans, [by], order, MAX_PLANS, "slot")
    n_selected = count("*").over(Window.partitionBy(by))
    return (
        selected.withColumn("n_chosen", n_selected)
        .filter(col("n_chosen") > 1)
        .drop("n_chosen")
    )


def pivot_comparison(selected_stats: DataFrame, by: str = "contract_id") -> DataFrame:
    """Pivot to one row per comparison and metric, with a text and a numeric column per slot."""
    metrics = _explode_metrics(TEXT_METRICS, NUMERIC_METRICS)
    slot_columns = (
        F.max(when(col("slot") == slot, col(value_type))).alias(f"{value_type}_{slot}")
        for value_type in ("text", "num")
        for slot in range(1, MAX_PLANS + 1)
    )
    return (
        selected_stats.select(by, "slot", metrics)
        .groupBy(by, "metric")
        .agg(*slot_columns)
    )


def build_full_comparison(
    selected_stats: DataFrame,
    costs: DataFrame,
    exclusions: DataFrame,
    by: str = "comparison_id",
) -> DataFrame:
    """Combine plan metrics, shared exclusions and tier costs by comparison, slot and metric."""
    slots = selected_stats.select(by, "slot", "plan_key")
    exclusion_counts = count_shared_exclusions(selected_stats, exclusions, by)
    metrics = _explode_metrics(
        ("plan_name", "plan_type", "snp"), (*NUMERIC_METRICS, "n_shared")
    )
    plan_metrics = selected_stats.join(exclusion_counts, by).select(
        *slots.columns, metrics
    )
    tier_costs = get_tier_costs(selected_stats, costs, by).join(slots, [by, "plan_key"])
    return union_all(
        [
            plan_metrics.withColumnsRenamed({"text": "text_value", "num": "amount"}),
            tier_costs.withColumnRenamed("cost_kind", "text_value").withColumn(
                "metric", concat(lit("tier_"), "tier")
            ),
        ]
    ).select(
        by,
        "slot",
        "metric",
        "plan_key",
        "text_value",
        "amount",
        "channel",
        "min_amount",
        "max_amount",
    )


def _explode_metrics(
    text_metrics: Sequence[str], numeric_metrics: Sequence[str]
) -> Column:
    """Unpivot the metric columns into one row each, with the value in ``text`` or ``num``."""

    def build_metric_struct(metric: str) -> Column:
        value, null = col(metric), lit(None)
        text, num = (value, null) if metric in text_metrics else (null, value)
        return struct(
            lit(metric).alias("metric"),
            text.cast("string").alias("text"),
            num.cast("double").alias("num"),
        )

    return inline(array(*map(build_metric_struct, (*text_metrics, *numeric_metrics))))


def get_tier_costs(
    selected: DataFrame, costs: DataFrame, by: str = "contract_id"
) -> DataFrame:
    """Return each selected plan's 30-day retail cost terms for every tier in its comparison."""
    members = selected.select(by, "plan_key")
    plan_tiers = lookup(
        filter_monthly_fills(costs).select("plan_key", "tier"),
        members,
        "plan_key",
        "inner",
    )
    comparison_tiers = plan_tiers.select(by, "tier").distinct()
    tier_costs = with_retail_terms(
        lookup(comparison_tiers, members, by, "inner"), costs
    )
    return tier_costs.select("plan_key", "tier", by, "channel", *COST_TERM_COLUMNS)


def count_shared_exclusions(
    selected: DataFrame, exclusions: DataFrame, by: str = "contract_id"
) -> DataFrame:
    """Per comparison, count the drugs excluded by all of its plans and by at least one."""
    join_keys = ["contract_id", "plan_id"]
    n_plans = count("*").over(Window.partitionBy(by)).cast("int").alias("n_plans")
    members = selected.select(*dict.fromkeys([by, *join_keys]), n_plans)
    per_drug = (
        lookup(
            exclusions.select(*join_keys, "rxcui").distinct(),
            members,
            join_keys,
            "inner",
        )
        .groupBy(by, "n_plans", "rxcui")
        .count()
    )
    counts = per_drug.groupBy(by).agg(
        count_if(col("count") == col("n_plans")).alias("n_shared"),
        count("*").alias("n_any"),
    )
    comparisons = members.select(by, "n_plans").distinct()
    return comparisons.join(counts, by, "left").fillna(0, ["n_shared", "n_any"])
