"""Rank the plans in each county by how well they cover a basket of drugs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit, lower

from caregrid.coverage.costs import with_retail_terms, drop_suppressed_plans
from caregrid.coverage.listings import is_restricted, build_listings_for_drugs
from caregrid.coverage.reach import MARKET_PLAN_TYPES
from caregrid.functions.columns import fill_null
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.rows import union_all, top_n_per_group

SHORTLIST_SIZE = 4

_COUNT_COLUMNS = ("n_covered", "n_unrestricted")


def build_standard_baskets(
    selected_drugs: DataFrame, drug_names: DataFrame
) -> DataFrame:
    """Build the 'selected' (drugs under price negotiation) and 'eye' (eye drops) baskets."""
    eye_drops = drug_names.filter(lower("drug_name").contains("eye drops"))
    return union_all(
        drugs.select(lit(basket).alias("basket"), "rxcui")
        for basket, drugs in {"selected": selected_drugs, "eye": eye_drops}.items()
    )


def find_best_plans(
    baskets: DataFrame,
    products: DataFrame,
    plans: DataFrame,
    county_plans: DataFrame,
    costs: DataFrame,
    size: int = SHORTLIST_SIZE,
    plan_types: Sequence[str] = MARKET_PLAN_TYPES,
) -> DataFrame:
    """Return the top ``size`` plans per basket and county that cover at least one basket drug.

    Plans are ranked by most drugs covered, most unrestricted drugs, lowest premium, then plan key.
    ``copay_total`` sums the 30-day retail copays of the ``n_copay`` drugs that have one, and is
    null for suppressed plans. ``baskets`` holds (``basket``, ``rxcui``) pairs, and
    ``county_plans`` holds distinct (``fips``, ``plan_key``) pairs.

    Drugs are pre-aggregated by formulary and tier, so drug-level rows are never joined to plans
    or counties. Costs are looked up only for shortlisted plans.
    """
    baskets = materialize(baskets.select("basket", "rxcui").distinct())
    listings = build_listings_for_drugs(baskets.select("rxcui").distinct(), products)
    tier_counts = materialize(
        lookup(listings, baskets, "rxcui", "inner")
        .groupBy("basket", "formulary_id", "tier")
        .agg(
            count("*").alias("n_covered"),
            count_if(~is_restricted()).alias("n_unrestricted"),
        )
    )
    coverage = tier_counts.groupBy("basket", "formulary_id").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    eligible_plans = plans.filter(col("plan_type").isin(*plan_types))
    plan_coverage = lookup(eligible_plans, coverage, "formulary_id", "inner")
    candidates = lookup(county_plans, plan_coverage, "plan_key", "inner")
    sort_order = [*map(desc, _COUNT_COLUMNS), asc_nulls_last("premium"), "plan_key"]
    output_cols = ["basket", "fips", "rank_no", "plan_key", *_COUNT_COLUMNS]
    ranked = top_n_per_group(
        candidates, ["basket", "fips"], sort_order, size, "rank_no"
    )
    shortlists = materialize(ranked.select(*output_cols, "premium", "formulary_id"))

    top_plans = shortlists.select("basket", "plan_key", "formulary_id").distinct()
    copays = _aggregate_copays(
        drop_suppressed_plans(top_plans, plans), tier_counts, costs
    )
    return lookup(shortlists, copays, ["basket", "plan_key"]).select(
        *output_cols, fill_null("n_copay", 0).alias("n_copay"), "copay_total", "premium"
    )


def _aggregate_copays(
    top_plans: DataFrame, tier_counts: DataFrame, costs: DataFrame
) -> DataFrame:
    priced = with_retail_terms(
        lookup(top_plans, tier_counts, ["basket", "formulary_id"], "inner"), costs
    )
    with_copay = priced.filter(
        (col("cost_kind") == "copay") & col("amount").isNotNull()
    )
    return with_copay.groupBy("basket", "plan_key").agg(
        F.sum("n_covered").alias("n_copay"),
        F.sum(col("n_covered") * col("amount")).alias("copay_total"),
    )
