"""Drug coverage metrics across counties, plans and contracts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, count, lit, when

from caregrid.codes import PLAN_TYPES
from caregrid.coverage.listings import formularies, is_restricted, extract_product_keys
from caregrid.functions.numbers import percent_half_up
from caregrid.operators.bitsets import (
    bit_mask,
    sum_weights_by_member,
    weighted_member_counts,
    word_index,
)
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.ranking import with_global_row_number
from caregrid.operators.rows import union_all
from caregrid.operators.skew import repartition_for_fanout

MARKET_PLAN_TYPES = tuple(PLAN_TYPES.values())


class DrugBitsets(NamedTuple):
    """Each formulary's drugs encoded as bitsets, using about 50x fewer rows than its listings.

    ``drugs`` maps each ``rxcui`` to its ``member_no``. ``words`` holds, per ``formulary_id`` and
    ``word_no``, bitmasks of the covered (``listed``) and unrestricted (``free``) drugs.
    """

    drugs: DataFrame
    n_drugs: int
    words: DataFrame


def build_drug_bitsets(
    listings: DataFrame, drug_ids: DataFrame | None = None
) -> DrugBitsets:
    """Encode listings as bitsets. Typed product rows also work, without pre-aggregation.

    Pass the input's distinct drugs as ``drug_ids`` to avoid recomputing them.
    """
    drug_ids = listings.select("rxcui").distinct() if drug_ids is None else drug_ids
    drugs = with_global_row_number(drug_ids, ["rxcui"], "member_no")
    listed_mask = bit_or(bit_mask("member_no"))
    restricted_mask = bit_or(when(is_restricted(), bit_mask("member_no")).otherwise(0))
    words = (
        enrich(listings, drugs, "rxcui")
        .groupBy("formulary_id", word_index("member_no"))
        .agg(
            listed_mask.alias("listed"),
            listed_mask.bitwiseXOR(restricted_mask).alias("free"),
        )
    )
    return DrugBitsets(
        drugs,
        *run_concurrently(drugs.sparkSession, drugs.count, lambda: materialize(words)),
    )


def count_plans_per_formulary(
    plan_areas: DataFrame,
    area_col: str,
    plans: DataFrame,
    listings: DataFrame,
    plan_types: Sequence[str] = MARKET_PLAN_TYPES,
) -> DataFrame:
    """Compute ``n_plans`` per area and formulary from distinct (area, ``plan_key``) pairs.

    Only plans of the given types whose formulary appears in ``listings`` are counted.
    """
    filtered_plans = plans.filter(col("plan_type").isin(*plan_types)).select(
        "plan_key", "formulary_id"
    )
    eligible_plans = lookup(
        filtered_plans, formularies(listings), "formulary_id", "left_semi"
    )
    joined_df = lookup(plan_areas, eligible_plans, "plan_key", "inner")
    return joined_df.groupBy(area_col, "formulary_id").agg(count("*").alias("n_plans"))


def county_coverage(
    listings: DataFrame,
    plans: DataFrame,
    plans_by_county: DataFrame,
    plan_types: Sequence[str] = MARKET_PLAN_TYPES,
    only_drugs: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the share of plans with any and with unrestricted coverage, per drug and county.

    ``plans_by_county`` holds distinct (``fips``, ``plan_key``) pairs. To avoid joining plans to
    listings, plans are counted per county and formulary, and the counts weight the drug bitsets.
    """
    drug_filter = lit(True) if only_drugs is None else col("rxcui").isin(*only_drugs)
    keys = extract_product_keys(listings)
    plan_counts = count_plans_per_formulary(
        plans_by_county, "fips", plans, keys.formularies, plan_types
    )
    bitsets, weights = run_concurrently(
        plans.sparkSession,
        lambda: build_drug_bitsets(
            listings.filter(drug_filter), keys.drugs.filter(drug_filter)
        ),
        lambda: materialize(plan_counts),
    )
    coverage_counts = weighted_member_counts(
        weights,
        bitsets.words,
        bitsets.n_drugs,
        owner="fips",
        set_id="formulary_id",
        weight="n_plans",
    )
    return enrich(coverage_counts, bitsets.drugs, "member_no").select(
        "rxcui",
        "fips",
        "n_plans",
        col("listed").alias("n_covered"),
        col("free").alias("n_unrestricted"),
        percent_half_up("listed", "n_plans").alias("covered_pct"),
        percent_half_up("free", "n_plans").alias("unrestricted_pct"),
    )


def compute_drug_reach(
    listings: DataFrame, plans: DataFrame, service_area: DataFrame
) -> DataFrame:
    """Count the plans, contracts and county codes that offer each drug.

    A contract's or county's drugs are the union of its formularies' bitsets, so distinct counts
    reduce to counting set bits. This is exact, and cheaper than merging a sketch per listing.
    """
    bitsets, plans = run_concurrently(
        plans.sparkSession,
        lambda: build_drug_bitsets(listings),
        lambda: materialize(plans.select("plan_key", "contract_id", "formulary_id")),
    )

    def union_bitsets_by(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
        pairs = repartition_for_fanout(
            df.select(group_col, "formulary_id").distinct(), group_col, "formulary_id"
        )
        return (
            lookup(pairs, bitsets.words, "formulary_id")
            .groupBy(group_col, "word_no")
            .agg(bit_or("listed").alias("listed"), lit(1).alias(count_col))
        )

    plan_counts = plans.groupBy("formulary_id").agg(count("*").alias("n_plans"))
    weighted_words = union_all(
        [
            bitsets.words.join(plan_counts, "formulary_id"),
            union_bitsets_by(plans, "contract_id", "n_contracts"),
            union_bitsets_by(
                lookup(service_area, plans, "plan_key"), "county_code", "n_counties"
            ),
        ]
    )
    count_cols = ["n_plans", "n_contracts", "n_counties"]
    reach_df = bitsets.drugs.join(
        sum_weights_by_member(weighted_words, "listed", count_cols), "member_no", "left"
    )
    return reach_df.select("rxcui", *count_cols).fillna(0)
