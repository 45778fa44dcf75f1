"""Combine access and coverage data to measure drug-plan coverage gaps in each unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col

from caregrid.coverage.reach import build_drug_bitsets, count_plans_per_formulary
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.skew import repartition_for_fanout


def compute_unit_coverage_gaps(
    scores: DataFrame,
    county_units: DataFrame,
    county_plans: DataFrame,
    plans: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Return each unit's score, mean drugs per plan, and uncovered and always-restricted counts.

    ``county_plans`` contains ``(fips, plan_key)`` pairs. The union of a unit's formularies is
    computed as a bitwise OR of their drug bitsets, which avoids a join with their listings.
    """
    joined = enrich(
        county_plans, county_units.select("fips", "unit_id"), "fips", "inner"
    )
    unit_plans = joined.select("unit_id", "plan_key").distinct()
    bitsets, plan_counts = run_concurrently(
        scores.sparkSession,
        lambda: build_drug_bitsets(listings),
        lambda: materialize(
            count_plans_per_formulary(unit_plans, "unit_id", plans, listings)
        ),
    )

    def count_drugs(word_col: str) -> Column:
        return F.sum(bit_count(word_col))

    sizes = bitsets.words.groupBy("formulary_id").agg(
        count_drugs("listed").alias("size")
    )
    plan_stats = (
        lookup(plan_counts, sizes, "formulary_id")
        .groupBy("unit_id")
        .agg(
            F.sum("n_plans").alias("n_plans"),
            (F.sum(col("n_plans") * col("size")) / F.sum("n_plans")).alias(
                "mean_drugs"
            ),
        )
    )
    drug_counts = (
        repartition_for_fanout(plan_counts, "formulary_id", "unit_id")
        .join(bitsets.words, "formulary_id", "left")
        .groupBy("unit_id", "word_no")
        .agg(bit_or("listed").alias("listed"), bit_or("free").alias("free"))
        .groupBy("unit_id")
        .agg(
            count_drugs("listed").alias("n_listed"), count_drugs("free").alias("n_free")
        )
    )
    return (
        scores.join(plan_stats, "unit_id")
        .join(drug_counts, "unit_id")
        .select(
            "unit_id",
            "screen_score",
            "n_plans",
            "mean_drugs",
            (bitsets.n_drugs - col("n_listed")).alias("n_uncovered"),
            (col("n_listed") - col("n_free")).alias("n_always_restricted"),
        )
    )
