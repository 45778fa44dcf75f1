"""The plan dimension, plan service areas and the plan index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    sort_array,
    substring,
    trim,
    when,
)

from caregrid.codes import PLAN_TYPES
from caregrid.functions.columns import decode, fill_null, fill_null_array
from caregrid.functions.numbers import number
from caregrid.functions.text import is_not_blank, plan_key
from caregrid.operators.joins import lookup
from caregrid.operators.ranking import with_global_row_number

FORMULARY_METRICS = ("n_drugs", "pa_pct", "st_pct", "ql_pct")


def plan_dim(plan_info: DataFrame) -> DataFrame:
    """Deduplicate ``plan_info`` to one typed row per plan.

    A plan's rows should agree. Conflicts resolve to the lexicographic minimum, so the result
    does not depend on row order. A plan is suppressed if any of its rows is flagged.
    """
    string_cols = (
        "contract_id",
        "plan_id",
        "segment_id",
        "contract_name",
        "plan_name",
        "formulary_id",
    )
    contract_prefix = substring(F.min("contract_id"), 1, 1)
    return plan_info.groupBy(plan_key()).agg(
        *(F.min(name).alias(name) for name in string_cols),
        fill_null(decode(contract_prefix, PLAN_TYPES), "OTHER").alias("plan_type"),
        F.min("snp").alias("snp"),
        F.max("plan_suppressed_yn").alias("suppressed_yn"),
        number(F.min("premium")).alias("premium"),
        number(F.min("deductible")).alias("deductible"),
    )


def service_area(plan_info: DataFrame, locator: DataFrame) -> DataFrame:
    """Return the distinct (``plan_key``, ``county_code``) pairs.

    Local (H) plans list their counties directly. Regional (R) and stand-alone (S) plans list MA
    and PDP regions respectively, which are expanded using the locator (one row per county).
    """
    contract_prefix = substring("contract_id", 1, 1)
    ma_region = trim("ma_region_code")
    pdp_region = trim("pdp_region_code")
    area_code = (
        when(contract_prefix == "H", col("county_code"))
        .when(contract_prefix == "R", ma_region)
        .when(contract_prefix == "S", pdp_region)
    )
    plan_areas = plan_info.select(
        plan_key(), contract_prefix.alias("letter"), area_code.alias("area")
    )
    regions = locator.select("county_code", ma_region.alias("R"), pdp_region.alias("S"))
    regions = regions.unpivot("county_code", ["R", "S"], "letter", "area")
    county_code = when(col("letter") == "H", col("area")).otherwise(col("county_code"))
    return (
        plan_areas.filter(is_not_blank("area"))
        .distinct()
        .join(regions, ["letter", "area"], "left")
        .select("plan_key", county_code.alias("county_code"))
        .dropna()
    )


def plan_stats(
    plans: DataFrame, formulary_stats: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Add each plan's formulary position, formulary metrics and exclusion row count.

    Exclusions have no segment ID, so all segments of a plan get the same count.
    """
    join_keys = ["contract_id", "plan_id"]
    exclusion_counts = exclusions.groupBy(*join_keys).agg(
        count("*").alias("n_excluded")
    )
    return lookup(
        lookup(plans, formulary_stats, "formulary_id"), exclusion_counts, join_keys
    ).select(
        *plans.columns,
        fill_null("formulary_idx", -1).alias("formulary_idx"),
        *FORMULARY_METRICS,
        fill_null("n_excluded", 0).alias("n_excluded"),
    )


def with_states(
    plans: DataFrame, plan_counties: DataFrame, county_states: DataFrame
) -> DataFrame:
    """Add ``states``, the sorted state codes of the counties that each plan serves."""
    states = (
        plan_counties.join(
            county_states.select("county_code", "state_code"), "county_code"
        )
        .groupBy("plan_key")
        .agg(sort_array(collect_set("state_code")).alias("states"))
    )
    return plans.join(states, "plan_key", "left").withColumn(
        "states", fill_null_array("states")
    )


def plan_order(plans: DataFrame) -> DataFrame:
    """Assign each ``plan_key`` a zero-based ``plan_idx``, which counties use to reference it."""
    return with_global_row_number(plans.select("plan_key"), ["plan_key"], "plan_idx")


def plan_index(
    stats: DataFrame, plan_counties: DataFrame, county_states: DataFrame
) -> DataFrame:
    """Build the display and filter columns for the plan list from :func:`plan_stats`.

    Plans are numbered as in :func:`plan_order`.
    """
    return with_global_row_number(
        with_states(stats, plan_counties, county_states), ["plan_key"], "plan_idx"
    ).select(
        "plan_key",
        "plan_idx",
        "contract_name",
        "plan_name",
        "plan_type",
        "snp",
        "premium",
        "deductible",
        "suppressed_yn",
        "formulary_idx",
        *FORMULARY_METRICS,
        "n_excluded",
        "states",
    )
