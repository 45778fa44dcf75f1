"""Map the plan files' county codes to census counties (``fips``) and index plans by county."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitwise_not,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from caregrid.codes import STATE_CODES
from caregrid.functions.columns import decode, fill_null
from caregrid.functions.names import normalized, without_designator, remove_spaces
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.rows import keep_first

# Number of consecutive plan positions that one task serializes into a string.
_POSITIONS_PER_CHUNK = 65_536


def with_state_code(locator: DataFrame) -> DataFrame:
    """Add ``state_code``, the postal code looked up from the normalized state name."""
    code_by_name = {
        " ".join(re.findall("[A-Z]+", name.upper())): code
        for name, code in STATE_CODES.items()
    }
    return locator.withColumn(
        "state_code", decode(normalized("statename"), code_by_name)
    )


def with_normalized_names(df: DataFrame, name_col: str) -> DataFrame:
    """Add three name variants: normalized, without the designator, and also without spaces."""
    short_name = without_designator("norm_name")
    return df.withColumn("norm_name", normalized(name_col)).withColumns(
        {"short_name": short_name, "tight_name": remove_spaces(short_name)}
    )


def build_county_crosswalk(locator: DataFrame, census: DataFrame) -> DataFrame:
    """Match each county code by name to a census county in the same state.

    The two code systems share no join key, and the locator usually omits 'County'. Four match
    rules are tried in order, and ``probe_no`` records the first that matched:

    1. full names, so 'Richmond City' matches the city;
    2. full locator name against short census name, so 'Island' is not stripped from 'Rock Island';
    3. short names;
    4. short names without spaces, so 'La Salle' matches 'LaSalle County'.

    If several census rows share a match key, rule 1 picks the last in the file. The other rules
    pick the last whose name ends in 'County', falling back to the first row.
    """
    line_no = col("line_no")
    is_county = col("norm_name").endswith(" COUNTY")
    prefer_last = (col("probe_no") == 1) | is_county
    priority = struct(
        prefer_last, when(prefer_last, line_no).otherwise(bitwise_not(line_no))
    )
    candidates = census.select(
        "line_no",
        col("usps").alias("state_code"),
        concat("state_fp", "county_fp").alias("fips"),
        "county_name",
    ).dropna()
    fips_lookup = (
        with_normalized_names(candidates, "county_name")
        .select(
            "*",
            _explode_match_keys("norm_name", "short_name", "short_name", "tight_name"),
        )
        .groupBy("state_code", "probe_no", "probe")
        .agg(max_by("fips", priority).alias("fips"))
    )
    fips_match = when(col("fips").isNotNull(), struct("probe_no", "fips"))
    return (
        with_normalized_names(with_state_code(locator), "county")
        .select(
            "*",
            _explode_match_keys("norm_name", "norm_name", "short_name", "tight_name"),
        )
        .join(fips_lookup, ["state_code", "probe_no", "probe"], "left")
        .groupBy("county_code", "state_code")
        .agg(F.min(fips_match).alias("hit"))
        .select("county_code", "state_code", "hit.fips", "hit.probe_no")
    )


def count_unmapped(crosswalk: DataFrame) -> int:
    """Count the county codes with no census match, which cannot be shown on a map."""
    return crosswalk.filter(col("fips").isNull()).count()


def get_census_counties(crosswalk: DataFrame, locator: DataFrame) -> DataFrame:
    """Return one row per mapped ``fips``, using the name of its lowest county code."""
    mapped = crosswalk.dropna(subset="fips").join(locator, "county_code")
    named = mapped.select(
        "fips", "county_code", col("county").alias("county_name"), "state_code"
    )
    return keep_first(named, ["fips"], order="county_code")


def plans_by_county(plan_counties: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return (``fips``, ``plan_key``) pairs, deduplicated as county codes can share a ``fips``."""
    mapped = crosswalk.select("county_code", "fips").dropna()
    return (
        enrich(plan_counties, mapped, "county_code", "inner")
        .select("fips", "plan_key")
        .distinct()
    )


def build_county_plan_index(
    counties: DataFrame, county_plans: DataFrame, plan_order: DataFrame
) -> DataFrame:
    """Add each county's plan count and a comma-separated string of its plan positions.

    The string is built in bounded chunks across the cluster, so the final aggregation only has
    to concatenate them.
    """
    chunk_id = floor(col("plan_idx") / _POSITIONS_PER_CHUNK).alias("run_no")
    positions = sort_array(collect_list("plan_idx")).cast("array<string>")
    chunks = (
        lookup(county_plans, plan_order, "plan_key")
        .groupBy("fips", chunk_id)
        .agg(count("*").alias("n_plans"), array_join(positions, ",").alias("text"))
    )
    sorted_chunks = sort_array(collect_list(struct("run_no", "text")))["text"]
    plan_lists = chunks.groupBy("fips").agg(
        F.sum("n_plans").alias("n_plans"),
        array_join(sorted_chunks, ",").alias("plan_positions"),
    )
    return counties.join(plan_lists, "fips", "left").withColumns(
        {
            "n_plans": fill_null("n_plans", 0),
            "plan_positions": fill_null("plan_positions", ""),
        }
    )


def _explode_match_keys(*name_cols: str) -> Column:
    match_keys = (
        struct(lit(rule_no).alias("probe_no"), col(name_col).alias("probe"))
        for rule_no, name_col in enumerate(name_cols, start=1)
    )
    return inline(array(*match_keys))
