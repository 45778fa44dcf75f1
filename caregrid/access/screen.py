"""National screening: score each unit on need relative to supply and select a shortlist."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    sort_array,
    split,
    try_divide,
    when,
)

from caregrid.access.geography import COUNTY_UNIT, METRO_UNIT
from caregrid.functions.numbers import rate, round_half_even
from caregrid.functions.text import parse_flag
from caregrid.operators.quality import CheckResult
from caregrid.operators.ranking import percentile, with_ranks
from caregrid.operators.selection import Quotas, diverse_top

log = logging.getLogger(__name__)

# The ZIP crosswalk still uses Connecticut's legacy county codes, so the state's providers match
# no county and its apparent lack of supply would put it at the top of the ranking.
EXCLUDED_STATE = "CT"
SELECTION_QUOTAS = Quotas(size=10, per_kind={METRO_UNIT: 4, COUNTY_UNIT: 3}, regions=4)


def aggregate_to_units(
    county_units: DataFrame,
    metrics: DataFrame,
    rucc: DataFrame,
    excluded_state: str | None = EXCLUDED_STATE,
) -> DataFrame:
    """Aggregate county metrics to units, summing counts and weighting rates by 65+ population.

    Only counties with population, SVI and enrollment data are included, so all metrics describe
    the same population. ``rucc`` is the maximum (most rural) across all of the unit's counties,
    including incomplete ones.
    """
    is_complete = (
        col("pop65").isNotNull() & col("svi").isNotNull() & col("ma_pct").isNotNull()
    )

    def if_complete(name: str) -> Column:
        return when(is_complete, col(name))

    def weighted_mean(name: str) -> Column:
        mean = try_divide(
            F.sum(if_complete(name) * col("pop65")), F.sum(if_complete("pop65"))
        )
        return round_half_even(mean, 4).alias(name)

    return (
        county_units.filter(~parse_flag("state_code", excluded_state))
        .join(metrics.drop("rucc"), "fips", "left")
        .join(rucc, "fips", "left")
        .groupBy("unit_id", "unit_type")
        .agg(
            F.min(if_complete("unit_name")).alias("unit_name"),
            array_join(sort_array(collect_set(if_complete("state_code"))), ",").alias(
                "states"
            ),
            F.min(if_complete("mac")).alias("mac"),
            *(
                F.sum(if_complete(c)).alias(c)
                for c in ("pop65", "medicare_benes", "eye_providers")
            ),
            weighted_mean("svi"),
            weighted_mean("ma_pct"),
            F.max("rucc").alias("rucc"),
        )
        .dropna(subset="pop65")
    )


def report_excluded_state(
    county_units: DataFrame, state: str | None = EXCLUDED_STATE
) -> dict[str, int]:
    """Log and return the number of units and counties in the excluded state."""
    excluded = county_units.filter(parse_flag("state_code", state))
    n_units, n_counties = excluded.agg(count_distinct("unit_id"), count("*")).first()
    log.info(
        "%s is left out of the pool: %d counties in %d units",
        state,
        n_counties,
        n_units,
    )
    return {"n_excluded_units": n_units, "n_excluded_counties": n_counties}


def compute_screen_scores(units: DataFrame) -> DataFrame:
    """Add ``providers_per_10k`` and a ``screen_score`` from 0 to 100.

    The score is the mean of four percentiles: 65+ population, SVI, Medicare Advantage
    penetration and provider density, the last inverted so that low supply scores higher.
    """
    with_density = units.withColumn(
        "providers_per_10k", rate("eye_providers", "pop65", 10_000, 3)
    )
    rank_cols = {
        "size": "pop65",
        "need": "svi",
        "managed": "ma_pct",
        "supply": "providers_per_10k",
    }
    pop65_pctl, svi_pctl, ma_pctl, supply_pctl = map(percentile, rank_cols)
    score = round_half_even(
        100.0 * (pop65_pctl + svi_pctl + ma_pctl + (1 - supply_pctl)) / 4
    )
    ranked = with_ranks(with_density, "unit_id", rank_cols)
    return ranked.select(*with_density.columns, score.alias("screen_score"))


def county_screen(
    county_units: DataFrame,
    metrics: DataFrame,
    scores: DataFrame,
    excluded_state: str | None = EXCLUDED_STATE,
) -> DataFrame:
    """Return every county with its metrics and its unit's score, which is null if unscored."""
    return (
        county_units.join(metrics, "fips", "left")
        .join(scores.select("unit_id", "screen_score"), "unit_id", "left")
        .select(
            "fips",
            "state_code",
            "unit_id",
            "mac",
            "pop65",
            "svi",
            "ma_pct",
            "rucc",
            "eye_providers",
            "screen_score",
            parse_flag("state_code", excluded_state).alias("excluded_state"),
        )
    )


def select_units(scores: DataFrame, quotas: Quotas = SELECTION_QUOTAS) -> DataFrame:
    """Select the top-scoring units, subject to unit type and jurisdiction quotas."""
    score = col("screen_score")
    sort_keys = [score.isNull(), -score, col("unit_id")]
    return diverse_top(scores, sort_keys, "unit_type", "mac", quotas)


def build_selection_checks(
    selection: DataFrame, quotas: Quotas = SELECTION_QUOTAS
) -> list[CheckResult]:
    """Check that the shortlist has the required size and meets each quota."""
    expectations = {
        "selected units": (count("*"), quotas.size),
        "selected jurisdictions": (count_distinct("mac"), quotas.regions),
        **{
            f"selected {unit_type} units": (
                count_if(col("unit_type") == unit_type),
                minimum,
            )
            for unit_type, minimum in quotas.per_kind.items()
        },
    }
    actual = selection.agg(
        *(expr.alias(name) for name, (expr, _) in expectations.items())
    ).first()
    return [
        CheckResult(
            name,
            actual[name] >= minimum,
            f"{actual[name]}, expected at least {minimum}",
        )
        for name, (_, minimum) in expectations.items()
    ]


def states_as_array() -> Column:
    """Split the comma-separated ``states`` column into an array of distinct state codes."""
    return array_distinct(array_remove(split("states", ","), ""))
