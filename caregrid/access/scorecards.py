"""Seven-dimension unit scorecards and rule-based action recommendations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, inline, size, struct, try_divide

from caregrid.access.policy import policy_summary
from caregrid.access.services import with_utilization
from caregrid.access.sites import get_hospital_providers, with_site_counts
from caregrid.functions.numbers import round_half_even
from caregrid.operators.conditions import Condition, Rule, evaluate_rules
from caregrid.operators.lineage import materialize_and_measure
from caregrid.operators.ranking import (
    neutral_score,
    percentile,
    rank_from_top,
    with_ranks,
)

DIMENSIONS = (
    "supply",
    "utilization",
    "drug_mix",
    "site_of_care",
    "policy",
    "trials",
    "access_risk",
)
EQUAL_WEIGHTS = dict.fromkeys(DIMENSIONS, 1 / len(DIMENSIONS))

ACTION_RULES = (
    Rule(
        1,
        "market_access",
        (Condition("supply", "<=", 45), Condition("ma_pct", ">=", 45)),
        "Few injectors serve a market led by managed plans: check those plans' networks first.",
    ),
    Rule(
        2,
        "market_access",
        (Condition("n_articles", ">=", 1),),
        "Billing articles cover these codes: make sure practices know what they must document.",
    ),
    Rule(
        3,
        "market_access",
        (Condition("n_entities", ">=", 3),),
        "Several sites buy at a discount: expect treatment to move towards them.",
    ),
    Rule(
        4,
        "science_liaison",
        (Condition("trial_count", ">=", 1),),
        "Studies are under way here: get to know their investigators.",
    ),
    Rule(
        5,
        "science_liaison",
        (Condition("trial_count", "==", 0), Condition("utilization", ">=", 60)),
        "Many injections but no study: ask the busiest practices whether they could host one.",
    ),
    Rule(
        6,
        "medical_affairs",
        (Condition("biosimilar_share_pct", "<=", 10), Condition("injectors", ">=", 1)),
        "Biosimilars are hardly used: find out what evidence local injectors are missing.",
    ),
    Rule(
        7,
        "medical_affairs",
        (Condition("access_risk", ">=", 70),),
        "Patients here are likely to miss visits: look into travel help and longer intervals.",
    ),
    Rule(
        8,
        "medical_affairs",
        (Condition("injectors", "<=", 2),),
        "Care rests on two injectors or fewer: find out where patients go when they are away.",
    ),
)


class ScorecardInputs(NamedTuple):
    """Detail tables used to build scorecards. The first three have a ``unit_id`` column."""

    services: DataFrame
    entities: DataFrame
    trial_sites: DataFrame
    affiliations: DataFrame
    articles: DataFrame


def with_unit_facts(units: DataFrame, inputs: ScorecardInputs) -> DataFrame:
    """Add all utilization, site and policy metrics. Empty detail tables produce zeros."""
    hospital_providers = get_hospital_providers(inputs.affiliations)
    facts = with_utilization(units, inputs.services, hospital_share=hospital_providers)
    facts = with_site_counts(facts, inputs.entities, inputs.trial_sites)
    policy = policy_summary(inputs.articles).select(struct("*")).scalar()
    return facts.withColumn("policy_facts", policy).select(
        *facts.columns, "policy_facts.*"
    )


def build_scorecards(
    units: DataFrame,
    inputs: ScorecardInputs,
    weights: Mapping[str, float] = EQUAL_WEIGHTS,
    n_units: int | None = None,
) -> DataFrame:
    """Return the units with their metrics, a score per dimension and the weighted ``composite``.

    Scores are percentiles within ``units``, so a shortlist's scores are relative to the shortlist
    rather than national. Passing ``n_units`` avoids a checkpoint.
    """
    unknown = sorted(set(weights) - set(DIMENSIONS))
    if unknown or not weights:
        raise ValueError(
            f"weights must be given for some of {DIMENSIONS}, not for {unknown}"
        )

    facts = with_unit_facts(units, inputs)
    if n_units is None:
        facts, n_units = materialize_and_measure(facts, count("*"))
    risk_rank_cols = {f"{name}_rank": name for name in ("svi", "ma_pct", "rucc")}
    facts_with_risk = with_ranks(
        facts, "unit_id", risk_rank_cols, n_rows=n_units
    ).select(*facts.columns, sum(map(percentile, risk_rank_cols)).alias("risk"))
    measures = {
        "supply": try_divide("injectors", "pop65") * 10_000,
        "utilization": col("inj_per_1k_benes"),
        "drug_mix": col("biosimilar_share_pct"),
        "site_of_care": col("n_entities") + col("hospital_share"),
        "trials": col("trial_count"),
        "access_risk": col("risk"),
    }
    scores = {
        "policy": col("policy_score"),
        **{name: neutral_score(name) for name in measures},
    }
    composite = sum(
        scores[name] * weights[name] for name in DIMENSIONS if name in weights
    )
    return with_ranks(facts_with_risk, "unit_id", measures, n_rows=n_units).select(
        *facts.columns,
        *(scores[name].alias(name) for name in DIMENSIONS),
        round_half_even(composite).alias("composite"),
    )


def rank_scorecards(
    scorecards: DataFrame, rules: Sequence[Rule] = ACTION_RULES
) -> DataFrame:
    """Return each unit's scores, composite rank and action count. Tied units share a rank."""
    columns = ["unit_id", *DIMENSIONS, "composite"]
    n_actions = size(evaluate_rules(scorecards, rules)).cast("long").alias("n_actions")
    ranked = with_ranks(
        scorecards.select(*columns, n_actions), "unit_id", {"standing": "composite"}
    )
    return ranked.select(
        *columns, rank_from_top("standing").alias("composite_rank"), "n_actions"
    )


def build_unit_actions(
    scorecards: DataFrame, rules: Sequence[Rule] = ACTION_RULES
) -> DataFrame:
    """Return an ``actions`` array per unit with the matching rules and their evidence."""
    return scorecards.select(
        "unit_id", evaluate_rules(scorecards, rules).alias("actions")
    )


def flatten_actions(actions: DataFrame) -> DataFrame:
    """Flatten :func:`build_unit_actions` output, with the first two evidence items as columns."""
    evidence_cols = (
        get("evidence", i)[field].alias(f"{field}_{i + 1}")
        for i in range(2)
        for field in ("metric", "value")
    )
    exploded = actions.select("unit_id", inline("actions"))
    return exploded.select(
        "unit_id", "rule_no", "role_name", *evidence_cols, "action_text"
    )
