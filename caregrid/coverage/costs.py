"""Member cost sharing by coverage phase, tier, days of supply and pharmacy channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from caregrid.codes import CHANNELS, PHASE_LABELS, SUPPLY_LABELS
from caregrid.coverage.listings import is_restricted
from caregrid.functions.columns import lookup_label, fill_null
from caregrid.functions.numbers import integer, number
from caregrid.functions.text import parse_flag, plan_key
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.ranking import with_global_row_number, with_row_number
from caregrid.operators.rows import keep_first
from caregrid.operators.skew import compute_group_sizes, repartition_for_fanout

INITIAL_PHASE = 1
MONTHLY_SUPPLY_CODE = 1
COST_TERM_COLUMNS = ("cost_kind", "amount", "min_amount", "max_amount")
_NOT_OFFERED = {"channel": "none", "cost_kind": "not_offered"}
_COPAY_TYPE = 1
_SORT_COLUMNS = ("phase", "tier", "supply_code")
_COST_FIELD_PREFIXES = {
    "type": "cost_type",
    "amount": "cost_amt",
    "min_amount": "cost_min_amt",
    "max_amount": "cost_max_amt",
}


def parse_cost_keys(costs: DataFrame) -> DataFrame:
    """Parse the key columns and pack each channel's four unparsed cost fields into a struct."""

    def build_channel_struct(channel: str) -> Column:
        return struct(
            *(
                col(f"{prefix}_{channel}").alias(name)
                for name, prefix in _COST_FIELD_PREFIXES.items()
            )
        )

    return costs.withColumns(
        {
            "plan_key": plan_key(),
            "phase": integer("coverage_level"),
            "tier": integer("tier"),
            "supply_code": integer("days_supply"),
            **{channel: build_channel_struct(channel) for channel in CHANNELS},
        }
    )


def clean_costs(costs: DataFrame) -> DataFrame:
    """Return typed cost rows with a struct of four numeric cost fields per channel."""
    channel_structs = (
        _parse_cost_fields(col(channel)).alias(channel) for channel in CHANNELS
    )
    flag_columns = ("tier_specialty_yn", "ded_applies_yn")
    return parse_cost_keys(costs).select(
        "plan_key", *_SORT_COLUMNS, *flag_columns, *channel_structs
    )


def filter_monthly_fills(costs: DataFrame) -> DataFrame:
    """Return the 30-day, initial-phase rows of :func:`parse_cost_keys`, used to compare plans."""
    is_initial_monthly = (col("phase") == INITIAL_PHASE) & (
        col("supply_code") == MONTHLY_SUPPLY_CODE
    )
    return parse_cost_keys(costs).filter(is_initial_monthly & col("tier").isNotNull())


def clean_insulin_costs(insulin: DataFrame) -> DataFrame:
    """Return typed insulin rows with a struct of ``copay`` and ``coinsurance`` per channel."""

    def build_channel_struct(channel: str) -> Column:
        copay = number(f"copay_amt_{channel}_insln").alias("copay")
        coinsurance = number(f"coin_amt_{channel}_insln").alias("coinsurance")
        return struct(copay, coinsurance).alias(channel)

    return insulin.select(
        plan_key(),
        integer("tier").alias("tier"),
        integer("days_supply").alias("supply_code"),
        *map(build_channel_struct, CHANNELS),
    )


def drop_suppressed_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Keep only the rows whose plan exists in ``plans`` and is not suppressed."""
    unsuppressed_plans = plans.filter(~parse_flag("suppressed_yn", "Y")).select(
        "plan_key"
    )
    return lookup(df, unsuppressed_plans, "plan_key", "left_semi")


def derive_cost_terms(cost_fields: Column) -> list[Column]:
    """Derive a channel's cost terms: not offered, a copay in dollars, or a bounded coinsurance."""
    cost_type = cost_fields["type"]
    amount = cost_fields["amount"]
    is_copay = cost_type == _COPAY_TYPE
    is_coinsurance = ~cost_type.isin(0, _COPAY_TYPE)
    cost_kind = (
        when(is_copay, "copay")
        .when(is_coinsurance, "coinsurance")
        .otherwise("not_offered")
    )
    return [
        cost_kind.alias("cost_kind"),
        when(is_copay, amount)
        .when(is_coinsurance, fill_null(amount, 0.0))
        .alias("amount"),
        *(
            when(is_coinsurance & (cost_fields[bound] != 0), cost_fields[bound]).alias(
                bound
            )
            for bound in ("min_amount", "max_amount")
        ),
    ]


def build_cost_schedule(costs: DataFrame, plans: DataFrame) -> DataFrame:
    """Number each unsuppressed plan's cost rows in display order and explode them by channel."""
    unsuppressed = drop_suppressed_plans(parse_cost_keys(costs), plans)
    numbered = with_row_number(
        unsuppressed.select("plan_key", *_SORT_COLUMNS, "line_no", *CHANNELS),
        by=["plan_key"],
        order=[*map(asc_nulls_last, _SORT_COLUMNS), "line_no"],
        sizes=compute_group_sizes(costs, [plan_key()]),
    )
    exploded = numbered.select("*", _explode_channels()).withColumn(
        "figures", _parse_cost_fields(col("figures"))
    )
    return exploded.select(
        "line_no",
        "channel",
        "plan_key",
        "row_no",
        lookup_label("phase", PHASE_LABELS).alias("phase_label"),
        "tier",
        lookup_label("supply_code", SUPPLY_LABELS).alias("supply_label"),
        *derive_cost_terms(col("figures")),
    )


def build_insulin_schedule(insulin: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each unsuppressed plan's insulin cost terms per channel.

    When both a copay and a coinsurance are set, the lesser applies. Which one is lower depends
    on the drug's price, which is not in the source data.
    """
    copay = col("figures.copay")
    coinsurance = col("figures.coinsurance")
    cost_kind = (
        when(copay.isNotNull() & (coinsurance > 0), "lesser")
        .when(copay.isNotNull(), "copay")
        .when(coinsurance.isNotNull(), "coinsurance")
        .otherwise("none")
    )
    exploded = drop_suppressed_plans(clean_insulin_costs(insulin), plans).select(
        "*", _explode_channels()
    )
    return exploded.select(
        "plan_key",
        "tier",
        "supply_code",
        "channel",
        copay,
        coinsurance,
        cost_kind.alias("cost_kind"),
    )


def with_retail_terms(plan_tiers: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the initial-phase cost of a 30-day retail fill, joined on ``plan_key`` and ``tier``.

    Cost rows are deduplicated to the first per plan and tier. Preferred pharmacy terms apply if
    offered, falling back to standard pharmacy terms; ``channel`` records which was used.
    """
    join_keys = ["plan_key", "tier"]
    deduplicated = keep_first(
        filter_monthly_fills(costs).select(*join_keys, "line_no", "pref", "nonpref"),
        join_keys,
    )
    has_preferred = number("pref.type") != 0
    has_standard = number("nonpref.type") != 0
    retail_costs = (
        deduplicated.withColumn(
            "channel", when(has_preferred, "pref").when(has_standard, "nonpref")
        )
        .withColumn("cells", when(has_preferred, col("pref")).otherwise(col("nonpref")))
        .withColumn("figures", _parse_cost_fields(col("cells")))
    )
    terms = retail_costs.select(
        *join_keys, "channel", *derive_cost_terms(col("figures"))
    )
    return plan_tiers.join(terms, join_keys, "left").fillna(_NOT_OFFERED)


def compute_drug_cost_sharing(
    plans: DataFrame,
    drugs: DataFrame,
    listings: DataFrame,
    formularies: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """Compute coverage, tier and retail cost for every plan and each of the watchlist ``drugs``.

    ``listings`` only needs to cover those drugs, but ``formularies`` must include every formulary
    with any listing. The result is inherently a Cartesian product of plans and drugs, built by
    exploding each plan into one numbered slot per drug and filling the slots with equi-joins.
    Cost columns are null for suppressed plans.
    """
    watchlist = with_global_row_number(drugs.select("rxcui"), ["rxcui"], "slot")
    slots = explode(sequence(lit(0), lit(max(watchlist.count() - 1, 0)))).alias("slot")
    formulary_flags = formularies.select(
        "formulary_id", lit(True).alias("has_listings")
    )
    flagged_plans = lookup(plans, formulary_flags, "formulary_id")
    plan_drugs = enrich(
        repartition_for_fanout(flagged_plans, "plan_key").select("*", slots),
        watchlist,
        "slot",
        "inner",
    )

    terms = listings.select(
        "formulary_id", "rxcui", "tier", is_restricted().alias("restricted")
    )
    coverage = (
        when(col("has_listings").isNull(), "no_formulary")
        .when(col("restricted").isNull(), "not_listed")
        .when(col("restricted"), "restricted")
        .otherwise("unrestricted")
    )
    is_unsuppressed = ~parse_flag("suppressed_yn", "Y")
    return with_retail_terms(
        lookup(plan_drugs, terms, ["formulary_id", "rxcui"]), costs
    ).select(
        "plan_key",
        "rxcui",
        coverage.alias("coverage"),
        "tier",
        *(
            when(is_unsuppressed, col(name)).alias(name)
            for name in ("channel", "cost_kind", "amount")
        ),
    )


def _parse_cost_fields(raw_fields: Column) -> Column:
    return struct(
        *(number(raw_fields[name]).alias(name) for name in _COST_FIELD_PREFIXES)
    )


def _explode_channels() -> Column:
    channels = (
        struct(lit(c).alias("channel"), col(c).alias("figures")) for c in CHANNELS
    )
    return inline(array(*channels))
