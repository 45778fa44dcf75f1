"""Aggregate product rows to listing, drug and formulary level."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    get,
    grouping,
    lit,
    mode,
    nullif,
    row_number,
    size,
    sort_array,
    when,
)

from caregrid.functions.columns import typed_literal, fill_null
from caregrid.functions.numbers import integer, percent, total
from caregrid.functions.text import parse_flag, trim_to_null
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import materialize, materialize_and_measure
from caregrid.operators.ranking import (
    with_global_row_number,
    with_row_number,
    with_running_total,
)
from caregrid.operators.skew import (
    MAX_GROUP_ROWS,
    GroupSizes,
    compute_group_sizes,
    repartition_by_row_count,
    split_skewed_groups,
    estimate_task_count,
)

LISTING_KEY = ("formulary_id", "rxcui")
RESTRICTION_COLUMNS = ("pa", "st", "ql")
FLAG_COLUMNS = (*RESTRICTION_COLUMNS, "selected")
LIMIT_COLUMNS = ("ql_amount", "ql_days")
LISTING_COLUMNS = (
    *LISTING_KEY,
    "tier",
    "tier_min",
    "tier_max",
    *RESTRICTION_COLUMNS,
    *LIMIT_COLUMNS,
    "selected",
    "ndc_count",
)

# Sort value for a null or zero tier when ordering a drug's formularies.
_NULL_TIER_SENTINEL = 99


class ProductKeys(NamedTuple):
    """Distinct formularies and drugs in the product rows, with row counts per formulary."""

    formularies: DataFrame
    n_formularies: int
    sizes: GroupSizes
    drugs: DataFrame
    n_drugs: int


def extract_product_keys(products: DataFrame) -> ProductKeys:
    """Compute :class:`ProductKeys` in a single scan of the two key columns."""
    is_drug = grouping("formulary_id") == 1
    grouped = products.groupingSets([[key] for key in LISTING_KEY], *LISTING_KEY)
    keys, n_formularies, max_group_size, n_drugs = materialize_and_measure(
        grouped.agg(count("*").alias("count"), is_drug.alias("is_drug")),
        count_if(~col("is_drug")),
        F.max(when(~col("is_drug"), col("count"))),
        count_if("is_drug"),
    )
    counts = keys.filter(~col("is_drug")).select("formulary_id", "count")
    group_sizes = GroupSizes(counts, max_group_size or 0)
    drugs = keys.filter("is_drug").select("rxcui")
    return ProductKeys(counts.drop("count"), n_formularies, group_sizes, drugs, n_drugs)


def clean_products(products: DataFrame) -> DataFrame:
    """Parse product rows into typed columns, nulling quantity limits where none applies."""
    has_limit = parse_flag("quantity_limit_yn", "Y")
    return products.select(
        *LISTING_KEY,
        "ndc",
        fill_null(integer("formulary_version"), 0).alias("version_no"),
        integer("tier_level_value").alias("tier"),
        parse_flag("prior_authorization_yn", "Y").alias("pa"),
        parse_flag("step_therapy_yn", "Y").alias("st"),
        has_limit.alias("ql"),
        when(has_limit, trim_to_null("quantity_limit_amount")).alias("ql_amount"),
        when(has_limit, trim_to_null("quantity_limit_days")).alias("ql_days"),
        parse_flag("selected_drug_yn", "Y").alias("selected"),
    )


def listing_flags(products: DataFrame) -> DataFrame:
    """Compute only the keys and flags of :func:`formulary_drug`, using a plain hash aggregate."""
    flag_aggs = (bool_or(name).alias(name) for name in FLAG_COLUMNS)
    return clean_products(products).groupBy(*LISTING_KEY).agg(*flag_aggs)


def formulary_drug(
    products: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    group_sizes: GroupSizes | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Aggregate product rows into one listing per formulary and drug.

    The tier is the mode (lowest on a tie), and a flag is true if it is true on any row. Quantity
    limit amount and days each take the lexicographic maximum, so '9' is chosen over '30'.

    Most listings have one or two rows, so map-side aggregation would not help. Non-skewed
    formularies are instead shuffled once, by formulary, and reduced in one sorted pass, which
    also leaves them clustered for downstream stages. Formularies with more than
    ``max_group_rows`` rows are distributed by product and use partial and final aggregation.
    Pass ``group_sizes`` to avoid recounting them. With ``in_order``, formularies are
    range-partitioned so that a downstream stage can bit-pack their statuses before shuffling.
    """
    group_sizes = group_sizes or compute_group_sizes(products, ["formulary_id"])
    n_rows = group_sizes.counts.agg(total("count")).first()[0]
    non_skewed, skewed = split_skewed_groups(
        clean_products(products), ["formulary_id"], max_group_rows, group_sizes
    )
    if in_order:
        partitioned = _repartition_by_formulary_range(
            non_skewed, group_sizes.counts, n_rows
        )
        window_key = (*LISTING_KEY, "run_no")
    else:
        partitioned = repartition_by_row_count(non_skewed, n_rows, "formulary_id")
        window_key = LISTING_KEY
    ordered_window = Window.partitionBy(*window_key).orderBy(*LISTING_KEY)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    listings = (
        partitioned.select(
            *LISTING_KEY,
            *(
                agg.over(full_window).alias(name)
                for name, agg in listing_term_aggregates().items()
            ),
            size(collect_set("ndc").over(full_window)).cast("long").alias("ndc_count"),
            row_number().over(ordered_window).alias("row_no"),
        )
        .filter(col("row_no") == 1)
        .select(*LISTING_COLUMNS)
    )
    return (
        listings
        if skewed is None
        else listings.union(aggregate_listings(skewed, count_distinct("ndc")))
    )


def _repartition_by_formulary_range(
    df: DataFrame, counts: DataFrame, n_rows: int
) -> DataFrame:
    """Repartition into contiguous formulary ranges of similar size, identified by ``run_no``."""
    n_partitions = estimate_task_count(df, n_rows)
    running_totals = with_running_total(counts, ["formulary_id"], "count", "so_far")
    partition_id = (
        (col("so_far") - col("count")) * n_partitions / max(n_rows, 1)
    ).cast("int")
    bound_rows = (
        running_totals.groupBy(partition_id)
        .agg(F.min("formulary_id").alias("first"))
        .collect()
    )
    lower_bounds = typed_literal(
        sorted(row.first or "" for row in bound_rows), "array<string>"
    )
    # Binary search the partitions' lower bounds to avoid a join.
    assigned = df.withColumn("run_no", lit(0))
    for power in reversed(range((n_partitions - 1).bit_length())):
        candidate_id = col("run_no") + 2**power
        meets_bound = get(lower_bounds, candidate_id) <= col("formulary_id")
        assigned = assigned.withColumn(
            "run_no", when(meets_bound, candidate_id).otherwise(col("run_no"))
        )
    return assigned.repartitionById(n_partitions, "run_no")


def listing_term_aggregates() -> dict[str, Column]:
    """Return aggregates that derive a listing's tiers, flags and limits from cleaned products."""
    return {
        "tier": mode("tier", deterministic=True),
        "tier_min": F.min("tier"),
        "tier_max": F.max("tier"),
        **{name: F.max(name) for name in (*FLAG_COLUMNS, *LIMIT_COLUMNS)},
    }


def aggregate_listings(df: DataFrame, ndc_count: Column) -> DataFrame:
    """Aggregate cleaned product rows, batch or streaming, into listings."""
    aggs = {**listing_term_aggregates(), "ndc_count": ndc_count}
    listings = df.groupBy(*LISTING_KEY).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return listings.select(*LISTING_COLUMNS)


def build_listings_for_drugs(drugs: DataFrame, products: DataFrame) -> DataFrame:
    """Build listings for the given drugs, filtering out other products before any shuffle."""
    return formulary_drug(
        materialize(enrich(products, drugs.select("rxcui"), "rxcui", "semi"))
    )


def drug_dim(listings: DataFrame) -> DataFrame:
    """Count, per drug, the formularies that list it and those that apply each restriction."""
    return listings.groupBy("rxcui").agg(
        count("*").alias("n_formularies"),
        *(count_if(name).alias(f"n_{name}") for name in RESTRICTION_COLUMNS),
        bool_or("selected").alias("selected"),
        F.sum("ndc_count").alias("ndc_total"),
    )


def formularies(listings: DataFrame) -> DataFrame:
    """Return the distinct ``formulary_id`` values in listings or product rows."""
    return listings.select("formulary_id").distinct()


def formulary_order(listings: DataFrame) -> DataFrame:
    """Assign each ``formulary_id`` a zero-based ``formulary_idx`` in lexicographic order."""
    return with_global_row_number(
        formularies(listings), ["formulary_id"], "formulary_idx"
    )


def restriction_rate_aggregates() -> list[Column]:
    """Return aggregates for the percentage of listings with each restriction."""
    return [
        percent(count_if(name), count("*")).alias(f"{name}_pct")
        for name in RESTRICTION_COLUMNS
    ]


def formulary_stats(listings: DataFrame, formulary_positions: DataFrame) -> DataFrame:
    """Return each formulary's position, drug count and restriction rates."""
    n_drugs = count("*").alias("n_drugs")
    stats = listings.groupBy("formulary_id").agg(
        n_drugs, *restriction_rate_aggregates()
    )
    return formulary_positions.join(stats, "formulary_id")


def compute_tier_histogram(listings: DataFrame) -> DataFrame:
    """Count formularies per drug and tier. Tier 0 means no tier and is excluded."""
    tiered = listings.filter(col("tier") != 0)
    return tiered.groupBy("rxcui", "tier").agg(count("*").alias("n_formularies"))


def is_restricted() -> Column:
    """Return whether a listing has any restriction."""
    return col("pa") | col("st") | col("ql")


def format_restrictions() -> Column:
    """Format a listing's restrictions as a label, such as 'PA + QL' or 'unrestricted'."""
    label = concat_ws(
        " + ", *(when(col(name), name.upper()) for name in RESTRICTION_COLUMNS)
    )
    return when(is_restricted(), label).otherwise("unrestricted")


def build_drug_formularies(listings: DataFrame, plans: DataFrame) -> DataFrame:
    """Number each drug's formularies by ascending tier and add their plan counts and sponsors."""
    sponsor_counts = plans.groupBy("formulary_id", "contract_name").count()
    sponsor = nullif("contract_name", lit(""))
    formulary_usage = sponsor_counts.groupBy("formulary_id").agg(
        F.sum("count").alias("n_plans"),
        array_join(sort_array(collect_list(sponsor)), "; ").alias("sponsors"),
    )
    terms = listings.select(
        *LISTING_KEY,
        "tier",
        *LIMIT_COLUMNS,
        format_restrictions().alias("restrictions"),
    )
    tier_order = when(col("tier") != 0, col("tier")).otherwise(_NULL_TIER_SENTINEL)
    numbered = with_row_number(terms, ["rxcui"], [tier_order, "formulary_id"])
    return lookup(numbered, formulary_usage, "formulary_id").select(
        "rxcui",
        "formulary_id",
        "row_no",
        "tier",
        *LIMIT_COLUMNS,
        "restrictions",
        fill_null("n_plans", 0).alias("n_plans"),
        fill_null("sponsors", "").alias("sponsors"),
    )
