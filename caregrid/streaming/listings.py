"""Incrementally update the listing table from a stream of product rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    count,
    flatten,
    lit,
    row_number,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from caregrid.coverage.listings import (
    FLAG_COLUMNS,
    LIMIT_COLUMNS,
    LISTING_COLUMNS,
    LISTING_KEY,
    clean_products,
)
from caregrid.operators.rows import union_all
from caregrid.sources.store import TableStore
from caregrid.streaming.live_table import LiveTable, build_upsert_writer

# Per-listing state needed to merge late rows: row counts per tier, and product codes.
_STATE_COLUMNS = ("tier_counts", "ndcs")


def get_listing_table(store: TableStore) -> LiveTable:
    """Return the table of listings per formulary and drug, equivalent to the batch roll-up."""
    return LiveTable(store, "formulary_drug", LISTING_KEY, hidden=_STATE_COLUMNS)


def maintain_listings(products: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a writer that merges a stream of product rows into :func:`get_listing_table`.

    Each stored listing includes its tier counts and product codes, so a batch is merged in one
    sorted pass over its buckets without per-product streaming state. They are committed in the
    same version as the batch id, which is used to skip a batch replayed after a restart.
    """
    table = get_listing_table(store)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() != batch_id:
            table.merge(batch_df, batch_id, _merge_listings, repeatable=True)

    return build_upsert_writer(
        clean_products(products).drop("version_no"), table, merge_batch
    )


def _merge_listings(stored: DataFrame, products: DataFrame) -> DataFrame:
    """Merge typed product rows into the stored listings, if there are any."""
    product_counts = products.groupBy(*products.columns).agg(count("*").alias("n"))
    tier, ndc = col("tier"), col("ndc")
    partial_listings = product_counts.select(
        *LISTING_KEY,
        *FLAG_COLUMNS,
        *LIMIT_COLUMNS,
        tier.alias("tier_min"),
        tier.alias("tier_max"),
        when(tier.isNotNull(), array(struct("tier", "n"))).alias("tier_counts"),
        when(ndc.isNotNull(), array(ndc)).alias("ndcs"),
    )
    if stored.columns != products.columns:
        partial_listings = union_all(
            [partial_listings, stored.select(partial_listings.columns)]
        )

    key_window = Window.partitionBy(*LISTING_KEY).orderBy(*LISTING_KEY)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregated = partial_listings.select(
        *LISTING_KEY,
        F.min("tier_min").over(full_window).alias("tier_min"),
        *(
            F.max(name).over(full_window).alias(name)
            for name in ("tier_max", *FLAG_COLUMNS, *LIMIT_COLUMNS)
        ),
        *(
            flatten(collect_list(name).over(full_window)).alias(name)
            for name in _STATE_COLUMNS
        ),
        row_number().over(key_window).alias("row_no"),
    )
    counts = col("tier_counts")
    by_frequency = transform(
        counts, lambda entry: struct(-entry.n, entry.tier.alias("tier"))
    )
    tiers_vary = col("tier_min") != col("tier_max")
    modal_tier = when(tiers_vary, array_min(by_frequency)["tier"]).otherwise(
        col("tier_min")
    )
    return (
        aggregated.filter(col("row_no") == 1)
        .withColumns(
            {"tier_counts": _sum_tier_counts(counts), "ndcs": array_distinct("ndcs")}
        )
        .withColumns({"tier": modal_tier, "ndc_count": size("ndcs").cast("long")})
        .select(*LISTING_COLUMNS, *_STATE_COLUMNS)
    )


def _sum_tier_counts(counts: Column) -> Column:
    """Sum ``n`` by ``tier`` in an array of structs, leaving one entry per tier."""

    def sum_for_tier(tier: Column) -> Column:
        matching = F.filter(counts, lambda entry: entry.tier == tier)
        n = aggregate(matching, lit(0).cast("long"), lambda acc, entry: acc + entry.n)
        return struct(tier.alias("tier"), n.alias("n"))

    tier_totals = transform(array_distinct(counts["tier"]), sum_for_tier)
    return when(size(counts) > 1, tier_totals).otherwise(counts)
