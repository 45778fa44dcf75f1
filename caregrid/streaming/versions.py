"""Merge deliveries of formulary versions into the current product listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from caregrid.coverage.listings import LISTING_KEY, RESTRICTION_COLUMNS, clean_products
from caregrid.functions.columns import fill_null
from caregrid.functions.text import is_not_blank
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.rows import union_all
from caregrid.sources.store import TableStore
from caregrid.streaming.live_table import LiveTable

_KEY_COLUMNS = (*LISTING_KEY, "ndc")
_VALUE_COLUMNS = ("version_no", "tier", *RESTRICTION_COLUMNS)


def get_product_table(store: TableStore) -> LiveTable:
    """Return the table of tiers and restrictions from each product's latest formulary version."""
    return LiveTable(store, "current_products", _KEY_COLUMNS)


def merge_delivery(products: DataFrame, store: TableStore, delivery_no: int) -> None:
    """Merge one delivery of product rows into :func:`get_product_table`.

    Incoming and stored rows are aggregated per product. The merge is order-independent and
    idempotent, so late or duplicate deliveries are safe. Only the buckets of the delivered
    formularies are read and written. Rows without a product code are quarantined in
    ``set_aside/<delivery_no>``.
    """

    def merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return _merge_product_versions(union_all([incoming, stored]))

    has_ndc = fill_null(is_not_blank("ndc"), False)
    valid_products = clean_products(products.filter(has_ndc)).select(
        *_KEY_COLUMNS, *_VALUE_COLUMNS
    )
    run_concurrently(
        store.spark,
        lambda: get_product_table(store).merge(valid_products, delivery_no, merge_rows),
        lambda: store.write(f"set_aside/{delivery_no}", products.filter(~has_ndc)),
    )


def _merge_product_versions(products: DataFrame) -> DataFrame:
    """Return the lowest tier and any restrictions in each product's latest version."""
    version, tier = col("version_no"), col("tier")
    latest_version = F.max(version)

    def any_in_latest(condition: Column) -> Column:
        return F.max(when(condition, version)).eqNullSafe(latest_version)

    # Order by version, then tier descending. A packed long, unlike a struct, allows hash aggregation.
    sort_key = version.cast("long") * 2**32 + (2**31 - 1 - tier.cast("long"))
    return products.groupBy(*_KEY_COLUMNS).agg(
        latest_version.alias("version_no"),
        when(any_in_latest(tier.isNotNull()), max_by(tier, sort_key)).alias("tier"),
        *(any_in_latest(col(name)).alias(name) for name in RESTRICTION_COLUMNS),
    )
