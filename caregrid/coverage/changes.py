"""Detect changes to product tiers and restrictions between formulary versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lag, when

from caregrid.coverage.listings import LISTING_KEY, RESTRICTION_COLUMNS, clean_products
from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import integer
from caregrid.functions.text import is_not_blank
from caregrid.operators.joins import lookup
from caregrid.operators.skew import repartition_by_row_count

_PRODUCT_KEY = (*LISTING_KEY, "ndc")
_TERM_COLUMNS = ("tier", *RESTRICTION_COLUMNS)


def aggregate_product_versions(products: DataFrame) -> DataFrame:
    """Return the lowest tier and any restrictions per product and numeric formulary version.

    The grouping key is nearly unique, so map-side partial aggregation would only hold a whole
    input split in memory. Repartitioning by product first lets this aggregation and the version
    comparison share one shuffle.
    """
    valid_products = products.filter(
        is_not_blank("ndc") & integer("formulary_version").isNotNull()
    )
    repartitioned = repartition_by_row_count(
        clean_products(valid_products), products.count(), *_PRODUCT_KEY
    )
    return repartitioned.groupBy(*_PRODUCT_KEY, "version_no").agg(
        F.min("tier").alias("tier"),
        *(bool_or(name).alias(name) for name in RESTRICTION_COLUMNS),
    )


def detect_formulary_changes(products: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the product versions whose tier or restrictions differ from the previous version.

    ``direction`` is 'tighter' for a higher tier or a new restriction, 'looser' for the reverse,
    and 'mixed' for both. It is 'unclear' if the only change is a tier going to or from null. A
    product missing from a version does not count as a change. ``n_plans`` is the number of plans
    that use the formulary.
    """
    version_window = Window.partitionBy(*_PRODUCT_KEY).orderBy("version_no")
    lag_columns = {
        f"old_{term}": lag(term).over(version_window) for term in _TERM_COLUMNS
    }
    with_previous = aggregate_product_versions(products).withColumns(
        {"old_version": lag("version_no").over(version_window), **lag_columns}
    )
    column_pairs = [(col(term), col(f"old_{term}")) for term in _TERM_COLUMNS]
    has_changed = greatest(*(~new.eqNullSafe(old) for new, old in column_pairs))
    is_tighter = greatest(*(new > old for new, old in column_pairs))
    is_looser = greatest(*(new < old for new, old in column_pairs))
    direction = (
        when(is_tighter & is_looser, "mixed")
        .when(is_tighter, "tighter")
        .when(is_looser, "looser")
        .otherwise("unclear")
    )
    changes = with_previous.filter(col("old_version").isNotNull() & has_changed)
    return lookup(
        changes, plans.groupBy("formulary_id").count(), "formulary_id"
    ).select(
        *_PRODUCT_KEY,
        "version_no",
        "old_version",
        *_TERM_COLUMNS,
        *lag_columns,
        direction.alias("direction"),
        fill_null("count", 0).alias("n_plans"),
    )
