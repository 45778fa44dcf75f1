"""Sorting and pagination for user-facing lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    desc_nulls_last,
    floor,
    inline,
    lit,
    when,
)

from caregrid.functions.columns import ColumnOrName, as_column, typed_literal
from caregrid.functions.names import natural_key, normalized
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.lineage import materialize
from caregrid.operators.ranking import with_global_row_number


def name_sort_key(name: ColumnOrName) -> Column:
    """Return a sort key that ignores case, accents and punctuation; null for null or empty names."""
    return when(as_column(name) != "", natural_key(normalized(name)))


def nulls_last(col: ColumnOrName, descending: bool = False) -> Column:
    """Return a sort expression that puts nulls last in either direction."""
    return desc_nulls_last(col) if descending else asc_nulls_last(col)


def with_sort_positions(
    df: DataFrame, key: str, sort_orders: Mapping[str, Column]
) -> DataFrame:
    """Add a 1-based row number for each sort order, breaking ties by the unique ``key``."""
    df = materialize(df)

    def number_rows(name: str) -> DataFrame:
        return with_global_row_number(
            df, [sort_orders[name], key], name, start=1
        ).select(key, name)

    numbered = run_concurrently(
        df.sparkSession, *(partial(number_rows, name) for name in sort_orders)
    )
    return reduce(lambda acc, positions: acc.join(positions, key), numbered, df)


def paginate(
    df: DataFrame, order: Sequence[ColumnOrName], pages: Sequence[int], page_size: int
) -> DataFrame:
    """Return each requested page's rows, with ``row_no``, ``page_no``, ``n_rows`` and ``n_pages``.

    Page numbers are 0-based, and out-of-range requests are clamped to the nearest page. Unlike
    ``OFFSET``, deep pagination does not send all preceding rows through a single task.
    """
    numbered = with_global_row_number(df, order, "row_no", start=1)
    n_rows = numbered.count()
    n_pages = max((n_rows + page_size - 1) // page_size, 1)
    requests = typed_literal(
        [
            {"requested_page": page, "page_no": min(max(page, 0), n_pages - 1)}
            for page in pages
        ],
        "array<struct<requested_page:bigint,page_no:bigint>>",
    )
    page_no = floor((F.col("row_no") - 1) / page_size)
    return numbered.select(
        "*",
        inline(F.filter(requests, lambda request: request["page_no"] == page_no)),
        lit(n_rows).cast("long").alias("n_rows"),
        lit(n_pages).cast("long").alias("n_pages"),
    )
