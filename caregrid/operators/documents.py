"""Nesting child tables into one document per key.

All documents share the same layout regardless of size. The row with ``part`` 0 is the head. Only
the head holds the top-level fields, ``n_parts``, and the length of each list in ``n_entries``.
List entries are split across parts 1 to ``n_parts``. Each part has a bounded size and an
``entry_offset`` giving the number of preceding entries. Concatenating the parts in order
reconstructs the full lists.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    crc32,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from caregrid.functions.numbers import total
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import materialize, materialize_and_measure
from caregrid.operators.ranking import number_large_groups
from caregrid.operators.rows import union_all
from caregrid.operators.skew import (
    GroupSizes,
    repartition_by_row_count,
    split_skewed_groups,
)

# Maximum number of list entries per part.
ENTRIES_PER_PART = 50_000
# Target number of heads and list entries per bucket; a few megabytes of JSON.
ENTRIES_PER_BUCKET = 50_000
# Maximum size, in parts, of a document that is sorted and split in a single task.
MAX_COLLECTED_PARTS = 10
PART = "part"
ENTRY_OFFSET = "entry_offset"


@dataclass(frozen=True)
class Documents:
    """The head and part rows of a set of documents, with document and entry counts.

    If ``buckets`` is set, the rows are already partitioned by :func:`document_bucket` with that
    bucket count.
    """

    rows: DataFrame
    key: str
    count: int
    n_entries: int
    buckets: int | None = None

    def with_columns(self, **columns: Column) -> Documents:
        """Return a copy with the given columns added or replaced."""
        return replace(self, rows=self.rows.withColumns(columns))


def is_head() -> Column:
    """Return a predicate that matches the head row of each document."""
    return col(PART) == 0


def bucket_count(n_rows: int, entries_per_bucket: int = ENTRIES_PER_BUCKET) -> int:
    """Return the number of buckets needed for ``n_rows`` heads and entries."""
    return max(math.ceil(n_rows / entries_per_bucket), 1)


def document_bucket(key: str, n_buckets: int) -> Column:
    """Return a document's bucket ID: the CRC-32 of its key modulo ``n_buckets``."""
    return crc32(col(key).cast("string").cast("binary")) % n_buckets


def assemble_documents(
    heads: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    part_size: int = ENTRIES_PER_PART,
    widen: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Documents:
    """Build one document per row of ``heads``, with a list for each table in ``children``.

    An entry is a child row without its key, and entries are sorted by their columns from left
    to right. A key without children gets only a head row; orphaned child rows are dropped.
    The child tables are unioned and grouped in one shuffle to avoid join fan-out. Rows are counted
    per key first, so a document exceeding ``MAX_COLLECTED_PARTS`` is never collected in one task.
    The shuffle partitions by bucket, so writing the documents needs no second shuffle.

    ``widen`` can add lookup fields to the entries after the shuffle and before the sort. Its input
    has one struct column per list, null in rows from other lists. It must not drop or duplicate rows.
    """
    head_structs = heads.select(
        key, struct(*heads.columns).alias("_head"), lit(0).alias(PART)
    )
    unioned = union_all(
        [
            head_structs,
            *(_pack_as_struct(df, key, name) for name, df in children.items()),
        ]
    )
    counts = unioned.groupBy(key).agg(
        F.count("*").alias("count"), F.count(PART).alias("heads")
    )
    counts, n_rows, n_heads, max_size = materialize_and_measure(
        counts, total("count"), total("heads"), F.max("count")
    )
    sizes = GroupSizes(counts, max_size or 0)
    regular, skewed = split_skewed_groups(
        unioned, [key], MAX_COLLECTED_PARTS * part_size + 1, sizes
    )
    n_buckets = bucket_count(n_rows)
    bucket = document_bucket(key, n_buckets)
    bucketed = repartition_by_row_count(regular, n_rows, bucket).withColumn(
        "_bucket", bucket
    )

    n_parts = ceil(sum(col("n_entries")[name] for name in children) / part_size)
    lengths = struct(*(size(name).cast("long").alias(name) for name in children))
    rows = (
        widen(bucketed)
        .groupBy(key, "_bucket")
        .agg(_first_head(), *_collect_sorted_lists(children))
        .filter(col("_head").isNotNull())
        .withColumn("n_entries", lengths)
        .withColumn(PART, explode(sequence(lit(0), n_parts)))
        .withColumns(_slice_lists_for_part(list(children), part_size))
    )
    if skewed is not None:
        rows = union_all(
            [
                rows,
                *_assemble_large_documents(
                    widen(skewed), key, list(children), part_size
                ),
            ]
        )

    result = rows.select(
        key,
        PART,
        when(is_head(), n_parts).alias("n_parts"),
        when(is_head(), col("n_entries")).alias("n_entries"),
        *(
            when(is_head(), col("_head")[name]).alias(name)
            for name in heads.drop(key).columns
        ),
        when(~is_head(), (col(PART) - 1) * part_size).alias(ENTRY_OFFSET),
        *(
            when(~is_head(), col(name)).otherwise(array()).alias(name)
            for name in children
        ),
    )
    return Documents(result, key, n_heads, n_rows - n_heads, n_buckets)


def _slice_lists_for_part(
    list_cols: Sequence[str], part_size: int
) -> dict[str, Column]:
    """Slice each full list down to the entries that belong to the row's part."""
    slices, end = {}, col(PART) * part_size
    for name in list_cols:
        offset = greatest(end - part_size, lit(0)).cast("int")
        slices[name] = F.slice(
            name, offset + 1, greatest(end, lit(0)).cast("int") - offset
        )
        end = end - col("n_entries")[name]
    return slices


def _assemble_large_documents(
    unioned: DataFrame, key: str, list_cols: Sequence[str], part_size: int
) -> tuple[DataFrame, DataFrame]:
    """Build the head rows and part rows of oversized documents using a distributed sort."""
    lengths = struct(*(F.count(name).alias(name) for name in list_cols)).alias(
        "n_entries"
    )
    heads = unioned.groupBy(key).agg(_first_head(), lengths, lit(0).alias(PART))
    heads = materialize(heads.filter(col("_head").isNotNull()))
    # A materialised row ID breaks ties, so the sort can split duplicate entries across partitions.
    row_id = monotonically_increasing_id().alias("_copy")
    entries = materialize(
        unioned.filter(col(PART).isNull()).select(key, *list_cols, row_id)
    )
    numbered = number_large_groups(
        entries, [key], [*map(asc_nulls_last, list_cols), "_copy"], "_no"
    )
    part = ceil(col("_no") / part_size).alias(PART)
    parts = numbered.groupBy(key, part).agg(*_collect_sorted_lists(list_cols))
    return heads, lookup(parts, heads, key, "left_semi")


def _first_head() -> Column:
    return first("_head", ignorenulls=True).alias("_head")


def _collect_sorted_lists(
    list_cols: Sequence[str] | Mapping[str, DataFrame],
) -> list[Column]:
    return [sort_array(collect_list(name)).alias(name) for name in list_cols]


def _pack_as_struct(child_df: DataFrame, key: str, output_col: str) -> DataFrame:
    fields = [column for column in child_df.columns if column != key]
    return child_df.select(key, struct(*fields).alias(output_col))
