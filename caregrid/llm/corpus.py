"""DataFrame and column helpers shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    max_by,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from caregrid.functions.columns import fill_null
from caregrid.operators.joins import lookup, estimate_table_bytes
from caregrid.operators.lineage import store_and_measure

# Arrays of small numbers grow to several times their measured size when broadcast.
_BROADCAST_BYTES = 16 * 2**20
# Maximum number of 64-bit words in a Bloom filter, and the bits each key sets within one word.
_FILTER_WORDS = 2**20
_BITS_PER_KEY = 3
_TASK_BYTES = 8 * 2**20
# Task count for inputs of unknown size, which Spark estimates as extremely large.
_UNKNOWN_TASK_COUNT = 2**30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns. Null text becomes an empty string."""
    text = fill_null(col("text").cast("string"), "")
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the row
    whose text sorts last is kept, with the other columns as tiebreakers. If there are no
    duplicates, only the ids are shuffled.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    sort_key = struct("row.text", to_json("row"))
    return (
        rows.groupBy("doc_id").agg(max_by("row", sort_key).alias("row")).select("row.*")
    )


def join_derived(
    large_df: DataFrame, derived_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a table that is expensive to shuffle, such as the texts, to one derived from the corpus.

    The derived table is materialized and measured, then broadcast if it is small enough. Otherwise
    only the rows that pass :func:`split_by_bloom_filter` are shuffled, in a way that lets Spark
    split skewed keys. ``how`` is inner, left, left_semi or left_anti; the result is the same as
    for a regular join.
    """
    derived_df, size_bytes = store_and_measure(
        coalesce_for_write(derived_df), "attached", estimate_table_bytes()
    )
    if size_bytes <= _BROADCAST_BYTES:
        return large_df.join(broadcast(derived_df), on, how)
    candidates, unmatched = split_by_bloom_filter(
        large_df, derived_df, [on] if isinstance(on, str) else on
    )
    joined = lookup(candidates, derived_df, on, how)
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(
    large_df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches with ``other`` and definite non-matches, without a shuffle.

    Uses a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007), which broadcasts at most
    16 MB of values regardless of the size of ``other``. The false positive rate is about 5% at ten
    million keys and close to 100% at a hundred million. There are no false negatives.
    """
    word_index, mask = _bloom_word_and_mask(map(col, keys))
    bloom = other.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    # Cast the keys first, because equal numbers of different types hash differently.
    word_index, mask = _bloom_word_and_mask(
        col(key).try_cast(other.schema[key].dataType) for key in keys
    )
    might_contain = (bloom["filter_word"] == word_index) & (
        bloom["filter_bits"].bitwiseAND(mask) == mask
    )
    broadcast_bloom = broadcast(bloom)
    return large_df.join(broadcast_bloom, might_contain, "left_semi"), large_df.join(
        broadcast_bloom, might_contain, "left_anti"
    )


def _bloom_word_and_mask(keys: Iterable[Column]) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    word_index = shiftrightunsigned(key_hash, 32) % _FILTER_WORDS
    return word_index, reduce(lambda a, b: a.bitwiseOR(b), bits)


def coalesce_for_write(df: DataFrame) -> DataFrame:
    """Coalesce small partitions before a write, targeting one per 8 MB of input.

    Never coalesces below two partitions per core, and keeps all if any input's size is unknown.
    """
    return df.coalesce(_estimate_task_count(df, _TASK_BYTES))


def repartition_by_size(df: DataFrame, partition_bytes: int) -> DataFrame:
    """Repartition to one partition per ``partition_bytes`` of input, if the input size is known."""
    n_tasks = _estimate_task_count(df, partition_bytes)
    return df.repartition(n_tasks) if n_tasks < _UNKNOWN_TASK_COUNT else df


def _estimate_task_count(df: DataFrame, task_bytes: int) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    min_tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    return min(max(n_bytes // task_bytes + 1, min_tasks), _UNKNOWN_TASK_COUNT)


def sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, chosen by a hash of ``doc_id``."""
    return df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)


def index_range(start: Column | int, stop: Column) -> Column:
    """Return an array of the integers in ``[start, stop)``, which is empty if ``stop <= start``."""
    return when(stop > start, sequence(lit(start), stop - 1)).otherwise(array())


def joined_sha256(values: Column, separator: str) -> Column:
    """Return the lowercase hex SHA-256 of an array's values joined by ``separator``."""
    return sha2(array_join(values.cast("array<string>"), separator), 256)
