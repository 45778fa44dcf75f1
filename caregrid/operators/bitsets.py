"""Bitsets stored as rows of 64-bit words, and aggregations over them.

Member *n* is bit ``n % 64`` of the word with ``word_no`` ``n // 64``. Words are built and merged
with ``bit_or``, which partially aggregates them in each task before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    call_function,
    col,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

WORD_BITS = 64
_SETS_PER_PRODUCT = 1_024


class TileSize(NamedTuple):
    """Approximate number of owners, sets and words per set in a task. The default needs 200 MB."""

    owners: int = 512
    sets: int = 16_384
    words: int = 64


def word_index(member_col: str) -> Column:
    """Return the index of the word containing the member's bit."""
    return shiftright(member_col, 6).alias("word_no")


def bit_mask(member_col: str) -> Column:
    """Return a word with only the member's bit set."""
    bit_index = (col(member_col) % WORD_BITS).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def sum_weights_by_member(
    words: DataFrame, word_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """For each ``member_no`` present, sum ``weight_cols`` over the words that have its bit set."""
    bit_index = explode(sequence(lit(0), lit(WORD_BITS - 1))).alias("_place")
    member_no = (col("word_no") * WORD_BITS + col("_place")).alias("member_no")
    members = words.select("*", bit_index).filter(getbit(word_col, "_place") == 1)
    return members.groupBy(member_no).agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def weighted_member_counts(
    weights: DataFrame,
    words: DataFrame,
    n_members: int,
    *,
    owner: str,
    set_id: str,
    weight: str,
    tile: TileSize = TileSize(),
) -> DataFrame:
    """For each owner and ``member_no``, sum the weights of the owner's sets containing the member.

    ``weights`` has one integer weight per ``owner`` and ``set_id``. ``words`` has one row per
    ``set_id`` and ``word_no``; each of its other columns holds bitsets and produces a sum column
    of the same name. Zero sums are included, and ``weight`` holds the owner's total. Both inputs
    are scanned twice.

    A join would emit a row for every matching owner, set and member. The same sums are computed
    here as a block matrix product: keys are hashed into blocks, and each task multiplies one tile.
    Tile size depends on the number of distinct keys, not their frequency, which avoids skew.
    """
    bitset_cols = [name for name in words.columns if name not in (set_id, "word_no")]
    keys = weights.select(owner, set_id).unionByName(
        words.select(set_id), allowMissingColumns=True
    )
    n_owners, n_sets = keys.agg(*map(approx_count_distinct, (owner, set_id))).first()
    member_blocks = max(math.ceil(n_members / (tile.words * WORD_BITS)), 1)
    set_blocks = n_sets // tile.sets + 1
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    owner_blocks = max(
        n_owners // tile.owners + 1, parallelism // (member_blocks * set_blocks)
    )

    def group_by_tile(
        df: DataFrame, member_block_id: Column, owner_block_id: Column
    ) -> GroupedData:
        """Replicate rows to their tiles and group them, with one partition per tile."""
        blocks = df.withColumns(
            {"_members": member_block_id, "_owners": owner_block_id}
        )
        output_block_id = col("_members") * owner_blocks + col("_owners")
        tiles = blocks.withColumn(
            "_tile", output_block_id * set_blocks + _hash_block_id(set_id, set_blocks)
        )
        n_tiles = member_blocks * owner_blocks * set_blocks
        return tiles.drop("_owners").repartitionById(n_tiles, "_tile").groupBy("_tile")

    left = group_by_tile(
        weights, _explode_block_ids(member_blocks), _hash_block_id(owner, owner_blocks)
    )
    right = group_by_tile(
        words,
        (col("word_no") / tile.words).cast("int"),
        _explode_block_ids(owner_blocks),
    )
    sum_cols = [weight, *bitset_cols]
    schema = StructType(
        [StructField(owner, weights.schema[owner].dataType)]
        + [StructField(name, LongType()) for name in ("member_no", *sum_cols)]
    )
    multiply_tile = _make_tile_multiplier(
        owner, set_id, weight, bitset_cols, n_members, tile.words
    )
    products = left.cogroup(right).applyInArrow(multiply_tile, schema)
    if set_blocks == 1:
        return products
    return products.groupBy(owner, "member_no").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )


def _hash_block_id(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _make_tile_multiplier(
    owner: str,
    set_id: str,
    weight: str,
    bitset_cols: Sequence[str],
    n_members: int,
    n_words: int,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile ``applyInArrow`` function. Doubles keep integer sums exact up to 2**53."""

    def multiply_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        first_word = (left if len(left) else right)["_members"][0].as_py() * n_words
        first_member = first_word * WORD_BITS
        members = np.arange(
            first_member, min(first_member + n_words * WORD_BITS, n_members)
        )
        owners = pc.unique(left[owner])
        sets = pc.unique(left[set_id])
        right = right.filter(pc.is_in(right[set_id], sets))

        def index_of(keys: pa.ChunkedArray, distinct_keys: pa.Array) -> np.ndarray:
            return pc.index_in(keys, distinct_keys).to_numpy()

        weights = np.zeros((len(owners), len(sets)))
        weights[index_of(left[owner], owners), index_of(left[set_id], sets)] = left[
            weight
        ].to_numpy()
        sums = {weight: weights.sum(axis=1).repeat(len(members))}
        cells = index_of(right[set_id], sets), right["word_no"].to_numpy() - first_word
        for bitset_col in bitset_cols:
            packed = np.zeros((len(sets), n_words), dtype="<i8")
            packed[cells] = right[bitset_col].to_numpy()
            counts = np.zeros((len(owners), len(members)))
            for start in range(0, len(sets), _SETS_PER_PRODUCT):
                batch = slice(start, start + _SETS_PER_PRODUCT)
                membership = np.unpackbits(
                    packed[batch].view(np.uint8), axis=1, bitorder="little"
                )
                counts += weights[:, batch] @ membership[:, : len(members)].astype(
                    float
                )
            sums[bitset_col] = counts.ravel()

        return pa.table(
            {
                owner: owners.take(np.arange(len(owners)).repeat(len(members))),
                "member_no": np.tile(members, len(owners)),
                **{name: values.astype(np.int64) for name, values in sums.items()},
            }
        )

    return multiply_tile
