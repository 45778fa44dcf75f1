"""Build a prefix trie of conversations to measure how much a shared prefix cache would save.

Each node represents a prefix of turns. Subtree totals are computed by time-forward processing
(Chiang et al., SODA 1995): Spark sorts the nodes by descending depth, and a single pass propagates
each node's totals to its parent through a priority queue. A trie of any depth therefore needs one
sort, whereas a join per level would need one shuffle for each turn of the longest conversation.

For parallelism, the trie is sharded by member count. A node's *tier* is the logarithm of its
member count, and a shard is a connected component of one tier. This bounds each shard to fewer
than ``fan_out`` branches, however skewed the first turns are. Tiers are processed in ascending
order, and the totals of their shard roots are aggregated by parent and added to the higher tiers.

Shards are also split at each *section* (a fixed range of depths), so that no single task processes
all of a very long conversation. The few extra shard roots this creates are aggregated as a separate
tree, and their totals are propagated in the same way.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    floor,
    last,
    lead,
    lit,
    log,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from caregrid.functions.columns import fill_null
from caregrid.llm.spilling_queue import SpillingQueue
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import get_shared_folder, store, store_and_measure
from caregrid.operators.ranking import with_row_number
from caregrid.operators.rows import union_all
from caregrid.operators.skew import MAX_GROUP_ROWS

_TOTAL_COLUMNS = ["n_children", "n_leaves", "saved_bytes"]
_HASH_COLUMNS = ["high", "low"]
_DIGEST_BATCH_SIZE = 10_000


class Trie(NamedTuple):
    """A trie's ``nodes`` and its ``members``, which map each conversation to the nodes on its path.

    ``nodes`` has the key ``node``, the smallest member ``conv_id``, ``depth``, ``parent_conv_id``,
    the member count ``n_convs`` and ``n_children``. It also has two totals over the subtree,
    including the node itself: ``n_leaves`` and ``saved_bytes``, the bytes saved by storing each
    node's turn text once instead of once per member.
    ``members`` has ``conv_id``, ``depth``, ``node`` and ``is_last``, which marks the end of a path.
    """

    nodes: DataFrame
    members: DataFrame


def number_turns(conversations: DataFrame, limit: int = MAX_GROUP_ROWS) -> DataFrame:
    """Return ``conv_id``, ``depth``, ``role`` and ``text``, with depth numbered from 1 by ``turn``.

    Null turns sort first, and null roles and texts become empty strings. Ties are broken by role,
    then text, and duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped.
    Conversations with more than ``limit`` turns use a distributed sort.
    """
    content_cols = (
        fill_null(col(name).cast("string"), "").alias(name) for name in ("role", "text")
    )
    turns = conversations.select(col("conv_id").cast("long"), "turn", *content_cols)
    order = [asc_nulls_first("turn"), "role", "text"]
    numbered = with_row_number(
        turns.dropna(subset="conv_id"), ["conv_id"], order, "depth", limit
    )
    return numbered.select("conv_id", "depth", "role", "text")


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    fan_out: int = 4096,
    section_turns: int = MAX_GROUP_ROWS,
    queue_entries: int = 200_000,
) -> Trie:
    """Build a trie from the output of :func:`number_turns`. The root has depth 0 and no text.

    Pass all ids in ``conv_ids`` if some conversations have no turns; those belong only to the root.
    If there are no conversations, there is no root. Prefixes are identified by 128-bit hashes, so
    the texts are never shuffled. Each task keeps ``queue_entries`` priority queue entries in memory
    and spills the rest to the shared folder.
    """
    prefixes = _compute_prefix_hashes(
        turns, turns if conv_ids is None else conv_ids, section_turns
    )
    prefixes, has_sections = store_and_measure(
        prefixes, "trie-steps", F.max("section") > 0
    )
    members = _with_node_keys(
        _propagate_section_prefixes(prefixes) if has_sections else prefixes
    )
    nodes, tiers = store_and_measure(
        _aggregate_nodes(members, fan_out), "trie-nodes", collect_set("tier")
    )

    tier_results = []
    for tier in sorted(tiers) or [0]:
        tier_nodes = nodes.filter(col("tier") == tier)
        if tier_results:
            tier_nodes = _add_cross_shard_totals(
                tier_nodes, union_all(tier_results).filter("node = shard")
            )
        if has_sections:
            tier_nodes = _add_cross_shard_totals(
                tier_nodes,
                _aggregate_shard_roots(
                    _accumulate_subtree_totals(tier_nodes, queue_entries), queue_entries
                ),
            )
        tier_results.append(_accumulate_subtree_totals(tier_nodes, queue_entries))
    output_cols = [
        "node",
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        *_TOTAL_COLUMNS,
    ]
    paths = members.select("conv_id", "depth", "node", "is_last")
    return Trie(union_all(tier_results).select(*output_cols), paths)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn. Both are null for the root."""
    return nodes.join(turns, ["conv_id", "depth"], "left")


def with_ending_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversation ids ending at each node.

    The ids are hashed in ascending order, separated by commas. SHA-256 needs its input in order, so
    they are streamed from an external sort instead of being collected into a single value.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node, node_rows in itertools.groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(b"%d" % next(node_rows)[1])
            for _, conv_id in node_rows:
                digest.update(b",%d" % conv_id)
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while chunk := list(itertools.islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(chunk)

    endings = trie.members.filter("is_last").select("node", "conv_id")
    sorted_endings = endings.repartition("node").sortWithinPartitions("node", "conv_id")
    hashed = sorted_endings.mapInArrow(
        hash_partition, "node string, ends_sha256 string"
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(hashed, "node", "left").fillna(empty_digest, "ends_sha256")


def _section_window() -> WindowSpec:
    return Window.partitionBy("conv_id", "section").orderBy("depth")


def _compute_prefix_hashes(
    turns: DataFrame, conv_ids: DataFrame, section_turns: int
) -> DataFrame:
    """Compute prefix hashes as a running XOR of the turn hashes within each section.

    Each turn's hash includes its depth, so the XOR is sensitive to turn order.
    """
    hash_exprs = {
        half: xxhash64(lit(half), "depth", "role", "text") for half in _HASH_COLUMNS
    }
    turn_exprs = {"depth": col("depth"), "n_bytes": octet_length("text"), **hash_exprs}
    hashed = turns.select(
        "conv_id", *(expr.alias(name) for name, expr in turn_exprs.items())
    )
    roots = conv_ids.select(col("conv_id").cast("long")).dropna().distinct()
    path_rows = hashed.union(
        roots.withColumns(dict.fromkeys(turn_exprs, lit(0).cast("long")))
    )

    running_window = _section_window().rowsBetween(Window.unboundedPreceding, 0)
    return path_rows.withColumn(
        "section", floor(col("depth") / section_turns)
    ).withColumns(
        {
            **{
                f"prefix_{half}": bit_xor(half).over(running_window)
                for half in _HASH_COLUMNS
            },
            "is_last": lead("depth").over(_section_window()).isNull(),
        }
    )


def _propagate_section_prefixes(prefixes: DataFrame) -> DataFrame:
    """Combine each section's prefix hashes with the final hashes of all preceding sections."""
    conv_window = Window.partitionBy("conv_id").orderBy("section")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = [f"prefix_{half}" for half in _HASH_COLUMNS]
    carry = struct(
        *(
            fill_null(bit_xor(name).over(preceding_window), 0).alias(name)
            for name in prefix_cols
        ),
        lead("section").over(conv_window).isNull().alias("is_last"),
    )
    sections = prefixes.filter("is_last").select(
        "conv_id", "section", carry.alias("carry")
    )
    propagated = lookup(prefixes, sections, ["conv_id", "section"]).withColumns(
        {
            **{name: col(name).bitwiseXOR(col("carry")[name]) for name in prefix_cols},
            "is_last": col("is_last") & col("carry.is_last"),
        }
    )
    return store(propagated.drop("carry"), "trie-steps")


def _with_node_keys(prefixes: DataFrame) -> DataFrame:
    """Add the ``node`` and ``parent`` keys of each prefix. Keys sort by descending depth."""

    def build_key(depth: Column, hashes: list[Column]) -> Column:
        return concat_ws("-", F.hex(bitwise_not(depth)), *map(F.hex, hashes))

    node_hashes = [col(f"prefix_{half}") for half in _HASH_COLUMNS]
    parent_hashes = [
        prefix.bitwiseXOR(col(half)) for prefix, half in zip(node_hashes, _HASH_COLUMNS)
    ]
    keys = build_key(col("depth"), node_hashes).alias("node"), build_key(
        col("depth") - 1, parent_hashes
    ).alias("parent")
    return prefixes.select("conv_id", "section", "depth", *keys, "is_last", "n_bytes")


def _aggregate_nodes(members: DataFrame, fan_out: int) -> DataFrame:
    """Return one row per node, taken from its smallest member.

    The totals exclude descendants, and ``shard`` is the key of the root of the node's shard.
    """

    def compute_tier(stats: Column) -> Column:
        return floor(log(stats["size"]) / math.log(fan_out))

    agg_exprs = (
        F.min("conv_id").alias("first"),
        count("*").alias("size"),
        bool_and("is_last"),
    )
    node_counts = (
        members.groupBy("node").agg(*agg_exprs).toDF("node", "first", "size", "is_leaf")
    )
    shared_nodes = node_counts.filter("size > 1").select(
        "node", struct("first", "size", "is_leaf")
    )
    for join_key in ("node", "parent"):
        members = lookup(
            members, shared_nodes.toDF(join_key, f"shared_{join_key}"), join_key
        )
    singleton_stats = F.expr("struct(conv_id AS first, 1L AS size, is_last AS is_leaf)")
    node_stats = coalesce("shared_node", singleton_stats)
    parent_stats = coalesce("shared_parent", singleton_stats)

    is_shard_root = (row_number().over(_section_window()) == 1) | (
        compute_tier(node_stats) != compute_tier(parent_stats)
    )
    with_shard_roots = members.withColumn("shard", when(is_shard_root, col("node")))
    sharded = with_shard_roots.withColumn(
        "shard", last("shard", ignorenulls=True).over(_section_window())
    )
    return sharded.filter(col("conv_id") == node_stats["first"]).select(
        "node",
        "parent",
        "shard",
        "conv_id",
        "depth",
        compute_tier(node_stats).alias("tier"),
        when(col("depth") > 0, parent_stats["first"]).alias("parent_conv_id"),
        node_stats["size"].alias("n_convs"),
        lit(0).cast("long").alias("n_children"),
        node_stats["is_leaf"].cast("long").alias("n_leaves"),
        ((node_stats["size"] - 1) * col("n_bytes")).alias("saved_bytes"),
    )


def _add_cross_shard_totals(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add the final totals of children in other shards to their parent nodes."""
    sums = array(count("*"), *map(F.sum, _TOTAL_COLUMNS[1:])).alias("mail")
    child_totals = children.groupBy(col("parent").alias("node")).agg(sums)
    updated_totals = {
        name: col(name) + fill_null(col("mail")[i], 0)
        for i, name in enumerate(_TOTAL_COLUMNS)
    }
    return (
        nodes.join(child_totals, "node", "left")
        .withColumns(updated_totals)
        .drop("mail")
    )


def _aggregate_shard_roots(tier_totals: DataFrame, queue_entries: int) -> DataFrame:
    """Compute the final totals of the shard roots whose parent is in the same tier.

    There is at most one such root per full section of a conversation, so they fit in one shard.
    """
    parents = tier_totals.selectExpr("node AS parent", "shard AS root_above")
    roots = tier_totals.filter("node = shard").join(parents, "parent")
    tree = roots.selectExpr(
        "node", "root_above parent", "parent addressee", "'' shard", *_TOTAL_COLUMNS
    )
    return _accumulate_subtree_totals(tree, queue_entries).selectExpr(
        "addressee AS parent", *_TOTAL_COLUMNS
    )


def _accumulate_subtree_totals(nodes: DataFrame, queue_entries: int) -> DataFrame:
    """Add the totals of each node's descendants within the same shard to its own."""
    spill_dir = get_shared_folder(nodes.sparkSession)

    def iter_totals(
        batch: pa.RecordBatch, queue: SpillingQueue
    ) -> Iterator[tuple[int, int, int]]:
        columns = (
            batch.select(["node", "parent", "shard", *_TOTAL_COLUMNS])
            .to_pydict()
            .values()
        )
        for node, parent, shard, n_children, n_leaves, saved_bytes in zip(*columns):
            for target_node, child_leaves, child_saved_bytes in queue.pop_through(node):
                if target_node == node:
                    n_children = n_children + 1
                    n_leaves = n_leaves + child_leaves
                    saved_bytes = saved_bytes + child_saved_bytes
            if node != shard:
                queue.push([parent, n_leaves, saved_bytes])
            yield n_children, n_leaves, saved_bytes

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with SpillingQueue(spill_dir, queue_entries) as queue:
            for batch in batches:
                for name, values in zip(
                    _TOTAL_COLUMNS, zip(*iter_totals(batch, queue))
                ):
                    field_index = batch.schema.get_field_index(name)
                    batch = batch.set_column(
                        field_index, name, pa.array(values, pa.int64())
                    )
                yield batch

    sorted_nodes = nodes.repartition("shard").sortWithinPartitions(
        desc("depth"), "node"
    )
    return store(
        sorted_nodes.mapInArrow(accumulate_partition, nodes.schema.toNullable()),
        "trie-totals",
    )
