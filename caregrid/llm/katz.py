"""An n-gram language model with Katz backoff (Katz, IEEE TASSP 1987), for scoring documents.

An observed n-gram gets its relative frequency, with Good-Turing discounting for small counts. The
leftover probability mass goes to the unseen continuations of the context, in proportion to the
next lower order and scaled by a backoff weight that makes each distribution sum to exactly one.
The leftover mass at the unigram level is distributed over out-of-vocabulary (OOV) words by a
spelling model. The vocabulary is therefore open, and random strings get a very low probability.

The model has one table per order, bucketed by shard. It grows with the corpus, so scoring neither
broadcasts nor shuffles it. Instead, each block of documents looks up its distinct n-grams in the
shards and then evaluates the backoff recursion for every token. Counts, lookup requests and
responses are batched into one row per block and shard, so even the most frequent n-gram costs only
one entry per block.

Texts are tokenized once (see :mod:`caregrid.llm.token_blocks`). The end-of-text token also serves
as the context of a text's first word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, shiftrightunsigned, when

from caregrid.functions.numbers import total
from caregrid.llm import blocks, spelling_model
from caregrid.llm.token_blocks import TokenBlocks, TokenStream, iter_blocks, tokenize
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store, store_bucketed
from caregrid.operators.rows import union_all
from caregrid.sources.store import TableStore

# Shards are processed in multiple passes so that only one pass's shuffle data is on disk at a time.
_N_PASSES = 2
_COUNT_COLUMNS = ["shard", "context", "suffix", "count"]
_STAT_DTYPES = {"count": "<i8", "total": "<i8", "backoff": "<f8"}


class KatzParameters(NamedTuple):
    """Model parameters that are stored outside the n-gram tables."""

    n_tokens: int
    n_words: int
    # The denominator for unigram counts, and the total probability mass of OOV words.
    word_total: int
    unknown: float
    # Discount factors per order, indexed by count; the last factor applies to all higher counts.
    discounts: Sequence[Sequence[float]]
    # The spelling model's byte-pair counts, and the probability mass it assigns to known words.
    byte_pairs: Sequence[int]
    known_spellings: float


@dataclass(frozen=True)
class KatzModel:
    """A trained model: one table per order from 1, with each ``gram``'s ``shard`` and ``count``.

    Below the highest order, an n-gram is also a context, so it has a ``total`` (the denominator for
    its continuation counts) and a ``backoff`` weight. The highest order stores ``context`` and
    ``suffix`` instead of ``gram``, because they compress better.
    """

    tables: Sequence[DataFrame]
    sizes: Sequence[int]
    n_shards: int
    estimates: KatzParameters

    def save(self, table_store: TableStore, name: str) -> None:
        """Save the model as one table partitioned by order, for use by later applications."""
        order_dfs = (
            t.withColumn("order", lit(n)) for n, t in enumerate(self.tables, start=1)
        )
        metadata = {"sizes": self.sizes, "n_shards": self.n_shards}
        table_store.write(
            name, union_all(order_dfs), ["order"], **metadata, estimates=self.estimates
        )

    @classmethod
    def load(cls, table_store: TableStore, name: str) -> KatzModel:
        """Load a model written by :meth:`save`."""
        version = table_store.current(name)
        model_df = table_store.load(version)
        sizes = version.notes["sizes"]
        *lower, highest = (
            model_df.where(col("order") == n + 1).drop("order")
            for n in range(len(sizes))
        )
        tables = [
            *(t.select("shard", "gram", *_STAT_DTYPES) for t in lower),
            highest.select(*_COUNT_COLUMNS),
        ]
        n_shards = version.notes["n_shards"]
        bucketed = [
            _store_shards([_dealt(table, "shard", n_shards)], n_shards)
            for table in tables
        ]
        return cls(
            bucketed, sizes, n_shards, KatzParameters(*version.notes["estimates"])
        )


def train(
    docs: DataFrame | TokenBlocks,
    order: int = 2,
    min_count: int = 1,
    max_discounted: int = 5,
) -> KatzModel:
    """Count the n-grams of all rows, including duplicates, and estimate the model.

    By default, every observed n-gram keeps its discounted count. A ``min_count`` above 1 gives a
    smaller, less accurate model: rarer n-grams of two or more words are pruned and fall back to the
    lower order, but still contribute to the discount estimates. A null or empty text consists of
    just the end-of-text token. A model trained on empty input scores texts by spelling alone.
    """
    corpus = tokenize(docs)
    byte_pairs = _count_byte_pairs(corpus)
    n_shards = max(corpus.n_blocks, 1)
    counts = [
        _count_ngrams(
            corpus, 1, 1, n_shards, spelling_model.fit_markov_chain(byte_pairs)
        )
    ]
    counts += (
        _count_ngrams(corpus, n, min_count, n_shards) for n in range(2, order + 1)
    )
    capped_count = least("count", lit(max_discounted + 2)).alias("count")
    sums = F.sum("n_grams").alias("n_grams"), F.sum(col("n_grams") * col("count"))
    histograms = [
        t.groupBy(capped_count).agg(*sums, F.count("suffix")).collect() for t in counts
    ]
    discounts = [
        _good_turing_discounts({r: n for r, n, *_ in rows}, max_discounted)
        for rows in histograms
    ]

    n_tokens = sum(tokens for _, _, tokens, _ in histograms[0])
    factors = [*discounts[0], 1.0]
    leftover_mass = sum(
        (1 - factors[count]) * tokens for count, _, tokens, _ in histograms[0]
    )
    word_total = n_tokens + (leftover_mass == 0)
    sizes = [sum(row[-1] for row in rows) for rows in histograms]
    oov_prob = (leftover_mass or 1) / word_total
    known_spellings = counts[0].agg(total("spelt")).first()[0]
    estimates = KatzParameters(
        n_tokens, sizes[0], word_total, oov_prob, discounts, byte_pairs, known_spellings
    )

    ngram_dfs = [
        table.where(col("suffix").isNotNull()).select(*_COUNT_COLUMNS)
        for table in counts
    ]
    tables = []
    for contexts_df, continuations_df in zip(map(_with_gram, ngram_dfs), ngram_dfs[1:]):
        backoff_df = _with_backoff(contexts_df, continuations_df, tables, estimates)
        tables.append(_shard_and_store(backoff_df, n_shards))
    return KatzModel([*tables, ngram_dfs[-1]], sizes, n_shards, estimates)


def score(docs: DataFrame | TokenBlocks, model: KatzModel) -> DataFrame:
    """Compute the log10 probability of each row's text, including duplicate rows and null ids.

    The result has ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), the model's
    ``score`` and, as a baseline, a ``unigram_score`` with add-0.5 smoothing. A null or empty text
    has a single token, the end-of-text token.
    """
    corpus, tables, n_shards = tokenize(docs), model.tables, model.n_shards
    if corpus.n_blocks > _N_PASSES * n_shards:
        # Each shard holds all its lookup requests in memory, so reshard for a much larger corpus.
        n_shards, highest = corpus.n_blocks, _with_gram(tables[-1]).drop("suffix")
        tables = [
            _shard_and_store(table, n_shards) for table in (*tables[:-1], highest)
        ]
    response_dfs = (
        _lookup_ngram_stats(corpus, n, table, n_shards)
        for n, table in enumerate(tables, start=1)
    )
    estimates = model.estimates

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block.to_pylist()[0], responses.sort_by("shard"), estimates)

    input_dfs = (corpus.rows, union_all(response_dfs))
    block_groups, response_groups = (
        _dealt(df, "block", corpus.n_blocks).groupBy("block") for df in input_dfs
    )
    cogrouped = block_groups.cogroup(response_groups)
    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    return cogrouped.applyInArrow(score_group, schema)


def _in_shards(grams: np.ndarray, shards: range, n_shards: int) -> np.ndarray:
    """Return a mask of the grams that belong to ``shards``. Each shard is a range of hashes."""
    start, end = (
        -(-(shard << 32) // n_shards) << 32 for shard in (shards.start, shards.stop)
    )
    return (grams >= start) & (grams <= end - 1)


def _split_by_shard(
    grams: np.ndarray, n_shards: int, /, **columns: np.ndarray
) -> blocks.Columns:
    """Split each column into one list per shard. ``grams`` must be sorted."""
    shards = ((grams >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    bounds = np.append(starts, len(grams))
    return {"shard": shards[starts]} | {
        n: blocks.to_list_array(c, bounds) for n, c in columns.items()
    }


def _n_tasks(n_groups: int) -> int:
    return max(n_groups // 2, 1)


def _dealt(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    return df.repartition(_n_tasks(n_groups), key)


def _store_shards(dfs: Iterable[DataFrame], n_shards: int) -> DataFrame:
    return store_bucketed(dfs, "n-grams", "shard", _n_tasks(n_shards))


def _shard_and_store(df: DataFrame, n_shards: int) -> DataFrame:
    shard = shiftrightunsigned(shiftrightunsigned("gram", 32) * n_shards, 32)
    return _store_shards(
        [_dealt(df.withColumn("shard", shard), "shard", n_shards)], n_shards
    )


def _count_byte_pairs(corpus: TokenBlocks) -> list[int]:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in (
            TokenStream(block, training_only=True) for block in iter_blocks(batches)
        ):
            counts = spelling_model.count_byte_pairs(
                tokens.words, tokens.word_counts()[:-1]
            )
            yield pa.record_batch(
                {"pair": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts_df = corpus.rows.mapInArrow(count_partition, "pair long, count long")
    totals = dict(counts_df.groupBy("pair").sum("count").collect())
    return [totals.get(pair, 0) for pair in range(256**2)]


def _plan_shard_passes(order: int, n_shards: int) -> list[range]:
    """Return the shard range for each pass. Unigrams are few enough for a single pass."""
    size = math.ceil(n_shards / (_N_PASSES if order > 1 else 1))
    return [range(n_shards)[start : start + size] for start in range(0, n_shards, size)]


def _count_ngrams(
    corpus: TokenBlocks,
    order: int,
    min_count: int,
    n_shards: int,
    transitions: np.ndarray | None = None,
) -> DataFrame:
    """Count n-grams, returning the ``shard``, ``context``, ``suffix`` and ``count`` of each.

    N-grams that reach ``min_count`` get their own row, with ``n_grams`` set to 1. Rows with a null
    suffix summarize ``n_grams`` pruned n-grams. To save disk space, each shard is sorted by suffix
    and the n-gram hash is computed later by :func:`_with_gram`. For unigrams, ``spelt`` sums to
    their total probability under the spelling model's ``transitions``.
    """

    def count_partition(
        shards: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tokens in (
            TokenStream(block, training_only=True) for block in iter_blocks(batches)
        ):
            context, suffix = tokens.halves(order)
            grams = blocks.combine_hashes(context, suffix)
            occurrences = (
                tokens.word_counts() if order == 1 else np.ones(len(grams), np.int8)
            )
            selected = np.flatnonzero(
                _in_shards(grams, shards, n_shards) & (occurrences > 0)
            )
            grams, indices, counts = _sum_counts_by_gram(
                grams[selected], occurrences[selected]
            )
            indices = selected[indices]
            columns = {
                "context": context[indices],
                "suffix": suffix[indices],
                "n": counts,
            }
            if order == 1:
                spelling_probs = 10 ** spelling_model.log_probabilities(
                    transitions, tokens.words
                )
                columns["spelt"] = np.append(spelling_probs, 0.0)[indices]
            yield pa.record_batch(_split_by_shard(grams, n_shards, **columns))

    def merge_counts(shard: pa.Table) -> pa.Table:
        context, suffix, partial_counts, *spelling_probs = map(
            blocks.flattened, shard.columns[1:]
        )
        hashes = blocks.combine_hashes(context.view(np.uint64), suffix.view(np.uint64))
        _, indices, counts = _sum_counts_by_gram(hashes, partial_counts)
        pruned_counts, n_pruned = np.unique(
            counts[counts < min_count], return_counts=True
        )
        frequent = pa.table(
            {
                "context": context[indices],
                "suffix": suffix[indices],
                "count": counts,
                "n_grams": np.ones_like(counts),
            }
        ).filter(counts >= min_count)
        summary = pa.table({"count": pruned_counts, "n_grams": n_pruned})
        rows = pa.concat_tables(
            [frequent.sort_by("suffix"), summary], promote_options="default"
        )
        if order == 1:
            total_in_first_row = (np.arange(len(rows)) == 0) * spelling_probs[0][
                indices
            ].sum()
            rows = rows.append_column("spelt", [total_in_first_row])
        return rows.append_column("shard", pa.repeat(shard["shard"][0], len(rows)))

    def count_shards(shards: range) -> DataFrame:
        partial_schema = (
            "shard long, context array<long>, suffix array<long>, n array<long>"
        )
        merged_schema = "context long, suffix long, count long, n_grams long"
        if order == 1:
            partial_schema = f"{partial_schema}, spelt array<double>"
            merged_schema = f"{merged_schema}, spelt double"
        partial_df = _dealt(
            corpus.rows.mapInArrow(partial(count_partition, shards), partial_schema),
            "shard",
            n_shards,
        )
        return partial_df.groupBy("shard").applyInArrow(
            merge_counts, f"{merged_schema}, shard long"
        )

    return _store_shards(
        map(count_shards, _plan_shard_passes(order, n_shards)), n_shards
    )


def _compute_gram_hashes(entries: pa.Table | pa.RecordBatch) -> np.ndarray:
    if "gram" in entries.column_names:
        return entries["gram"].to_numpy()
    hashes = (
        entries[column].to_numpy().view(np.uint64) for column in ("context", "suffix")
    )
    return blocks.combine_hashes(*hashes).view(np.int64)


def _with_gram(counts: DataFrame) -> DataFrame:
    """Hash each context and suffix into a gram, returning ``gram``, ``suffix`` and ``count``."""

    def add_gram_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array(_compute_gram_hashes(batch))
            yield batch.select(["suffix", "count"]).add_column(0, "gram", grams)

    return counts.mapInArrow(add_gram_hashes, "gram long, suffix long, count long")


def _sum_counts_by_gram(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct grams, the index of one occurrence of each, and their totals."""
    sort_order, starts = blocks.argsort_hashes(grams)
    indices = sort_order[starts]
    return (
        grams[indices],
        indices,
        np.add.reduceat(counts[sort_order], starts, dtype=np.int64),
    )


def _good_turing_discounts(
    n_grams_by_count: Mapping[int, int], max_discounted: int
) -> list[float]:
    """Compute Katz discount factors. Counts with a factor outside (0, 1) are not discounted."""
    n = [n_grams_by_count.get(count, 0) for count in range(max_discounted + 2)]
    factors = [1.0] * (max_discounted + 2)
    correction = (max_discounted + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, max_discounted + 1):
        if n[count] and correction < 1:
            adjusted_count = (count + 1) * n[count + 1] / n[count]
            factor = (adjusted_count / count - correction) / (1 - correction)
            factors[count] = factor if 0 < factor < 1 else 1.0
    return factors


def _with_backoff(
    contexts_df: DataFrame,
    continuations_df: DataFrame,
    lower_tables: Sequence[DataFrame],
    estimates: KatzParameters,
) -> DataFrame:
    """Build the table for the order above ``lower_tables`` from its counts and the next order's.

    A context's backoff weight is the probability mass left by its observed continuations, divided
    by the mass the same words leave when the context's first word is dropped. If a context has no
    leftover mass, its total is incremented by one so that no text gets zero probability.
    """

    def apply_discount(count_col: str, factors: Sequence[float]) -> Column:
        return (
            col(count_col) * lit(list(factors))[least(count_col, lit(len(factors) - 1))]
        )

    discounts, next_discounts = estimates.discounts[
        len(lower_tables) : len(lower_tables) + 2
    ]
    suffixes_df = contexts_df.select(
        col("gram").alias("suffix"), col("count").alias("suffix_count")
    )
    observed_df = (
        lookup(continuations_df, suffixes_df, "suffix")
        .groupBy(col("context").alias("gram"))
        .agg(
            F.sum(apply_discount("count", next_discounts)).alias("taken"),
            F.sum(apply_discount("suffix_count", discounts)).alias("taken_below"),
        )
    )
    df = contexts_df.join(observed_df, "gram", "left")
    if lower_tables:
        totals_df = (
            lower_tables[-1].select("gram", "total").toDF("suffix", "total_below")
        )
        df = lookup(df, totals_df, "suffix")
    else:
        df = df.withColumn("total_below", lit(estimates.word_total))

    divisor = col("count") + when(col("taken") >= col("count"), 1).otherwise(0)
    weight = (1 - col("taken") / divisor) / (
        1 - col("taken_below") / col("total_below")
    )
    backoff = coalesce(weight, lit(1.0))
    return df.select("gram", "count", divisor.alias("total"), backoff.alias("backoff"))


def _lookup_ngram_stats(
    corpus: TokenBlocks, order: int, table: DataFrame, n_shards: int
) -> DataFrame:
    """Look up stats for each block's sorted distinct n-grams, with one row per block and shard."""
    stat_cols = [name for name in _STAT_DTYPES if name in table.columns]

    def build_requests(
        shards: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            grams = TokenStream(block).grams(order)
            grams = blocks.sorted_distinct(
                grams.compress(_in_shards(grams, shards, n_shards))
            )
            requests = _split_by_shard(grams, n_shards, grams=grams)
            block_ids = np.full_like(requests["shard"], block["block"])
            yield pa.record_batch({"block": block_ids, **requests})

    def build_responses(requests: pa.Table, entries: pa.Table) -> pa.Table:
        requested_grams = requests["grams"].combine_chunks()
        indices = pd.Index(_compute_gram_hashes(entries)).get_indexer(
            requested_grams.flatten().to_numpy()
        )
        ends = np.cumsum(requested_grams.value_lengths().to_numpy())
        responses = requests.select(["block", "shard"])
        for stat_col in stat_cols:
            # Missing n-grams have index -1, which selects the appended zero.
            per_block = np.split(np.append(entries[stat_col], 0)[indices], ends)[:-1]
            column = pa.array(map(blocks.packed, per_block), pa.binary())
            responses = responses.append_column(stat_col, column)
        return responses

    def query_shards(shards: range) -> DataFrame:
        schema = "block long, shard long, grams array<long>"
        requests_df = _dealt(
            corpus.rows.mapInArrow(partial(build_requests, shards), schema),
            "shard",
            n_shards,
        )
        entries_df = table.where(col("shard").between(shards[0], shards[-1]))
        cogrouped = requests_df.groupBy("shard").cogroup(entries_df.groupBy("shard"))
        schema = ", ".join(
            ["block long", "shard long", *(f"{name} binary" for name in stat_cols)]
        )
        return store(cogrouped.applyInArrow(build_responses, schema), "answers")

    return union_all(map(query_shards, _plan_shard_passes(order, n_shards))).withColumn(
        "order", lit(order)
    )


def _score_block(
    block: dict, responses: pa.Table, estimates: KatzParameters
) -> pa.Table:
    tokens = TokenStream(block)

    def iter_token_stats(order: int, *stat_cols: str) -> Iterator[np.ndarray]:
        """Yield each stat for the n-gram ending at each token; zero if it is not in the model."""
        order_responses = responses.filter(responses["order"].to_numpy() == order)
        sort_order, starts = blocks.argsort_hashes(tokens.grams(order))
        inverse = np.empty_like(sort_order)
        inverse[sort_order] = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(sort_order))
        )
        for stat_col in stat_cols:
            parts = [
                blocks.unpack_array(p, _STAT_DTYPES[stat_col])
                for p in order_responses[stat_col].to_pylist()
            ]
            values = np.concatenate([np.zeros(0, _STAT_DTYPES[stat_col]), *parts])
            yield tokens.per_token(order, values.take(inverse))

    def compute_probs(order: int, *stat_cols: str) -> tuple[np.ndarray, ...]:
        """Return each token's probability at this order, its unigram count and requested stats."""
        count, *extra_stats = iter_token_stats(order, "count", *stat_cols)
        discounted = count * np.take(estimates.discounts[order - 1], count, mode="clip")
        if order == 1:
            known_probs = discounted / estimates.word_total
            return (
                np.where(count > 0, known_probs, estimates.unknown),
                count,
                *extra_stats,
            )
        lower_probs, word_count, *context_stats = compute_probs(
            order - 1, "total", "backoff"
        )
        # A token's context ends at the previous token. The block's first token wraps around to the
        # final end-of-text token.
        divisor, backoff = (np.roll(values, 1) for values in context_stats)
        has_gram = tokens.has_gram(order)
        lower_probs[has_gram] *= np.where(divisor > 0, backoff, 1)[has_gram]
        return (
            np.divide(discounted, divisor, out=lower_probs, where=count > 0),
            word_count,
            *extra_stats,
        )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, blocks.offsets(tokens.per_text)[:-1])

    probs, word_count = compute_probs(len(estimates.discounts))
    transitions = spelling_model.fit_markov_chain(estimates.byte_pairs)
    spelling_log_probs = spelling_model.log_probabilities(transitions, tokens.words)
    spelling_log_probs = np.append(
        spelling_log_probs - math.log10(1 - estimates.known_spellings), 0.0
    )
    oov_positions = np.flatnonzero(word_count == 0)
    oov_ids = tokens.stream[1:][oov_positions]
    text_indices = np.searchsorted(np.cumsum(tokens.per_text), oov_positions, "right")
    oov_scores = np.bincount(
        text_indices, spelling_log_probs[oov_ids], len(tokens.per_text)
    )
    smoothed_total = estimates.n_tokens + 0.5 * (estimates.n_words + 1)
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": tokens.per_text,
            "n_known": sum_per_text((word_count > 0).astype(np.int64)),
            "unigram_score": sum_per_text(
                np.log10((word_count + 0.5) / smoothed_total)
            ),
            "score": sum_per_text(np.log10(probs)) + oov_scores,
        }
    )
