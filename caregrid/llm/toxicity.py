"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

It is trained with FTRL-proximal (McMahan et al., KDD 2013). Per-feature learning rates let rare
words be learned quickly, and L1 regularization leaves nearly all weights at exactly zero.
The nonzero weights are broadcast, so scoring needs no shuffle.

There are far more features than examples, so the matrix is sharded by feature. Each training
round is one full-batch FTRL step. The shards update their own coordinates, and their partial
margins are summed per example to give the errors for the next round. This produces a single
model that is independent of the number of shards.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from caregrid.errors import CaregridError
from caregrid.functions.numbers import total
from caregrid.llm import blocks
from caregrid.llm.corpus import sample_by_hash, coalesce_for_write, texts
from caregrid.operators.lineage import store, store_and_measure
from caregrid.operators.rows import union_all
from caregrid.session import overridden

# Word offsets of each feature pattern: unigrams, bigrams, and bigrams skipping one or two words.
_SKIPGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
_WORD_HASH_CONFIG = blocks.build_translation_table(
    fold_case=True, separators=string.whitespace + string.punctuation
)
# Low bits of a packed 64-bit key reserved for the example index. The rest hold the feature hash.
_ROW_BITS = 20
_FILTER_BITS = 20
_MATRIX_DTYPES = {
    "feature": "<i8",
    "size": "<i4",
    "scale": "<f4",
    "rows": "<i4",
    "values": "<f4",
}
# Optimizer state for features that have ever had a nonzero weight. "pull" is the proximal term
# accumulated from past weights, and "root" is the square root of the summed squared gradients.
_STATE_COLUMNS = ["pull", "root", "weight", "scale"]
_BIAS_STEPS = 8
# Shards are built, stored and updated in slices of roughly this many feature occurrences.
_SLICE_OCCURRENCES = 2**19


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the training sample and the model, and the FTRL hyperparameters."""

    # Maximum number of labelled documents to use, sampled by a hash of their ids.
    max_examples: int = 30_000
    # Approximate bytes of text per shard. Bounds memory use without affecting the model.
    shard_bytes: int = 8 * 2**20
    # Training fails above this many weights, so that a model never exceeds 16 MB.
    max_weights: int = 1_000_000
    rounds: int = 12
    # The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    alpha: float = 10.0
    beta: float = 0.5
    l1: float = 3.0
    l2: float = 0.0
    # Features are divided by sqrt(sum of squares + norm_padding) so that L1 penalizes them evenly.
    norm_padding: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes and their nonzero weights.

    ``n_seen`` is the number of features seen during training.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    n_seen: int


def train(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Label rows containing nulls are ignored. Texts are deduplicated, keeping the highest label.
    Training uses every feature that occurs in at least two examples. If there are no examples,
    the model scores every text just under 0.5.
    """
    if settings.max_examples > 2**_ROW_BITS:
        raise ValueError(f"max_examples may be {2**_ROW_BITS} at most")
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    labelled_docs = texts(docs).join(
        broadcast(sample_by_hash(doc_labels, settings.max_examples)), "doc_id"
    )
    deduplicated = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = coalesce_for_write(deduplicated.withColumn("key", xxhash64("text")))
    sample, n_bytes = store_and_measure(
        examples, "examples", total(octet_length("text") + 1)
    )
    if not n_bytes:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -1e-6, 0)

    sorted_labels = sample.select("key", "toxic").toArrow().sort_by("key")
    keys, is_toxic = (column.to_numpy() for column in sorted_labels.columns)
    n_shards = math.ceil(n_bytes / settings.shard_bytes)
    schema = ", ".join(["shard long", *(f"`{name}` binary" for name in _MATRIX_DTYPES)])
    builders = (
        partial(_build_feature_shard, keys, shard, n_shards, settings)
        for shard in range(n_shards)
    )
    matrix = union_all(
        sample.coalesce(1).mapInArrow(build, schema) for build in builders
    )
    # Spark would otherwise merge the single-partition shards into one partition.
    with overridden(docs.sparkSession, {"spark.sql.unionOutputPartitioning": "false"}):
        matrix = store(matrix, "feature-shards")
    return _fit_model(matrix, is_toxic, settings)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row, including duplicates and null ids.

    A text that is null or has no words is scored using only the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    def score_block(block: pa.Table) -> blocks.Columns:
        return {
            "doc_id": block["doc_id"],
            "score": _predict_probabilities(block["text"], *broadcast_model.value),
        }

    return blocks.map_blocks(texts(docs), score_block, "doc_id long, score double")


def _tokenize(column: pa.ChunkedArray | pa.Array) -> blocks.Words:
    return blocks.hash_words(
        blocks.to_utf8_bytes(pc.utf8_lower(column)), _WORD_HASH_CONFIG
    )


def _iter_feature_occurrences(
    words: blocks.Words, start_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text indices and hashes of the features at ``start_indices``, for each pattern."""
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)[start_indices]
    n_remaining = words.bounds[text_indices + 1] - start_indices
    for pattern_id, pattern in enumerate(_SKIPGRAM_OFFSETS):
        in_bounds = n_remaining > pattern[-1]
        starts = start_indices[in_bounds]
        hashes = np.full(len(starts), pattern_id, np.uint64)
        for offset in pattern:
            hashes = blocks.combine_hashes(hashes, words.hashes[offset:][starts])
        yield text_indices[in_bounds], hashes.view(np.int64) >> _ROW_BITS


def _compute_matrix_entries(
    occurrences: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Aggregate packed (feature, row) occurrences into sorted (feature, row, value) entries.

    Term frequency and length normalization are both sublinear, so a few insults still stand out
    in a long text, while a long non-toxic text does not accumulate spurious evidence.
    """
    cells, counts = np.unique(occurrences, return_counts=True)
    rows = (cells & (2**_ROW_BITS - 1)).astype(np.int32)
    return cells >> _ROW_BITS, rows, np.sqrt(counts / np.sqrt(lengths)[rows])


def _predict_probabilities(
    column: pa.ChunkedArray, features: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    filter_mask = 2**_FILTER_BITS - 1
    feature_filter = np.zeros(filter_mask + 1, bool)
    feature_filter[features & filter_mask] = True

    words, occurrences = _tokenize(column), []
    for text_indices, hashes in _iter_feature_occurrences(
        words, np.arange(len(words.hashes))
    ):
        candidates = np.flatnonzero(feature_filter[hashes & filter_mask])
        occurrences.append(hashes[candidates] << _ROW_BITS | text_indices[candidates])
    entry_features, rows, values = _compute_matrix_entries(
        np.concatenate(occurrences), words.counts
    )
    indices = np.searchsorted(features, entry_features).clip(max=len(features) - 1)
    contributions = weights[indices] * values * (features[indices] == entry_features)
    return _sigmoid(bias + np.bincount(rows, contributions, len(column)))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _build_feature_shard(
    keys: np.ndarray,
    shard: int,
    n_shards: int,
    settings: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build matrix columns for features whose first word hashes to this shard, one slice per row.

    Each shard scans the whole sample, which is several times smaller than the extracted features.
    """
    lengths = np.zeros(len(keys), np.int64)
    occurrences = []
    for block in blocks.rebatch_by_size(batches, ["text"], 2**20):
        words, rows = _tokenize(block["text"]), np.searchsorted(
            keys, block["key"].to_numpy()
        )
        lengths[rows] = words.counts
        start_indices = np.flatnonzero(words.hashes % n_shards == shard)
        occurrences += (
            hashes << _ROW_BITS | rows[idx]
            for idx, hashes in _iter_feature_occurrences(words, start_indices)
        )
    occurrences = np.concatenate(occurrences)
    occurrences.sort()
    split_features = occurrences[_SLICE_OCCURRENCES::_SLICE_OCCURRENCES] >> _ROW_BITS
    for chunk in np.split(
        occurrences, np.searchsorted(occurrences, split_features << _ROW_BITS)
    ):
        yield pa.record_batch(
            {"shard": [shard], **_build_feature_columns(chunk, lengths, settings)}
        )
    blocks.release_memory()


def _build_feature_columns(
    occurrences: np.ndarray, lengths: np.ndarray, settings: TrainingConfig
) -> blocks.Columns:
    """Build the ``_MATRIX_DTYPES`` arrays for features that occur in at least two examples."""
    features, rows, values = _compute_matrix_entries(occurrences, lengths)
    run_starts = np.flatnonzero(np.diff(features, prepend=~features[:1]))
    sizes = np.diff(run_starts, append=len(features))
    in_multiple_examples = np.repeat(sizes > 1, sizes)
    features = features[run_starts[sizes > 1]]
    sizes = sizes[sizes > 1]
    rows = rows[in_multiple_examples]
    values = values[in_multiple_examples]
    squared_norms = np.add.reduceat(values**2, blocks.offsets(sizes)[:-1])
    scales = 1 / np.sqrt(squared_norms + settings.norm_padding)
    values *= np.repeat(scales, sizes)
    arrays = zip(_MATRIX_DTYPES.items(), (features, sizes, scales, rows, values))
    return {name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays}


def _fit_model(
    matrix: DataFrame, is_toxic: np.ndarray, settings: TrainingConfig
) -> ToxicityModel:
    """Run the training rounds, exchanging only per-example statistics and optimizer state.

    A feature's cumulative gradient is its column times the cumulative per-example errors, and
    likewise for the squares. The millions of features whose weight stays zero thus need no state.
    """
    bias = math.log((is_toxic.sum() + 1) / ((~is_toxic).sum() + 2))
    margins, errors, squares = np.zeros((3, len(is_toxic)))
    state = pd.DataFrame(
        columns=_STATE_COLUMNS, index=pd.Index([], np.int64), dtype=float
    )
    state_fields = ", ".join(f"{name} array<double>" for name in _STATE_COLUMNS)
    schema = f"shard long, n_seen long, margins array<double>, feature array<long>, {state_fields}"
    for _ in range(settings.rounds):
        error = _sigmoid(bias + margins) - is_toxic
        errors = errors + error
        squares = squares + error**2
        step = partial(_ftrl_step, errors, squares, state, settings)
        shards = matrix.mapInArrow(step, schema).toArrow().sort_by("shard")

        features = blocks.flattened(shards["feature"])
        state = pd.DataFrame(
            {name: blocks.flattened(shards[name]) for name in _STATE_COLUMNS}, features
        )
        if len(state) > settings.max_weights:
            raise CaregridError(
                f"{len(state):,} features got a weight; raise l1 or max_weights"
            )
        margins = (
            blocks.flattened(shards["margins"]).reshape(len(shards), -1).sum(axis=0)
        )
        # The bias is unregularized. Loss curvature is at most 1/4, so a step size of 4 is safe.
        for _ in range(_BIAS_STEPS):
            bias -= 4 * float(np.mean(_sigmoid(bias + margins) - is_toxic))

    weights = (state["weight"] * state["scale"])[state["weight"] != 0].sort_index()
    n_seen = sum(shards["n_seen"].to_pylist())
    return ToxicityModel(weights.index.to_numpy(), weights.to_numpy(), bias, n_seen)


def _ftrl_step(
    errors: np.ndarray,
    squares: np.ndarray,
    state: pd.DataFrame,
    settings: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply one FTRL-proximal update to a partition, yielding its state and partial margins."""
    margins = np.zeros(len(errors))
    n_seen = 0
    states = []
    for chunk in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        arrays = (
            np.frombuffer(chunk[name][0].as_py(), dtype)
            for name, dtype in _MATRIX_DTYPES.items()
        )
        features, sizes, scale, rows, values = arrays
        starts = blocks.offsets(sizes)[:-1]
        prev_state = state.reindex(features, fill_value=0.0)
        prev_proximal, prev_grad_norm, prev_weight, _ = prev_state.to_numpy().T

        grad_norm = np.sqrt(
            np.add.reduceat(squares.take(rows) * values * values, starts)
        )
        proximal = (
            prev_proximal + (grad_norm - prev_grad_norm) / settings.alpha * prev_weight
        )
        z = np.add.reduceat(errors.take(rows) * values, starts) - proximal
        soft_thresholded = z - z.clip(-settings.l1, settings.l1)
        weight = -soft_thresholded / (
            (settings.beta + grad_norm) / settings.alpha + settings.l2
        )

        active = np.flatnonzero((weight != 0) | (proximal != 0))
        cells = blocks.concat_ranges(starts[active], sizes[active])
        contributions = values[cells] * np.repeat(weight[active], sizes[active])
        margins += np.bincount(rows[cells], contributions, len(errors))
        states.append(
            [
                array[active]
                for array in (
                    features,
                    proximal,
                    grad_norm,
                    weight,
                    scale.astype(float),
                )
            ]
        )
        n_seen += len(features)
    if states:
        new_state = zip(
            ["feature", *_STATE_COLUMNS],
            ([np.concatenate(column)] for column in zip(*states)),
        )
        totals = {"shard": chunk["shard"], "n_seen": [n_seen], "margins": [margins]}
        yield pa.record_batch(totals | dict(new_state))
