"""Test the toxicity model against a reference FTRL implementation and on held-out documents."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, when

from caregrid.errors import CaregridError
from caregrid.llm import queries, toxicity
from caregrid.llm.corpus import read_table
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    documents,
    write_tables,
    prose,
    with_conflicting_columns,
)
from tests.support import rows, table

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults covering each feature type: a unigram, a bigram and a skip-gram.
INSULTS = ["grumbleworm", "soggy turnip", "you {} walnut"]
NON_TOXIC_PHRASES = ["", "turnip soggy", "walnut {} you"]


def generate_labeled_examples(seed, count):
    rng = random.Random(seed)
    labels = [int(n % 4 == 0) for n in range(count)]
    phrases = (
        rng.choice(INSULTS if label else NON_TOXIC_PHRASES).format(prose(rng, 1))
        for label in labels
    )
    return [f"{prose(rng, 30)} {phrase} {prose(rng, 20)}" for phrase in phrases], labels


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


def features(text):
    words = text.split()
    ngrams = [(gap, *pair) for gap in (1, 2, 3) for pair in zip(words, words[gap:])]
    return {
        f: math.sqrt(n / math.sqrt(len(words)))
        for f, n in Counter([*words, *ngrams]).items()
    }


def train_reference_ftrl(texts, labels, config):
    """Train FTRL-Proximal with per-feature z and n accumulators.

    Return the number of nonzero weights and a scoring function.
    """
    columns = defaultdict(dict)
    for row, text in enumerate(texts):
        for feature, value in features(text).items():
            columns[feature][row] = value
    columns = {
        feature: entries for feature, entries in columns.items() if len(entries) > 1
    }
    z = Counter()
    n = Counter()
    w = Counter()
    weights = Counter()
    bias = math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 2))

    def compute_margin(text):
        return sum(
            weights[feature] * value for feature, value in features(text).items()
        )

    margins = [0.0] * len(texts)
    for _ in range(config.rounds):
        errors = [sigmoid(bias + m) - label for m, label in zip(margins, labels)]
        for f, entries in columns.items():
            scale = (
                sum(value**2 for value in entries.values()) + config.norm_padding
            ) ** -0.5
            for row, value in entries.items():
                g = errors[row] * value * scale
                z[f] += (
                    g
                    - (math.sqrt(n[f] + g * g) - math.sqrt(n[f])) / config.alpha * w[f]
                )
                n[f] += g * g
            learning_rate = 1 / (
                (config.beta + math.sqrt(n[f])) / config.alpha + config.l2
            )
            w[f] = -learning_rate * math.copysign(max(abs(z[f]) - config.l1, 0), z[f])
            weights[f] = w[f] * scale
        margins = list(map(compute_margin, texts))
        for _ in range(8):
            bias -= (
                4
                * sum(sigmoid(bias + m) - y for m, y in zip(margins, labels))
                / len(labels)
            )
    return sum(map(bool, w.values())), lambda text: sigmoid(bias + compute_margin(text))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_labeled_examples(1, 1200)
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [*enumerate(labels), (0, 0), (1, None), (None, 1), (-1, 1)],
    )
    three_shard_config = toxicity.TrainingConfig(shard_bytes=250_000)
    return toxicity.train(
        with_edge_cases(documents(spark, texts)),
        with_conflicting_columns(labels_df),
        three_shard_config,
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    texts, labels = generate_labeled_examples(2, 300)
    scores = rows(toxicity.score(documents(spark, texts), model))
    assert [int(score >= 0.5) for _, score in scores] == labels
    assert 3 <= len(model.weights) < model.n_seen / 100


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = prose(random.Random(3), 50_000)
    docs_df = documents(spark, [long_text, long_text + " GRUMBLEWORM!!" * 60])
    (_, clean_score), (_, toxic_score) = rows(toxicity.score(docs_df, model))
    assert clean_score < 0.5 < toxic_score


def test_scores_every_row_and_uses_only_bias_for_blank_texts(spark, model):
    scores = rows(toxicity.score(with_edge_cases(documents(spark, BLANK_TEXTS)), model))
    assert [doc_id for doc_id, _ in scores] == [None, 0, 0, 0, 1, 2]
    assert [score for _, score in scores] == pytest.approx([sigmoid(model.bias)] * 6)
    assert sigmoid(model.bias) < 0.2


def test_model_matches_reference_regardless_of_shard_count(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_SLICE_OCCURRENCES", 5000)
    (texts, labels), (held_out_texts, _) = generate_labeled_examples(
        4, 300
    ), generate_labeled_examples(5, 50)
    docs_df = documents(spark, texts)
    labels_df = table(spark, LABELS_SCHEMA, enumerate(labels))
    config = toxicity.TrainingConfig(rounds=5, l1=1.0, l2=0.01)
    n_weights, reference_scorer = train_reference_ftrl(texts, labels, config)
    for shard_bytes in (10**9, 40_000):
        trained_model = toxicity.train(
            docs_df, labels_df, replace(config, shard_bytes=shard_bytes)
        )
        scores = [
            value
            for _, value in rows(
                toxicity.score(documents(spark, held_out_texts), trained_model)
            )
        ]
        assert len(trained_model.weights) == n_weights > 10
        assert scores == pytest.approx(
            list(map(reference_scorer, held_out_texts)), abs=1e-5
        )


def test_training_without_l1_raises_when_max_weights_exceeded(spark):
    texts, labels = generate_labeled_examples(4, 300)
    docs_df = documents(spark, texts)
    labels_df = table(spark, LABELS_SCHEMA, enumerate(labels))
    with pytest.raises(CaregridError, match=r"\d,\d{3} features got a weight"):
        toxicity.train(
            docs_df, labels_df, toxicity.TrainingConfig(l1=0.0, max_weights=1000)
        )


@pytest.mark.parametrize("texts", [[], [None]])
def test_predicts_non_toxic_without_training_data(spark, texts):
    empty_model = toxicity.train(
        documents(spark, texts), table(spark, LABELS_SCHEMA, [(0, 0)])
    )
    assert (
        rows(toxicity.score(documents(spark, ["some words"]), empty_model))[0][1] < 0.5
    )
    assert rows(toxicity.score(documents(spark, []), empty_model)) == []


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_tables, tmp_path
):
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    scores = rows(queries.toxicity_scores(spark, medium_tables))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    true_labels = dict(rows(labels_df, "doc_id toxic"))
    predictions = {
        i: predicted
        for i, held_out, _, predicted in scores
        if held_out and i in true_labels
    }
    n_errors = sum(
        predicted != true_labels[doc_id] for doc_id, predicted in predictions.items()
    )
    assert n_errors <= sum(true_labels[doc_id] for doc_id in predictions) / 2

    flipped_label = when(
        col("doc_id").isin(list(predictions)), 1 - col("toxic")
    ).otherwise(col("toxic"))
    data_dir = write_tables(
        tmp_path, documents=docs_df, labels=labels_df.withColumn("toxic", flipped_label)
    )
    assert rows(queries.toxicity_scores(spark, data_dir)) == scores


def test_high_recall_and_low_false_positive_rate_with_a_few_thousand_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    held_out_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = held_out_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labeled_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.85 and positive_rate_by_label[0] <= 0.01
