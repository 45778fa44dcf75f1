"""Test the Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from caregrid.llm import katz, queries, spelling_model, token_blocks
from caregrid.llm.corpus import read_table
from caregrid.sources.store import TableStore
from tests.llm.support import (
    BLANK_TEXTS,
    with_edge_cases,
    collect_by_id,
    documents,
    write_tables,
    ascii_lower,
    words,
)
from tests.support import recorded_plans, rows

END_TOKEN = "\n"
RNG = random.Random(10)
WORDS = ["The", "the", "É", "é", *(f"w{n}" for n in range(900))]
TEXTS = [
    " ".join(
        RNG.choices(WORDS, [1 / n**1.1 for n in range(1, 905)], k=RNG.randrange(1, 80))
    )
    for _ in range(150)
] + BLANK_TEXTS


def grams(text, order):
    """Return the longest n-gram ending at each token."""
    padded = [END_TOKEN, *words(ascii_lower(text)), END_TOKEN]
    return [
        tuple(padded[max(0, end - order) : end]) for end in range(2, len(padded) + 1)
    ]


def unknown_word_log_prob(texts):
    """Return a scorer for log10 spelling probability, renormalized over out-of-vocabulary words."""
    word_counts = Counter(word for text in texts for word in words(ascii_lower(text)))
    alphabet_size = 256 - len(string.ascii_uppercase) - 5

    def get_byte_bigrams(word):
        return list(zip(f" {word}".encode(), f"{word} ".encode()))

    bigram_counts = Counter(
        bigram for word in word_counts.elements() for bigram in get_byte_bigrams(word)
    )
    context_counts = Counter(prev for prev, _ in bigram_counts.elements())

    def score_spelling(word):
        totals = (
            context_counts[prev] + 0.5 * (alphabet_size - (prev == ord(" ")))
            for prev, _ in get_byte_bigrams(word)
        )
        return sum(
            math.log10((bigram_counts[bigram] + 0.5) / n)
            for bigram, n in zip(get_byte_bigrams(word), totals)
        )

    log_oov_mass = math.log10(
        1 - sum(10 ** score_spelling(word) for word in word_counts)
    )
    return cache(
        lambda word: (
            0
            if word in word_counts or word == END_TOKEN
            else score_spelling(word) - log_oov_mass
        )
    )


def build_reference_scorer(texts, order, min_count=1, k=5):
    counts = Counter(
        g[i:] for text in texts for g in grams(text, order) for i in range(len(g))
    )
    count_of_counts = Counter((len(gram), count) for gram, count in counts.items())

    def discount_count(gram):
        r = counts[gram]
        n = lambda count: count_of_counts[len(gram), count]
        correction = (k + 1) * n(k + 1) / n(1)
        factor = ((r + 1) * n(r + 1) / n(r) / r - correction) / (1 - correction)
        return r * factor if r <= k and 0 < factor < 1 and correction < 1 else r

    discounted_counts = defaultdict(dict)
    for gram, count in counts.items():
        if count >= min_count or len(gram) == 1:
            discounted_counts[gram[:-1]][gram[-1]] = discount_count(gram)
    counts[()] = sum(counts[(word,)] for word in discounted_counts[()])

    @cache
    def get_context_total(context):
        return counts[context] + (
            sum(discounted_counts[context].values()) >= counts[context]
        )

    @cache
    def get_probability(gram):
        context, word = gram[:-1], gram[-1]
        if word in discounted_counts[context]:
            return discounted_counts[context][word] / get_context_total(context)
        backoff_mass = 1 - sum(discounted_counts[context].values()) / get_context_total(
            context
        )
        if not context:
            return backoff_mass
        lower_order_mass = 1 - sum(
            get_probability((*context[1:], seen_word))
            for seen_word in discounted_counts[context]
        )
        return backoff_mass / lower_order_mass * get_probability(gram[1:])

    oov_log_prob = unknown_word_log_prob(texts)
    return lambda text: sum(
        math.log10(get_probability(g)) + oov_log_prob(g[-1]) for g in grams(text, order)
    )


@pytest.mark.parametrize("order, min_count", [(1, 2), (2, 2), (3, 1)])
def test_scores_match_reference_across_blocks_and_shards(
    spark, monkeypatch, order, min_count
):
    monkeypatch.setattr(token_blocks, "_BLOCK_BYTES", 4000)
    model = katz.train(documents(spark, TEXTS[30:]), order, min_count)
    reference_scorer = build_reference_scorer(TEXTS[30:], order, min_count)
    scores = [
        score
        for _, score in rows(katz.score(documents(spark, TEXTS), model), "doc_id score")
    ]
    assert scores == pytest.approx(
        [reference_scorer(text) for text in TEXTS], rel=1e-10
    )


def test_singleton_bigrams_keep_discounted_counts(spark):
    counts = Counter(gram for text in TEXTS for gram in grams(text, 2))
    text = max(
        TEXTS, key=lambda text: sum(counts[gram] == 1 for gram in grams(text, 2))
    )
    model = katz.train(documents(spark, TEXTS))
    assert model.sizes[1] == model.tables[1].count() == len(counts)
    ((score,),) = rows(katz.score(documents(spark, [text]), model), "score")
    assert score == pytest.approx(
        build_reference_scorer(TEXTS, 2, min_count=1)(text), rel=1e-10
    )
    assert score > build_reference_scorer(TEXTS, 2, min_count=2)(text) + 1


def test_saved_model_conditional_probabilities_sum_to_one(spark, tmp_path):
    katz.train(documents(spark, TEXTS)).save(TableStore(spark, tmp_path), "bigrams")
    model = katz.KatzModel.load(TableStore(spark, tmp_path), "bigrams")
    vocabulary = sorted(
        {word for text in TEXTS for word in words(ascii_lower(text))} | {"unseen"}
    )
    # 'the w' and 'unseen w' share their final bigram, and an unknown context has backoff weight 1.
    probes = [
        f"{context} {word}"
        for word in [*vocabulary, ""]
        for context in ("the", "unseen")
    ]
    scores = [
        s for _, s in rows(katz.score(documents(spark, probes), model), "doc_id score")
    ]
    unigram_scorer = build_reference_scorer(TEXTS, 1)
    bigram_scorer = build_reference_scorer(TEXTS, 2)
    unigram_log_probs = [
        unigram_scorer(word) - unigram_scorer("") for word in vocabulary
    ] + [unigram_scorer("")]
    start_log_prob = bigram_scorer("unseen") - unigram_scorer("")
    joint_log_probs = [
        known_score - oov_score + start_log_prob + p
        for known_score, oov_score, p in zip(
            scores[::2], scores[1::2], unigram_log_probs
        )
    ]
    context_prob = sum(words(ascii_lower(text))[:1] == ["the"] for text in TEXTS) / len(
        TEXTS
    )
    # Remove the spelling term so that 'unseen' represents all out-of-vocabulary words.
    joint_log_probs[vocabulary.index("unseen")] -= unknown_word_log_prob(TEXTS)(
        "unseen"
    )
    assert sum(10**p for p in joint_log_probs) / context_prob == pytest.approx(
        1, abs=1e-9
    )


def test_spelling_probabilities_sum_to_one():
    counts = [
        RNG.randrange(5) * (1 + 99 * (pair % 256 == ord(" "))) for pair in range(256**2)
    ]
    transitions = 10 ** spelling_model.fit_markov_chain(counts).reshape(256, 256)
    state_probs = transitions[ord(" ")]
    absorbed_mass = 0
    for _ in range(200):
        state_probs = state_probs @ transitions
        absorbed_mass, state_probs[ord(" ")] = absorbed_mass + state_probs[ord(" ")], 0
    assert absorbed_mass == pytest.approx(1, abs=1e-12)


def test_gibberish_scores_below_held_out_prose(spark, small_tables):
    docs_df = read_table(spark, small_tables, "documents")
    gibberish = {
        -size: " ".join(
            "".join(RNG.choices(string.ascii_lowercase, k=size)) for _ in range(200)
        )
        for size in (5, 8, 400)
    }
    eval_df = docs_df.filter("doc_id % 5 = 1").unionByName(documents(spark, gibberish))
    scored_df = katz.score(eval_df, katz.train(docs_df.filter("doc_id % 5 != 1")))
    ascending_scores = rows(scored_df.selectExpr("score / n_tokens", "doc_id"))
    assert [doc_id for _, doc_id in ascending_scores[:3]] == [-400, -8, -5]
    assert math.isfinite(ascending_scores[0][0])


def test_language_scores_excludes_held_out_fold_from_training(spark, tmp_path):
    texts = [*TEXTS, "w1 unseen " * 50_000]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in range(len(texts))
    ]
    training_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    counts = Counter(gram for text in training_texts for gram in grams(text, 1))
    n_train_tokens = counts.total()
    reference_scorer = build_reference_scorer(training_texts, 2)

    result_df = queries.language_scores(
        spark, write_tables(tmp_path, documents=documents(spark, texts))
    )
    actual = collect_by_id(
        result_df, "held_out n_tokens n_known train_tokens base_score score"
    )
    for doc_id, text in enumerate(texts):
        token_counts = [counts[gram] for gram in grams(text, 1)]
        base_score = sum(
            math.log10((c + 0.5) / (n_train_tokens + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        assert actual[doc_id][:4] == (
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            n_train_tokens,
        )
        assert actual[doc_id][4:] == pytest.approx(
            (base_score, reference_scorer(text)), rel=1e-9
        )


def test_texts_are_read_once_and_scoring_does_not_shuffle_the_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_blocks, "_BLOCK_BYTES", 4000)
    data_dir = write_tables(tmp_path, documents=documents(spark, TEXTS))
    with recorded_plans(spark) as plans:
        queries.language_scores(spark, data_dir).collect()
    assert sum("text:string" in plan for plan in plans) == 1
    lookup_plans = [
        plan for plan in plans if "CoGroupsInArrow" in plan and "Bucketed: true" in plan
    ]
    shuffle_inputs = re.findall(
        r"Input \S+ (.*)\nArguments: hashpartitioning", "".join(lookup_plans)
    )
    assert len(lookup_plans) == 3 and all(
        "grams#" in columns for columns in shuffle_inputs
    )


def test_small_model_scores_much_larger_corpus(spark, monkeypatch):
    model = katz.train(documents(spark, TEXTS[:60]))
    monkeypatch.setattr(token_blocks, "_BLOCK_BYTES", 3000)
    scores = [
        s for _, s in rows(katz.score(documents(spark, TEXTS), model), "doc_id score")
    ]
    assert scores == pytest.approx(
        list(map(build_reference_scorer(TEXTS[:60], 2), TEXTS)), rel=1e-10
    )


def test_probabilities_are_nonzero_when_no_counts_are_discounted(spark):
    model = katz.train(with_edge_cases(documents(spark, ["a b"] * 9)))
    scored_rows = rows(
        katz.score(with_edge_cases(documents(spark, ["b a c"])), model),
        "doc_id n_tokens score",
    )
    assert [row[:2] for row in scored_rows] == [(None, 4), (0, 1), (0, 4), (0, 4)]
    assert all(
        -10 + unknown_word_log_prob(["a b"] * 11)("c") < row[2] < 0
        for row in scored_rows
    )


def test_empty_tables(spark):
    model = katz.train(documents(spark, []))
    spelling_score = pytest.approx(2 * math.log10(1 / 224 / 225))
    assert rows(katz.score(documents(spark, ["a b"]), model)) == [
        (0, 3, 0, 0.0, spelling_score)
    ]
    assert rows(katz.score(documents(spark, []), model)) == []
