"""Detect keys and passwords with three regex rules, plus a model for secrets of unknown format.

The model consists of two character-level Markov chains, one for random strings and one for
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the first
than the second. Only built-in Spark functions are used: training is a single aggregation, and the
model is embedded in the scan as a literal lookup table of a few thousand log-likelihood ratios.
"""

from __future__ import annotations

import logging
import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    explode,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from caregrid.functions.columns import typed_literal, let
from caregrid.llm.corpus import (
    deduplicate_documents,
    sample_by_hash,
    index_range,
    texts,
)
from caregrid.llm.spans import SpanRule, find_spans, running_max_end

log = logging.getLogger(__name__)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: length(regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 12,
    ),
    SpanRule("access", "AKIA[A-Z0-9]{14,}"),
    SpanRule("hex", "[0-9a-f]{16,}"),
)

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_CHAR_TO_CLASS = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_TOKEN_CHAR_PATTERN = "[a-zA-Z0-9+/_-]"
_ASCII_SIZE = 128
# Words that are common in source code identifiers, regardless of the language of the text.
_CODE_VOCABULARY = """
    add address application array body buffer build cache check class client close column config
    connection content context create current data default delete document element error event field
    find format function group handler header image index input item label length level list load
    manager message method model name number object option output page path process public query
    read response result server service size source start state string table text time type update
    value version view window write
""".split()
_N_CODE_PHRASES = 1000


@dataclass(frozen=True)
class RandomnessModel:
    """Log ratios of P(b | a) in random strings versus identifiers, indexed by ``128 * a + b``."""

    log_ratios: Sequence[float]

    def evidence(self, token: Column) -> Column:
        """Return the log-likelihood ratio of an ASCII token; above 0, random is more likely."""
        lookup_table = typed_literal(list(self.log_ratios), "array<double>")
        return aggregate(
            _transitions(token), lit(0.0), lambda acc, idx: acc + lookup_table[idx]
        )


def train_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains to samples with a text ``value`` and an ``is_random`` label.

    Rows containing a null are ignored. If either class has no samples, a warning is logged and
    the model scores every token as 0.
    """
    tokens = explode(regexp_extract_all("value", lit(f"{_TOKEN_CHAR_PATTERN}+"), 0))
    labelled = samples.select(
        col("is_random").cast("boolean"), tokens.alias("token")
    ).dropna()
    transitions = labelled.select(
        "is_random", explode(_transitions(col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][
            chr(transition // _ASCII_SIZE), chr(transition % _ASCII_SIZE)
        ] = count

    log_ratios = [0.0] * _ASCII_SIZE**2
    if all(counts.values()):
        random_probs = _fit_markov_chain(counts[True])
        identifier_probs = _fit_markov_chain(counts[False])
        for a, b in random_probs:
            log_ratios[_ASCII_SIZE * ord(a) + ord(b)] = round(
                math.log(random_probs[a, b] / identifier_probs[a, b]), 3
            )
    else:
        log.warning(
            "random or ordinary samples are missing, so only the rules will find secrets"
        )
    return RandomnessModel(log_ratios)


def _fit_markov_chain(counts: Counter[tuple[str, str]]) -> dict[tuple[str, str], float]:
    """Estimate P(b | a), smoothed towards a character-class chain to avoid bias on rare letters."""
    char_totals = Counter()
    class_pair_counts = Counter()
    class_totals = Counter()
    for (a, b), count in counts.items():
        char_totals[a] += count
        class_pair_counts[_CHAR_TO_CLASS[a], _CHAR_TO_CLASS[b]] += count
        class_totals[_CHAR_TO_CLASS[a]] += count

    def estimate_probability(a: str, b: str) -> float:
        source = _CHAR_TO_CLASS[a]
        target = _CHAR_TO_CLASS[b]
        class_prob = (class_pair_counts[source, target] + 1) / (
            class_totals[source] + len(_CHAR_CLASSES)
        )
        prior_weight = char_totals[a] + len(_CHAR_TO_CLASS)
        pseudocount = prior_weight * class_prob / len(target)
        return (counts[a, b] + pseudocount) / (char_totals[a] + prior_weight)

    return {
        (a, b): estimate_probability(a, b)
        for a in _CHAR_TO_CLASS
        for b in _CHAR_TO_CLASS
    }


def _transitions(token: Column) -> Column:
    def encode_bigrams(codes: Column) -> Column:
        return transform(
            index_range(1, size(codes)), lambda i: _ASCII_SIZE * codes[i - 1] + codes[i]
        )

    return let(transform(split(token, ""), lambda char: F.ascii(char)), encode_bigrams)


def generate_training_samples(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate labelled samples from at most ``max_documents`` texts of an unlabelled corpus.

    Three-word phrases are formatted as identifiers in common naming styles, so the identifier
    chain learns the languages of the corpus. Their digests supply random strings in common key
    encodings. Phrases of common source code words are always added to cover non-Latin corpora.
    """
    docs = texts(docs)
    sampled_ids = sample_by_hash(docs.select("doc_id").dropna(), max_documents)
    trigram_pattern = lit(
        r"(?<![\p{L}0-9])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++(?![\p{L}0-9])"
    )
    phrases = docs.join(broadcast(sampled_ids), "doc_id", "left_semi").select(
        explode(regexp_extract_all("text", trigram_pattern, 0)).alias("phrase")
    )
    vocab = lit(_CODE_VOCABULARY)
    vocab_size = lit(len(_CODE_VOCABULARY))
    sampled_words = (
        vocab[pmod(xxhash64("id", lit(position)), vocab_size)] for position in range(3)
    )
    phrase_ids = docs.sparkSession.range(_N_CODE_PHRASES, numPartitions=1)
    phrases = phrases.union(phrase_ids.select(concat_ws(" ", *sampled_words)))

    phrase = lower("phrase")
    number = pmod(F.hash("phrase"), lit(2100)).cast("string")
    digest = sha2("phrase", 256)
    base64 = substring(F.base64(unhex(digest)), 1, 40)

    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    identifiers = array(
        join_words(phrase, ""),
        join_words(upper(phrase), ""),
        join_words(initcap(phrase), ""),
        join_words(phrase, "_"),
        join_words(upper(phrase), "_"),
        join_words(phrase, "-"),
        join_words(phrase, "/"),
        concat(join_words(initcap(phrase), ""), number),
        concat_ws("_", join_words(phrase, "_"), number),
        concat_ws("-", number, join_words(phrase, "-")),
    )
    random_strings = array(
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        lower(base64),
        upper(base64),
        digest.substr(1, 24),
        upper(digest).substr(1, 24),
    )

    def sample_variant(variants: Column, is_random: bool) -> Column:
        value = let(variants, lambda arr: arr[pmod(xxhash64("phrase"), size(arr))])
        return struct(value.alias("value"), lit(is_random).alias("is_random"))

    return phrases.select(
        inline(
            array(
                sample_variant(identifiers, False), sample_variant(random_strings, True)
            )
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_evidence: float = 8.0,
) -> DataFrame:
    """Apply :func:`deduplicate_documents`, then return a span for each detected secret.

    The result has ``doc_id``, ``kind``, ``start``, ``end`` and ``learned``. Spans from the three
    ``RULES`` may overlap each other and are always kept. The model adds ``learned`` spans of kind
    ``random``: tokens of at least ``min_length`` characters that are not fully contained in a
    rule's span and whose log-likelihood ratio is at least ``min_evidence``. A token must contain a
    letter, since all numbers look random. A null or empty text has no spans.
    """

    def is_likely_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (model.evidence(token) >= min_evidence)

    model_rule = SpanRule(
        "random", f"{_TOKEN_CHAR_PATTERN}{{{min_length},}}+={{0,2}}", is_likely_random
    )
    spans = find_spans(deduplicate_documents(texts(docs)), [*RULES, model_rule])
    is_learned = col("kind") == model_rule.kind
    annotated = spans.withColumns(
        {"learned": is_learned, "known_up_to": running_max_end(~is_learned)}
    )
    secret_spans = annotated.filter(~is_learned | (col("end") > col("known_up_to")))
    return secret_spans.select("doc_id", "kind", "start", "end", "learned")
