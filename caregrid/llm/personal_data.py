"""Detect personal identifiers (PII) using four regex rules and bootstrapped context patterns.

The rules match well-formed email addresses, IP addresses, card numbers and phone numbers. These
matches seed patterns built from the surrounding words. Patterns and identifiers form a bipartite
graph over which confidence is propagated iteratively: patterns are scored by their identifiers, and
unlabelled identifiers by their patterns. For example, a learned context like "call me at" detects
phone numbers in formats that no rule covers, which in turn support further patterns.

Only built-in Spark functions are used, and the graph stays distributed throughout. It has one edge
per distinct (pattern, identifier) pair, so duplicate texts add no evidence.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    length,
    lit,
    lower,
    product,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from caregrid.llm.corpus import deduplicate_documents, texts
from caregrid.llm.spans import SpanRule, find_spans, running_max_end
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store, store_and_measure

log = logging.getLogger(__name__)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and limit stack depth on very long runs of letters or digits.
RULES = (
    SpanRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    SpanRule("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    SpanRule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: length(_extract_digits(match)).between(13, 19),
    ),
    SpanRule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
    ),
)
# Broad rules for candidate identifiers. A context pattern applies only to the candidate type
# (address or number) it was observed with.
_CANDIDATE_RULES = (
    SpanRule(
        "address",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+",
    ),
    SpanRule(
        "number",
        r"(?<![\p{L}0-9])(?:[+(]|[A-Z]{1,4}-?)?[0-9](?:(?:\)?[\x20./-]?\(?|[A-Z]{1,4})[0-9])++",
        lambda match: length(_extract_digits(match)).between(7, 34),
    ),
)
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARACTERS = 48
# Label for a rule match that fails validation, such as an order number that looks like a card.
_REFUTED = "refuted"


@dataclass(frozen=True)
class BootstrapConfig:
    """Convergence and confidence settings for pattern bootstrapping."""

    # Iteration has converged when no kind changes and no confidence changes by more than this.
    tolerance: float = 0.001
    # Stop and log a warning if there is no convergence after this many iterations.
    max_iterations: int = 100
    # Minimum confidence for a pattern to label new identifiers.
    min_confidence: float = 0.7
    # Negative pseudo-count added to every pattern, so a few chance matches are not enough.
    doubt: float = 2.0
    # Weight of an unlabelled identifier against a pattern. One labelled as another kind weighs 1.
    unknown_weight: float = 0.5


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``doc_id``, ``kind``, ``start`` and ``end`` of each personal identifier.

    The input first goes through :func:`deduplicate_documents`. Spans from the four ``RULES`` may
    overlap and are always retained, with a ``confidence`` of 1. An identifier detected by context
    patterns is marked ``learned`` and reported wherever it occurs. A number that fails its checksum
    or range check is never reported and counts against its patterns. Ties between kinds go to the
    alphabetically last one. Null or empty text yields no spans.
    """
    mentions = store(_extract_mentions(deduplicate_documents(texts(docs))), "mentions")
    occurrences = mentions.select(
        "instance", "seed", explode("patterns").alias("pattern")
    )
    edges = occurrences.groupBy("pattern", "instance").agg(F.min("seed").alias("seed"))
    learned = _bootstrap_instances(store(edges, "pattern-graph"), config)

    span_cols = ["doc_id", "kind", "start", "end"]
    seeds = mentions.filter(col("seed") != _REFUTED).withColumnRenamed("seed", "kind")
    learned_spans = lookup(
        mentions.filter(col("seed").isNull()), learned, "instance", "inner"
    )
    rule_spans = seeds.select(
        *span_cols, lit(False).alias("learned"), lit(1.0).alias("confidence")
    )
    return rule_spans.union(learned_spans.select(*span_cols, lit(True), "confidence"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract candidate identifiers with their ``patterns`` and, for rule matches, a ``seed`` label."""
    kind, value = col("kind"), col("value")
    candidate_docs = docs.filter(col("text").rlike("[0-9@]"))
    spans = find_spans(candidate_docs, [*RULES, *_CANDIDATE_RULES], _CONTEXT_CHARACTERS)
    is_rule_match = kind.isin([rule.kind for rule in RULES])
    with_rule_end = spans.withColumn("known_up_to", running_max_end(is_rule_match))
    deduplicated = with_rule_end.filter(
        is_rule_match | (col("start") >= col("known_up_to"))
    )

    is_valid_ip = forall(
        split(value, r"\."), lambda octet: octet.rlike(f"^{_OCTET_PATTERN}$")
    )
    is_valid = (
        when(kind == "ip", is_valid_ip)
        .when(kind == "card", _passes_luhn(value))
        .otherwise(True)
    )
    candidate_type = when(kind.isin("email", "address"), "address").otherwise("number")
    return deduplicated.select(
        "doc_id",
        "start",
        "end",
        when(is_rule_match, when(is_valid, kind).otherwise(_REFUTED)).alias("seed"),
        lower(regexp_replace(value, r"[^\p{L}0-9@]", "")).alias("instance"),
        _context_patterns(candidate_type).alias("patterns"),
    )


def _passes_luhn(number: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(index % 2 == 1, doubled).otherwise(digit)

    reversed_digits = split(reverse(_extract_digits(number)), "").cast("array<int>")
    terms = transform(reversed_digits, luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _context_patterns(candidate_type: Column) -> Column:
    """Build patterns like 'at <number>', 'me at <number>', 'at <number> today' and '<number> today or'."""

    def extract_words(col_name: str) -> Column:
        return regexp_extract_all(lower(col_name), lit(r"\p{L}+"), 0)

    slot = concat(lit("<"), candidate_type, lit(">"))
    far_left, left = (try_element_at(extract_words("before"), lit(i)) for i in (-2, -1))
    right, far_right = (try_element_at(extract_words("after"), lit(i)) for i in (1, 2))
    templates = (
        (left, slot),
        (far_left, left, slot),
        (left, slot, right),
        (slot, right, far_right),
    )
    patterns = (
        when(concat(*parts).isNotNull(), concat_ws(" ", *parts)) for parts in templates
    )
    return array_compact(array(*patterns))


def _bootstrap_instances(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Propagate labels and return each learned ``instance`` with its ``kind`` and ``confidence``."""
    unlabelled = edges.filter(col("seed").isNull())
    learned = edges.selectExpr("instance", "seed AS kind", "0D AS confidence").limit(0)
    n_previous = 0
    for _ in range(config.max_iterations):
        matched = lookup(
            unlabelled,
            _select_confident_patterns(edges, learned, config),
            "pattern",
            "inner",
        )
        noisy_or = 1 - product(1 - col("confidence"))
        by_kind = matched.groupBy("instance", "kind").agg(noisy_or.alias("confidence"))
        best = F.max(
            struct(F.round("confidence", 9).alias("confidence"), "kind")
        ).alias("best")
        best_labels = by_kind.groupBy("instance").agg(best).select("instance", "best.*")
        previous = learned
        learned, n_current = store_and_measure(best_labels, "revealed", count("*"))
        if n_current == n_previous and (
            not n_current or _has_converged(previous, learned, config.tolerance)
        ):
            return learned
        n_previous = n_current
    log.warning(
        "the patterns have not settled after %d iterations", config.max_iterations
    )
    return learned


def _has_converged(previous: DataFrame, current: DataFrame, tolerance: float) -> bool:
    old_labels = previous.selectExpr(
        "instance", "kind AS old_kind", "confidence AS old_confidence"
    )
    joined = current.join(old_labels, "instance", "left")
    exceeds_tolerance = F.abs(col("confidence") - col("old_confidence")) > tolerance
    return (
        joined.filter(
            ~col("kind").eqNullSafe(col("old_kind")) | exceeds_tolerance
        ).count()
        == 0
    )


def _select_confident_patterns(
    edges: DataFrame, learned: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each ``pattern`` that meets the confidence threshold, with its most likely ``kind``.

    ``confidence`` is that kind's share of the pattern's total evidence.
    """
    is_seed = col("seed").isNotNull()
    labelled = lookup(edges, learned, "instance").select(
        "pattern",
        coalesce("seed", "kind").alias("kind"),
        when(is_seed, 1.0).otherwise(col("confidence")).alias("confidence"),
    )
    weight = when(col("kind").isNull(), config.unknown_weight).otherwise(1.0)
    by_kind = labelled.groupBy("pattern", "kind").agg(
        F.round(F.sum("confidence"), 9).alias("support"), F.sum(weight).alias("weight")
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max(when(col("kind") != _REFUTED, struct("support", "kind"))).alias("best"),
        (F.sum("weight") + config.doubt).alias("evidence"),
    )
    confidence = (col("best.support") / col("evidence")).alias("confidence")
    patterns = scored.select("pattern", "best.kind", confidence)
    return patterns.filter(col("confidence") >= config.min_confidence)
