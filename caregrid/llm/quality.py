"""Quality filters for repetition within a document and boilerplate lines across a host's documents.

Only built-in Spark functions are used. Line counting shuffles hashes rather than text, and counts
are partially aggregated before the shuffle, so a large host or a very common line does not cause
task skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from caregrid.functions.columns import let, fill_null_array
from caregrid.llm.corpus import join_derived, deduplicate_documents, index_range, texts
from caregrid.operators.lineage import store

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document-level and line-level quality filtering."""

    # Minimum word count, and maximum percentage of words covered by repeated n-grams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is removed if it appears in more than this many documents from the same host.
    max_line_documents: int = 4
    # A document is marked depleted if line removal drops more than this percentage of its words.
    max_removed_percent: int = 50


def assess_quality(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return quality metrics and filter flags for each document after :func:`deduplicate_documents`.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram) describe the original text, and
    ``base_failed`` flags it as too short or too repetitive. ``text`` is the text with the host's
    frequent lines removed, as counted by ``n_removed_lines`` and ``n_removed_words``. A document
    is ``kept`` unless ``base_failed`` or ``depleted`` is true.

    Null or empty text has no words, so it fails. Documents with a null ``host_col`` are treated as
    one host. A metric equal to its threshold passes.
    """
    docs = deduplicate_documents(texts(docs, xxhash64(host_col).alias("host")))
    with_frequent_lines = join_derived(
        docs, _find_frequent_lines(docs, thresholds), "doc_id"
    )
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    removed_indices = fill_null_array("removed")
    metrics = with_frequent_lines.select(
        "doc_id",
        let(words, _word_stats).alias("words"),
        regexp_count("text", lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(
            split("text", "\n"), lambda lines: _line_stats(lines, removed_indices)
        ).alias("lines"),
    ).select("doc_id", "words.*", "n_symbols", "lines.*")

    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    depleted = 100 * col("n_removed_words") > thresholds.max_removed_percent * n_words
    flags = {
        "base_failed": base_failed,
        "depleted": depleted,
        "kept": ~(base_failed | depleted),
    }
    return metrics.withColumns(flags)


def _find_frequent_lines(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the indices of frequent lines as ``removed``, for each document that has any."""
    hashes = transform(split("text", "\n"), _line_hash).alias("hashes")
    hashed = store(docs.select("doc_id", "host", hashes), "line-hashes")

    distinct_doc_lines = hashed.select(
        "host", explode(array_distinct("hashes")).alias("line")
    ).dropna()
    doc_counts = distinct_doc_lines.groupBy("host", "line").count()
    frequent = doc_counts.filter(col("count") > thresholds.max_line_documents)

    lines = hashed.select(
        "doc_id", "host", posexplode("hashes").alias("line_no", "line")
    )
    matched = join_derived(
        lines, frequent.select("host", "line"), ["host", "line"], "left_semi"
    )
    return matched.groupBy("doc_id").agg(collect_list("line_no").alias("removed"))


def _line_hash(line: Column) -> Column:
    """Hash a line after normalizing case, whitespace and numbers. Return null for a blank line."""
    normalized = trim(regexp_replace(line, r"\s(?:\s+|(?<! ))", " "))
    return when(
        line.rlike(_WORD_PATTERN),
        xxhash64(lower(regexp_replace(normalized, "[0-9]+", "0"))),
    )


def _word_stats(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + i] for i in range(_REPEAT_NGRAM_SIZE))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def get_word_positions(idx: Column) -> Column:
            starts = ngrams[idx - 1]["start"], ngrams[idx]["start"]
            return array(
                *(start + i for start in starts for i in range(_REPEAT_NGRAM_SIZE))
            )

        indices = index_range(1, size(ngrams))
        repeat_indices = F.filter(
            indices, lambda idx: ngrams[idx]["words"] == ngrams[idx - 1]["words"]
        )
        return size(
            array_distinct(flatten(transform(repeat_indices, get_word_positions)))
        )

    starts = index_range(0, size(words) - _REPEAT_NGRAM_SIZE + 1)
    return let(sort_array(transform(starts, build_ngram)), count_covered_words)


def _line_stats(lines: Column, removed_indices: Column) -> Column:
    def concat_lines(indices: Column) -> Column:
        return concat_ws("\n", transform(indices, lambda idx: lines[idx]))

    non_blank_lines = F.filter(lines, lambda line: line.rlike(_WORD_PATTERN))
    n_duplicates = let(
        non_blank_lines, lambda arr: size(arr) - size(array_distinct(arr))
    )
    return struct(
        n_duplicates.cast("long").alias("n_dup_lines"),
        size(removed_indices).cast("long").alias("n_removed_lines"),
        regexp_count(concat_lines(removed_indices), lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_removed_words"),
        concat_lines(array_except(index_range(0, size(lines)), removed_indices)).alias(
            "text"
        ),
    )
