"""Detect benchmark text in a corpus using a positional inverted index.

The index holds a posting (term, document, position) for every word in the corpus and can be reused
across benchmarks. A phrase matches where its terms' postings align after subtracting each term's
offset in the phrase. The two rarest terms of a phrase are intersected first, so the long posting
lists of common terms are only checked for the few remaining candidate documents.

Postings are partitioned and sorted by term, so a search reads only the partitions and row groups
that contain its terms. Each task sorts and writes its own segment, so building the index does not
shuffle postings, and the most frequent term's posting list is spread across all segments.

Only built-in Spark functions are used. Posting lists are joined on document and position, which
avoids skew even for the most frequent term.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from caregrid.functions.columns import let, fill_null, fill_null_array
from caregrid.llm.corpus import (
    join_derived,
    deduplicate_documents,
    coalesce_for_write,
    repartition_by_size,
    index_range,
    texts,
)
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store
from caregrid.session import overridden

WINDOW_WORDS = 10

# A run of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"
_POSTING_COLUMNS = ["doc_id", "position", "term"]
# Maximum number of terms pushed down to the scan. More would match nearly every row group anyway.
_MAX_PUSHDOWN_TERMS = 1000
_END_PARTITION = -1


@dataclass(frozen=True)
class InvertedIndex:
    """A materialized index. A ``term`` is the 64-bit hash of a word with A-Z lowercased.

    ``postings`` has ``term``, ``doc_id`` and ``position``. ``lexicon`` has each term's ``count``,
    and ``lengths`` has each document's ``n_words``.
    """

    postings: DataFrame
    lexicon: DataFrame
    lengths: DataFrame
    n_partitions: int

    def postings_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the values in the ``term`` column of ``terms``.

        If there are too many terms to push down, return all postings in their partitions.
        """
        terms = terms.select("term").distinct()
        partition = _term_partition(col("term"), self.n_partitions)
        partition_by_term = dict(
            terms.select("term", partition).limit(_MAX_PUSHDOWN_TERMS + 1).collect()
        )
        if len(partition_by_term) <= _MAX_PUSHDOWN_TERMS:
            predicate = col("partition").isin(*set(partition_by_term.values())) & col(
                "term"
            ).isin(*partition_by_term)
        else:
            predicate = col("partition").isin(
                terms.agg(collect_set(partition)).first()[0]
            )
        return self.postings.filter(predicate).select(*_POSTING_COLUMNS)


def build_index(
    docs: DataFrame,
    n_partitions: int = 8,
    segment_bytes: int = 3 * 2**20,
    row_group_bytes: int = 2**17,
) -> InvertedIndex:
    """Build an inverted index over the output of :func:`deduplicate_documents`.

    A null or empty text has a length but no postings. Each segment covers ``segment_bytes`` of
    compressed input and needs twenty times that much memory to sort. Large executors can use
    larger segments to write fewer files.
    """
    # Append an empty sentinel word, whose position is the document's word count.
    words = posexplode(array_append(_split_words("text"), "")).alias("position", "word")
    tokens = repartition_by_size(
        deduplicate_documents(texts(docs)), segment_bytes
    ).select("doc_id", words)
    is_sentinel = col("word") == ""
    partition = when(is_sentinel, _END_PARTITION).otherwise(
        _term_partition(col("term"), n_partitions)
    )
    with_partition = tokens.withColumn("term", _hash_term(col("word"))).withColumn(
        "partition", partition
    )
    segments = with_partition.drop("word").sortWithinPartitions("term")

    # With one concurrent writer per partition, Spark preserves this sort order.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(n_partitions + 2)}
    with overridden(docs.sparkSession, writer_conf):
        write_options = {"parquet.block.size": row_group_bytes}
        stored = store(segments, "postings", ["partition"], **write_options)
    postings = stored.filter(col("partition") != _END_PARTITION)
    sentinels = stored.filter(col("partition") == _END_PARTITION)
    lexicon = store(coalesce_for_write(postings.groupBy("term").count()), "lexicon")
    return InvertedIndex(
        postings,
        lexicon,
        sentinels.selectExpr("doc_id", "position AS n_words"),
        n_partitions,
    )


def extract_benchmark_phrases(
    benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``phrase_id``, ``terms`` and ``item_ids`` for each distinct ``width``-word window.

    A shorter item yields a single phrase, and an item with no words yields none. Items with a null
    id are still searched for, but are omitted from ``item_ids``.
    """

    def sliding_windows(terms: Column) -> Column:
        n_windows = greatest(size(terms) - width + 1, least(size(terms), lit(1)))
        return transform(
            index_range(0, n_windows), lambda start: F.slice(terms, start + 1, width)
        )

    terms = transform(_split_words("text"), _hash_term)
    items = benchmark.select(
        "item_id", explode(let(terms, sliding_windows)).alias("terms")
    )
    phrases = items.groupBy("terms").agg(collect_set("item_id").alias("item_ids"))
    return store(
        phrases.withColumn("phrase_id", monotonically_increasing_id()), "phrases"
    )


def find_matches(index: InvertedIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return ``doc_id``, ``phrase_id``, ``start`` and word ``positions`` for every phrase match.

    ``slop`` enables proximity matching: each term may be up to that many words from its expected
    position relative to the phrase's rarest term, which allows insertions and transpositions.
    ``distance`` is the largest such shift, so 0 is an exact match. Ties for the rarest term go to
    the first in the phrase, and ties for the nearest word go to the earlier position.
    """
    phrase_terms = store(_rank_phrase_terms(index, phrases), "phrase-terms")
    candidates = store(
        _match_rarest_pairs(index, phrase_terms, slop), "phrase-candidates"
    )

    expected_terms = lookup(candidates, phrase_terms, "phrase_id", "inner")
    allowed_positions = _explode_slop_positions(
        expected_terms, col("start") + col("offset"), slop
    )
    term_postings = index.postings_of(expected_terms)
    candidate_postings = join_derived(
        term_postings, candidates.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    match_keys = ["doc_id", "phrase_id", "start"]
    nearest = F.min(struct(F.abs("shift").alias("distance"), "position")).alias(
        "nearest"
    )
    matched_terms = (
        allowed_positions.join(candidate_postings, _POSTING_COLUMNS)
        .groupBy(*match_keys, "n_terms", "offset")
        .agg(nearest)
    )
    matches = matched_terms.groupBy(*match_keys, "n_terms").agg(
        count("*").alias("n_found"),
        sort_array(collect_set("nearest.position")).alias("positions"),
        F.max("nearest.distance").alias("distance"),
    )
    complete_matches = matches.filter(col("n_found") == col("n_terms"))
    return store(
        complete_matches.select(*match_keys, "positions", "distance"), "phrase-matches"
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Measure the benchmark overlap of each document kept by :func:`deduplicate_documents`.

    ``n_hit`` is how many of its ``n_words`` are in a match, counting overlapping matches once.
    ``item_ids`` lists the distinct matching items in sorted order, and ``contaminated`` is true if
    anything matched. A null or empty text, or an empty benchmark, produces no matches.
    """
    index = build_index(docs)
    phrases = extract_benchmark_phrases(benchmark, width)
    matches = find_matches(index, phrases, slop)

    hit_positions = matches.select("doc_id", explode("positions").alias("position"))
    hit_counts = hit_positions.groupBy("doc_id").agg(
        count_distinct("position").alias("n_hit")
    )
    matched_items = lookup(matches, phrases, "phrase_id").select(
        "doc_id", explode("item_ids")
    )
    items_by_doc = matched_items.groupBy("doc_id").agg(
        sort_array(collect_set("col")).alias("item_ids")
    )
    return (
        index.lengths.join(hit_counts, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("n_words").cast("long"),
            fill_null("n_hit", 0).alias("n_hit"),
            fill_null_array("item_ids").alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def _split_words(text_col: str) -> Column:
    return regexp_extract_all(fill_null(text_col, ""), lit(_WORD), 0)


def _hash_term(word: Column) -> Column:
    """Hash a word after lowercasing A-Z.

    ``lower`` is much faster than ``translate``, but is only correct here for pure ASCII words.
    """
    ascii_lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(word) == length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowered))


def _term_partition(term: Column, n_partitions: int) -> Column:
    """Assign terms to range partitions, so that sorted postings fill one partition at a time."""
    return shiftrightunsigned(shiftrightunsigned(term, 32) * n_partitions, 32)


def _rank_phrase_terms(index: InvertedIndex, phrases: DataFrame) -> DataFrame:
    """Rank each phrase's terms, rarest first, and drop phrases with a term not in the lexicon."""
    terms = posexplode("terms").alias("offset", "term")
    phrase_terms = phrases.select("phrase_id", size("terms").alias("n_terms"), terms)
    term_counts = join_derived(
        index.lexicon, phrase_terms.select("term").distinct(), "term", "left_semi"
    )
    with_counts = lookup(phrase_terms, term_counts, "term", "inner")
    phrase_window = Window.partitionBy("phrase_id")
    ranked = with_counts.withColumns(
        {
            "rank": row_number().over(phrase_window.orderBy("count", "offset")),
            "n_known": count("*").over(phrase_window),
        }
    )
    return ranked.filter(col("n_known") == col("n_terms")).drop("n_known", "count")


def _match_rarest_pairs(
    index: InvertedIndex, phrase_terms: DataFrame, slop: int
) -> DataFrame:
    """Find candidate matches (``doc_id``, ``start``) where a phrase's two rarest terms align.

    Overlapping windows usually share those terms, so each distinct pair is looked up only once.
    A single-word phrase pairs its word with itself.
    """
    pairs = (
        phrase_terms.filter(col("rank") <= 2)
        .groupBy("phrase_id")
        .agg(
            min_by("term", "rank").alias("rarest"),
            max_by("term", "rank").alias("term"),
            (max_by("offset", "rank") - min_by("offset", "rank")).alias("gap"),
            min_by("offset", "rank").alias("offset"),
        )
    )
    pair_keys = ["rarest", "term", "gap"]
    rare_terms = phrase_terms.filter(col("rank") <= 2).select("term").distinct()
    rare_postings = store(
        join_derived(index.postings_of(rare_terms), rare_terms, "term", "left_semi"),
        "rare-postings",
    )
    anchors = rare_postings.select(
        col("term").alias("rarest"), "doc_id", col("position").alias("at")
    )
    anchor_matches = join_derived(
        anchors, pairs.select(*pair_keys).distinct(), "rarest", "inner"
    )
    pair_matches = _explode_slop_positions(
        anchor_matches, col("at") + col("gap"), slop
    ).join(rare_postings, _POSTING_COLUMNS, "left_semi")
    start = (col("at") - col("offset")).alias("start")
    return (
        lookup(pair_matches, pairs, pair_keys, "inner")
        .select("doc_id", "phrase_id", start)
        .distinct()
    )


def _explode_slop_positions(
    df: DataFrame, expected_position: Column, slop: int
) -> DataFrame:
    """Emit one row per ``position`` within ``slop`` of the expected one, with its ``shift``."""
    shifted = df.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
    return shifted.withColumn("position", expected_position + col("shift"))
