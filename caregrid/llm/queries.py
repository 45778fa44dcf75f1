"""Predefined corpus queries. Each takes a SparkSession and a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
The queries report on every row and return digests instead of large outputs so that runs are easy
to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, sha2, size, sort_array

from caregrid.llm import (
    bpe,
    katz,
    personal_data,
    secret_scan,
    token_alignment,
    toxicity,
)
from caregrid.llm.conversation_trie import (
    number_turns,
    build_prefix_trie,
    with_last_turns,
)
from caregrid.llm.corpus import joined_sha256, read_table
from caregrid.llm.decontamination import measure_contamination
from caregrid.llm.html_extraction import extract_main_text
from caregrid.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from caregrid.llm.quality import assess_quality
from caregrid.llm.repeated_bytes import remove_repeated_bytes
from caregrid.llm.repeated_passages import remove_repeated_passages
from caregrid.llm.spans import summarize_spans
from caregrid.llm.token_blocks import tokenize
from caregrid.llm.token_spans import TokenizerPair

# Documents are split into five folds by a hash of their ID. Each model holds one out for evaluation.
_N_FOLDS = 5
_TOXICITY_FOLD = 0
_LANGUAGE_FOLD = 1


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % _N_FOLDS).eqNullSafe(fold)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, with its length and the path where it was found."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def token_digests(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.encode(docs, bpe.load_vocabulary(ranks_file), with_decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        joined_sha256(col("token_ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, docs: DataFrame | None = None
) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the held-out fold.

    The model is always trained on the folder's documents, but scores ``docs`` instead if provided.
    """
    corpus, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    is_held_out = _in_fold(_TOXICITY_FOLD)
    model = toxicity.train(corpus, labels.filter(~is_held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = toxicity.score(corpus if docs is None else docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        joined_sha256(sorted_item_ids, ",").alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the keys and passwords detected in each document, ordered by position."""
    docs = read_table(spark, folder, "documents")
    model = secret_scan.train_model(secret_scan.generate_training_samples(docs))
    kinds = [rule.kind for rule in secret_scan.RULES]
    return summarize_spans(
        docs, secret_scan.find_secrets(docs, model), kinds, ["start", "kind"]
    )


def near_duplicate_classes(
    spark: SparkSession, folder: str, shingle_words: int = 4
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, linking pairs with Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words)
    )


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as duplicate passages, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the personal identifiers in each document, ordered by kind and then position."""
    docs = read_table(spark, folder, "documents")
    kinds = [rule.kind for rule in personal_data.RULES]
    return summarize_spans(
        docs, personal_data.find_personal_data(docs), kinds, ["kind", "start"]
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and filter flags, using ``source`` as the host."""
    return assess_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )


def language_scores(spark: SparkSession, folder: str, order: int = 2) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained without the held-out fold."""
    is_held_out = _in_fold(_LANGUAGE_FOLD)
    corpus = tokenize(read_table(spark, folder, "documents"), for_training=~is_held_out)
    model = katz.train(corpus, order)
    return katz.score(corpus, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.estimates.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every node of the conversation prefix trie, with its last turn and subtree totals."""
    turns = number_turns(read_table(spark, folder, "conversations"))
    return with_last_turns(build_prefix_trie(turns).nodes, turns)


def byte_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of bytes removed as duplicate substrings, and a digest of the rest."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def tokenizer_agreement(
    spark: SparkSession,
    folder: str,
    a_file: str | None = None,
    b_file: str | None = None,
) -> DataFrame:
    """Align the tokens of two tokenizers in each document, and score the alignment links by frequency."""
    docs = read_table(spark, folder, "documents")
    tokenizers = TokenizerPair.load(a_file, b_file)
    return token_alignment.score_links(
        token_alignment.align(docs, tokenizers, with_digest=True)
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
