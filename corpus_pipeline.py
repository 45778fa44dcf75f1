"""Prepare a training corpus: filter raw documents, redact sensitive data, and tokenize.

Each stage takes a session, the previous stage's output, and the table directory, from which it
may read ``labels``, ``benchmark`` and the labelled ``documents``. Its output is written as
Parquet to shared storage and read back, so losing an executor recomputes at most one stage.

All stages but the last return only the columns of ``documents``. They drop rows with a null id
and deduplicate by id, keeping the row whose text sorts last and breaking ties on the other
columns. Null and empty texts count as clean, so they pass through unchanged and yield no tokens.
Very long texts are scored, masked and encoded without truncation. Empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, sha2, size

from caregrid.llm import bpe, decontamination, secret_scan
from caregrid.llm.corpus import join_derived, deduplicate_documents, read_table
from caregrid.llm.near_duplicates import cluster_near_duplicates
from caregrid.llm.personal_data import find_personal_data
from caregrid.llm.queries import toxicity_scores
from caregrid.llm.spans import redact
from caregrid.operators.lineage import store
from caregrid.operators.rows import union_all

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model classifies as toxic."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(
        docs, toxicity_scores(spark, sf_dir, docs).filter(col("predicted") == 1)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the smallest id in each cluster."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(docs, cluster_near_duplicates(docs).filter(~col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    docs = _deduplicate_documents(docs)
    phrases = decontamination.extract_benchmark_phrases(
        read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(
        docs, decontamination.find_matches(decontamination.build_index(docs), phrases)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their type labels, and recompute ``n_chars``."""
    docs = _deduplicate_documents(docs)
    model = secret_scan.train_model(secret_scan.generate_training_samples(docs))
    spans = union_all([find_personal_data(docs), secret_scan.find_secrets(docs, model)])
    masked = redact(docs, spans)
    return masked.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and SHA-256 digest of the decoded text."""
    return bpe.encode(docs, bpe.load_vocabulary(), with_decoded=True).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the ``STAGES`` in order to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_documents(docs.select(*DOCUMENT_COLUMNS))


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return join_derived(
        docs, rejected.select("doc_id").distinct(), "doc_id", "left_anti"
    )
