"""Small synthetic corpora, with the edge cases that every operator must handle."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterable, Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BLANK_TEXTS = [None, "", " \n\t\r\x0b\x0c "]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score count start end kind row plan key a b term position host words removed kept block shard"
).split()

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Create a documents DataFrame, with ids from 0 unless ``texts`` maps ids to texts."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    rows = [
        (doc_id, text, None, "site", text and len(text) or 0)
        for doc_id, text in id_text_pairs
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to test for name collisions with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def with_edge_cases(docs: DataFrame) -> DataFrame:
    """Add extra columns, a duplicate row, a duplicate id with null text and a row with a null id.

    These must not change the results of operators that deduplicate by id.
    """
    first_doc = docs.filter("doc_id = 0")
    null_text = first_doc.withColumn("text", lit(None).cast("string"))
    null_id = first_doc.withColumn("doc_id", lit(None).cast("long"))
    return with_conflicting_columns(
        docs.union(first_doc.union(null_text).union(null_id).coalesce(1))
    )


def write_tables(path: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the layout that the built-in queries expect."""
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random synthetic words."""
    return " ".join(_number_to_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _number_to_word(number: int) -> str:
    syllables = "ba ke mi no ru sta ven lor tion ex".split()
    return "".join(syllables[int(digit)] for digit in str(number))


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a text, as the queries compute it."""
    return hashlib.sha256(text.encode()).hexdigest()


def collect_by_id(df: DataFrame, columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that ids are unique."""
    rows = df.select("doc_id", *columns.split()).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
