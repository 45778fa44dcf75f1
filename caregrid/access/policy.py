"""Coverage-policy articles linked to the tracked billing codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    length,
    lit,
    regexp_replace,
    trim,
    when,
)

from caregrid.codes import LISTED_CODES
from caregrid.functions.columns import fill_null
from caregrid.functions.dates import leading_iso_date
from caregrid.operators.joins import lookup
from caregrid.operators.rows import union_all

# Billing article for injectable retina drugs. If it is missing, the load is probably incomplete.
ANCHOR_ARTICLE = "52451"
SCORE_WITH_ARTICLES = 75.0
SCORE_WITHOUT_ARTICLES = 50.0


def filter_linked_articles(
    articles: DataFrame, links: DataFrame, billing_codes: Sequence[str] = LISTED_CODES
) -> DataFrame:
    """Filter to articles linked to at least one of the billing codes, keeping all columns."""
    linked_ids = links.filter(trim("hcpc_code_id").isin(*billing_codes)).select(
        "article_id"
    )
    return lookup(articles, linked_ids.distinct(), "article_id", "left_semi")


def policy_articles(
    articles: DataFrame, links: DataFrame, billing_codes: Sequence[str] = LISTED_CODES
) -> DataFrame:
    """Return the ID, title and last update date of each linked article."""
    return filter_linked_articles(articles, links, billing_codes).select(
        "article_id", "title", leading_iso_date("last_updated").alias("last_update")
    )


def reconcile_article_counts(
    articles: DataFrame, links: DataFrame, billing_codes: Sequence[str] = LISTED_CODES
) -> DataFrame:
    """Count input rows, characters and retained rows per ``article_id`` across both tables."""

    def measure_rows(df: DataFrame, **flags: Column) -> DataFrame:
        n_chars = sum(fill_null(length(c), 0) for c in df.columns if c != "article_id")
        return df.withColumns(flags).select(
            "article_id", n_chars.alias("n_chars"), *flags
        )

    combined = union_all(
        [
            measure_rows(articles, is_article=lit(True)),
            measure_rows(
                links,
                is_article=lit(False),
                listed=trim("hcpc_code_id").isin(*billing_codes),
            ),
        ]
    )
    n_articles = count_if("is_article")
    return (
        combined.dropna(subset="article_id")
        .groupBy("article_id")
        .agg(
            n_articles.alias("n_articles"),
            (count("*") - n_articles).alias("n_links"),
            F.sum("n_chars").alias("n_chars"),
            when(bool_or("listed"), n_articles).otherwise(0).alias("n_kept"),
        )
    )


def policy_summary(articles: DataFrame, anchor_id: str = ANCHOR_ARTICLE) -> DataFrame:
    """Aggregate the articles into a single row of policy metrics shared by all units."""
    n_articles = count("*")
    score = when(n_articles > 0, SCORE_WITH_ARTICLES).otherwise(SCORE_WITHOUT_ARTICLES)
    is_anchor = regexp_replace("article_id", "^A", "") == anchor_id
    return articles.agg(
        n_articles.alias("n_articles"),
        fill_null(bool_or(is_anchor), False).alias("anchor_present"),
        F.max("last_update").alias("last_update"),
        score.alias("policy_score"),
    )
