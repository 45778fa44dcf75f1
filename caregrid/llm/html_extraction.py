"""Extract the main text of web pages by consensus among the pages of each host.

Single-page heuristics are unreliable: the comments may be longer than the article, and an element
inside the article may be either prose or an ad. However, pages on the same host share a few
templates. Each page therefore votes for the path of its highest-scoring container and lists the
parts inside that container. Spark aggregates both by host and path. Each page is then parsed again
using its host's winning paths, excluding the boilerplate repeated across that host's articles.

All thresholds apply per path, so a template is evaluated the same way regardless of host size.
Results are joined back to the pages on host and path, and no per-host list is ever collected.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from caregrid.functions.columns import fill_null
from caregrid.llm.blocks import Columns, map_blocks
from caregrid.llm.corpus import join_derived
from caregrid.llm.html_page import Page, fingerprint
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store
from caregrid.operators.rows import union_all

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class Quorum(NamedTuple):
    """Minimum page counts for consensus. At least half the pages with the path must also agree."""

    # Minimum votes for an article path, and minimum distinct articles that repeat a part.
    votes: int = 2
    repeats: int = 3


class HostConsensus(NamedTuple):
    """Article and boilerplate paths per ``host``. A ``path`` is a hash of all its tags and classes.

    ``winners`` holds the article paths with their ``votes`` and ``win_rate``. ``furniture`` holds
    the boilerplate: paths inside articles, with the ``content`` that is repeated there.
    """

    winners: DataFrame
    furniture: DataFrame


def compute_host_consensus(
    pages: DataFrame, quorum: Quorum = Quorum()
) -> HostConsensus:
    """Aggregate page votes by host. Pages with no host or no prose do not vote."""
    return _aggregate_votes(_collect_page_votes(_with_hosts(pages)), quorum)


def extract_main_text(
    pages: DataFrame, consensus: HostConsensus | None = None, quorum: Quorum = Quorum()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, keeping duplicates.

    The text is the article without menus, headers, footers, sidebars, notices, ads, forms and
    comments. Character references are decoded and whitespace is collapsed to single spaces. The
    text is empty if the HTML is null or has no prose. ``path`` is its human-readable location.

    By default, ``consensus`` is computed from ``pages``. The winning paths on a page are ranked by
    win rate, then votes, then the page's own ranking. A page with no winning path or no host falls
    back to its own best container, and ``by_consensus`` is false. The same applies when the markup
    explicitly declares an article but none of the host's paths match a declared element.
    """

    def extract_block(block: pa.Table) -> Columns:
        results = map(
            _extract_page_text,
            *block.select(["html", "paths", "furniture"]).to_pydict().values(),
        )
        columns = dict(zip(("text", "path", "by_consensus"), zip(*results)))
        return {"page_id": block["page_id"], "url": block["url"], **columns}

    pages = _with_hosts(pages)
    page_votes = _collect_page_votes(pages)
    page_rules = _apply_consensus(
        page_votes, consensus or _aggregate_votes(page_votes, quorum)
    )
    schema = "page_id long, url string, text string, path string, by_consensus boolean"
    return map_blocks(
        join_derived(pages, page_rules, ["host", "page"]),
        extract_block,
        schema,
        ["html"],
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit("")).alias("host")
    markup = fill_null("html", "").alias("html")
    page_hash = xxhash64("html").alias("page")
    return pages.select(col("page_id").cast("long"), url, host, page_hash, markup)


def _collect_page_votes(pages: DataFrame) -> DataFrame:
    """Return each page's ``paths`` (best first), ``article`` hash and article ``parts``."""

    def compute_page_vote(
        markup: str,
    ) -> tuple[list[int], int | None, list[tuple[int, int]]]:
        page = Page(markup)
        article = page.own_article()
        digest = fingerprint(page.text_of(article)) if article else None
        return page.ranked_paths(), digest, list(set(page.parts_of(article).values()))

    def compute_block_votes(block: pa.Table) -> Columns:
        vote_columns = zip(
            ("paths", "article", "parts"),
            zip(*map(compute_page_vote, block["html"].to_pylist())),
        )
        return {"host": block["host"], "page": block["page"], **dict(vote_columns)}

    pages_with_host = pages.filter(col("host").isNotNull()).select(
        "host", "page", "html"
    )
    vote_schema = "paths array<long>, article long, parts array<struct<path: long, content: long>>"
    return store(
        map_blocks(
            pages_with_host,
            compute_block_votes,
            f"host string, page long, {vote_schema}",
            ["html"],
        ),
        "votes",
    )


def _aggregate_votes(page_votes: DataFrame, quorum: Quorum) -> HostConsensus:
    valid_votes = page_votes.dropna(subset="article")
    n_votes = count_if(col("place") == 0)
    candidates = valid_votes.select("host", posexplode("paths").alias("place", "path"))
    path_stats = candidates.groupBy("host", "path").agg(
        n_votes.alias("votes"), (n_votes / count("*")).alias("win_rate")
    )
    winners = path_stats.filter(
        (col("votes") >= quorum.votes) & (col("win_rate") >= 0.5)
    )

    parts = valid_votes.select("host", "article", inline("parts"))
    n_articles = count_distinct("article")
    content_counts = parts.groupBy("host", "path", "content").agg(
        n_articles.alias("repeats")
    )
    path_counts = parts.groupBy("host", "path").agg(n_articles.alias("turnout"))
    repeated_parts = lookup(
        content_counts.filter(col("repeats") >= quorum.repeats),
        path_counts,
        ["host", "path"],
    )
    return HostConsensus(
        winners, repeated_parts.filter("2 * repeats >= turnout").drop("turnout")
    )


def _apply_consensus(page_votes: DataFrame, consensus: HostConsensus) -> DataFrame:
    """Return each page's winning ``paths`` (best first) and its boilerplate (``furniture``)."""
    candidates = page_votes.select(
        "host", "page", posexplode("paths").alias("place", "path")
    )
    parts = page_votes.select("host", "page", inline("parts"))
    sort_key = struct(-col("win_rate"), -col("votes"), "place", "path").alias("choice")
    winning_paths = lookup(candidates, consensus.winners, ["host", "path"], "inner")
    boilerplate = lookup(
        parts, consensus.furniture, ["host", "path", "content"], "left_semi"
    )
    combined = union_all(
        [
            winning_paths.select("host", "page", sort_key),
            boilerplate.select("host", "page", struct("path", "content").alias("part")),
        ]
    )
    return combined.groupBy("host", "page").agg(
        sort_array(collect_set("choice"))["path"].alias("paths"),
        collect_set("part").alias("furniture"),
    )


def _extract_page_text(
    markup: str, paths: Sequence[int] | None, furniture: Sequence[dict] | None
) -> tuple[str, str | None, bool]:
    page = Page(markup)
    article, containers_by_path = page.own_article(), defaultdict(list)
    has_declared_article = any(container.is_declared for container in article)
    for container in page.boxes:
        if container.is_declared or not has_declared_article:
            containers_by_path[container.path].append(container)
    winning_path = next(
        (path for path in paths or () if path in containers_by_path), None
    )
    if winning_path is not None:
        article = page.article_among(containers_by_path[winning_path])
    boilerplate = {(part["path"], part["content"]) for part in furniture or ()}
    article_path = article[0].steps if article else None
    return page.text_of(article, boilerplate), article_path, winning_path is not None
