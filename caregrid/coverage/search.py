"""Drug and plan search.

Queries are literal text. Matching ignores case and surrounding spaces but is accent-sensitive.
Functions that take multiple requests evaluate them in one pass and number them from 1 in
``request_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, broadcast, col, count, lit, lower

from caregrid.coverage.listings import (
    LIMIT_COLUMNS,
    RESTRICTION_COLUMNS,
    build_listings_for_drugs,
)
from caregrid.operators.conditions import explode_predicate_matches
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.rows import top_n_per_group

MIN_SUGGESTION_LENGTH = 2


@dataclass(frozen=True)
class DrugSearch:
    """A drug index search by name substring or ID prefix, with optional facet filters."""

    query: str = ""
    brand_generic: str | None = None
    excluded_somewhere: bool = False
    selected: bool = False

    def predicate(self) -> Column:
        """Build the filter condition for matching drugs."""
        condition = _contains_query("drug_name", self.query) | col("rxcui").startswith(
            _normalize_query(self.query)
        )
        if self.brand_generic is not None:
            condition &= col("brand_generic") == self.brand_generic
        if self.excluded_somewhere:
            condition &= col("excl_plans") > 0
        if self.selected:
            condition &= col("selected")
        return condition


@dataclass(frozen=True)
class PlanSearch:
    """A search by plan or sponsor name substring or plan key prefix, with optional facet filters."""

    query: str = ""
    plan_type: str | None = None
    snp: str | None = None
    state: str | None = None

    def predicate(self) -> Column:
        """Build the filter condition for matching plans."""
        condition = (
            _contains_query("plan_name", self.query)
            | _contains_query("contract_name", self.query)
            | lower("plan_key").startswith(_normalize_query(self.query))
        )
        if self.plan_type is not None:
            condition &= col("plan_type") == self.plan_type
        if self.snp is not None:
            condition &= col("snp") == self.snp
        if self.state is not None:
            condition &= array_contains("states", self.state)
        return condition


def search(index: DataFrame, requests: Sequence[DrugSearch | PlanSearch]) -> DataFrame:
    """Return the rows that match each request, with the request's match count in ``n_matches``."""
    predicates = [request.predicate() for request in requests]
    matches = materialize(explode_predicate_matches(index, predicates, "request_no"))
    match_counts = matches.groupBy("request_no").agg(count("*").alias("n_matches"))
    # Safe to broadcast: there is at most one row per request, regardless of index size.
    return matches.join(broadcast(match_counts), "request_no")


def match_plans_by_name(plans: DataFrame, queries: Sequence[str]) -> DataFrame:
    """Return the plans whose name contains each query. Queries under two characters never match."""
    predicates = [
        _contains_query("plan_name", query)
        & lit(len(_normalize_query(query)) >= MIN_SUGGESTION_LENGTH)
        for query in queries
    ]
    return explode_predicate_matches(
        plans.select("plan_key", "plan_name"), predicates, "request_no"
    )


def get_plan_suggestions(
    candidates: DataFrame, selected_plans: DataFrame, size: int = 10
) -> DataFrame:
    """Return the first ``size`` unselected :func:`match_plans_by_name` results per request."""
    unselected_df = candidates.join(
        selected_plans, ["request_no", "plan_key"], "left_anti"
    )
    suggestions = top_n_per_group(
        unselected_df, ["request_no"], ["plan_key"], size, "row_no"
    )
    return suggestions.select("request_no", "row_no", "plan_key", "plan_name")


def browse_formularies(
    plans: DataFrame, products: DataFrame, drug_names: DataFrame, query: str
) -> DataFrame:
    """Return each plan's listings for the matching drugs, with its match count in ``n_matches``.

    Only the matching drugs' products are aggregated, once per formulary rather than per plan.
    """
    matched_drugs = materialize(
        drug_names.filter(DrugSearch(query).predicate()).select("rxcui", "drug_name")
    )
    listings = build_listings_for_drugs(matched_drugs, products)
    detail_cols = ("drug_name", "tier", *RESTRICTION_COLUMNS, *LIMIT_COLUMNS)
    matches = materialize(
        listings.join(matched_drugs, "rxcui").select(
            "formulary_id", "rxcui", *detail_cols
        )
    )
    match_counts = matches.groupBy("formulary_id").agg(count("*").alias("n_matches"))
    plan_listings = lookup(
        plans, matches.join(match_counts, "formulary_id"), "formulary_id", "inner"
    )
    return plan_listings.select(
        "plan_key", "rxcui", "formulary_id", *detail_cols, "n_matches"
    )


def _normalize_query(query: str) -> str:
    return query.strip(" ").lower()


def _contains_query(column: str, query: str) -> Column:
    return lower(column).contains(_normalize_query(query))
