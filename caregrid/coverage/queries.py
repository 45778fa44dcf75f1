"""Predefined coverage queries over the raw tables in a landing zone folder.

Queries that publish documents write them to a new folder on shared storage, then read them
back to build the result.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, count

from caregrid.coverage import (
    changes,
    comparison,
    costs,
    counties,
    documents,
    drugs,
    finder,
    listings,
    molecules,
    plans,
    prior_auth,
    reach,
    search,
)
from caregrid.coverage.model import CoverageModel
from caregrid.coverage.search import DrugSearch, PlanSearch
from caregrid.operators import paging
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.lineage import materialize, new_scratch_folder
from caregrid.operators.quality import CheckResult, enforce_checks
from caregrid.operators.rows import union_all
from caregrid.sources.store import JsonStore
from caregrid.sources.tables import LandedTables

log = logging.getLogger(__name__)

# Example searches used when the caller passes no requests.
DRUG_SEARCHES = (
    DrugSearch(" UMAB "),
    DrugSearch("72", brand_generic="generic"),
    DrugSearch("ÉA]", brand_generic="brand"),
    DrugSearch(excluded_somewhere=True),
    DrugSearch("mg", selected=True),
)
PLAN_SEARCHES = (
    PlanSearch(" GOLD "),
    PlanSearch("COMPAÑÍA", plan_type="MA"),
    PlanSearch("s0"),
    PlanSearch(snp="2", state="VA"),
)


def _create_model(spark: SparkSession, folder: str) -> CoverageModel:
    return CoverageModel(spark, LandedTables(spark, folder))


def _publish_documents(model: CoverageModel, *doc_types: str) -> JsonStore:
    store = JsonStore(model.spark, new_scratch_folder(model.spark, "documents"))
    builders = {
        "drug": model.drug_documents,
        "plan": model.plan_documents,
        "formulary": model.formulary_documents,
    }

    def write(doc_type: str) -> None:
        store.write_documents(documents.DOCUMENT_SETS[doc_type], builders[doc_type]())

    run_concurrently(model.spark, *(partial(write, doc_type) for doc_type in doc_types))
    store.release([documents.DOCUMENT_SETS[doc_type] for doc_type in doc_types])
    return store


def plan_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan dimension, with one typed row per plan."""
    return _create_model(spark, folder).plans


def plan_service_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the county codes that each plan serves, with regions expanded."""
    return _create_model(spark, folder).service_area


def plan_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan with its index, formulary statistics, exclusion count and served states."""
    index_df = _create_model(spark, folder).plan_index
    return index_df.withColumn("states", array_join("states", ","))


def formulary_drug(spark: SparkSession, folder: str) -> DataFrame:
    """Return one listing per formulary and drug, with tier, restrictions and quantity limit."""
    return _create_model(spark, folder).listings


def drug_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drug dimension, with counts of the formularies that list and restrict each drug."""
    return _create_model(spark, folder).drugs


def formulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each formulary's index, drug count and restriction rates."""
    return _create_model(spark, folder).formulary_stats


def drug_tier_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count formularies per drug and tier."""
    return listings.compute_tier_histogram(_create_model(spark, folder).listings)


def drug_formularies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's formularies by tier, with restrictions, plan counts and sponsors."""
    model = _create_model(spark, folder).pin("listings")
    return listings.build_drug_formularies(model.listings, model.plans)


def status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each drug's status vector, with one character per formulary."""
    return _create_model(spark, folder).status_matrix


def resolve_drug_names(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the preferred name and brand or generic class of every drug in the plan files."""
    return _create_model(spark, folder).drug_names


def named_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed drug exclusions, enriched with drug and plan names."""
    return _create_model(spark, folder).exclusions


def named_indications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drugs that plans cover only for a specific indication, enriched with names."""
    return _create_model(spark, folder).indications


def drug_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each listed or excluded drug with coverage, restriction rates and excluding plans."""
    return _create_model(spark, folder).drug_index


def selected_drugs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the drugs selected for price negotiation, with their formulary counts."""
    model = _create_model(spark, folder)
    return drugs.get_selected_drugs(
        listings.drug_dim(model.selected_listings), model.best_names
    )


def brand_generic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each molecule's generic and brand coverage, and how often only one is listed."""
    model = _create_model(spark, folder)
    keys = listings.extract_product_keys(model.raw("products"))
    drug_ids = drugs.drug_universe(
        keys.drugs, model.raw("exclusions"), model.raw("indications")
    )
    drug_names = drugs.with_drug_names(drug_ids, model.best_names)
    return molecules.compute_brand_generic_coverage(
        drug_names, model.raw("products"), keys.formularies
    )


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize every place, plan and provider name for matching."""
    source = LandedTables(spark, folder)
    name_columns = {
        "geo_locator": "county",
        "area_files": "county_name",
        "plan_info": "plan_name",
        "provider_services": "rndrng_prvdr_last_org_name",
    }
    names = union_all(
        source.table(table, [column]).toDF("raw_name")
        for table, column in name_columns.items()
    )
    return counties.with_normalized_names(names.dropna().distinct(), "raw_name")


def county_name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Map the county codes in the plan files to census counties, matching on state and name."""
    return _create_model(spark, folder).crosswalk


def county_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each census county with the indices of the plans that serve it."""
    model = _create_model(spark, folder).pin("crosswalk", "plan_order")
    log.info(
        "%d county codes have no census county",
        counties.count_unmapped(model.crosswalk),
    )
    return counties.build_county_plan_index(
        model.counties, model.plans_by_county, model.plan_order
    )


def county_coverage(
    spark: SparkSession,
    folder: str,
    plan_types: Sequence[str] = reach.MARKET_PLAN_TYPES,
    only_drugs: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the share of plans with any and with unrestricted coverage, per drug and county."""
    model = _create_model(spark, folder)
    return reach.county_coverage(
        model.products, model.plans, model.plans_by_county, plan_types, only_drugs
    )


def approx_drug_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the plans, contracts and county codes that offer each drug.

    Callers should only rely on the two ``approx`` columns being accurate to within 5%.
    """
    model = _create_model(spark, folder)
    return reach.compute_drug_reach(
        model.products, model.plans, model.service_area
    ).withColumnsRenamed(
        {"n_contracts": "approx_contracts", "n_counties": "approx_counties"}
    )


def search_drugs(
    spark: SparkSession, folder: str, requests: Sequence[DrugSearch] = DRUG_SEARCHES
) -> DataFrame:
    """Search drugs by name or ID, with optional facet filters."""
    return search.search(_create_model(spark, folder).drug_index, requests).select(
        "request_no", "rxcui", "drug_name", "cov_pct", "excl_plans", "n_matches"
    )


def search_plans(
    spark: SparkSession, folder: str, requests: Sequence[PlanSearch] = PLAN_SEARCHES
) -> DataFrame:
    """Search plans by name, sponsor or key, with optional facet filters."""
    return search.search(
        _create_model(spark, folder).plans_with_states, requests
    ).select(
        "request_no", "plan_key", "plan_name", "contract_name", "plan_type", "n_matches"
    )


def suggest_plans(
    spark: SparkSession, folder: str, typed: Sequence[str] = (" Gold ", "ÉLITE", " g ")
) -> DataFrame:
    """Return up to ten typeahead suggestions per query, treating its first match as selected."""
    candidates = materialize(
        search.match_plans_by_name(_create_model(spark, folder).plans, typed)
    )
    selected_plans = candidates.groupBy("request_no").agg(
        F.min("plan_key").alias("plan_key")
    )
    return search.get_plan_suggestions(candidates, selected_plans)


def plan_formulary_browse(
    spark: SparkSession, folder: str, query: str = " UMAB 100 mg "
) -> DataFrame:
    """Return each plan's tier, restrictions and limits for the drugs that match a query."""
    model = _create_model(spark, folder)
    products = model.raw("products")
    drug_names = drugs.with_drug_names(drugs.drug_universe(products), model.best_names)
    return search.browse_formularies(model.plans, products, drug_names, query)


def sort_blanks_last(spark: SparkSession, folder: str) -> DataFrame:
    """Rank plans by name (ascending and descending) and by descending premium, with nulls last."""
    plans_df = _create_model(spark, folder).plans.select(
        "plan_key", "plan_name", "premium"
    )
    sort_orders = {
        "name_asc_no": paging.nulls_last("name_key"),
        "name_desc_no": paging.nulls_last("name_key", descending=True),
        "premium_desc_no": paging.nulls_last("premium", descending=True),
    }
    keyed_df = plans_df.withColumn("name_key", paging.name_sort_key("plan_name"))
    return paging.with_sort_positions(keyed_df, "plan_key", sort_orders).drop(
        "name_key"
    )


def paginate_plans(
    spark: SparkSession,
    folder: str,
    requested: Sequence[int] = (-1, 3, 1_000_000_000),
    page_size: int = 50,
) -> DataFrame:
    """Paginate plans by descending premium, clamping page numbers to the valid range."""
    premiums = _create_model(spark, folder).plans.select("plan_key", "premium")
    order_by = [paging.nulls_last("premium", descending=True), "plan_key"]
    return paging.paginate(premiums, order_by, requested, page_size).select(
        "requested_page",
        "row_no",
        "page_no",
        "plan_key",
        "premium",
        "n_rows",
        "n_pages",
    )


def cost_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unsuppressed plan's cost sharing by phase, tier, supply and pharmacy channel."""
    model = _create_model(spark, folder)
    return costs.build_cost_schedule(model.raw("costs"), model.plans)


def insulin_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unsuppressed plan's insulin cost sharing by pharmacy channel."""
    model = _create_model(spark, folder)
    return costs.build_insulin_schedule(model.raw("insulin"), model.plans)


def selected_drug_cost_sharing(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage, tier and 30-day retail cost per plan and drug selected for negotiation."""
    model = _create_model(spark, folder).pin("selected_ids")
    return costs.compute_drug_cost_sharing(
        model.plans,
        model.selected_ids,
        model.selected_listings,
        model.formularies,
        model.raw("costs"),
    )


def plan_finder(
    spark: SparkSession,
    folder: str,
    baskets: Mapping[str, Sequence[str]] | None = None,
    size: int = finder.SHORTLIST_SIZE,
) -> DataFrame:
    """Find the plans that best cover each drug basket in each county.

    ``baskets`` maps basket names to drug IDs; it defaults to negotiated drugs and eye drops.
    """
    model = _create_model(spark, folder).pin("plans")
    if baskets is None:
        basket_drugs = finder.build_standard_baskets(
            model.selected_ids, model.best_names
        )
    else:
        basket_rows = [
            (name, rxcui) for name, drug_ids in baskets.items() for rxcui in drug_ids
        ]
        basket_drugs = spark.createDataFrame(basket_rows, "basket string, rxcui string")
    return finder.find_best_plans(
        basket_drugs,
        model.raw("products"),
        model.plans,
        model.plans_by_county,
        model.raw("costs"),
        size,
    )


def formulary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect changes to each product's tier or restrictions between formulary versions."""
    model = _create_model(spark, folder)
    return changes.detect_formulary_changes(model.raw("products"), model.plans)


def compare_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Compare up to four of each contract's cheapest plans side by side on nine metrics."""
    model = _create_model(spark, folder)
    cheapest_plans = comparison.select_cheapest_plans(model.plans)
    return comparison.pivot_comparison(
        plans.plan_stats(cheapest_plans, model.formulary_stats, model.raw("exclusions"))
    )


def compare_chosen_plans(
    spark: SparkSession, folder: str, plan_keys: Sequence[str] | None = None
) -> DataFrame:
    """Compare user-selected plans, or ``plan_keys``, on metrics, tier costs and shared exclusions."""
    model = _create_model(spark, folder)
    selections = model.raw("plan_picks")
    if plan_keys is not None:
        selections = spark.createDataFrame([(1, list(plan_keys))], selections.schema)
    exclusions = model.raw("exclusions")
    selected_plans = comparison.select_user_picked_plans(model.plans, selections)
    plan_stats = materialize(
        plans.plan_stats(selected_plans, model.formulary_stats, exclusions)
    )
    dropped_df = selections.join(plan_stats, "comparison_id", "left_anti")
    n_dropped, first_dropped_id = dropped_df.agg(
        count("*"), F.min("comparison_id")
    ).first()
    detail = f"{n_dropped:,} have fewer than two known plans; the first is {first_dropped_id}"
    enforce_checks([CheckResult("comparisons", n_dropped == 0, detail)], strict=False)
    return comparison.build_full_comparison(plan_stats, model.raw("costs"), exclusions)


def compare_tier_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30-day retail cost per tier for each contract's cheapest plans."""
    model = _create_model(spark, folder)
    cheapest_plans = materialize(comparison.select_cheapest_plans(model.plans))
    return comparison.get_tier_costs(cheapest_plans, model.raw("costs"))


def shared_exclusions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the drugs excluded by all, and by any, of each contract's cheapest plans."""
    model = _create_model(spark, folder)
    cheapest_plans = materialize(comparison.select_cheapest_plans(model.plans))
    return comparison.count_shared_exclusions(cheapest_plans, model.raw("exclusions"))


def _predict_prior_auth(spark: SparkSession, folder: str) -> DataFrame:
    model = _create_model(spark, folder).pin("listings", "formulary_order")
    stats = listings.formulary_stats(model.listings, model.formulary_order)
    return prior_auth.predict_prior_auth(model.listings, stats)


def prior_auth_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each listing's prior authorization probability, holding out every fifth formulary."""
    predictions = _predict_prior_auth(spark, folder)
    metrics = prior_auth.evaluate_holdout(predictions)
    log.info(
        "held-out squared error: model %s, baseline %s", metrics.model, metrics.baseline
    )
    return predictions.drop("baseline")


def formulary_strictness(spark: SparkSession, folder: str) -> DataFrame:
    """Score each formulary's prior authorization count against the prediction for its drug list."""
    return prior_auth.compute_formulary_strictness(_predict_prior_auth(spark, folder))


def drug_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a JSON document per drug and read the documents back as one row per entry."""
    model = (
        _create_model(spark, folder)
        .pin("listings", "best_names", "formularies")
        .pin("exclusions")
    )
    return documents.flatten_drug_documents(
        _publish_documents(model, "drug").read("drugs")
    )


def plan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a JSON document per plan and read back control totals (array sizes and sums)."""
    model = _create_model(spark, folder).pin("plans", "best_names")
    return documents.compute_plan_control_totals(
        _publish_documents(model, "plan").read("plans")
    )


def formulary_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a JSON document per formulary and read back its listings in stored order."""
    model = _create_model(spark, folder).pin("listings", "best_names", "formularies")
    return documents.flatten_formulary_documents(
        _publish_documents(model, "formulary").read("formularies")
    )
