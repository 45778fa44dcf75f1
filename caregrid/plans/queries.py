"""Query entry points that run builds and audits over raw tables in a landing zone.

Each build query runs the pipeline through its target stage in a new folder on shared storage, and
returns that stage's output or a summary of it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.access import counties, scorecards
from caregrid.access.model import AccessModel
from caregrid.coverage.model import CoverageModel
from caregrid.coverage.plans import FORMULARY_METRICS
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.lineage import new_scratch_folder
from caregrid.operators.quality import enforce_report, unique_key_report
from caregrid.operators.rows import union_all
from caregrid.plans.access_build import AccessBuild
from caregrid.plans.access_build import STAGES as ACCESS_STAGES
from caregrid.plans.delivery_gate import check_delivery
from caregrid.plans.page_load import load_pages
from caregrid.plans.stages import create_stores
from caregrid.sources.store import TableStore
from caregrid.sources.tables import LandedTables


def _run_access_build(spark: SparkSession, folder: str, last_stage: str) -> AccessBuild:
    work, site = create_stores(spark, new_scratch_folder(spark, "access"))
    build = AccessBuild(LandedTables(spark, folder), work, site)
    for stage in ACCESS_STAGES[: ACCESS_STAGES.index(last_stage) + 1]:
        build.run(stage)
    return build


def access_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Write the national screen and return every unit's metrics and score."""
    return _run_access_build(spark, folder, "screen").work.read("unit_scores")


def access_select(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the shortlist of ten diverse, high-scoring units."""
    selection = _run_access_build(spark, folder, "select").decisions.read("selection")
    return selection.select(
        "pick_no", "unit_id", "unit_type", "states", "mac", "screen_score", "quotas_met"
    )


def access_score(spark: SparkSession, folder: str) -> DataFrame:
    """Write the selected units' scorecards and return their key metrics and all scores."""
    build = _run_access_build(spark, folder, "score")
    return build.work.read("scorecards").select(
        "unit_id",
        "injectors",
        "inj_per_1k_benes",
        "biosimilar_share_pct",
        "n_entities",
        "hospital_share",
        "trial_count",
        *scorecards.DIMENSIONS,
        "composite",
    )


def access_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the actions triggered by the scorecards and return one row per unit and rule."""
    build = _run_access_build(spark, folder, "actions")
    return scorecards.flatten_actions(build.decisions.read("actions"))


def access_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four access artifacts and return the county map."""
    return _run_access_build(spark, folder, "export").site.read("map")


def api_pages_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load saved API pages by dataset and return each page's status and record count."""
    store = TableStore(spark, new_scratch_folder(spark, "pages"))
    return load_pages(LandedTables(spark, folder).read("pages"), store)


def check_unique_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Check key uniqueness for products, costs, clinicians and mapped counties."""
    model = CoverageModel(spark, LandedTables(spark, folder)).pin("crosswalk")
    cost_key = [
        "contract_id",
        "plan_id",
        "segment_id",
        "coverage_level",
        "tier",
        "days_supply",
    ]
    reports = [
        unique_key_report(
            "listings", model.raw("products"), ["formulary_id", "rxcui", "ndc"]
        ),
        unique_key_report("costs", model.raw("costs"), cost_key),
        unique_key_report("clinicians", model.raw("clinicians"), ["npi"]),
        unique_key_report("crosswalk", model.crosswalk, ["fips"]),
    ]
    return enforce_report(union_all(reports), strict)


def source_quality_gate(
    spark: SparkSession,
    folder: str,
    ceilings: Mapping[str, float] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report blank-value and unmatched-key rates per column for the plan and provider sources."""
    return check_delivery(LandedTables(spark, folder), ceilings, strict)
