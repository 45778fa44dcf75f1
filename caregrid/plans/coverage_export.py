"""Final stage of the coverage build: export the persisted tables as eight JSON artifacts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from caregrid.coverage import counties, documents, drugs, overview, plans
from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.lineage import materialize
from caregrid.operators.quality import (
    enforce_checks,
    collect_check_results,
    unique_key_report,
)
from caregrid.plans.stages import StageReport
from caregrid.sources.store import JsonStore, TableStore

ARTIFACTS = (
    "drugs_index",
    "plans_index",
    "geo",
    "drugs",
    "plans",
    "formularies",
    "overview",
    "meta",
)


class CoverageExport:
    """Coverage exporter. Opens all inputs up front, so nothing is published if one is missing."""

    def __init__(
        self, work: TableStore, read_raw: Callable[[str], DataFrame], site: JsonStore
    ) -> None:
        self.site = site
        self.names = work.read("drug_names")
        self.crosswalk = work.read("county_crosswalk")
        self.plans = work.read("plan_stats")
        self.area = work.read("plan_service_area")
        self.listings = work.read("formulary_drug")
        self.drugs = work.read("drug_dim")
        self.order = work.read("formulary_order")
        self.matrix = work.read("status_matrix")
        self.locator = read_raw("locator")
        self.costs = read_raw("costs")
        self.insulin = read_raw("insulin")
        self.exclusions = read_raw("exclusions")
        self.indications = drugs.enrich_indications(read_raw("indications"), self.names)

    def publish(self, vintage: str | None, contract_year: int | None) -> StageReport:
        """Write all artifacts concurrently, then publish the release that references them."""
        spark = self.site.spark
        census_counties, enriched_exclusions, n_unmapped = run_concurrently(
            spark,
            self._checked_counties,
            lambda: materialize(
                drugs.enrich_exclusions(self.exclusions, self.names, self.plans)
            ),
            lambda: counties.count_unmapped(self.crosswalk),
        )
        run_concurrently(
            spark,
            partial(self._publish_drugs, enriched_exclusions),
            self._publish_formularies,
            partial(self._publish_plans, enriched_exclusions),
            partial(self._publish_plan_lists, census_counties),
            partial(self._publish_summaries, vintage, contract_year),
        )
        return {
            "rows": self.site.release(ARTIFACTS),
            "n_unmapped_county_codes": n_unmapped,
        }

    def _checked_counties(self) -> DataFrame:
        census_counties = materialize(
            counties.get_census_counties(self.crosswalk, self.locator)
        )
        enforce_checks(
            collect_check_results(
                unique_key_report("county file", census_counties, ["fips"])
            ),
            strict=True,
        )
        return census_counties

    def _publish_drugs(self, enriched_exclusions: DataFrame) -> None:
        index = drugs.drug_index(self.drugs, self.order, self.exclusions, self.names)
        self.site.write("drugs_index", index)
        drug_docs = documents.drug_documents(
            index,
            self.matrix,
            self.order,
            self.listings,
            enriched_exclusions,
            self.indications,
        )
        self.site.write_documents("drugs", drug_docs)

    def _publish_formularies(self) -> None:
        formulary_docs = documents.formulary_documents(
            self.order, self.listings, self.names
        )
        self.site.write_documents("formularies", formulary_docs)

    def _publish_plans(self, enriched_exclusions: DataFrame) -> None:
        plan_docs = documents.plan_documents(
            self.plans, self.costs, self.insulin, enriched_exclusions, self.indications
        )
        self.site.write_documents("plans", plan_docs)

    def _publish_plan_lists(self, census_counties: DataFrame) -> None:
        index = plans.plan_index(self.plans, self.area, self.crosswalk)
        self.site.write("plans_index", index)
        county_plans = counties.plans_by_county(self.area, self.crosswalk)
        self.site.write_documents(
            "geo",
            documents.build_county_documents(census_counties, county_plans, index),
        )

    def _publish_summaries(
        self, vintage: str | None, contract_year: int | None
    ) -> None:
        tables = self.plans, self.listings, self.order, self.drugs, self.exclusions
        metrics = materialize(overview.market_overview(*tables))
        selected = drugs.get_selected_drugs(self.drugs, self.names)
        self.site.write_documents(
            "overview", documents.build_overview_document(metrics, selected)
        )
        meta = documents.meta_document(metrics, self.order, vintage, contract_year)
        self.site.write_documents("meta", meta)
