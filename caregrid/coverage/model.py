"""Dependency graph of the coverage tables, starting from the raw inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caregrid.coverage import counties, documents, drugs, listings, plans, status
from caregrid.operators.documents import Documents
from caregrid.operators.model import Model
from caregrid.sources.schemas import InputSource


class CoverageModel(Model):
    """Lazily derive any coverage table without running a build.

    Each property only declares a table's dependencies; see the function it calls for details.
    """

    large_tables = ("listings",)

    def __init__(self, spark: SparkSession, inputs: InputSource) -> None:
        super().__init__(spark)
        self.raw = inputs.read

    @cached_property
    def plans(self) -> DataFrame:
        return plans.plan_dim(self.raw("plan_info"))

    @cached_property
    def plan_order(self) -> DataFrame:
        return plans.plan_order(self.plans)

    @cached_property
    def service_area(self) -> DataFrame:
        return plans.service_area(self.raw("plan_info"), self.raw("locator"))

    @cached_property
    def plan_stats(self) -> DataFrame:
        return plans.plan_stats(
            self.plans, self.formulary_stats, self.raw("exclusions")
        )

    @cached_property
    def plans_with_states(self) -> DataFrame:
        return plans.with_states(self.plans, self.service_area, self.county_states)

    @cached_property
    def plan_index(self) -> DataFrame:
        return plans.plan_index(self.plan_stats, self.service_area, self.county_states)

    @cached_property
    def products(self) -> DataFrame:
        return listings.clean_products(self.raw("products"))

    @cached_property
    def listings(self) -> DataFrame:
        return listings.formulary_drug(self.raw("products"))

    @cached_property
    def listing_flags(self) -> DataFrame:
        return listings.listing_flags(self.raw("products"))

    @cached_property
    def formularies(self) -> DataFrame:
        return listings.formularies(self.raw("products"))

    @cached_property
    def formulary_order(self) -> DataFrame:
        return listings.formulary_order(self.formularies)

    @cached_property
    def formulary_stats(self) -> DataFrame:
        return listings.formulary_stats(self.listing_flags, self.formulary_order)

    @cached_property
    def status_matrix(self) -> DataFrame:
        return status.status_matrix(self.products, self.formulary_order)

    @cached_property
    def drugs(self) -> DataFrame:
        return listings.drug_dim(self.listings)

    @cached_property
    def selected_ids(self) -> DataFrame:
        return drugs.drug_universe(self.products.filter("selected"))

    @cached_property
    def selected_listings(self) -> DataFrame:
        return listings.build_listings_for_drugs(
            self.selected_ids, self.raw("products")
        )

    @cached_property
    def drug_universe(self) -> DataFrame:
        return drugs.drug_universe(*map(self.raw, drugs.DRUG_SOURCE_TABLES))

    @cached_property
    def best_names(self) -> DataFrame:
        return drugs.best_names(self.raw("vocabulary"))

    @cached_property
    def drug_names(self) -> DataFrame:
        return drugs.with_drug_names(self.drug_universe, self.best_names)

    @cached_property
    def drug_index(self) -> DataFrame:
        return drugs.drug_index(
            self.drugs, self.formularies, self.raw("exclusions"), self.best_names
        )

    @cached_property
    def exclusions(self) -> DataFrame:
        return drugs.enrich_exclusions(
            self.raw("exclusions"), self.best_names, self.plans
        )

    @cached_property
    def indications(self) -> DataFrame:
        return drugs.enrich_indications(self.raw("indications"), self.best_names)

    @cached_property
    def county_states(self) -> DataFrame:
        return counties.with_state_code(self.raw("locator"))

    @cached_property
    def crosswalk(self) -> DataFrame:
        return counties.build_county_crosswalk(self.raw("locator"), self.raw("census"))

    @cached_property
    def counties(self) -> DataFrame:
        return counties.get_census_counties(self.crosswalk, self.raw("locator"))

    @cached_property
    def plans_by_county(self) -> DataFrame:
        return counties.plans_by_county(self.service_area, self.crosswalk)

    def drug_documents(self) -> Documents:
        self.pin("drug_index", "status_matrix")
        return documents.drug_documents(
            self.drug_index,
            self.status_matrix,
            self.formulary_order,
            self.listings,
            self.exclusions,
            self.indications,
        )

    def plan_documents(self) -> Documents:
        return documents.plan_documents(
            self.plans,
            self.raw("costs"),
            self.raw("insulin"),
            self.exclusions,
            self.indications,
        )

    def formulary_documents(self) -> Documents:
        return documents.formulary_documents(
            self.formularies, self.listings, self.best_names
        )
