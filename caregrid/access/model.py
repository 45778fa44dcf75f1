"""Data model that derives the access tables from the raw inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caregrid.access import (
    counties,
    geography,
    policy,
    population,
    screen,
    services,
    sites,
    trials,
)
from caregrid.access.scorecards import ScorecardInputs
from caregrid.operators.model import Model
from caregrid.sources.pages import records
from caregrid.sources.schemas import InputSource


class AccessModel(Model):
    """Nationwide access tables, derived lazily without running a build.

    Each property only declares a table's dependencies; see the function it calls for details.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: InputSource,
        excluded_state: str | None = screen.EXCLUDED_STATE,
    ) -> None:
        super().__init__(spark)
        self.raw = inputs.read
        self.excluded_state = excluded_state

    @cached_property
    def counties(self) -> DataFrame:
        return geography.clean_counties(self.raw("gazetteer"))

    @cached_property
    def metro_areas(self) -> DataFrame:
        return geography.clean_metro_crosswalk(self.raw("metro"))

    @cached_property
    def county_units(self) -> DataFrame:
        return geography.assign_units(self.counties, self.metro_areas)

    @cached_property
    def zip_counties(self) -> DataFrame:
        return geography.map_zctas_to_counties(self.raw("overlap"))

    @cached_property
    def zip_units(self) -> DataFrame:
        return geography.zip_units(self.zip_counties, self.county_units)

    @cached_property
    def population(self) -> DataFrame:
        return population.resolve_county_population(
            self.raw("pages"), self.raw("estimates")
        )

    @cached_property
    def vulnerability(self) -> DataFrame:
        return counties.clean_svi(self.raw("svi"))

    @cached_property
    def rurality(self) -> DataFrame:
        return counties.clean_rucc(self.raw("rucc"))

    @cached_property
    def enrollment(self) -> DataFrame:
        return counties.compute_enrollment_penetration(self.raw("enrollment"))

    @cached_property
    def roster(self) -> DataFrame:
        return counties.provider_roster(self.raw("clinicians"))

    @cached_property
    def county_providers(self) -> DataFrame:
        return counties.count_providers_per_county(self.roster, self.zip_counties)

    @cached_property
    def county_metrics(self) -> DataFrame:
        return counties.county_metrics(
            self.population,
            self.vulnerability,
            self.rurality,
            self.enrollment,
            self.county_providers,
        )

    @cached_property
    def units(self) -> DataFrame:
        return screen.aggregate_to_units(
            self.county_units, self.county_metrics, self.rurality, self.excluded_state
        )

    @cached_property
    def scores(self) -> DataFrame:
        return screen.compute_screen_scores(self.units)

    @cached_property
    def county_screen(self) -> DataFrame:
        return screen.county_screen(
            self.county_units, self.county_metrics, self.scores, self.excluded_state
        )

    @cached_property
    def services(self) -> DataFrame:
        return services.attributed_services(self.raw("services"), self.zip_units)

    @cached_property
    def entities(self) -> DataFrame:
        entities = sites.filter_participating_entities(self.raw("entities"), "line_no")
        return geography.with_unit_id(entities, self.zip_units, keep_unplaced=True)

    @cached_property
    def studies(self) -> DataFrame:
        return trials.merge_studies(self.raw("pages"))

    @cached_property
    def trial_sites(self) -> DataFrame:
        us_sites = trials.trial_sites(self.studies).drop("page_id")
        return geography.with_unit_id(us_sites, self.zip_units, keep_unplaced=True)

    @cached_property
    def affiliations(self) -> DataFrame:
        return records(self.raw("pages"), "affiliations")

    @cached_property
    def articles(self) -> DataFrame:
        return policy.policy_articles(self.raw("articles"), self.raw("article_links"))

    @property
    def details(self) -> ScorecardInputs:
        return ScorecardInputs(
            self.services,
            self.entities,
            self.trial_sites,
            self.affiliations,
            self.articles,
        )
