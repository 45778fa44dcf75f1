"""Predefined nationwide access queries over the raw tables in a landing zone folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from caregrid.access import (
    coverage_gaps,
    geography,
    peers,
    policy,
    population,
    scorecards,
    screen,
    services,
    sites,
    travel,
)
from caregrid.access.model import AccessModel
from caregrid.coverage.model import CoverageModel
from caregrid.operators.conditions import Condition, all_of, explode_predicate_matches
from caregrid.sources.tables import LandedTables

# Example defaults, used when the caller provides no states or conditions.
PAYMENT_STATES = ("AL", "AZ", "LA", "NC", "TX")
CLINICIAN_FILTERS = (
    [Condition("pri_spec", "LIKE", "OPHTHALMOLOGY")],
    [
        Condition("pri_spec", "contains", "OPHTHALMOLOGY"),
        Condition("state_code", "=", "TX"),
    ],
    [Condition("pri_spec", "LIKE", "OP%Y"), Condition("zip_code", "LIKE", "_____")],
)


def _create_model(spark: SparkSession, folder: str) -> AccessModel:
    return AccessModel(spark, LandedTables(spark, folder))


def _read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return LandedTables(spark, folder).read(name)


def clean_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned county gazetteer with each county's contractor jurisdiction."""
    return _create_model(spark, folder).counties


def clean_metro_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crosswalk from counties to metropolitan or micropolitan areas."""
    return _create_model(spark, folder).metro_areas


def assign_units(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each county to a market unit: its metropolitan area or the county itself."""
    return _create_model(spark, folder).county_units


def largest_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Map each ZCTA to a county and unit by largest land overlap."""
    return _create_model(spark, folder).zip_units


def population_from_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total and 65+ population for each row of the stored age-band responses."""
    return population.population_from_age_bands(_read_raw_table(spark, folder, "pages"))


def population_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's total and 65+ population for the latest year of the estimates."""
    return population.get_latest_population_estimates(
        _read_raw_table(spark, folder, "estimates")
    )


def population_by_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Return county populations from the latest age-band response, falling back to estimates."""
    return _create_model(spark, folder).population


def clean_vulnerability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Social Vulnerability Index for each county that has one."""
    return _create_model(spark, folder).vulnerability


def clean_rurality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the Rural-Urban Continuum Code for each county that has one."""
    return _create_model(spark, folder).rurality


def enrollment_penetration(spark: SparkSession, folder: str) -> DataFrame:
    """Return county beneficiaries and Medicare Advantage penetration for the latest full year."""
    return _create_model(spark, folder).enrollment


def provider_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return one practice address per ophthalmologist."""
    return _create_model(spark, folder).roster


def providers_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """Count ophthalmologists per county, omitting counties with none."""
    return _create_model(spark, folder).county_providers


def condition_filter(
    spark: SparkSession,
    folder: str,
    lists: Sequence[Sequence[Condition]] = CLINICIAN_FILTERS,
) -> DataFrame:
    """Return the clinician rows matching each list of conditions, tagged with ``list_no``."""
    return explode_predicate_matches(
        _read_raw_table(spark, folder, "clinicians"),
        list(map(all_of, lists)),
        "list_no",
    )


def county_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return each county's population, SVI, RUCC, enrollment and ophthalmologist count."""
    return _create_model(spark, folder).county_metrics


def unit_rollup(
    spark: SparkSession, folder: str, excluded_state: str | None = screen.EXCLUDED_STATE
) -> DataFrame:
    """Aggregate county metrics to market units, omitting the excluded state."""
    model = AccessModel(spark, LandedTables(spark, folder), excluded_state).pin(
        "county_units"
    )
    screen.report_excluded_state(model.county_units, excluded_state)
    return model.units


def county_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Return every county with its unit, its metrics and its unit's screen score."""
    return (
        _create_model(spark, folder).pin("county_units", "county_metrics").county_screen
    )


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct states served by any plan and those of the selected units."""
    plans = CoverageModel(spark, LandedTables(spark, folder)).plans_with_states
    selection = screen.select_units(_create_model(spark, folder).scores)
    tables = {
        "plans": plans,
        "selection": selection.withColumn("states", screen.states_as_array()),
    }
    return geography.count_rows_by_state(tables)


def attributed_services(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed eye-care billing records, attributed to units by ZIP code."""
    return _create_model(spark, folder).services


def utilization_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return injection and imaging volumes, injector count and biosimilar share per unit."""
    model = _create_model(spark, folder)
    return services.with_utilization(model.units, model.services).select(
        "unit_id",
        "inj_services",
        "imaging_services",
        "injectors",
        "inj_per_1k_benes",
        "biosimilar_share_pct",
    )


def unit_drug_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service volume of each eye drug per unit."""
    return services.compute_drug_mix(_create_model(spark, folder).services)


def top_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 providers in each unit by eye-care service volume."""
    return services.get_top_providers(_create_model(spark, folder).services)


def provider_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each provider's exact national and in-state percentile by volume."""
    return services.compute_provider_percentiles(
        _read_raw_table(spark, folder, "services")
    )


def volume_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact percentile of each observed service volume per billing code."""
    return services.compute_volume_benchmarks(
        _read_raw_table(spark, folder, "services")
    )


def approx_service_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile payment per billing code."""
    return services.compute_payment_quantiles(
        _read_raw_table(spark, folder, "services")
    )


def participating_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites in the drug discount program, with their unit where matched."""
    return _create_model(spark, folder).entities


def merge_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active studies, deduplicated across all condition searches."""
    n_locations = size("locations").cast("long").alias("n_locations")
    studies = _create_model(spark, folder).studies
    return studies.select(
        "nct_id", "page_id", "overall_status", "title", n_locations, "n_copies"
    )


def trial_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the US sites of active studies, with their unit where matched."""
    return _create_model(spark, folder).trial_sites


def site_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return entity and trial counts and the share of hospital-affiliated injectors per unit."""
    model = _create_model(spark, folder).pin("zip_units", "units")
    return sites.with_site_facts(
        model.units.select("unit_id"),
        model.services,
        model.entities,
        model.trial_sites,
        model.affiliations,
    )


def affiliation_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Group providers into networks, the connected components formed by shared facilities."""
    return sites.build_care_networks(_create_model(spark, folder).affiliations)


def policy_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coverage-policy articles linked to an eye-care billing code."""
    return _create_model(spark, folder).articles


def policy_summary(
    spark: SparkSession, folder: str, anchor: str = policy.ANCHOR_ARTICLE
) -> DataFrame:
    """Return the policy metrics and score shared by all units."""
    return policy.policy_summary(_create_model(spark, folder).articles, anchor)


def national_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank every unit nationally, and count its recommended actions."""
    model = _create_model(spark, folder).pin("zip_units", "units")
    return scorecards.rank_scorecards(
        scorecards.build_scorecards(model.units, model.details)
    )


def unit_peer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster units into at most eight peer groups with similar need and supply."""
    return peers.assign_peer_groups(_create_model(spark, folder).scores)


def unit_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unit's screen score with the drug coverage metrics of its plans."""
    access = _create_model(spark, folder).pin("county_units")
    coverage = CoverageModel(spark, LandedTables(spark, folder))
    return coverage_gaps.compute_unit_coverage_gaps(
        access.scores,
        access.county_units,
        coverage.plans_by_county,
        coverage.plans,
        coverage.products,
    )


def care_distance(
    spark: SparkSession,
    folder: str,
    reach_km: float = travel.DEFAULT_RADIUS_KM,
    excluded_state: str | None = screen.EXCLUDED_STATE,
) -> DataFrame:
    """Compute each county's distance to the nearest injector, trial and entity.

    Also counts the sites within ``reach_km``.
    """
    model = _create_model(spark, folder).pin("counties", "zip_counties")
    sources = model.services, model.trial_sites, model.entities
    care_sites = travel.build_care_sites(*sources, model.zip_counties)
    return travel.compute_care_distance(
        model.counties, care_sites, reach_km, excluded_state
    )
