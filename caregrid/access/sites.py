"""Sites of care: 340B covered entities, hospital affiliations and facility networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    upper,
    when,
)

from caregrid.access.services import get_injectors
from caregrid.functions.text import is_not_blank, zip5
from caregrid.operators.components import connected_components
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.rows import union_all
from caregrid.operators.skew import MAX_GROUP_ROWS


def filter_participating_entities(
    entities: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the entities in the 340B drug discount programme, retaining any ``extra_columns``."""
    return entities.filter(upper("participating") == "TRUE").select(
        *extra_columns,
        "entity_id",
        "entity_name",
        col("usps").alias("state_code"),
        zip5("zip_code").alias("zip5"),
    )


def get_hospital_providers(affiliations: DataFrame) -> DataFrame:
    """Return the distinct ``npi`` values of hospital-affiliated providers."""
    is_hospital = lower("facility_type").contains("hospital")
    return affiliations.filter(is_hospital).select("npi").distinct()


def with_site_counts(
    units: DataFrame, entities: DataFrame, trial_sites: DataFrame
) -> DataFrame:
    """Add each unit's entity row count and distinct trial count."""
    entity_rows = entities.select("unit_id", lit(True).alias("is_entity"))
    sites = union_all([entity_rows, trial_sites.select("unit_id", "nct_id")])
    counts = sites.groupBy("unit_id").agg(
        count("is_entity").alias("n_entities"),
        count_distinct("nct_id").alias("trial_count"),
    )
    return units.join(counts, "unit_id", "left").fillna(
        0, ["n_entities", "trial_count"]
    )


def with_site_facts(
    units: DataFrame,
    unit_services: DataFrame,
    entities: DataFrame,
    trial_sites: DataFrame,
    affiliations: DataFrame,
) -> DataFrame:
    """Add each unit's entity count, trial count and share of hospital-affiliated injectors."""
    affiliated = get_hospital_providers(affiliations).withColumn("is_tied", lit(True))
    share = (count("is_tied") / count("*")).alias("hospital_share")
    shares = (
        get_injectors(unit_services)
        .join(affiliated, "npi", "left")
        .groupBy("unit_id")
        .agg(share)
    )
    units_with_counts = with_site_counts(units, entities, trial_sites)
    return units_with_counts.join(shares, "unit_id", "left").fillna(0, "hospital_share")


def build_care_networks(
    affiliations: DataFrame, local_threshold: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Group providers into networks, the connected components formed by shared facilities.

    The network ID is the smallest ``npi`` in the component. Facilities are the graph's vertices,
    and each provider adds an edge from its smallest facility ID to each of its facilities. This
    needs one edge per affiliation, whereas linking providers directly would need one per pair of
    providers at a facility.
    """
    facility = when(is_not_blank("facility_id"), col("facility_id")).alias("vertex")
    provider_facilities = materialize(
        affiliations.filter(is_not_blank("npi")).select("npi", facility).distinct()
    )
    anchors = materialize(
        provider_facilities.groupBy("npi").agg(F.min("vertex").alias("home"))
    )
    edges = (
        lookup(provider_facilities.dropna(), anchors, "npi")
        .select("home", "vertex")
        .distinct()
        .toDF("a", "b")
    )
    components = connected_components(edges, local_threshold)

    members = lookup(anchors, components.withColumnRenamed("vertex", "home"), "home")
    networks = (
        members.groupBy("component")
        .agg(F.min("npi").alias("network_id"), count("*").alias("n_providers"))
        .join(
            components.groupBy("component").agg(count("*").alias("n_facilities")),
            "component",
        )
    )
    network_id = coalesce("network_id", "npi").alias("network_id")
    return (
        lookup(members, networks, "component")
        .select("npi", network_id, "n_providers", "n_facilities")
        .fillna({"n_providers": 1, "n_facilities": 0})
    )
