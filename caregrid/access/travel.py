"""Distance from each county to eye care, including sites in other counties and states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, sort_array

from caregrid.access.screen import EXCLUDED_STATE
from caregrid.codes import INJECTION_CODE
from caregrid.functions.columns import fill_null
from caregrid.operators.joins import enrich, lookup
from caregrid.operators.lineage import materialize
from caregrid.operators.proximity import find_nearest, find_pairs_within_radius
from caregrid.operators.rows import union_all

DEFAULT_RADIUS_KM = 100.0
# Maps each care kind to the ID column of its source table.
CARE_KIND_ID_COLUMNS = {"injector": "npi", "trial": "nct_id", "entity": "entity_id"}


def build_care_sites(
    services: DataFrame,
    trial_sites: DataFrame,
    entities: DataFrame,
    zip_counties: DataFrame,
) -> DataFrame:
    """Return the distinct ``care_kind``, ``site_id`` and county ``fips`` of all care sites."""
    sources = services.filter(col("hcpcs") == INJECTION_CODE), trial_sites, entities
    sites = union_all(
        df.select(lit(kind), id_column, "zip5").toDF("care_kind", "site_id", "zcta")
        for (kind, id_column), df in zip(CARE_KIND_ID_COLUMNS.items(), sources)
    )
    county_sites = enrich(sites, zip_counties.select("zcta", "fips"), "zcta", "inner")
    return county_sites.select("care_kind", "site_id", "fips").distinct()


def compute_care_distance(
    counties: DataFrame,
    sites: DataFrame,
    radius_km: float = DEFAULT_RADIUS_KM,
    excluded_state: str | None = EXCLUDED_STATE,
) -> DataFrame:
    """Per county and care kind, find the nearest county with a site and count site IDs in range.

    Counties with invalid coordinates or in ``excluded_state`` are dropped, along with their
    sites. A site with a null ID counts towards the distance, but not towards ``n_within``.
    """
    has_valid_coords = col("lat").between(-90, 90) & col("lon").between(-180, 180)
    is_excluded = fill_null(col("state_code") == lit(excluded_state), False)
    points = counties.filter(has_valid_coords & ~is_excluded).selectExpr(
        "fips AS point", "lat", "lon"
    )
    sites = sites.withColumnRenamed("fips", "point")
    sites = materialize(lookup(sites, points, "point", "left_semi"))

    origins = points.withColumn("care_kind", explode(lit(list(CARE_KIND_ID_COLUMNS))))
    targets = materialize(
        sites.select("care_kind", "point").distinct().join(points, "point")
    )
    counts = _count_ids_within_radius(
        find_pairs_within_radius(origins, targets, radius_km, ["care_kind"]), sites
    )
    nearest = find_nearest(origins, targets, ["care_kind"])
    return nearest.join(counts, ["care_kind", "point"], "left").select(
        col("point").alias("fips"),
        "care_kind",
        col("target").alias("nearest_fips"),
        "distance_km",
        fill_null("n_within", 0).alias("n_within"),
    )


def _count_ids_within_radius(pairs: DataFrame, sites: DataFrame) -> DataFrame:
    """Count the distinct site IDs within the radius of each county, by care kind.

    IDs with the same set of counties are pre-aggregated before the join to ``pairs``. Most IDs
    are in a single county, so the join scales with the number of counties rather than sites.
    """
    grouped_by_id = sites.dropna(subset="site_id").groupBy("care_kind", "site_id")
    county_sets = grouped_by_id.agg(sort_array(collect_set("point")).alias("counties"))
    county_set_counts = county_sets.groupBy("care_kind", "counties").agg(
        F.min("site_id"), count("*")
    )
    exploded = county_set_counts.toDF(
        "care_kind", "counties", "first_id", "n_ids"
    ).select("care_kind", "first_id", "n_ids", explode("counties").alias("target"))
    within_radius = lookup(exploded, pairs, ["care_kind", "target"], "inner")
    deduplicated = within_radius.selectExpr(
        "care_kind", "origin AS point", "first_id", "n_ids"
    ).distinct()
    return deduplicated.groupBy("care_kind", "point").agg(
        F.sum("n_ids").alias("n_within")
    )
