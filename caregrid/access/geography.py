"""County reference data and crosswalks between ZCTAs, counties and market units."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    row_number,
    struct,
    trim,
    when,
)

from caregrid.codes import STATE_JURISDICTION
from caregrid.functions.columns import decode, fill_null
from caregrid.functions.numbers import number
from caregrid.functions.text import county_fips, zero_pad
from caregrid.operators.joins import enrich
from caregrid.operators.rows import union_all, keep_first

METROPOLITAN = "Metropolitan Statistical Area"
METRO_UNIT = "cbsa"
COUNTY_UNIT = "county"


def clean_counties(gazetteer: DataFrame) -> DataFrame:
    """Return one row per county with its state, name, coordinates and jurisdiction."""
    counties = gazetteer.dropna(subset="fips").select(
        "line_no",
        zero_pad("fips", 5).alias("fips"),
        trim("usps").alias("state_code"),
        trim("county_name").alias("county_name"),
        number("intptlat").alias("lat"),
        number("intptlong").alias("lon"),
    )
    mac = decode("state_code", STATE_JURISDICTION)
    return keep_first(counties, ["fips"]).withColumn("mac", mac)


def clean_metro_crosswalk(metro: DataFrame) -> DataFrame:
    """Return the first statistical area per county, dropping footnote rows, which have no FIPS."""
    fips = county_fips(trim("state_fp"), trim("county_fp")).alias("fips")
    areas = metro.select("line_no", fips, "cbsa_code", "cbsa_title", "metro_class")
    return keep_first(areas.dropna(subset="fips"), ["fips"])


def assign_units(
    counties: DataFrame, metro_areas: DataFrame, metro_class: str = METROPOLITAN
) -> DataFrame:
    """Assign each county to its metropolitan area, or to a single-county unit if it has none.

    By default, counties in micropolitan areas also become single-county units.
    """
    in_metro = (col("metro_class") == metro_class) & col("cbsa_code").isNotNull()
    unit_type = when(in_metro, METRO_UNIT).otherwise(COUNTY_UNIT)
    unit_code = when(in_metro, col("cbsa_code")).otherwise(col("fips"))
    county_title = concat("county_name", lit(", "), "state_code")
    return counties.join(metro_areas, "fips", "left").select(
        "fips",
        "state_code",
        concat(unit_type, lit(":"), unit_code).alias("unit_id"),
        unit_type.alias("unit_type"),
        when(in_metro, col("cbsa_title")).otherwise(county_title).alias("unit_name"),
        "mac",
    )


def map_zctas_to_counties(overlap: DataFrame) -> DataFrame:
    """Map each ``zcta`` to the county with the largest land overlap. Ties go to the last row."""
    land_area = fill_null(number("land_area"), 0.0).alias("land_area")
    return (
        overlap.dropna(subset=["zcta", "fips"])
        .groupBy("zcta")
        .agg(F.max(struct(land_area, "line_no", "fips")).alias("largest"))
        .select("zcta", "largest.fips", "largest.land_area")
    )


def zip_units(zip_counties: DataFrame, county_units: DataFrame) -> DataFrame:
    """Add ``unit_id`` to the output of :func:`map_zctas_to_counties`; null for unknown counties."""
    joined = zip_counties.join(county_units.select("fips", "unit_id"), "fips", "left")
    return joined.select(*zip_counties.columns, "unit_id")


def with_unit_id(
    df: DataFrame, crosswalk: DataFrame, keep_unplaced: bool = False
) -> DataFrame:
    """Add ``unit_id`` by joining on ``zip5``. ``df`` may be a streaming DataFrame."""
    unit_lookup = crosswalk.select(col("zcta").alias("zip5"), "unit_id").dropna()
    joined = enrich(df, unit_lookup, "zip5", "left" if keep_unplaced else "inner")
    return joined.select(*df.columns, "unit_id")


def count_rows_by_state(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per state in each named table's ``states`` arrays, numbered by state code."""
    states = union_all(
        df.select(lit(name).alias("list_name"), explode("states").alias("state_code"))
        for name, df in tables.items()
    )
    counts = states.groupBy("list_name", "state_code").agg(count("*").alias("n_rows"))
    row_no = row_number().over(Window.partitionBy("list_name").orderBy("state_code"))
    return counts.select("list_name", "state_code", row_no.alias("row_no"), "n_rows")
