"""County populations from survey API responses, with annual estimates as a fallback."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, concat, desc, get, lit, posexplode

from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import integer
from caregrid.functions.text import county_fips
from caregrid.operators.rows import keep_first, filter_latest_vintage
from caregrid.sources.pages import parse_matrices, explode_matrix_rows

log = logging.getLogger(__name__)

# Sex-by-age table columns: the total, and the six male and six female bands for ages 65 and over.
TOTAL_POPULATION_COLUMN = "B01001_001E"
AGE_65_PLUS_COLUMNS = tuple(
    f"B01001_{band:03d}E" for band in (*range(20, 26), *range(44, 50))
)


def population_from_age_bands(pages: DataFrame) -> DataFrame:
    """Parse the total and 65+ population of each response row. Unparseable values count as 0."""

    def parse_count(col_name: str) -> Column:
        return fill_null(integer(col_name), 0).cast("long")

    rows = explode_matrix_rows(
        _filter_age_band_responses(pages),
        ["state", "county", TOTAL_POPULATION_COLUMN, *AGE_65_PLUS_COLUMNS],
    )
    return rows.select(
        "page_id",
        "row_no",
        concat("state", "county").alias("fips"),
        parse_count(TOTAL_POPULATION_COLUMN).alias("pop_total"),
        sum(map(parse_count, AGE_65_PLUS_COLUMNS)).alias("pop65"),
    )


def parse_survey_rows(pages: DataFrame) -> DataFrame:
    """Return the latest valid response's raw rows, with ``cells`` as ``(name, value)`` structs."""
    latest = (
        parse_matrices(_filter_age_band_responses(pages))
        .orderBy(desc("page_id"))
        .limit(1)
    )
    rows = latest.select(
        "page_id",
        get("matrix", 0).alias("name"),
        posexplode("matrix").alias("row_no", "value"),
    )
    cells = arrays_zip("name", "value").alias("cells")
    return rows.filter(col("row_no") > 0).select("page_id", "row_no", cells)


def get_latest_population_estimates(estimates: DataFrame) -> DataFrame:
    """Return each county's population for the latest year of the estimates."""
    latest = filter_latest_vintage(estimates, integer("data_year")).select(
        "line_no",
        county_fips("state_fp", "county_fp").alias("fips"),
        integer("popestimate").cast("long").alias("pop_total"),
        integer("age65plus_tot").cast("long").alias("pop65"),
    )
    return keep_first(latest.dropna(), ["fips"])


def resolve_county_population(pages: DataFrame, estimates: DataFrame) -> DataFrame:
    """Return populations from the latest response, falling back to estimates if it has no data.

    The sources are never mixed because they cover different years. ``origin`` records the source.
    """
    latest = _filter_age_band_responses(pages).orderBy(desc("page_id")).limit(1)
    if parse_matrices(latest).isEmpty():
        origin = "estimates"
        population = get_latest_population_estimates(estimates)
    else:
        parsed = population_from_age_bands(latest).drop("page_id").dropna()
        origin = "survey"
        population = keep_first(parsed, ["fips"], order="row_no")
    log.info("county populations come from: %s", origin)
    return population.withColumn("origin", lit(origin))


def _filter_age_band_responses(pages: DataFrame) -> DataFrame:
    return pages.filter(col("dataset") == "age_bands")
