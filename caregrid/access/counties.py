"""County-level demographic, enrollment and eye-care provider metrics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from caregrid.functions.numbers import integer, number, rate
from caregrid.functions.text import zero_pad, zip5
from caregrid.operators.quality import CheckResult, match_rate_report
from caregrid.operators.rows import keep_first, filter_latest_vintage

EYE_SPECIALTY = "OPHTHALMOLOGY"
MIN_SVI_COVERAGE = 0.9
# A run is expected to be either nationwide or a small sample of counties.
MIN_NATIONAL_COUNTIES = 3_000
MIN_SAMPLE_COUNTIES = 10


def clean_svi(svi: DataFrame) -> DataFrame:
    """Return each county's ``svi`` (0 to 1), dropping the -999 missing-value sentinel."""
    parsed = svi.select(
        "line_no", zero_pad("fips", 5).alias("fips"), number("rpl_themes").alias("svi")
    )
    return keep_first(parsed.dropna().filter(col("svi") >= 0), ["fips"])


def clean_rucc(rucc: DataFrame) -> DataFrame:
    """Extract each county's ``rucc``, from 1 (urban) to 9, from an attribute-value table."""
    parsed = rucc.filter(col("attr_name").startswith("RUCC")).select(
        "line_no",
        zero_pad("fips", 5).alias("fips"),
        integer("attr_value").alias("rucc"),
    )
    return keep_first(parsed.dropna(), ["fips"])


def compute_enrollment_penetration(enrollment: DataFrame) -> DataFrame:
    """Compute county beneficiaries and Medicare Advantage penetration for the latest full year."""
    annual = enrollment.filter(
        (col("bene_geo_lvl") == "County") & (col("data_month") == "Year")
    )
    latest = filter_latest_vintage(annual, integer("data_year")).select(
        "line_no",
        "fips",
        integer("tot_benes").cast("long").alias("medicare_benes"),
        integer("ma_and_oth_benes").cast("long").alias("ma_benes"),
    )
    valid = latest.dropna().filter((length("fips") == 5) & (col("medicare_benes") != 0))
    ma_pct = rate("ma_benes", "medicare_benes", 100)
    return keep_first(valid, ["fips"]).withColumn("ma_pct", ma_pct)


def provider_roster(clinicians: DataFrame, specialty: str = EYE_SPECIALTY) -> DataFrame:
    """Return the first practice address of each provider in the given specialty."""
    addresses = clinicians.filter(col("pri_spec") == specialty).select(
        "line_no", "npi", "state_code", zip5("zip_code").alias("zip5")
    )
    return keep_first(addresses, ["npi"])


def count_providers_per_county(roster: DataFrame, zip_counties: DataFrame) -> DataFrame:
    """Count ``eye_providers`` per county, pre-aggregating by ZIP to avoid join skew."""
    zip_counts = roster.groupBy(col("zip5").alias("zcta")).count()
    joined = zip_counts.join(zip_counties, "zcta")
    return joined.groupBy("fips").agg(F.sum("count").alias("eye_providers"))


def county_metrics(
    population: DataFrame,
    svi: DataFrame,
    rucc: DataFrame,
    enrollment: DataFrame,
    provider_counts: DataFrame,
) -> DataFrame:
    """Join all county metrics into one row per county with population data."""
    metric_dfs = (svi, rucc, enrollment, provider_counts)
    metrics = reduce(
        lambda acc, df: acc.join(df, "fips", "left"), metric_dfs, population
    )
    return metrics.fillna(0, "eye_providers").select(
        "fips",
        "pop_total",
        "pop65",
        "svi",
        "rucc",
        "medicare_benes",
        "ma_pct",
        "eye_providers",
    )


def check_county_count(n_counties: int) -> CheckResult:
    """Check the county count to detect a partially loaded source."""
    passed = n_counties > MIN_NATIONAL_COUNTIES or n_counties < MIN_SAMPLE_COUNTIES
    expected = f"over {MIN_NATIONAL_COUNTIES:,} or under {MIN_SAMPLE_COUNTIES}"
    return CheckResult("county count", passed, f"{n_counties:,}, expected {expected}")


def build_svi_coverage_report(
    metrics: DataFrame, min_rate: float = MIN_SVI_COVERAGE
) -> DataFrame:
    """Report whether the share of counties with an SVI exceeds ``min_rate``. Sample runs pass."""
    return match_rate_report(
        "svi",
        metrics,
        "fips",
        col("svi").isNotNull(),
        lambda match_rate, n_counties: (match_rate > min_rate)
        | (n_counties < MIN_SAMPLE_COUNTIES),
    )
