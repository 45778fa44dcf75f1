"""Eye care utilization metrics from billing data: service volumes, providers and drug mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from caregrid import codes
from caregrid.access.geography import with_unit_id
from caregrid.functions.columns import decode
from caregrid.functions.numbers import number, rate, total
from caregrid.operators.ranking import (
    neutral_score,
    percentile,
    ranked_histogram,
    with_ranks,
)
from caregrid.operators.rows import top_n_per_group

TOP_PROVIDERS_LIMIT = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def clean_services(services: DataFrame) -> DataFrame:
    """Rename the billing columns and parse numbers. Suppressed or invalid values become null."""
    return services.select(
        col("rndrng_npi").alias("npi"),
        col("rndrng_prvdr_last_org_name").alias("last_name"),
        col("rndrng_prvdr_state_abrvtn").alias("state_code"),
        col("rndrng_prvdr_zip5").alias("zip5"),
        col("hcpcs_cd").alias("hcpcs"),
        col("place_of_srvc").alias("place_of_service"),
        number("tot_srvcs").alias("services"),
        number("tot_benes").alias("benes"),
        number("avg_mdcr_pymt_amt").alias("avg_payment"),
    )


def attributed_services(
    services: DataFrame,
    zip_units: DataFrame,
    billing_codes: Sequence[str] = codes.LISTED_CODES,
) -> DataFrame:
    """Return eye care billing rows whose ZIP code maps to a unit. Supports streaming input."""
    eye_care = clean_services(services).filter(col("hcpcs").isin(*billing_codes))
    return with_unit_id(eye_care, zip_units).select("unit_id", *eye_care.columns)


def get_injectors(unit_services: DataFrame) -> DataFrame:
    """Return the distinct ``unit_id`` and ``npi`` of providers who bill for eye injections."""
    injections = unit_services.filter(col("hcpcs") == codes.INJECTION_CODE)
    return injections.select("unit_id", "npi").distinct()


def with_utilization(
    units: DataFrame, unit_services: DataFrame, **cohorts: DataFrame
) -> DataFrame:
    """Add each unit's injection and imaging volumes, injector count and biosimilar share.

    Each of ``cohorts`` is a DataFrame of distinct ``npi`` values. It adds a column of the same
    name with the share of injectors in that cohort. The billing rows are scanned once and
    pre-aggregated by unit and provider.
    """

    def sum_services(*billing_codes: str) -> Column:
        return F.sum(when(col("hcpcs").isin(*billing_codes), col("services")))

    providers = unit_services.groupBy("unit_id", "npi").agg(
        sum_services(codes.INJECTION_CODE).alias("inj_services"),
        sum_services(codes.IMAGING_CODE).alias("imaging_services"),
        sum_services(*codes.BIOSIMILAR_CODES).alias("biosimilars"),
        sum_services(*codes.DRUG_CODES).alias("drugs"),
        bool_or(col("hcpcs") == codes.INJECTION_CODE).alias("injects"),
    )
    for name, cohort in cohorts.items():
        providers = providers.join(
            cohort.select("npi", lit(True).alias(name)), "npi", "left"
        )
    n_injectors = count_if("injects")
    volumes = providers.groupBy("unit_id").agg(
        *(F.sum(name).alias(name) for name in ("inj_services", "imaging_services")),
        n_injectors.alias("injectors"),
        rate(F.sum("biosimilars"), F.sum("drugs"), 100).alias("biosimilar_share_pct"),
        *(
            try_divide(count_if(col("injects") & col(name)), n_injectors).alias(name)
            for name in cohorts
        ),
    )
    metrics = units.join(volumes, "unit_id", "left").fillna(
        0, volumes.drop("unit_id").columns
    )
    return metrics.withColumn(
        "inj_per_1k_benes", rate("inj_services", "medicare_benes", 1_000)
    )


def compute_drug_mix(unit_services: DataFrame) -> DataFrame:
    """Sum service volume by unit and eye drug."""
    drugs = unit_services.filter(col("hcpcs").isin(*codes.DRUG_CODES))
    return drugs.groupBy("unit_id", "hcpcs").agg(
        decode("hcpcs", codes.DRUG_CLASSES).alias("drug_class"),
        decode("hcpcs", codes.DRUG_LABELS).alias("drug_label"),
        total("services").alias("services"),
    )


def get_top_providers(
    unit_services: DataFrame, size: int = TOP_PROVIDERS_LIMIT
) -> DataFrame:
    """Return each unit's top providers by volume, ranked in ``place_no``. Skips null names."""
    volumes = (
        unit_services.dropna(subset="last_name")
        .groupBy("unit_id", "npi", "last_name")
        .agg(total("services").alias("services"))
    )
    order = [desc("services"), "npi", "last_name"]
    top_providers = top_n_per_group(volumes, ["unit_id"], order, size, "place_no")
    return top_providers.select("unit_id", "place_no", "npi", "last_name", "services")


def compute_provider_percentiles(services: DataFrame) -> DataFrame:
    """Compute each provider's service volume, national percentile and within-state score."""
    volumes = (
        clean_services(services)
        .groupBy("npi")
        .agg(
            F.min("state_code").alias("state_code"), F.sum("services").alias("services")
        )
    )
    ranked = with_ranks(
        volumes,
        "npi",
        {"nation": "services", "state": "services"},
        within={"state": "state_code"},
    )
    return ranked.select(
        *volumes.columns,
        percentile("nation").alias("national_pct"),
        neutral_score("state").alias("state_score"),
    )


def compute_payment_quantiles(services: DataFrame) -> DataFrame:
    """Estimate quantiles of the average payment per billing code using mergeable sketches."""
    estimates = percentile_approx(
        "avg_payment", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        clean_services(services)
        .dropna(subset="avg_payment")
        .groupBy("hcpcs")
        .agg(
            count("*").alias("n_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def compute_volume_benchmarks(services: DataFrame) -> DataFrame:
    """Compute the exact percentile of each distinct ``services`` volume per billing code.

    A provider's volume can be looked up in this table without ranking the billing rows again.
    """
    billed = clean_services(services).dropna(subset="services")
    return ranked_histogram(billed, ["hcpcs"], "services", "rank").select(
        "hcpcs",
        "services",
        col("count").alias("n_rows"),
        percentile("rank").alias("percentile"),
    )
