"""Pre-build data quality gate: completeness and referential integrity checks on source data."""

from __future__ import annotations

from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import total
from caregrid.functions.text import contract_plan_key, is_not_blank, plan_key, zip5
from caregrid.operators.lineage import materialize
from caregrid.operators.quality import CheckResult, enforce_checks
from caregrid.operators.rows import union_all
from caregrid.sources.schemas import InputSource

# Maps each validated source to its input table.
SOURCES = {
    "plan_info": "plan_info",
    "formulary_listings": "products",
    "plan_costs": "costs",
    "insulin_costs": "insulin",
    "excluded": "exclusions",
    "indication": "indications",
    "geo_locator": "locator",
    "clinicians": "clinicians",
    "provider_services": "services",
}
# Maximum failure rates, keyed by glob pattern on 'check.source.column'. The last match applies.
# Sparse columns apply to few rows, so they may be entirely blank.
MAX_FAIL_RATES = {
    "filled.*": 0.05,
    "filled.*.quantity_limit_amount": 1.0,
    "filled.*.quantity_limit_days": 1.0,
    "filled.*_region*": 1.0,
    "filled.plan_info.state_code": 1.0,
    "filled.plan_info.county_code": 1.0,
    "filled.insulin_costs.tier": 1.0,
    "filled.*_amt_*": 1.0,
    "joined.*": 0.1,
}


def check_delivery(
    inputs: InputSource,
    max_fail_rates: Mapping[str, float] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one row per check, source and column, with its ``fail_rate`` and ``passed`` flag.

    'filled' counts blank values. 'joined' counts rows with no matching plan, formulary or ZIP area.
    ``max_fail_rates`` overrides ``MAX_FAIL_RATES``. Failures are logged, and raise in strict mode.
    """
    thresholds = [*MAX_FAIL_RATES.items(), *(max_fail_rates or {}).items()]
    if invalid_patterns := [
        pattern for pattern, rate in thresholds if not 0 <= rate <= 1
    ]:
        raise ValueError(f"the ceilings {invalid_patterns} are not between 0 and 1")

    def build_finding(check: str, source: str, column: str, n_failed: Column) -> Column:
        name = f"{check}.{source}.{column}"
        max_rate = next(
            float(rate)
            for pattern, rate in reversed(thresholds)
            if fnmatchcase(name, pattern)
        )
        labels = {"check_name": check, "source_name": source, "column_name": column}
        label_cols = (lit(value).alias(field) for field, value in labels.items())
        return struct(
            *label_cols, lit(max_rate).alias("max_rate"), n_failed.alias("n_failed")
        )

    def check_completeness(source: str) -> DataFrame:
        df = inputs.read(SOURCES[source]).drop("line_no")
        n_rows = count("*")
        n_blank = {
            column: n_rows - count_if(is_not_blank(column)) for column in df.columns
        }
        findings = (build_finding("filled", source, *item) for item in n_blank.items())
        return df.agg(n_rows.alias("n_rows"), array(*findings).alias("findings"))

    def check_foreign_key(
        source: str, column: str, key: Column, parent_keys: DataFrame
    ) -> DataFrame:
        """Count rows with unmatched keys, aggregating before the join to avoid hot-key skew."""
        key_counts = inputs.read(SOURCES[source]).groupBy(key.alias("key")).count()
        joined = key_counts.join(
            parent_keys.toDF("known").distinct(), col("key") == col("known"), "left"
        )
        finding = build_finding(
            "joined", source, column, total(when(isnull("known"), col("count")))
        )
        return joined.agg(
            total("count").alias("n_rows"), array(finding).alias("findings")
        )

    plans = inputs.read("plan_info")
    formulary_id = col("formulary_id")
    zip_areas = inputs.read("overlap").dropna(subset="fips").select("zcta")
    summaries = union_all(
        [
            *map(check_completeness, SOURCES),
            check_foreign_key(
                "plan_costs", "plan_key", plan_key(), plans.select(plan_key())
            ),
            check_foreign_key(
                "insulin_costs", "plan_key", plan_key(), plans.select(plan_key())
            ),
            check_foreign_key(
                "excluded",
                "contract_plan",
                contract_plan_key(),
                plans.select(contract_plan_key()),
            ),
            check_foreign_key(
                "indication",
                "contract_plan",
                contract_plan_key(),
                plans.select(contract_plan_key()),
            ),
            check_foreign_key(
                "plan_info",
                "formulary_id",
                formulary_id,
                inputs.read("products").select(formulary_id),
            ),
            check_foreign_key("clinicians", "zip_code", zip5("zip_code"), zip_areas),
            check_foreign_key(
                "provider_services",
                "rndrng_prvdr_zip5",
                col("rndrng_prvdr_zip5"),
                zip_areas,
            ),
        ]
    )
    fail_rate = fill_null(try_divide("n_failed", "n_rows"), 0.0)
    report = materialize(
        summaries.select("n_rows", inline("findings")).select(
            "check_name",
            "source_name",
            "column_name",
            "n_rows",
            "n_failed",
            fail_rate.alias("fail_rate"),
            "max_rate",
            (fail_rate <= col("max_rate")).alias("passed"),
        )
    )
    enforce_checks(
        (
            CheckResult(
                ".".join(row[:3]),
                row.passed,
                f"{row.fail_rate:.2%}, at most {row.max_rate:.2%}",
            )
            for row in report.collect()
        ),
        strict,
    )
    return report
