"""Data-quality checks. A failed check is logged, and stops the job only in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    count_if,
    lit,
    sort_array,
    try_divide,
)

from caregrid.errors import QualityError
from caregrid.functions.columns import fill_null
from caregrid.functions.numbers import total
from caregrid.operators.lineage import materialize
from caregrid.operators.skew import repartition_by_row_count

log = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    """The result of one check, with details of the observed values."""

    name: str
    passed: bool
    detail: str


class Bounds(NamedTuple):
    """The inclusive range expected for a count."""

    low: int
    high: int

    def check(self, name: str, count: int) -> CheckResult:
        """Check that ``count`` is within bounds."""
        detail = f"{count:,}, expected {self.low:,} to {self.high:,}"
        return CheckResult(name, self.low <= count <= self.high, detail)


def enforce_checks(checks: Iterable[CheckResult], strict: bool) -> bool:
    """Log the checks and return whether all passed. In strict mode, raise if any failed."""
    failures = []
    for name, passed, detail in checks:
        if passed:
            log.info("check passed: %s (%s)", name, detail)
        else:
            log.warning("check failed: %s (%s)", name, detail)
            failures.append(f"{name} ({detail})")
    if failures and strict:
        raise QualityError("failed checks: " + "; ".join(failures))
    return not failures


def collect_check_results(report: DataFrame) -> list[CheckResult]:
    """Collect one result per row from a report with ``check_name`` and ``passed`` columns."""
    checks = []
    for row in report.collect():
        fields = row.asDict()
        name = fields.pop("check_name")
        passed = fields.pop("passed")
        detail = ", ".join(f"{field}={value!r}" for field, value in fields.items())
        checks.append(CheckResult(name, passed, detail))
    return checks


def enforce_report(report: DataFrame, strict: bool) -> DataFrame:
    """Materialise a report, run :func:`enforce_checks` on its results and return the report."""
    report = materialize(report)
    enforce_checks(collect_check_results(report), strict)
    return report


def format_examples(df: DataFrame, col: Column, n_examples: int) -> Column:
    """Return the ``n_examples`` smallest values of ``col`` as a comma-separated string."""
    examples = df.select(col.alias("example")).orderBy("example").limit(n_examples)
    return examples.agg(array_join(sort_array(collect_list("example")), ",")).scalar()


def match_rate_report(
    name: str,
    df: DataFrame,
    key: str,
    is_matched: Column,
    pass_condition: Callable[[Column, Column], Column],
    n_examples: int = 20,
) -> DataFrame:
    """Build a single-row report with the match rate and the first unmatched keys.

    ``pass_condition`` receives the match rate and the row count. An empty input has a rate of 1.
    """
    rows = materialize(df.select(key, is_matched.alias("matched")))
    match_rate = fill_null(try_divide("n_matched", "n_total"), 1.0)
    counts = rows.agg(
        F.count("*").alias("n_total"), count_if("matched").alias("n_matched")
    )
    return counts.select(
        lit(name).alias("check_name"),
        "n_total",
        "n_matched",
        match_rate.alias("match_rate"),
        pass_condition(match_rate, F.col("n_total")).alias("passed"),
        format_examples(rows.filter(~F.col("matched")), F.col(key), n_examples).alias(
            "first_misses"
        ),
    )


def unique_key_report(
    name: str, df: DataFrame, key_cols: Sequence[str], n_examples: int = 5
) -> DataFrame:
    """Build a single-row report with duplicate key counts and examples. Keys with nulls are ignored.

    Most keys are unique, so they are aggregated after the shuffle, in partitions of bounded size,
    and only the duplicates are materialised. The input is scanned twice.
    """
    keys = df.select(*key_cols).dropna()
    n_rows = keys.count()
    key_counts = (
        repartition_by_row_count(keys, n_rows, *key_cols).groupBy(*key_cols).count()
    )
    duplicates = materialize(key_counts.filter(F.col("count") > 1))
    n_extra_rows = total(F.col("count") - 1)
    counts = duplicates.agg(
        (n_rows - n_extra_rows).alias("n_keys"),
        F.count("*").alias("n_repeated_keys"),
        n_extra_rows.alias("n_extra_rows"),
    )
    return counts.select(
        lit(name).alias("check_name"),
        "*",
        (F.col("n_repeated_keys") == 0).alias("passed"),
        format_examples(duplicates, concat_ws("|", *key_cols), n_examples).alias(
            "examples"
        ),
    )
