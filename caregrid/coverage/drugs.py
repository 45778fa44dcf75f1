"""Drug names, exclusions and the drug index."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    min_by,
    struct,
    when,
)

from caregrid.coverage.listings import RESTRICTION_COLUMNS
from caregrid.functions.columns import typed_literal, fill_null
from caregrid.functions.numbers import integer, percent
from caregrid.functions.text import contract_plan_key, parse_flag, trim_to_null
from caregrid.operators.joins import lookup
from caregrid.operators.ranking import with_global_row_number
from caregrid.operators.rows import union_all, row_count

# Vocabulary term types from most to least specific, followed by the branded subset.
TERM_TYPES = (
    "SCD",
    "SBD",
    "GPCK",
    "BPCK",
    "SCDG",
    "SBDG",
    "SCDC",
    "SBDC",
    "SCDF",
    "SBDF",
    "MIN",
    "PIN",
    "IN",
    "BN",
    "DF",
)
BRAND_TYPES = ("SBD", "BPCK", "SBDG", "SBDC", "SBDF", "BN")
DOSE_FORM_TYPE = "DF"
PRIMARY_SOURCE = "RXNORM"
SECONDARY_SOURCE = "HISTORY"

# Input tables that reference drugs.
DRUG_SOURCE_TABLES = ("products", "exclusions", "indications")
NAME_SORT_COLUMNS = ("drug_name", "rxcui")
EXCLUSION_TERM_COLUMNS = ("tier", "pa", "st", "ql", "capped", "ql_amount", "ql_days")
_UNKNOWN_DRUG_DEFAULTS = {
    "drug_name": "(unknown)",
    "tty": "",
    "brand_generic": "",
    "origin": "none",
}


def drug_universe(*dfs: DataFrame) -> DataFrame:
    """Return the distinct ``rxcui`` values across all the given DataFrames."""
    return union_all(df.select("rxcui") for df in dfs).distinct()


def classify_brand_generic() -> Column:
    """Map the term type ``tty`` to 'brand', 'generic' or an empty string."""
    term_type = col("tty")
    return (
        when(term_type.isin(*BRAND_TYPES), "brand")
        .when(term_type.isin(*TERM_TYPES) & (term_type != DOSE_FORM_TYPE), "generic")
        .otherwise("")
    )


def best_names(vocabulary: DataFrame) -> DataFrame:
    """Return the preferred name for each drug with a usable name in the vocabulary.

    Prefer the unsuppressed primary-source name with the most specific term type, falling back
    to a secondary-source name. Ties go to the earliest line in the file.
    """
    source, term_type = col("sab"), col("tty")
    is_primary = (
        (source == PRIMARY_SOURCE)
        & (col("suppress") == "N")
        & term_type.isin(*TERM_TYPES)
    )
    is_secondary = (source == SECONDARY_SOURCE) & (col("drug_name") != "")
    specificity = array_position(typed_literal(TERM_TYPES, "array<string>"), term_type)
    priority = when(source == PRIMARY_SOURCE, specificity).otherwise(
        len(TERM_TYPES) + 1
    )
    best_name = F.min(struct(priority, "line_no", "sab", "tty", "drug_name")).alias(
        "best"
    )
    preferred_names = (
        vocabulary.filter(is_primary | is_secondary).groupBy("rxcui").agg(best_name)
    )
    return preferred_names.select("rxcui", "best.*").select(
        "rxcui",
        fill_null("drug_name", "").alias("drug_name"),
        fill_null("tty", "").alias("tty"),
        classify_brand_generic().alias("brand_generic"),
        when(source == PRIMARY_SOURCE, "primary")
        .otherwise("secondary")
        .alias("origin"),
    )


def with_drug_names(
    df: DataFrame, drug_names: DataFrame, join_fn: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Add each drug's name, term type, class and name origin. Unmatched drugs get defaults."""
    return join_fn(df, drug_names, "rxcui").fillna(_UNKNOWN_DRUG_DEFAULTS)


def clean_exclusions(exclusions: DataFrame) -> DataFrame:
    """Parse exclusion rows into typed columns. The source encodes true as either 'Y' or '1'."""
    flag_sources = {
        "pa": "prior_auth_yn",
        "st": "step_therapy_yn",
        "ql": "quantity_limit_yn",
        "capped": "capped_benefit_yn",
    }
    return exclusions.select(
        contract_plan_key(),
        "rxcui",
        integer("tier").alias("tier"),
        *(
            parse_flag(source, "Y", "1").alias(name)
            for name, source in flag_sources.items()
        ),
        trim_to_null("quantity_limit_amount").alias("ql_amount"),
        trim_to_null("quantity_limit_days").alias("ql_days"),
    )


def enrich_exclusions(
    exclusions: DataFrame, drug_names: DataFrame, plans: DataFrame
) -> DataFrame:
    """Clean exclusion rows and add the drug name and the name of the plan's first segment."""
    first_segment_name = min_by("plan_name", "plan_key").alias("plan_name")
    plan_names = plans.groupBy(contract_plan_key()).agg(first_segment_name)
    enriched = lookup(
        with_drug_names(clean_exclusions(exclusions), drug_names),
        plan_names,
        "contract_plan",
    )
    return enriched.select(
        "contract_plan", "rxcui", "drug_name", "plan_name", *EXCLUSION_TERM_COLUMNS
    )


def enrich_indications(indications: DataFrame, drug_names: DataFrame) -> DataFrame:
    """Add drug names to indication rows, which limit a drug's coverage to a specific disease."""
    return with_drug_names(indications, drug_names).select(
        contract_plan_key(), "rxcui", "drug_name", "disease"
    )


def drug_index(
    drugs: DataFrame,
    formularies: DataFrame,
    exclusions: DataFrame,
    drug_names: DataFrame,
) -> DataFrame:
    """Build the display and filter columns for the drug list, numbered in name order.

    Coverage is a percentage of all ``formularies``, whereas restriction rates are percentages of
    those that list the drug. A drug found only in exclusions has zero coverage and null rates.
    """
    n_plans = count_distinct(contract_plan_key()).alias("excl_plans")
    all_drugs = drugs.join(exclusions.groupBy("rxcui").agg(n_plans), "rxcui", "full")
    index = with_drug_names(all_drugs, drug_names).select(
        "rxcui",
        "drug_name",
        "brand_generic",
        fill_null("ndc_total", 0).alias("ndc_count"),
        fill_null("n_formularies", 0).alias("n_form"),
        fill_null(percent("n_formularies", row_count(formularies)), 0.0).alias(
            "cov_pct"
        ),
        *(
            percent(f"n_{name}", "n_formularies").alias(f"{name}_pct")
            for name in RESTRICTION_COLUMNS
        ),
        fill_null("excl_plans", 0).alias("excl_plans"),
        fill_null("selected", False).alias("selected"),
    )
    return _with_row_number_by_name(index)


def get_selected_drugs(drugs: DataFrame, drug_names: DataFrame) -> DataFrame:
    """Return the drugs selected for price negotiation, numbered in name order."""
    selected = with_drug_names(drugs.filter("selected"), drug_names)
    return _with_row_number_by_name(
        selected.select("rxcui", "drug_name", "n_formularies")
    )


def _with_row_number_by_name(drugs: DataFrame) -> DataFrame:
    numbered = with_global_row_number(drugs, NAME_SORT_COLUMNS, "row_no", start=1)
    return numbered.select("rxcui", "row_no", *drugs.drop("rxcui").columns)
