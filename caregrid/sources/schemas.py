"""Column definitions and schemas for the raw inputs.

Source values are read as strings because leading zeros matter and numbers may be malformed;
downstream jobs cast them. ``line_no`` and ``page_id`` record the source order.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from caregrid.codes import CHANNELS

_PLAN_ID_COLUMNS = ("contract_id", "plan_id", "segment_id")
_COST_COLUMNS = ("cost_type", "cost_amt", "cost_min_amt", "cost_max_amt")

INPUT_COLUMNS: dict[str, tuple[str, ...]] = {
    # The seven plan files, with columns in file order.
    "plan_info": (
        *_PLAN_ID_COLUMNS,
        "contract_name",
        "plan_name",
        "formulary_id",
        "premium",
        "deductible",
        "ma_region_code",
        "pdp_region_code",
        "state_code",
        "county_code",
        "snp",
        "plan_suppressed_yn",
    ),
    "products": (
        "formulary_id",
        "formulary_version",
        "contract_year",
        "rxcui",
        "ndc",
        "tier_level_value",
        "quantity_limit_yn",
        "quantity_limit_amount",
        "quantity_limit_days",
        "prior_authorization_yn",
        "step_therapy_yn",
        "selected_drug_yn",
    ),
    "exclusions": (
        "contract_id",
        "plan_id",
        "rxcui",
        "tier",
        "quantity_limit_yn",
        "quantity_limit_amount",
        "quantity_limit_days",
        "prior_auth_yn",
        "step_therapy_yn",
        "capped_benefit_yn",
    ),
    "costs": (
        "line_no",
        *_PLAN_ID_COLUMNS,
        "coverage_level",
        "tier",
        "days_supply",
        *(f"{column}_{channel}" for channel in CHANNELS for column in _COST_COLUMNS),
        "tier_specialty_yn",
        "ded_applies_yn",
    ),
    "insulin": (
        *_PLAN_ID_COLUMNS,
        "tier",
        "days_supply",
        *(f"copay_amt_{channel}_insln" for channel in CHANNELS),
        *(f"coin_amt_{channel}_insln" for channel in CHANNELS),
    ),
    "indications": ("contract_id", "plan_id", "rxcui", "disease"),
    "locator": (
        "county_code",
        "statename",
        "county",
        "ma_region_code",
        "ma_region",
        "pdp_region_code",
        "pdp_region",
    ),
    # Drug names.
    "vocabulary": ("line_no", "rxcui", "sab", "tty", "drug_name", "suppress"),
    # County and ZIP area reference data.
    "census": ("line_no", "state_fp", "county_fp", "usps", "county_name"),
    "gazetteer": ("line_no", "fips", "usps", "county_name", "intptlat", "intptlong"),
    "metro": (
        "line_no",
        "state_fp",
        "county_fp",
        "cbsa_code",
        "cbsa_title",
        "metro_class",
    ),
    "estimates": (
        "line_no",
        "state_fp",
        "county_fp",
        "data_year",
        "popestimate",
        "age65plus_tot",
    ),
    "svi": ("line_no", "fips", "rpl_themes"),
    "rucc": ("line_no", "fips", "attr_name", "attr_value"),
    "enrollment": (
        "line_no",
        "fips",
        "data_year",
        "data_month",
        "bene_geo_lvl",
        "tot_benes",
        "ma_and_oth_benes",
    ),
    "overlap": ("line_no", "fips", "zcta", "land_area"),
    "entities": (
        "line_no",
        "usps",
        "entity_id",
        "entity_name",
        "participating",
        "zip_code",
    ),
    # Providers and their billing.
    "clinicians": ("line_no", "npi", "pri_spec", "state_code", "zip_code"),
    "services": (
        "rndrng_npi",
        "rndrng_prvdr_last_org_name",
        "rndrng_prvdr_state_abrvtn",
        "rndrng_prvdr_zip5",
        "hcpcs_cd",
        "tot_srvcs",
        "tot_benes",
        "avg_mdcr_pymt_amt",
        "place_of_srvc",
    ),
    # Saved API responses, and coverage-policy articles with their billing codes.
    "pages": ("page_id", "dataset", "request", "fetched_at", "payload"),
    "articles": ("article_id", "title", "description", "last_updated"),
    "article_links": ("article_id", "hcpc_code_id"),
    # User requests.
    "plan_picks": ("comparison_id", "plan_keys"),
    "document_requests": ("request_id", "doc_kind", "doc_key"),
}

_TYPED_COLUMNS = {
    **dict.fromkeys(("line_no", "page_id", "comparison_id", "request_id"), LongType()),
    "fetched_at": TimestampNTZType(),
    "plan_keys": ArrayType(StringType()),
}


class InputSource(Protocol):
    """Interface for reading the inputs defined in ``INPUT_COLUMNS`` by name."""

    def read(self, name: str) -> DataFrame:
        """Read the named input."""


def build_raw_schema(columns: Iterable[str]) -> StructType:
    """Build the Spark schema for raw columns, defaulting to the string type."""
    return StructType(
        [StructField(c, _TYPED_COLUMNS.get(c, StringType())) for c in columns]
    )
