"""Clinical studies and their sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, posexplode, struct

from caregrid.functions.columns import fill_null, fill_null_array
from caregrid.functions.text import zip5
from caregrid.sources.pages import records

ACTIVE_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION")
HOME_COUNTRY = "United States"


def merge_studies(
    pages: DataFrame, statuses: Sequence[str] = ACTIVE_STATUSES
) -> DataFrame:
    """Keep each study's first active record, in source order, and count its active records.

    Searches for different conditions can return the same study with different field values.
    ``pages`` may be a streaming DataFrame.
    """
    study_records = records(pages, "studies").select(
        "page_id",
        "record_no",
        col("protocolSection.identificationModule.nctId").alias("nct_id"),
        col("protocolSection.statusModule.overallStatus").alias("overall_status"),
        fill_null("protocolSection.identificationModule.briefTitle", "").alias("title"),
        fill_null_array("protocolSection.contactsLocationsModule.locations").alias(
            "locations"
        ),
    )
    payload = struct("page_id", "overall_status", "title", "locations")
    first_record = min_by(payload, struct("page_id", "record_no"))
    return (
        study_records.filter(
            col("nct_id").isNotNull() & col("overall_status").isin(*statuses)
        )
        .groupBy("nct_id")
        .agg(first_record.alias("first"), count("*").alias("n_copies"))
        .select("nct_id", "first.*", "n_copies")
    )


def trial_sites(studies: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Explode studies into one row per site in ``country``.

    ``site_no`` is the 1-based position among all of the study's sites, before filtering.
    """
    return (
        studies.select("*", posexplode("locations").alias("place", "site"))
        .filter(col("site.country") == country)
        .select(
            "nct_id",
            (col("place") + 1).alias("site_no"),
            "page_id",
            "title",
            fill_null("site.facility", "").alias("facility"),
            fill_null("site.city", "").alias("city"),
            fill_null("site.state", "").alias("state_name"),
            fill_null(zip5("site.zip"), "").alias("zip5"),
        )
    )
