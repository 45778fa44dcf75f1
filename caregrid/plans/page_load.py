"""Load saved API response pages into record tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caregrid.operators.concurrency import run_concurrently
from caregrid.sources.pages import RECORD_TYPES, records, split_pages, parse_records
from caregrid.sources.store import TableStore


def load_pages(pages: DataFrame, store: TableStore) -> DataFrame:
    """Write each dataset's records, quarantine malformed pages and return every page's status.

    Known datasets go to ``records/<dataset>`` with their declared schema. All other records stay
    JSON strings in ``records/other``, partitioned by dataset. ``bad_pages`` retains unparseable
    payloads so they can be inspected and refetched. All of these tables derive from ``page_log``,
    whose write is the only job that reads and splits the payloads.
    """
    page_log = store.write("page_log", split_pages(pages))
    tables = {
        f"records/{dataset}": records(page_log, dataset) for dataset in RECORD_TYPES
    }
    tables["bad_pages"] = page_log.filter(col("page_status") == "bad").select(
        *pages.columns
    )
    other_records = parse_records(
        page_log.filter(~col("dataset").isin(*RECORD_TYPES)), "string"
    )
    run_concurrently(
        pages.sparkSession,
        partial(store.write_all, tables),
        partial(store.write, "records/other", other_records, ["dataset"]),
    )
    return page_log.select("page_id", "dataset", "page_status", "n_records")
