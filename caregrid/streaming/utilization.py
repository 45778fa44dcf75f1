"""Incrementally update service volumes per unit and billing code from a stream of billing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from caregrid.access.services import attributed_services
from caregrid.functions.numbers import total
from caregrid.operators.rows import union_all
from caregrid.sources.store import TableStore
from caregrid.streaming.live_table import LiveTable, build_upsert_writer

_KEY_COLUMNS = ("unit_id", "hcpcs")


def get_utilization_table(store: TableStore) -> LiveTable:
    """Return the table of row, service and distinct provider counts per unit and billing code."""
    return LiveTable(store, "unit_utilization", _KEY_COLUMNS)


def maintain_utilization(
    services: DataFrame, zips: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Build a writer that updates :func:`get_utilization_table` from a stream of billing rows.

    ``zips`` maps ZIP areas to units as of the start of the job. Providers are deduplicated
    per unit and code before they are counted.
    """
    attributed = attributed_services(services, zips)
    volumes = attributed.select(*_KEY_COLUMNS, "services", lit(True).alias("is_row"))
    distinct_providers = attributed.select(*_KEY_COLUMNS, "npi").dropDuplicates()
    totals = (
        union_all([volumes, distinct_providers])
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("is_row").alias("n_rows"),
            total("services").alias("services"),
            count("npi").alias("n_providers"),
        )
    )
    return build_upsert_writer(totals, get_utilization_table(store))
