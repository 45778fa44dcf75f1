"""Incrementally update trial sites from a stream of study search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caregrid.access.trials import merge_studies, trial_sites
from caregrid.sources.store import TableStore
from caregrid.streaming.live_table import LiveTable, build_upsert_writer


def get_study_table(store: TableStore) -> LiveTable:
    """Return the table of deduplicated studies, each with its sites nested in its row."""
    return LiveTable(store, "studies", ["nct_id"])


def maintain_studies(pages: DataFrame, store: TableStore) -> DataStreamWriter:
    """Build a writer that updates :func:`get_study_table` from a stream of pages.

    When an earlier copy of a study arrives late, upserting the study's row replaces all of
    its sites, even if that copy has none.
    """
    return build_upsert_writer(merge_studies(pages), get_study_table(store))


def read_current_trial_sites(store: TableStore) -> DataFrame:
    """Return one row per US site of the stored studies."""
    return trial_sites(get_study_table(store).read())
