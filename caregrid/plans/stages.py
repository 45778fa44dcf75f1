"""Run a build's stages in order and resume interrupted builds."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from caregrid.errors import CaregridError, MissingInputError
from caregrid.session import SKEW_SETTINGS, apply_default_settings
from caregrid.sources.files import HadoopFolder
from caregrid.sources.store import JsonStore, TableStore

log = logging.getLogger(__name__)

ALL_STAGES = "all"
StageReport = dict[str, Any]


def create_stores(
    spark: SparkSession, output_folder: str
) -> tuple[TableStore, JsonStore]:
    """Create the ``work`` store for intermediate tables and ``site`` for published artifacts."""
    return TableStore(spark, f"{output_folder}/work"), JsonStore(
        spark, f"{output_folder}/site"
    )


def run_stages(
    stages: Mapping[str, Callable[[], StageReport]],
    work_folder: HadoopFolder,
    stage: str = ALL_STAGES,
    resume: bool = False,
) -> dict[str, StageReport]:
    """Run one stage or all stages and return a report for each stage that ran.

    The first exception aborts the run. With ``resume``, a stage is skipped if it has finished and
    no upstream stage has started since. A stage cannot run while an upstream stage is incomplete
    or stale, because it would read tables from two different runs.
    """
    if stage != ALL_STAGES and stage not in stages:
        raise ValueError(
            f"unknown stage '{stage}'; choose from {[*stages, ALL_STAGES]}"
        )
    apply_default_settings(work_folder.spark, SKEW_SETTINGS)
    journal = HadoopFolder(work_folder.spark, work_folder.path_of("journal"))
    is_current = get_stage_states(journal, list(stages))
    upstream = [] if stage == ALL_STAGES else list(stages)[: list(stages).index(stage)]
    if stale := [name for name in upstream if not is_current.get(name, True)]:
        raise MissingInputError(
            f"stage '{stage}' cannot run while '{stale[0]}' is unfinished or outdated; "
            "run that first, or resume the build"
        )
    reports = {}
    for name, run_stage in stages.items():
        if stage in (ALL_STAGES, name) and not (
            resume and is_current.get(name) and not reports
        ):
            _record_event(journal, name, "started")
            reports[name] = run_stage()
            _record_event(journal, name, "finished")
            log.info("stage %s: %s", name, reports[name])
    return reports


def get_stage_states(
    journal: HadoopFolder, stage_order: Sequence[str]
) -> dict[str, bool]:
    """Return whether each previously started stage's outputs are up to date.

    Starting a stage invalidates it and all downstream stages.
    """
    is_current: dict[str, bool] = {}
    for entry in journal.names():
        _, stage, event = entry.split(".")
        if stage not in stage_order:
            raise CaregridError(
                f"{journal.path} belongs to another build; choose a new folder"
            )
        if event == "started":
            is_current |= dict.fromkeys(
                is_current.keys() & stage_order[stage_order.index(stage) :], False
            )
        is_current[stage] = event == "finished"
    return is_current


def _record_event(journal: HadoopFolder, stage: str, event: str) -> None:
    journal.add_file(f"{len(journal.names()) + 1:06d}.{stage}.{event}")
