"""Base class for models that define derived tables in terms of their inputs."""

from __future__ import annotations

from functools import partial
from typing import Self

from pyspark.sql import SparkSession

from caregrid.operators.concurrency import run_concurrently
from caregrid.operators.lineage import materialize_as_parquet, materialize
from caregrid.session import SKEW_SETTINGS, apply_default_settings


class Model:
    """Subclasses define each table once, as a ``cached_property`` that returns a DataFrame.

    Assigning to such a property overrides that table for everything derived afterwards.
    """

    # Tables with roughly as many rows as the largest input; these are materialised as Parquet.
    large_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        apply_default_settings(spark, SKEW_SETTINGS)

    def pin(self, *names: str) -> Self:
        """Materialise tables that are about to be read several times.

        Downstream tables first accessed after this call read the materialised data.
        """

        def materialize_table(name: str) -> None:
            df = getattr(self, name)
            stored = (
                materialize_as_parquet(df, name)
                if name in self.large_tables
                else materialize(df)
            )
            setattr(self, name, stored)

        run_concurrently(
            self.spark, *(partial(materialize_table, name) for name in names)
        )
        return self
