"""Read raw inputs from Parquet tables in the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from caregrid.sources.schemas import INPUT_COLUMNS, build_raw_schema

# Maps each input to its table and, if that table combines several source files, its file_kind.
INPUT_LOCATIONS: dict[str, tuple[str, str | None]] = {
    "plan_info": ("plan_info", None),
    "products": ("formulary_listings", None),
    "exclusions": ("plan_drug_files", "excluded"),
    "costs": ("plan_costs", None),
    "insulin": ("insulin_costs", None),
    "indications": ("plan_drug_files", "indication"),
    "locator": ("geo_locator", None),
    "vocabulary": ("drug_vocabulary", None),
    "census": ("area_files", "census"),
    "gazetteer": ("area_files", "gazetteer"),
    "metro": ("area_files", "metro"),
    "estimates": ("area_files", "estimates"),
    "svi": ("area_files", "svi"),
    "rucc": ("area_files", "rucc"),
    "enrollment": ("area_files", "enrollment"),
    "overlap": ("area_files", "overlap"),
    "entities": ("area_files", "entity"),
    "clinicians": ("clinicians", None),
    "services": ("provider_services", None),
    "pages": ("api_pages", None),
    "articles": ("policy_files", "article"),
    "article_links": ("policy_files", "hcpc"),
    "plan_picks": ("plan_picks", None),
    "document_requests": ("document_requests", None),
}


class LandedTables:
    """Input source backed by a folder with one ``<table>.parquet`` file or subfolder per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        """Read the named input."""
        table_name, file_kind = INPUT_LOCATIONS[name]
        if file_kind is None:
            return self.table(table_name, INPUT_COLUMNS[name])
        combined_df = self.table(table_name, [*INPUT_COLUMNS[name], "file_kind"])
        return combined_df.filter(col("file_kind") == file_kind).drop("file_kind")

    def table(self, table_name: str, columns: Sequence[str]) -> DataFrame:
        """Read the given columns of a table. The explicit schema avoids a schema inference job."""
        return self.spark.read.schema(build_raw_schema(columns)).parquet(
            f"{self.folder}/{table_name}.parquet"
        )


def stream_input(
    spark: SparkSession, name: str, input_dir: str, **options: str
) -> DataFrame:
    """Read the named input as a stream of Parquet files arriving in ``input_dir``.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    schema = build_raw_schema(INPUT_COLUMNS[name])
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)
