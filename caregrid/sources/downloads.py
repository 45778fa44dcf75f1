"""Read raw inputs directly from downloaded files in their published formats."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft, struct

from caregrid.errors import MissingInputError
from caregrid.operators.joins import enrich
from caregrid.operators.lineage import materialize
from caregrid.operators.ranking import with_global_row_number
from caregrid.sources import archives, delimited, name_history, pages
from caregrid.sources.files import HadoopFolder, read_whole_files
from caregrid.sources.layouts import LAYOUTS, read_plan_file
from caregrid.sources.schemas import INPUT_COLUMNS, build_raw_schema


class TextFileSpec(NamedTuple):
    """Read settings for a delimited file. ``headers`` maps column names to source headers."""

    name: str
    delimiter: str
    headers: Mapping[str, str]
    encoding: str = "UTF-8"


TEXT_FILES = {
    "census": TextFileSpec(
        "census_counties.txt",
        "|",
        {
            "usps": "STATE",
            "state_fp": "STATEFP",
            "county_fp": "COUNTYFP",
            "county_name": "COUNTYNAME",
        },
    ),
    "gazetteer": TextFileSpec(
        "gazetteer.txt",
        "\t",
        {
            "usps": "USPS",
            "fips": "GEOID",
            "county_name": "NAME",
            "intptlat": "INTPTLAT",
            "intptlong": "INTPTLONG",
        },
    ),
    "metro": TextFileSpec(
        "metro_areas.csv",
        ",",
        {
            "cbsa_code": "cbsacode",
            "cbsa_title": "cbsatitle",
            "metro_class": "metropolitanmicropolitanstatis",
            "state_fp": "fipsstatecode",
            "county_fp": "fipscountycode",
        },
        "ISO-8859-1",
    ),
    "estimates": TextFileSpec(
        "population_estimates.csv",
        ",",
        {
            "state_fp": "STATE",
            "county_fp": "COUNTY",
            "data_year": "YEAR",
            "popestimate": "POPESTIMATE",
            "age65plus_tot": "AGE65PLUS_TOT",
        },
        "ISO-8859-1",
    ),
    "svi": TextFileSpec(
        "vulnerability.csv", ",", {"fips": "FIPS", "rpl_themes": "RPL_THEMES"}
    ),
    "rucc": TextFileSpec(
        "rurality.csv",
        ",",
        {
            "fips": "FIPS",
            "attr_name": "Attribute",
            "attr_value": "Value",
        },
        "ISO-8859-1",
    ),
    "overlap": TextFileSpec(
        "zip_overlap.txt",
        "|",
        {
            "zcta": "GEOID_ZCTA5_20",
            "fips": "GEOID_COUNTY_20",
            "land_area": "AREALAND_PART",
        },
    ),
}

# Inputs published as paginated JSON, each mapping column names to source fields.
PAGED_FIELDS = {
    "enrollment": {
        "data_year": "YEAR",
        "data_month": "MONTH",
        "bene_geo_lvl": "BENE_GEO_LVL",
        "fips": "BENE_FIPS_CD",
        "tot_benes": "TOT_BENES",
        "ma_and_oth_benes": "MA_AND_OTH_BENES",
    },
    "clinicians": {
        "npi": "npi",
        "pri_spec": "pri_spec",
        "state_code": "state",
        "zip_code": "zip_code",
    },
    "services": {
        "rndrng_npi": "Rndrng_NPI",
        "rndrng_prvdr_last_org_name": "Rndrng_Prvdr_Last_Org_Name",
        "rndrng_prvdr_state_abrvtn": "Rndrng_Prvdr_State_Abrvtn",
        "rndrng_prvdr_zip5": "Rndrng_Prvdr_Zip5",
        "hcpcs_cd": "HCPCS_Cd",
        "tot_srvcs": "Tot_Srvcs",
        "tot_benes": "Tot_Benes",
        "avg_mdcr_pymt_amt": "Avg_Mdcr_Pymt_Amt",
        "place_of_srvc": "Place_Of_Srvc",
    },
}

# The file name substring that identifies each policy table.
POLICY_TOKENS = {"articles": "article", "article_links": "hcpc"}
POLICY_DELIMITER = ","

_DATASETS = list(pages.RECORD_TYPES)
_PLAN_LAYOUTS = {layout.input_name: layout for layout in LAYOUTS.values()}


class Downloads:
    """Input source backed by a downloads folder. Only the inputs a job reads must exist.

    * the seven plan files, under their published names
    * the ``TEXT_FILES``, each uncompressed or as the first member of a zip with the same stem
    * ``vocabulary/*.zip`` and ``policy/*.zip``
    * ``entities.csv``, falling back to older exports in ``entities/``
    * ``pages/<dataset>/*``, one saved response per file, with names that sort in page order
    * ``name_history/<rxcui>.json``, the saved responses for retired drug IDs
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, folder)
        self._pages: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        """Read the named input. Bad pages yield no rows; inspect them with :meth:`pages_of`."""
        return self._rows(name).select(*INPUT_COLUMNS[name])

    def pages_of(self, name: str) -> DataFrame:
        """Return all saved pages, including bad ones, for ``pages`` or a ``PAGED_FIELDS`` input."""
        if name in PAGED_FIELDS:
            self._required(f"pages/{name}")
        if name not in self._pages:
            self._pages[name] = self._page_files(
                [name] if name in PAGED_FIELDS else _DATASETS
            )
        return self._pages[name]

    def policy_tables(self, delimiter: str = POLICY_DELIMITER) -> dict[str, DataFrame]:
        """Read the article and link tables. Fail if all article files lack the ID column."""
        columns_by_token = {
            token: INPUT_COLUMNS[name] for name, token in POLICY_TOKENS.items()
        }
        folder = self.folder.path_of("policy")
        expected = {POLICY_TOKENS["articles"]: "article_id"}
        tables = archives.read_nested_tables(
            self.spark, folder, columns_by_token, delimiter, expected=expected
        )
        return {name: tables[token] for name, token in POLICY_TOKENS.items()}

    def name_responses(self) -> DataFrame | None:
        """Read the saved name-history responses, or return None if their folder is missing."""
        if not self.folder.holds("name_history"):
            return None
        return name_history.read_responses(
            self.spark, self.folder.path_of("name_history")
        )

    def _rows(self, name: str) -> DataFrame:
        spark, path_of = self.spark, self.folder.path_of
        if name in _PLAN_LAYOUTS:
            df = read_plan_file(spark, self.folder.path, _PLAN_LAYOUTS[name])
            return (
                _add_file_line_numbers(df) if "line_no" in INPUT_COLUMNS[name] else df
            )
        if name in TEXT_FILES:
            return self._text_table(*TEXT_FILES[name])
        if name in PAGED_FIELDS:
            return read_paged_table(self.pages_of(name), name)
        if name in POLICY_TOKENS:
            return self._policy_tables[name]
        if name == "vocabulary":
            return _add_archive_line_numbers(
                archives.read_vocabulary(spark, self._required("vocabulary"))
            )
        if name == "entities":
            df = delimited.read_entities(
                spark, path_of("entities.csv"), path_of("entities")
            )
            return (
                _add_file_line_numbers(df)
                if df.inputFiles()
                else _create_empty_input(spark, name)
            )
        return self.pages_of(name)

    @cached_property
    def _policy_tables(self) -> dict[str, DataFrame]:
        return self.policy_tables()

    def _required(self, name: str) -> str:
        if not self.folder.holds(name):
            raise MissingInputError(f"{self.folder.path} has no '{name}'")
        return self.folder.path_of(name)

    def _text_table(
        self, name: str, delimiter: str, headers: Mapping[str, str], encoding: str
    ) -> DataFrame:
        zip_name = f"{name.rpartition('.')[0]}.zip"
        if self.folder.holds(zip_name):
            path = self.folder.path_of(zip_name)
            df = archives.read_member_table(
                self.spark, path, headers, delimiter, encoding
            )
            return _add_archive_line_numbers(df)
        path = self._required(name)
        # These files are small (one row per county or ZIP area), so one task per file is enough.
        df = delimited.read_delimited(
            self.spark, path, headers, delimiter, encoding, True
        )
        return _add_file_line_numbers(df)

    def _page_files(self, datasets: list[str]) -> DataFrame:
        available_datasets = [
            name for name in self.folder.names("pages") if name in datasets
        ]
        if not available_datasets:
            return _create_empty_input(self.spark, "pages")
        folders = [self.folder.path_of(f"pages/{name}") for name in available_datasets]
        files_df = read_whole_files(self.spark, folders).toDF(
            *INPUT_COLUMNS["pages"][1:]
        )
        keys = ["dataset", "request"]
        return enrich(
            files_df,
            with_global_row_number(files_df.select(*keys), keys, "page_id", start=1),
            keys,
        )


def read_paged_table(pages_df: DataFrame, name: str) -> DataFrame:
    """Parse the named ``PAGED_FIELDS`` input from raw or already split pages."""
    fields_ddl = ", ".join(
        f"`{field}`: string" for field in PAGED_FIELDS[name].values()
    )
    records_df = pages.parse_records(
        pages_df.filter(col("dataset") == name), f"struct<{fields_ddl}>"
    )
    fields = (col("record")[field].alias(c) for c, field in PAGED_FIELDS[name].items())
    line_no = shiftleft("page_id", 32) + col("record_no")
    return records_df.select(line_no.alias("line_no"), *fields).select(
        *INPUT_COLUMNS[name]
    )


def _add_archive_line_numbers(df: DataFrame) -> DataFrame:
    return with_global_row_number(df, ["archive", "row_no"], "line_no", start=1)


def _add_file_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` to a DataFrame that comes directly from a file scan.

    A task reads each file split sequentially, so sorting by file path, split offset and
    monotonically increasing ID recovers the source order.
    """
    metadata = df.metadataColumn("_metadata")
    sort_key = struct(
        metadata["file_path"],
        metadata["file_block_start"],
        monotonically_increasing_id(),
    )
    keyed_df = materialize(df.withColumn("_place", sort_key))
    return with_global_row_number(keyed_df, ["_place"], "line_no", start=1).drop(
        "_place"
    )


def _create_empty_input(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], build_raw_schema(INPUT_COLUMNS[name])).limit(0)
