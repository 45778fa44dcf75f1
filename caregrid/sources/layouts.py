"""Layouts and readers for the seven pipe-delimited plan files in a monthly delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caregrid.errors import LayoutError, MissingInputError
from caregrid.operators.quality import Bounds
from caregrid.sources.files import HadoopFolder, literal_path
from caregrid.sources.schemas import INPUT_COLUMNS, build_raw_schema

# Published header names that are accepted as aliases for layout columns.
_HEADER_ALIASES = {"state": "state_code"}


@dataclass(frozen=True)
class PlanFileLayout:
    """A plan file's name prefix, input name, expected row count range and encoding."""

    key: str
    prefix: str
    input_name: str
    row_bounds: Bounds
    encoding: str = "UTF-8"

    @property
    def columns(self) -> list[str]:
        """The column names in file order."""
        return [
            column for column in INPUT_COLUMNS[self.input_name] if column != "line_no"
        ]


# Published file name prefixes, with loose row count bounds for a national delivery.
LAYOUTS = {
    layout.key: layout
    for layout in (
        PlanFileLayout(
            "plan_info",
            "plan information",
            "plan_info",
            Bounds(50_000, 500_000),
            "ISO-8859-1",
        ),
        PlanFileLayout(
            "basic",
            "basic drugs formulary file",
            "products",
            Bounds(500_000, 5_000_000),
        ),
        PlanFileLayout(
            "excluded",
            "excluded drugs formulary file",
            "exclusions",
            Bounds(1_000, 200_000),
        ),
        PlanFileLayout(
            "bene_cost", "beneficiary cost file", "costs", Bounds(50_000, 1_000_000)
        ),
        PlanFileLayout(
            "insulin",
            "insulin beneficiary cost file",
            "insulin",
            Bounds(5_000, 500_000),
        ),
        PlanFileLayout(
            "indication",
            "indication based coverage formulary file",
            "indications",
            Bounds(50, 50_000),
        ),
        PlanFileLayout(
            "geo", "geographic locator file", "locator", Bounds(3_000, 4_000)
        ),
    )
}


def find_plan_file(folder: HadoopFolder, layout: PlanFileLayout) -> str:
    """Return the name of the single non-sample ``.txt`` entry matching the layout's prefix."""

    def matches_layout(name: str) -> bool:
        return (
            name.startswith(layout.prefix)
            and name.endswith(".txt")
            and "sample" not in name
        )

    match [name for name in folder.names() if matches_layout(name.lower())]:
        case [name]:
            return name
        case []:
            raise MissingInputError(f"{folder.path} has no '{layout.prefix}*.txt'")
        case matches:
            raise LayoutError(
                f"{folder.path} has several '{layout.prefix}' files: {matches}"
            )


def read_validated_header(
    folder: HadoopFolder, name: str, layout: PlanFileLayout
) -> list[str]:
    """Read the header and validate it against the layout, ignoring case and surrounding spaces."""
    header = folder.first_line(name, layout.encoding).removeprefix("\ufeff").split("|")
    fields = [field.strip(" ").lower() for field in header]
    if [_HEADER_ALIASES.get(field, field) for field in fields] != layout.columns:
        raise LayoutError(
            f"'{name}' has the fields {fields}, but its layout is {layout.columns}"
        )
    return header


def read_plan_file(
    spark: SparkSession, folder: str, layout: PlanFileLayout
) -> DataFrame:
    """Find a plan file and read its fields as raw strings; only empty fields become null.

    The file may also be a folder of part files that each repeat the header. A line with the wrong
    number of fields fails the job.
    """
    delivery_folder = HadoopFolder(spark, folder)
    name = find_plan_file(delivery_folder, layout)
    reader = spark.read.schema(
        build_raw_schema(read_validated_header(delivery_folder, name, layout))
    ).options(
        sep="|",
        encoding=layout.encoding,
        header=True,
        enforceSchema=False,
        # The files are unquoted, so use a quote character that cannot occur within a line.
        quote="\r",
        mode="FAILFAST",
        # With column pruning, Spark validates the field count only when all columns are selected.
        columnPruning=False,
    )
    return reader.csv(literal_path(delivery_folder.path_of(name))).toDF(*layout.columns)
