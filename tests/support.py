"""Helpers for building test DataFrames and comparing results with reference SQL queries."""

from __future__ import annotations

import io
import json
import math
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caregrid.sources.schemas import INPUT_COLUMNS, build_raw_schema
from caregrid.sources.tables import INPUT_LOCATIONS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def table(
    spark: SparkSession, schema: str | StructType, values: Iterable[Sequence]
) -> DataFrame:
    """Create a small JVM-backed DataFrame that can be read without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def raw(
    spark: SparkSession, name: str, columns: str, values: Iterable[Sequence]
) -> DataFrame:
    """Create a raw input DataFrame with 1-based line numbers and nulls in unspecified columns."""
    records = [
        {"line_no": line_no, **dict(zip(columns.split(), row, strict=True))}
        for line_no, row in enumerate(values, start=1)
    ]
    all_columns = INPUT_COLUMNS[name]
    assert set(columns.split()) <= set(all_columns)
    return table(
        spark,
        build_raw_schema(all_columns),
        [[row.get(c) for c in all_columns] for row in records],
    )


def write_landing_tables(
    data_dir: Path, inputs: Mapping[str, tuple[str, Iterable[Sequence]]]
) -> str:
    """Write every landing table as Parquet, populated only with the rows given in `inputs`."""
    columns = defaultdict(dict)
    records = defaultdict(list)
    for name, (table_name, file_kind) in INPUT_LOCATIONS.items():
        columns[table_name] |= dict.fromkeys(
            INPUT_COLUMNS[name] + (("file_kind",) if file_kind else ())
        )
        provided_columns, values = inputs.get(name, ("", []))
        for line_no, row in enumerate(values, start=1):
            fields = dict(zip(provided_columns.split(), row, strict=True))
            records[table_name].append(
                {"line_no": line_no, "file_kind": file_kind, **fields}
            )
    for table_name in columns:
        schema = to_arrow_schema(build_raw_schema(columns[table_name]))
        pq.write_table(
            pa.Table.from_pylist(records[table_name], schema),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def create_pages_df(
    spark: SparkSession, dataset: str, payloads: dict[int, Any]
) -> DataFrame:
    """Create raw pages from payloads keyed by page ID, JSON-encoding all but strings and nulls."""
    serialized = {
        page_id: (
            payload
            if payload is None or isinstance(payload, str)
            else json.dumps(payload)
        )
        for page_id, payload in payloads.items()
    }
    values = [
        (i, dataset, "request", datetime(2026, 3, 1), text)
        for i, text in serialized.items()
    ]
    return raw(spark, "pages", "page_id dataset request fetched_at payload", values)


def make_study(nct_id: str, status: str, *locations: dict[str, str]) -> dict[str, Any]:
    """Build a study record in the search API's response format."""
    return {
        "protocolSection": {
            "identificationModule": {"nctId": nct_id},
            "statusModule": {"overallStatus": status},
            "contactsLocationsModule": {"locations": locations} if locations else {},
        }
    }


def make_zip(members: dict[str, str | bytes]) -> bytes:
    """Build an in-memory ZIP archive from a mapping of file names to contents."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def vocabulary_line(rxcui: str, name: str, tty: str = "SCD") -> str:
    """Build an RxNorm vocabulary line with placeholders in the unused fields."""
    return f"{rxcui}|{'x|' * 10}RXNORM|{tty}|x|{name}|x|N|x|\n"


def rows(frame: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns as a sorted list of tuples, nulls first."""
    return sort_rows(map(tuple, frame.select(*columns.split()).collect()))


def sort_rows(values: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats to nine significant digits."""

    def sort_key(value: Any) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(values, key=lambda row: tuple(map(sort_key, row)))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query in the block, including checkpoints and writes.

    The yielded list is populated when the block exits.
    """

    def list_executions() -> list[Any]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        jvm_executions = (
            spark._jsparkSession.sharedState().statusStore().executionsList()
        )
        return [jvm_executions.apply(i) for i in range(jvm_executions.size())]

    plans = []
    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    yield plans
    plans += [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the DuckDB query, allowing for rounding in float sums."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(query)
        types = [SPARK_TYPES[str(column_type)] for column_type in relation.types]
        assert result.dtypes == list(zip(relation.columns, types))
        expected = sort_rows(relation.fetchall())
    actual = rows(result)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{got}, expected {wanted}"


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
