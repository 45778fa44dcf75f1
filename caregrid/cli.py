"""The command line: run a build, a streaming job or a ready-made query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from caregrid.access import queries as access_queries
from caregrid.access.model import AccessModel
from caregrid.access.scorecards import EQUAL_WEIGHTS, ACTION_RULES
from caregrid.coverage import queries as coverage_queries
from caregrid.coverage.documents import DOCUMENT_SETS
from caregrid.errors import CaregridError, MissingInputError
from caregrid.operators.conditions import Rule
from caregrid.operators.documents import PART
from caregrid.plans import access_build, coverage_build
from caregrid.plans import queries as build_queries
from caregrid.plans.stages import ALL_STAGES
from caregrid.session import create_cluster_session, create_local_session
from caregrid.sources.downloads import POLICY_DELIMITER, Downloads
from caregrid.sources.store import JsonStore, TableStore
from caregrid.sources.tables import LandedTables, stream_input
from caregrid.streaming.listings import maintain_listings
from caregrid.streaming.payments import maintain_monthly_payments
from caregrid.streaming.trials import maintain_studies
from caregrid.streaming.utilization import maintain_utilization

log = logging.getLogger(__name__)

# Maps each streaming job to its input name and the function that builds its stream writer.
STREAMS = {
    "listings": ("products", maintain_listings),
    "utilization": ("services", maintain_utilization),
    "trials": ("pages", maintain_studies),
    "payments": ("pages", maintain_monthly_payments),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: query
        for module in (coverage_queries, access_queries, build_queries)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("caregrid").setLevel(logging.INFO)
    try:
        options.command(options)
    except CaregridError as error:
        log.error("%s", error)
        return 1
    return 0


def _create_session(options: argparse.Namespace) -> SparkSession:
    if options.local_cores:
        return create_local_session("caregrid", options.local_cores)
    return create_cluster_session("caregrid")


def _build_coverage(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    settings = coverage_build.CoverageSettings(
        options.vintage, options.year, options.strict
    )
    inputs = LandedTables(spark, options.input) if options.landed else options.input
    reports = coverage_build.build_coverage(
        spark,
        inputs,
        options.output,
        options.stage,
        settings=settings,
        resume=options.resume,
    )
    print(json.dumps(reports, indent=2))


def _build_access(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    rules = (
        ACTION_RULES
        if options.rules is None
        else [Rule.from_dict(rule) for rule in options.rules]
    )
    settings = access_build.AccessSettings(
        options.run_date,
        options.strict,
        weights=options.weights,
        rules=rules,
        policy_delimiter=options.policy_delimiter,
    )
    inputs = (LandedTables if options.landed else Downloads)(spark, options.input)
    reports = access_build.build_access(
        spark,
        inputs,
        options.output,
        options.stage,
        settings=settings,
        resume=options.resume,
    )
    print(json.dumps(reports, indent=2))


def _run_stream(options: argparse.Namespace) -> None:
    spark = _create_session(options)
    input_name, build_writer = STREAMS[options.job]
    static_inputs = {}
    if options.job == "utilization":
        if options.tables is None:
            raise CaregridError("this job needs --tables, to place ZIP codes in units")
        static_inputs["zips"] = AccessModel(
            spark, LandedTables(spark, options.tables)
        ).zip_units
    stream_df = stream_input(spark, input_name, options.inbox)
    writer = build_writer(
        stream_df, store=TableStore(spark, options.output), **static_inputs
    )
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _run_query(options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    parameters = dict(_parse_parameter(query, assignment) for assignment in options.set)
    result = query(_create_session(options), options.input, **parameters)
    if options.output is None:
        result.show()
    else:
        result.write.parquet(options.output)


def _parse_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse NAME=VALUE. The value is decoded as JSON unless the parameter is a string."""
    name, _, raw_value = assignment.partition("=")
    query_params = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in query_params:
        raise CaregridError(
            f"{query.__name__} has no parameter '{name}'; it has {list(query_params)}"
        )
    if query_params[name].annotation in ("str", "str | None"):
        return name, raw_value
    try:
        value, default = json.loads(raw_value), query_params[name].default
        if isinstance(default, tuple) and default and is_dataclass(default[0]):
            value = [type(default[0])(**fields) for fields in value]
    except (TypeError, ValueError) as error:
        raise CaregridError(f"cannot read the value of '{name}': {error}") from error
    return name, value


def _show_document(options: argparse.Namespace) -> None:
    site_store = JsonStore(_create_session(options), f"{options.output}/site")
    parts = site_store.document(DOCUMENT_SETS[options.kind], options.key)
    if parts.isEmpty():
        raise MissingInputError(f"there is no {options.kind} '{options.key}'")
    row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    for (line,) in parts.orderBy(PART).select(row_json).toLocalIterator():
        print(line)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _json_file(path: str) -> object:
    return json.loads(Path(path).read_text("utf-8"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caregrid", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_build_command(
        name: str, stages: Sequence[str], command: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=f"run the {name} build")
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a folder of downloads")
        subparser.add_argument(
            "output", help="the folder for hand-over tables and published JSON"
        )
        subparser.add_argument(
            "--landed", action="store_true", help="the input is Parquet tables"
        )
        subparser.add_argument(
            "--stage", choices=[*stages, ALL_STAGES], default=ALL_STAGES
        )
        subparser.add_argument(
            "--resume", action="store_true", help="skip the finished stages"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="stop when a check fails"
        )
        return subparser

    coverage = add_build_command("coverage", coverage_build.STAGES, _build_coverage)
    coverage.add_argument("--vintage", help="the delivery's date, for the metadata")
    coverage.add_argument(
        "--year", type=int, help="the contract year, for the metadata"
    )

    access = add_build_command("access", access_build.STAGES, _build_access)
    access.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    access.add_argument(
        "--rules", type=_json_file, help="a JSON file with a list of rules"
    )
    access.add_argument(
        "--weights",
        type=_json_file,
        default=EQUAL_WEIGHTS,
        help="a JSON file of dimension weights",
    )
    access.add_argument(
        "--policy-delimiter",
        default=POLICY_DELIMITER,
        help="the delimiter of the policy CSV files",
    )

    stream = subparsers.add_parser(
        "stream", help="keep a table current with the files that arrive"
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream.add_argument(
        "output", help="the folder for the table and the job's progress"
    )
    stream.add_argument(
        "--tables", help="a folder of Parquet tables with the area files"
    )
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.set_defaults(command=_run_query)
    query.add_argument("name", choices=sorted(get_named_queries()), metavar="name")
    query.add_argument("input", help="a folder of Parquet tables")
    query.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )

    document = subparsers.add_parser(
        "document", help="print a published document's head and parts"
    )
    document.set_defaults(command=_show_document)
    document.add_argument("output", help="the output folder of a coverage build")
    document.add_argument("kind", choices=DOCUMENT_SETS)
    document.add_argument("key")

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser
