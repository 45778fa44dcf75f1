"""Run a ready-made corpus query and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from caregrid.llm import queries
from caregrid.session import create_cluster_session, create_local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="caregrid.llm", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("input", help="a folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    cores = args.local_cores
    spark = (
        create_local_session(args.query, cores)
        if cores
        else create_cluster_session(args.query)
    )
    queries_by_name[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
