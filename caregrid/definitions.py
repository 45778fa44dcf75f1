"""Reference implementations of the queries in plain DuckDB SQL.

The ``sql`` folders next to the queries hold one statement per result, written for clarity rather
than speed. Tests compare the Spark output against them. A statement declares its dependencies
in a first line ``-- uses: a, b`` and can call the macros below as ``{name: argument}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from graphlib import TopologicalSorter
from pathlib import Path

_DECIMAL_PATTERN = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_CAST_DOUBLE_SQL = "try_cast(trim(@, ' ') AS DOUBLE)"
_IS_NUMBER_SQL = f"regexp_full_match(trim(@, ' '), {_DECIMAL_PATTERN}) AND isfinite({_CAST_DOUBLE_SQL})"

SQL_MACROS = {
    "trim": "trim(@, ' ')",
    "number": f"(CASE WHEN {_IS_NUMBER_SQL} THEN {_CAST_DOUBLE_SQL} END)",
    "integer": f"(CASE WHEN {_IS_NUMBER_SQL} AND {_CAST_DOUBLE_SQL} = floor({_CAST_DOUBLE_SQL})"
    f" THEN try_cast({_CAST_DOUBLE_SQL} AS INTEGER) END)",
    "r1": "(round_even((@) * 10, 0) / 10)",
    "r3": "(round_even((@) * 1000, 0) / 1000)",
    "r4": "(round_even((@) * 10000, 0) / 10000)",
    "pad2": "lpad(@, greatest(length(@), 2)::INTEGER, '0')",
    "pad3": "lpad(@, greatest(length(@), 3)::INTEGER, '0')",
    "pad5": "lpad(@, greatest(length(@), 5)::INTEGER, '0')",
    "plan_key": "(@.contract_id || '_' || @.plan_id || '_' || @.segment_id)",
    "pct": "(CASE WHEN @ IS NOT NULL THEN (rank() OVER (ORDER BY @ NULLS LAST)"
    " + (count(*) OVER (PARTITION BY @) - 1) / 2) / count(@) OVER () END)",
    "score": "(CASE WHEN count(DISTINCT @) OVER () <= 1 THEN 50::DOUBLE"
    " ELSE {r1: 100 * {pct: @}} END)",
}

_INNERMOST_MACRO_PATTERN = re.compile(rf"\{{({'|'.join(SQL_MACROS)}): ([^{{}}]+)\}}")


def load_definitions(extra_folders: Iterable[Path] = ()) -> dict[str, str]:
    """Load each statement by name as standalone SQL over views named after the raw tables."""
    folders = [Path(__file__).parent, *extra_folders]
    sql_by_name = {
        path.stem: path.read_text("utf-8") for f in folders for path in f.rglob("*.sql")
    }
    return {
        name: _expand_macros(_inline_ctes(name, sql_by_name)) for name in sql_by_name
    }


def _inline_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        uses_match = re.match(r"-- uses: (.*)", sql_by_name[cte_name])
        dependencies[cte_name] = uses_match[1].split(", ") if uses_match else []
        pending.extend(dependencies[cte_name])
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _expand_macros(statement: str) -> str:
    n_replaced = 1
    while n_replaced:
        statement, n_replaced = _INNERMOST_MACRO_PATTERN.subn(
            lambda match: SQL_MACROS[match[1]].replace("@", match[2]), statement
        )
    return statement
