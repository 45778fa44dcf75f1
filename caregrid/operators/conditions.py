"""Declarative filters and threshold rules."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    lit,
    nanvl,
    struct,
    when,
)

_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "=": operator.eq,
    "==": operator.eq,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "contains": lambda col, substring: col.contains(substring),
    # Only % and _ are wildcards; backslashes are matched literally.
    "LIKE": lambda col, pattern: col.like(pattern.replace("\\", "\\\\")),
}

_EVIDENCE_TYPE = "array<struct<metric:string,value:double>>"
_ACTIONS_TYPE = f"array<struct<rule_no:int,role_name:string,action_text:string,evidence:{_EVIDENCE_TYPE}>>"


class Condition(NamedTuple):
    """A comparison between a column and a literal. Null values never match."""

    column: str
    op: str
    value: str | float


@dataclass(frozen=True)
class Rule:
    """A recommended action for a role. Applies when all conditions hold, or if there are none."""

    rule_no: int
    role: str
    conditions: Sequence[Condition]
    action: str

    @classmethod
    def from_dict(cls, fields: Mapping[str, Any]) -> Rule:
        """Build a rule from parsed JSON, where a condition is a [metric, operator, value] list."""
        conditions = tuple(
            Condition(*condition) for condition in fields.get("conditions", ())
        )
        return cls(fields["rule_no"], fields["role"], conditions, fields["action"])


def all_of(
    conditions: Sequence[Condition], read: Callable[[str], Column] = F.col
) -> Column:
    """Combine conditions with AND into an expression that supports predicate pushdown."""
    unknown_ops = [op for _, op, _ in conditions if op not in _OPERATORS]
    if unknown_ops:
        raise ValueError(
            f"unknown operators {unknown_ops}; choose from {list(_OPERATORS)}"
        )
    predicates = (
        _OPERATORS[op](read(column), value) for column, op, value in conditions
    )
    return reduce(operator.and_, predicates, lit(True))


def explode_predicate_matches(
    df: DataFrame, predicates: Sequence[Column], output_col: str
) -> DataFrame:
    """Evaluate several predicates in one scan, emitting each row once per matching predicate.

    ``output_col`` holds the 1-based index of the predicate.
    """
    matches = [when(predicate, i) for i, predicate in enumerate(predicates, start=1)]
    indices = array(*matches).cast("array<int>")
    matched = df.filter(reduce(operator.or_, predicates, lit(False)))
    return matched.select(explode(indices).alias(output_col), "*").filter(
        F.col(output_col).isNotNull()
    )


def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return an array column of the rules matching each row of ``df``, with their metric values.

    A condition fails if its metric is null, NaN or not a column of ``df``.
    """
    columns = set(df.columns)

    def metric_value(name: str) -> Column:
        null_value = lit(None).cast("double")
        return (
            nanvl(F.col(name).cast("double"), null_value)
            if name in columns
            else null_value
        )

    def build_action(rule: Rule) -> Column:
        evidence = [
            struct(lit(name).alias("metric"), metric_value(name).alias("value"))
            for name, _, _ in rule.conditions
        ]
        action_struct = struct(
            lit(rule.rule_no).alias("rule_no"),
            lit(rule.role).alias("role_name"),
            lit(rule.action.strip()).alias("action_text"),
            array(*evidence).cast(_EVIDENCE_TYPE).alias("evidence"),
        )
        return when(all_of(rule.conditions, metric_value), action_struct)

    return array_compact(array(*map(build_action, rules)).cast(_ACTIONS_TYPE))
