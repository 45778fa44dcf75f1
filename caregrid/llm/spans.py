"""Extract regex matches as a table of spans, using only built-in Spark functions.

A span has zero-based ``start`` and ``end`` offsets in code points, end exclusive. Spark can return
the matches of a pattern and the gaps between them, but not their offsets, so offsets are computed
as running sums of the lengths. The cost is linear in text length, regardless of the match count.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    desc,
    encode,
    exists,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from caregrid.functions.columns import let, fill_null, fill_null_array
from caregrid.llm.corpus import join_derived, joined_sha256

# Spark's UTF-32 decoder strips one leading BOM, so prepend one to every slice before decoding.
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class SpanRule:
    """A rule selecting the leftmost, non-overlapping ``pattern`` matches that satisfy ``keeps``."""

    kind: str
    pattern: str
    keeps: Callable[[Column], Column] = lambda value: lit(True)


def find_spans(
    docs: DataFrame, rules: Sequence[SpanRule], context: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``kind``, ``start``, ``end`` and ``value`` of all matches, in one scan.

    ``before`` and ``after`` hold up to ``context`` characters on either side of the match, stopping
    at adjacent matches of the same pattern. Ids must be unique and texts must not be null.
    """
    rule_matches = (_match_rule(col("text"), rule, context) for rule in rules)
    matches = docs.select("doc_id", inline(concat(*rule_matches)))
    window_spec = Window.partitionBy("doc_id", "kind").orderBy("match_no")
    end = F.sum(col("gap") + length("value")).over(window_spec).cast("int")
    valid_matches = matches.withColumn("end", end).filter("kept")
    start = (col("end") - length("value")).alias("start")
    return valid_matches.select(
        "doc_id", "kind", start, "end", "value", "before", "after"
    )


def _match_rule(text: Column, rule: SpanRule, context: int) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                lit(rule.kind).alias("kind"),
                i.alias("match_no"),
                length(gaps[i]).alias("gap"),
                value.alias("value"),
                rule.keeps(value).alias("kept"),
                right(gaps[i], lit(context)).alias("before"),
                left(gaps[i + 1], lit(context)).alias("after"),
            ),
        )

    def build_if_any_valid(values: Column) -> Column:
        matches = let(
            split(text, rule.pattern), lambda gaps: build_match_structs(values, gaps)
        )
        return when(exists(values, lambda value: rule.keeps(value)), matches).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_if_any_valid)


def running_max_end(condition: Column) -> Column:
    """Return each document's running maximum ``end`` of spans that satisfy ``condition``.

    The window frame covers all spans that start at or before the current one.
    """
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    return fill_null(F.max(when(condition, col("end"))).over(window_spec), 0)


def summarize_spans(
    docs: DataFrame, spans: DataFrame, kinds: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Aggregate rule-based and ``learned`` spans into one summary row per ``doc_id``.

    ``n_<kind>`` counts the rule-based spans, and ``base_sha256`` is the digest of their list.
    ``spans`` lists all spans as comma-separated ``kind:start:end``. ``order`` gives the sort
    priority of ``start`` and ``kind``; kinds sort as listed in ``kinds``, with any others last.
    """
    kind_rank = array_position(array_append(lit(list(kinds)), col("kind")), col("kind"))
    sort_keys = {"kind": kind_rank.alias("place"), "start": col("start")}
    label = concat_ws(":", "kind", "start", "end").alias("label")
    entry = struct(
        *(sort_keys[name] for name in order), "end", "kind", "learned", label
    )
    doc_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )

    entries = fill_null_array("entries")
    rule_spans = F.filter(entries, lambda span: ~span["learned"])

    def count_kind(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(doc_spans, "doc_id", "left").select(
        "doc_id",
        *(count_kind(kind).alias(f"n_{kind}") for kind in kinds),
        joined_sha256(rule_spans["label"], ",").alias("base_sha256"),
        array_join(entries["label"], ",").alias("spans"),
        (size(entries) - size(rule_spans)).cast("long").alias("n_learned"),
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest one, with ties going to the
    longest. Other columns, and texts without spans, are unchanged. Ids must be unique.
    """
    window_spec = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prev_end = spans.select(
        "doc_id", "kind", "start", "end", fill_null(prev_max_end, 0).alias("resume")
    )
    replacement = when(col("start") >= col("resume"), struct("resume", "start", "kind"))
    plan = struct(
        sort_array(collect_list(replacement)).alias("cuts"), F.max("end").alias("end")
    )
    plans = with_prev_end.groupBy("doc_id").agg(plan.alias("plan"))

    with_plan = join_derived(
        docs.select("doc_id", struct("*").alias("row")), plans, "doc_id"
    )
    text, plan = col("row.text"), col("plan")
    redacted = let(
        encode(text, "UTF-32"), lambda utf32_text: _apply_replacements(utf32_text, plan)
    )
    row = col("row").withField("text", when(plan.isNull(), text).otherwise(redacted))
    return with_plan.select(inline(array(row)))


def _apply_replacements(utf32_text: Column, plan: Column) -> Column:
    """Build the redacted text. UTF-32 is fixed-width, so slicing needs no scan from the start."""

    def decode_slice(start: Column, n_bytes: Column) -> Column:
        with_bom = concat(
            lit(_BYTE_ORDER_MARK), substring(utf32_text, 4 * start + 1, n_bytes)
        )
        return decode(with_bom, "UTF-32")

    def render_replacement(replacement: Column) -> Column:
        prefix = decode_slice(
            replacement["resume"], 4 * (replacement["start"] - replacement["resume"])
        )
        return concat(prefix, lit("["), upper(replacement["kind"]), lit("]"))

    return concat_ws(
        "",
        transform(plan["cuts"], render_replacement),
        decode_slice(plan["end"], length(utf32_text)),
    )
