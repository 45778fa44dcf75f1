"""Status vectors: a drug's coverage status on every formulary, encoded as one compact string.

Character *i* describes the formulary at index *i*. It is '-' if the drug is not listed, and
otherwise the hexadecimal digit of 1 + 2 * pa + 4 * st + 8 * ql.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    instr,
    length,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    repeat,
    rpad,
    size,
    sort_array,
    split,
    struct,
    substring,
    translate,
    when,
    zip_with,
)

from caregrid.coverage.listings import RESTRICTION_COLUMNS, format_restrictions
from caregrid.operators.joins import enrich
from caregrid.operators.rows import row_count
from caregrid.operators.skew import repartition_for_fanout

NOT_LISTED = "-"
_STATUS_CHARACTERS = "123456789abcdef"
_RESTRICTION_BITS = {"pa": 2, "st": 4, "ql": 8}
# A 64-bit word holds 16 hex digits; a segment is the largest chunk one task encodes or decodes.
_WORD_SIZE = 16
SEGMENT_SIZE = 65_536


def status_code() -> Column:
    """Encode a listing's status as an integer from 1 to 15."""
    return sum(
        (col(name).cast("long") * bit for name, bit in _RESTRICTION_BITS.items()),
        start=1,
    )


def status_character() -> Column:
    """Encode a listing's status as its character in the status vector."""
    return substring(lit(_STATUS_CHARACTERS), status_code().cast("int"), lit(1))


def unlisted_vector(formulary_order: DataFrame) -> Column:
    """Return the status vector for a drug that no formulary lists."""
    return repeat(lit(NOT_LISTED), row_count(formulary_order).cast("int"))


def status_matrix(
    listings: DataFrame, formulary_order: DataFrame, segment: int = SEGMENT_SIZE
) -> DataFrame:
    """Build the status ``vector`` of each listed drug. ``listings`` may also be typed product rows.

    Statuses are packed into words with a bitwise OR, which merges a drug's products and shrinks
    the data by up to 16x before the shuffle. Words are then concatenated into segments, and
    segments into vectors.
    """
    formulary_idx = col("formulary_idx")
    shift = ((_WORD_SIZE - 1 - formulary_idx % _WORD_SIZE) * 4).cast("int")
    word = bit_or(call_function("shiftleft", status_code(), shift))
    words = (
        enrich(listings, formulary_order, "formulary_id")
        .groupBy("rxcui", (formulary_idx - formulary_idx % _WORD_SIZE).alias("start"))
        .agg(
            _hex_to_status_characters(lpad(F.hex(word), _WORD_SIZE, "0")).alias("text")
        )
    )
    concatenated_df = _joined(_joined(words, floor(col("start") / segment)))
    left_padded = concat(repeat(lit(NOT_LISTED), col("start").cast("int")), "text")
    vector = rpad(left_padded, row_count(formulary_order).cast("int"), NOT_LISTED)
    return concatenated_df.select("rxcui", vector.alias("vector"))


def expand_status_matrix(
    matrix: DataFrame, formulary_order: DataFrame, segment: int = SEGMENT_SIZE
) -> DataFrame:
    """Decode status vectors into one labelled row per drug and formulary."""
    is_listed = col("status") != NOT_LISTED
    code = when(is_listed, instr(lit(_STATUS_CHARACTERS), col("status")))
    cells = explode_status_cells(matrix, segment).withColumns(
        {name: code.bitwiseAND(bit) != 0 for name, bit in _RESTRICTION_BITS.items()}
    )
    return enrich(cells, formulary_order, "formulary_idx").select(
        "rxcui",
        "formulary_id",
        "formulary_idx",
        is_listed.alias("listed"),
        *RESTRICTION_COLUMNS,
        when(is_listed, format_restrictions())
        .otherwise("not listed")
        .alias("restrictions"),
    )


def explode_status_cells(matrix: DataFrame, segment: int = SEGMENT_SIZE) -> DataFrame:
    """Explode vectors into one (``rxcui``, ``formulary_idx``, ``status``) row per character."""
    chunks = regexp_extract_all("vector", lit(f".{{1,{segment}}}"), 0)
    segments = matrix.select("rxcui", posexplode(chunks).alias("segment_no", "text"))
    characters = repartition_for_fanout(segments, "rxcui", "segment_no").select(
        "rxcui", "segment_no", posexplode(split("text", "")).alias("place", "status")
    )
    formulary_idx = col("segment_no").cast("long") * segment + col("place")
    return characters.select("rxcui", formulary_idx.alias("formulary_idx"), "status")


def _hex_to_status_characters(hex_digits: Column) -> Column:
    return translate(hex_digits, "0ABCDEF", f"{NOT_LISTED}abcdef")


def _joined(chunks: DataFrame, *group_cols: Column) -> DataFrame:
    """Concatenate each drug's ``text`` chunks by ``start`` offset, padding gaps as not listed."""

    def pad_to_next_chunk(chunk: Column, next_chunk: Column) -> Column:
        width = coalesce(next_chunk["start"] - chunk["start"], length(chunk["text"]))
        return rpad(chunk["text"], width.cast("int"), NOT_LISTED)

    sorted_chunks = sort_array(collect_list(struct("start", "text"))).alias("pieces")
    padded_chunks = zip_with(
        "pieces", F.slice("pieces", 2, size("pieces")), pad_to_next_chunk
    )
    return (
        chunks.groupBy("rxcui", *group_cols)
        .agg(F.min("start").alias("start"), sorted_chunks)
        .select("rxcui", "start", array_join(padded_chunks, "").alias("text"))
    )
