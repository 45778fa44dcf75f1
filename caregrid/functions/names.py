"""Name normalization and sort keys for matching and ordering spelling variants."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    lit,
    lpad,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from caregrid.functions.columns import ColumnOrName, as_column, typed_literal

# Suffixes used in the names of counties and county equivalents.
COUNTY_SUFFIXES = (
    "CITY AND BOROUGH",
    "CENSUS AREA",
    "MUNICIPALITY",
    "MUNICIPIO",
    "BOROUGH",
    "COUNTY",
    "PARISH",
    "DISTRICT",
    "ISLAND",
)

# Higher Unicode planes contain no combining marks and nothing that decomposes to Latin letters.
_LAST_FOLDED_CODE_POINT = 0x1FFFF
_FIRST_PRIVATE_CODE_POINT = 0xE000


@cache
def _build_folding_map() -> dict[str, str]:
    """Map characters to their folded form, where that form is empty or contains A-Z or 0-9."""
    folding_map = {}
    for char in map(chr, range(_LAST_FOLDED_CODE_POINT + 1)):
        if (
            unicodedata.decomposition(char)
            or unicodedata.combining(char)
            or char.islower()
        ):
            decomposed = unicodedata.normalize("NFKD", char)
            folded = "".join(
                part for part in decomposed if not unicodedata.combining(part)
            ).upper()
            if not folded or re.search("[A-Z0-9]", folded):
                folding_map[char] = folded
    return folding_map


def _fold_unicode(name: Column) -> Column:
    """Apply NFKD, drop combining marks and uppercase. Spark has no built-in for the first two.

    ``translate`` handles one-to-one replacements and deletions. A character that expands to
    several, such as a ligature, is first mapped to a private-use placeholder that indexes its
    replacement. Only the rare names containing a placeholder are then split and expanded.
    """
    char_map = {
        char: folded
        for char, folded in _build_folding_map().items()
        if len(folded) == 1
    }
    dropped = [char for char, folded in _build_folding_map().items() if not folded]
    expansions = {
        char: folded for char, folded in _build_folding_map().items() if len(folded) > 1
    }
    placeholders = [chr(_FIRST_PRIVATE_CODE_POINT + i) for i in range(len(expansions))]
    char_map |= dict(zip(expansions, placeholders)) | dict.fromkeys(placeholders, " ")
    replacements = typed_literal(list(expansions.values()), "array<string>")

    def expand_placeholder(char: Column) -> Column:
        return coalesce(
            get(replacements, F.ascii(char) - _FIRST_PRIVATE_CODE_POINT), char
        )

    text = translate(name, "".join([*char_map, *dropped]), "".join(char_map.values()))
    expanded = array_join(transform(split(text, ""), expand_placeholder), "")
    return when(
        text.rlike(f"[{placeholders[0]}-{placeholders[-1]}]"), expanded
    ).otherwise(text)


def normalized(name: ColumnOrName) -> Column:
    """Normalize to single-spaced words of A-Z and 0-9: 'Doña  Ana!' becomes 'DONA ANA'."""
    return trim(regexp_replace(_fold_unicode(as_column(name)), "[^A-Z0-9]+", " "))


def without_designator(
    name: ColumnOrName, designators: Sequence[str] = COUNTY_SUFFIXES
) -> Column:
    """Strip the longest designator suffix from a normalized name: 'ROCK ISLAND' becomes 'ROCK'."""
    return regexp_replace(name, f" (?:{'|'.join(designators)})$", "")


def remove_spaces(name: ColumnOrName) -> Column:
    """Remove all spaces, so that 'LA SALLE' matches 'LASALLE'."""
    return replace(name, lit(" "))


def natural_key(name: ColumnOrName) -> Column:
    """Build a natural sort key that orders digits numerically, so 'GOLD 2' precedes 'GOLD 10'.

    Each digit run is stripped of leading zeros and prefixed with its length, so numbers of any
    size are supported.
    """

    def encode_token(token: Column) -> Column:
        digits = ltrim(token, lit("0"))
        length = lpad(F.length(digits).cast("string"), 10, "0")
        return when(token.rlike("^[0-9]"), concat(length, digits)).otherwise(token)

    tokens = regexp_extract_all(name, lit("[0-9]+|[^0-9]+"), 0)
    return array_join(transform(tokens, encode_token), "")
