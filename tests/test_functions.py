"""Tests for column expressions, using Python's numeric and Unicode handling as the reference."""

import re
import sys
import unicodedata
from datetime import date

import numpy as np
from pyspark.sql.functions import col, lit

from caregrid.functions import dates, names, numbers, text
from caregrid.functions.columns import decode, lookup_label
from tests.support import table


def evaluate_column_function(spark, function, values, value_type="string"):
    df = table(spark, f"value {value_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, expected, value_type="string"):
    assert (
        dict(
            zip(
                expected,
                evaluate_column_function(spark, function, expected, value_type),
            )
        )
        == expected
    )


def test_number_parses_decimal_notation_only(spark):
    valid = {" 2 ": 2.0, "+5.": 5.0, ".25": 0.25, "-1e3": -1000.0, "007": 7.0}
    invalid = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e400",
        "1,204",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "٣",
    ]
    assert_function_outputs(spark, numbers.number, {**valid, **dict.fromkeys(invalid)})


def test_integer_parses_32_bit_whole_numbers_only(spark):
    valid = {"3.0": 3, "04": 4, " 2": 2, "1e2": 100, "-2147483648": -(2**31)}
    invalid = [None, "3.5", "2147483648", "1e400", "NA"]
    assert_function_outputs(spark, numbers.integer, {**valid, **dict.fromkeys(invalid)})


def test_round_half_even_matches_numpy_on_ties(spark):
    for scale in (1, 3, 4):
        ties = (np.arange(-500, 2_000) + 0.5) / 10**scale
        actual = evaluate_column_function(
            spark, lambda x, s=scale: numbers.round_half_even(x, s), ties, "double"
        )
        assert actual == np.round(ties, scale).tolist()


def test_ratios_apply_rounding_mode_and_return_null_for_zero_denominator(spark):
    assert_function_outputs(
        spark, lambda n: numbers.percent(lit(1), n), {16: 6.2, 0: None}, "int"
    )
    assert_function_outputs(
        spark, lambda n: numbers.percent_half_up(lit(1), n), {16: 6.3, 0: None}, "int"
    )
    assert_function_outputs(
        spark,
        lambda n: numbers.rate(lit(5_000), n, 100),
        {12_000: 41.7, 0: None},
        "int",
    )


def test_date_parsers_return_null_for_invalid_or_malformed_dates(spark):
    leap_day = date(2024, 2, 29)
    invalid = dict.fromkeys(
        [None, "", "pending", "2023-02-29", "2024-2-29", "2026-13-40", "2024"]
    )
    assert_function_outputs(
        spark, dates.leading_iso_date, {" 2024-02-29 05:35:00": leap_day, **invalid}
    )
    invalid = dict.fromkeys(
        [None, "2/29/2024", "02/30/2024", "02/29/2024 ", "2024-02-29"]
    )
    assert_function_outputs(spark, dates.us_date, {"02/29/2024": leap_day, **invalid})


def test_zero_pad_does_not_truncate(spark):
    expected = {"1001": "01001", "": "00000", "123456": "123456", None: None}
    assert_function_outputs(spark, lambda code: text.zero_pad(code, 5), expected)


def test_parse_flag_requires_exact_match_and_never_returns_null(spark):
    expected = {"Y": True, "1": True, "y": False, "Y ": False, None: False}
    assert_function_outputs(
        spark, lambda value: text.parse_flag(value, "Y", "1"), expected
    )


def test_unknown_code_decodes_to_null_and_label_falls_back_to_code(spark):
    assert_function_outputs(
        spark,
        lambda code: decode(code, {"1": "one"}),
        {"1": "one", "9": None, None: None},
    )
    expected = {1: "one", 9: "9", None: None}
    assert_function_outputs(
        spark, lambda code: lookup_label(code, {"1": "one"}), expected, "int"
    )


def test_normalisation_matches_nfkd_for_all_assigned_characters(spark):
    def normalise_in_python(name):
        decomposed = unicodedata.normalize("NFKD", name)
        unaccented = "".join(
            char for char in decomposed if not unicodedata.combining(char)
        ).upper()
        return " ".join(re.findall("[A-Z0-9]+", unaccented))

    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    samples = [
        "x".join(assigned[start : start + 200])
        for start in range(0, len(assigned), 200)
    ]
    samples += ["  Doña   Ana!", "Bayamo\u0301n", "Straße ½ ﬁn", ""]
    assert evaluate_column_function(spark, names.normalized, samples) == list(
        map(normalise_in_python, samples)
    )


def test_strips_only_one_trailing_designator(spark):
    expected = {
        "JUNEAU CITY AND BOROUGH": "JUNEAU",
        "ROCK ISLAND COUNTY": "ROCK ISLAND",
        "COUNTY": "COUNTY",
        "COUNTY LINE": "COUNTY LINE",
        "HILLSBOROUGH": "HILLSBOROUGH",
    }
    assert_function_outputs(spark, names.without_designator, expected)


def test_natural_key_sorts_digit_runs_of_any_length_numerically(spark):
    sorted_values = [
        "",
        "0",
        "9",
        "A",
        "A 2",
        "A 10",
        "A " + "9" * 40,
        "A 1" + "0" * 40,
        "A1",
        "AB",
    ]
    keys = evaluate_column_function(spark, names.natural_key, sorted_values)
    assert keys == sorted(set(keys))
    assert (
        len(set(evaluate_column_function(spark, names.natural_key, ["A 07", "A 7"])))
        == 1
    )
