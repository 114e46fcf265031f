"""Tests for parsing raw strings into typed values or null. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import unix_seconds

from coverlake.functions import parsing
from tests.support import evaluate_column_function, utc

CASES = {
    parsing.parse_date: (
        {"2024-01-05": date(2024, 1, 5), "2024-02-29": date(2024, 2, 29)},
        [
            "2023-02-29",
            "2024-1-5",
            "31/01/2024",
            "2024-01-05 00:00:00",
            " 2024-01-05",
            "2024",
        ],
    ),
    parsing.parse_integer: (
        {"720": 720, " 7\t": 7, "+7": 7, "-007": -7, "2147483647": 2**31 - 1},
        ["720.0", "2147483648", "7 7", "1e2", "٧", "+"],
    ),
    parsing.parse_score: (
        {"72.5": 72.5, ".5": 0.5, "7.": 7.0, "0": 0.0},
        ["-5", " 7", "1.2.3", ".", "61%", "1e2", "5\n"],
    ),
    parsing.parse_money: (
        {" $1,200.50 ": 1200.5, "-$80.00": -80.0, "1.200E+03": 1200.0, "$ 7": 7.0},
        ["USD 90.00", "(75.00)", "NaN", "Infinity", "1e999", "5d", "0x1p3", "$"],
    ),
    parsing.parse_money_with_units: (
        {"$1,200/yr": 1200.0, "-5 USD": -5.0, "$50K": 50.0, "1e5": 15.0},
        ["Rs. 90", "TBD", "₹5", "1 200"],
    ),
    parsing.parse_flag: (
        dict.fromkeys(["Yes", "Y", "True", "1"], True)
        | dict.fromkeys(["No", "N", "False", "0"], False),
        ["yes", "Y ", "TRUE", "Maybe"],
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", CASES, ids=lambda parse: parse.__name__)
def test_parser_accepts_valid_input_and_returns_null_otherwise(
    spark, configure, parse, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases, invalid_inputs = CASES[parse]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, "", " ", None])
    assert evaluate_column_function(spark, parse, expected) == expected


def test_parse_integer_preserves_bigint_precision(spark):
    expected = {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        " 1": None,
    }
    actual = evaluate_column_function(
        spark, lambda text: parsing.parse_integer(text, "bigint", False), expected
    )
    assert actual == expected


def test_parse_timestamp_uses_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    expected = {
        text: utc(text).timestamp() for text in ("2024-03-01", "2024-03-01 23:59:59")
    }
    expected |= dict.fromkeys(
        ["2024-03-01 24:00:00", "2024-03-01T10:00:00", "2024-03-01 10:00"]
    )
    actual = evaluate_column_function(
        spark, lambda text: unix_seconds(parsing.parse_timestamp(text)), expected
    )
    assert actual == expected


def test_parse_money_normalizes_negative_zero(spark):
    actual = evaluate_column_function(
        spark, lambda text: parsing.parse_money(text).cast("string"), ["-0"]
    )
    assert actual == {"-0": "0.0"}
