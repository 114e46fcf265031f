"""Tests for the text, date, repair and measure column functions."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coverlake import schemas
from coverlake.functions import dates, measures, repairs, text
from tests.support import evaluate_column_function, utc

TEXT_CASES = {
    text.title_case: {
        " new yORK ": "New York",
        "o'neil-bay": "O'neil-bay",
        "éA  b\t": "Éa  B\t",
    },
    text.without_spaces: {"12 34 ": "1234", "  ": None},
    text.single_spaced: {" a \u00a0b\t\n": "a b", "\t": None},
    text.shape: {"USD 1,200.50": "a 9,9.9", "": "", "₹5": "₹9"},
}

REPAIR_CASES = {
    repairs.repair_credit_score: {None: 650, 0: 0, 999: 999},
    repairs.repair_age: {None: 0, -1: 0, 0: 0, 41: 41},
    repairs.repair_claims_history: {None: None, -2: 0, 3: 3},
    repairs.repair_risk_score: {None: None, -40: None, 0: 0},
    repairs.is_possible_credit_score: {299: False, 300: True, 900: True, 901: False},
}


@pytest.mark.parametrize("tidy", TEXT_CASES, ids=lambda func: func.__name__)
def test_text_normalization(spark, tidy):
    expected = TEXT_CASES[tidy] | {None: None}
    assert evaluate_column_function(spark, tidy, expected) == expected


@pytest.mark.parametrize("repair", REPAIR_CASES, ids=lambda func: func.__name__)
def test_repairs(spark, repair):
    assert (
        evaluate_column_function(spark, repair, REPAIR_CASES[repair], "int")
        == REPAIR_CASES[repair]
    )


def test_integral_doubles_are_formatted_without_scientific_notation(spark):
    expected = {123456789012.0: "123456789012", 1.5: "1.5", -3.0: "-3", None: None}
    actual = evaluate_column_function(
        spark,
        lambda value: text.format_as_string(value, schemas.DOUBLE),
        expected,
        "double",
    )
    assert actual == expected


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    timestamps = [(utc("2025-07-01"),), (utc("1969-12-31 23:59:59.500"),)]
    df = spark.createDataFrame(timestamps, "received_at timestamp").select(
        dates.to_utc_date(col("received_at")), dates.received_since(date(2025, 7, 1))
    )
    assert df.collect() == [(date(2025, 7, 1), True), (date(1969, 12, 31), False)]


def test_quarter_index_converts_to_quarter_start(spark):
    def to_quarter_start(date_col):
        return dates.quarter_start(dates.quarter_index(date_col))

    expected = {
        date(2024, 3, 31): date(2024, 1, 1),
        date(2024, 10, 1): date(2024, 10, 1),
    }
    assert (
        evaluate_column_function(spark, to_quarter_start, expected, "date") == expected
    )


def test_ceil_div_rounds_up_without_precision_loss(spark):
    expected = {0: 0, 1: 1, 100: 1, 101: 2, 10**17 + 1: 10**15 + 1}
    actual = evaluate_column_function(
        spark, lambda n: measures.ceil_div(n, 100), expected, "bigint"
    )
    assert actual == expected


def test_retracting_extreme_amount_preserves_sum_precision(spark):
    df = spark.createDataFrame([(0.1,), (1e300,), (0.2,), (-1e300,)], "amount double")
    parts = measures.split_amount(col("amount"))
    total = measures.combine_amount_parts(
        F.sum(parts["ordinary"]), F.sum(parts["outsized"])
    )
    assert df.select(total).first()[0] == 0.3
