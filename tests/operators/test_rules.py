"""Tests for data quality rules, which treat null as a failure."""

import pytest
from pyspark.sql.functions import col

from coverlake.operators.rules import (
    filter_valid_rows,
    not_null_rules,
    count_rule_failures,
)
from tests.support import tuples


@pytest.fixture
def rows(spark):
    data = [("a", 1), ("", 1), ("a", 0), ("a", None), (None, 1), (None, -1)]
    return spark.createDataFrame(data, "name string, age int")


def make_rules():
    return {**not_null_rules("name"), "age": col("age") > 0}


def counts(df) -> list[tuple]:
    return tuples(
        count_rule_failures({"people": df}, {"people": make_rules()}).drop("table_name")
    )


def test_empty_string_passes_and_null_fails(rows):
    assert tuples(filter_valid_rows(rows, make_rules())) == [("", 1), ("a", 1)]


def test_counts_distinguish_single_rule_from_multi_rule_failures(rows):
    assert counts(rows) == [("age", 6, 2, 3, 2), ("name", 6, 2, 2, 1)]


def test_empty_input_returns_zero_counts(rows):
    assert counts(rows.limit(0)) == [("age", 0, 0, 0, 0), ("name", 0, 0, 0, 0)]
