"""Tests for masking and hashing. The identity numbers and the salt are synthetic."""

from pyspark.sql.functions import lit

from coverlake.functions import keys, masking
from tests.support import UUID_PATTERN, evaluate_column_function, sha256


def test_hash_mask_does_not_normalize_input(spark):
    expected = {
        "1234": sha256("1234"),
        " 1234": sha256(" 1234"),
        "é": sha256("é"),
        None: None,
    }
    assert evaluate_column_function(spark, masking.hash_mask, expected) == expected


def test_hash_keeping_end_preserves_last_two_characters(spark):
    expected = {
        "abcd": sha256("ab") + "cd",
        "a": sha256("") + "a",
        "": sha256(""),
        None: None,
    }
    assert (
        evaluate_column_function(spark, masking.hash_keeping_end, expected) == expected
    )


def test_mask_keep_prefix_appends_fixed_length_mask(spark):
    expected = {"123456789012": "1234********", "12": "12********", None: None}
    assert (
        evaluate_column_function(
            spark, lambda text: masking.mask_keep_prefix(text, 4, 8), expected
        )
        == expected
    )


def test_mask_middle_preserves_prefix_and_suffix(spark):
    expected = {"12345678": "12XXX78", None: None}
    assert (
        evaluate_column_function(
            spark, lambda text: masking.mask_middle(text, "XXX"), expected
        )
        == expected
    )


def test_salted_token_depends_on_the_salt(spark):
    expected = {"1234": sha256("pepper:1234"), None: None}
    actual = evaluate_column_function(
        spark, lambda text: masking.salted_token(text, lit("pepper")), expected
    )
    assert actual == expected


def test_record_hash_skips_nulls_and_content_id_uses_placeholder(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    hashes = df.select(keys.record_hash("x", "y", "z"), keys.content_id("x", "y", "z"))
    assert hashes.first() == (sha256("a||b"), sha256("a||<null>||b"))


def test_random_ids_are_distinct_uuids(spark):
    ids = {row[0] for row in spark.range(500).select(keys.random_id()).collect()}
    assert len(ids) == 500 and all(map(UUID_PATTERN.fullmatch, ids))
