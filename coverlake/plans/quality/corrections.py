"""Detect incorrect values that pass silver validation and suggest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from coverlake import schemas
from coverlake.functions.dates import date_literal, full_years_between
from coverlake.functions.parsing import parse_money_factors, parse_money_as_meant
from coverlake.functions.repairs import PLACEHOLDER_BIRTH_DATE
from coverlake.functions.text import normalize_id
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import explode_records, union_all
from coverlake.operators.rules import filter_valid_rows
from coverlake.plans.book import Book
from coverlake.plans.medallion import cleaning
from coverlake.plans.quality.integrity import PARENT_FEEDS, orphan_keys


def policy_money_misreadings(spark: SparkSession, source: str) -> DataFrame:
    """List premium and coverage amounts that silver parses incorrectly because it strips letters.

    Silver parses '$50K' as 50 and '$100/month' as an annual 100, with no null to signal the error.
    Amounts with an unrecognised unit are also listed, with a null ``meant_value``.
    """
    raw_text = col("staged_text")
    silver_value = col("silver_value")
    intended_value = col("meant_value")
    parsed_columns = cleaning.parsed_policy_columns()
    amounts = explode_records(
        {
            "column_name": name,
            "staged_text": col(name),
            "silver_value": parsed_columns[name],
            "meant_value": parse_money_as_meant(col(name)),
        }
        for name in ("premium", "coverage_amount")
    )
    _, multiplier, payments_per_year = parse_money_factors(raw_text)
    cause = (
        when(intended_value.isNull(), "unknown_unit")
        .when(silver_value.isNull(), "unread")
        .when(payments_per_year > 1, "period")
        .when(multiplier > 1, "multiplier")
        .when(raw_text.rlike("[0-9.][eE][+-]?[0-9]"), "exponent")
        .otherwise("currency_mark")
    )
    return (
        filter_valid_rows(
            Book(spark, source).staged(schemas.POLICIES), cleaning.policy_rules()
        )
        .select("policy_id", amounts)
        .where(
            raw_text.rlike("[0-9]")
            & (intended_value.isNull() | ~silver_value.eqNullSafe(intended_value))
        )
        .groupBy(
            "policy_id",
            "column_name",
            raw_text,
            silver_value,
            intended_value,
            cause.alias("cause"),
        )
        .agg(count("*").alias("silver_rows"))
    )


def orphan_key_repairs(spark: SparkSession, source: str) -> DataFrame:
    """Map each orphan key to the unique silver parent key that differs only in case or whitespace.

    ``child_rows`` is the number of silver rows that would match a parent after the repair.
    Ambiguous keys that match multiple parents are skipped.
    """
    book = Book(spark, source)
    parent_keys = union_all(
        book.cleaned(feed).select(
            lit(column).alias("key_column"), col(column).alias("id")
        )
        for column, feed in PARENT_FEEDS.items()
    )
    unambiguous_parents = (
        parent_keys.groupBy("key_column", normalize_id(col("id")).alias("tidy"))
        .agg(F.min("id").alias("repaired_value"), F.max("id").alias("last"))
        .where(col("repaired_value") == col("last"))
    )
    orphans = (
        orphan_keys(spark, source)
        .groupBy("key_column", "key_value")
        .agg(F.sum("child_rows").alias("child_rows"))
        .withColumn("tidy", normalize_id(col("key_value")))
    )
    repairs = lookup_join(
        orphans, unambiguous_parents, "key_column", "tidy", how="inner"
    )
    return repairs.select("key_column", "key_value", "repaired_value", "child_rows")


def customer_age_mismatches(
    spark: SparkSession, source: str, slack_years: int = 1
) -> DataFrame:
    """List customers whose stated age conflicts with their birth date as of the transaction date."""
    birth_date = col("dob")
    transaction_date = col("src_transaction_date")
    cause = (
        when(
            birth_date == date_literal(PLACEHOLDER_BIRTH_DATE), "placeholder_birth_date"
        )
        .when(birth_date > transaction_date, "not_yet_born")
        .otherwise("age_differs")
    )
    return (
        Book(spark, source)
        .customers("dob", "src_transaction_date", "age")
        .withColumns(
            {
                "age_by_birth_date": full_years_between(birth_date, transaction_date),
                "cause": cause,
            }
        )
        .where(
            F.abs(col("age").cast("bigint") - col("age_by_birth_date")) > slack_years
        )
    )
