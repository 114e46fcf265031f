"""Model claim frequency per policy, using covered days as exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    when,
)

from coverlake.functions.measures import zero_if_null
from coverlake.operators.timelines import as_of_join, merge_intervals
from coverlake.plans.book import Book
from coverlake.plans.models import predictions
from coverlake.plans.models.linear import fit_rate
from coverlake.sources.scratch import materialize


def claim_frequency_model(
    spark: SparkSession, source: str, train_year: int = 2024
) -> DataFrame:
    """Fit claims per covered day on ``train_year`` and predict counts for that year and the next."""
    book = Book(spark, source)
    split = when(col("cover_year") == train_year, "train").otherwise("test")
    exposure_df = _compute_exposure(book, train_year, train_year + 1).withColumn(
        "split", split
    )
    samples_df = materialize(
        exposure_df.join(predictions.policies_with_owners(book), "policy_id")
    )
    covered_days = col("covered_days")
    daily_rate = fit_rate(
        samples_df.where(col("split") == "train"),
        col("claims"),
        covered_days,
        predictions.risk_features(),
    )
    return samples_df.select(
        "policy_id",
        "cover_year",
        "split",
        covered_days,
        "claims",
        (daily_rate * covered_days).alias("expected_claims"),
    )


def _compute_exposure(book: Book, first_year: int, last_year: int) -> DataFrame:
    """Count covered days and claims with a covered loss date, per policy and year in force."""
    periods_df = materialize(merge_intervals(book.terms(), "policy_id"))
    year = col("cover_year")
    start = greatest("period_start", make_date(year, lit(1), lit(1)))
    end = least("period_end", make_date(year, lit(12), lit(31)))
    covered_days_df = (
        periods_df.withColumn(
            "cover_year", explode(sequence(lit(first_year), lit(last_year)))
        )
        .where(start <= end)
        .groupBy("policy_id", year)
        .agg(F.sum(datediff(end, start) + 1).cast("int").alias("covered_days"))
    )
    claim_counts_df = (
        as_of_join(
            book.claims("policy_id", "date"),
            periods_df,
            "policy_id",
            "date",
            "period_start",
        )
        .where(col("date") <= col("standing.period_end"))
        .groupBy("policy_id", F.year("date").alias("cover_year"))
        .agg(count("*").alias("claims"))
    )
    exposure_df = covered_days_df.join(
        claim_counts_df, ["policy_id", "cover_year"], "left"
    )
    return exposure_df.withColumn("claims", zero_if_null("claims"))
