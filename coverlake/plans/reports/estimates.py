"""Approximate aggregates and audit samples of claims."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    struct,
    trunc,
    xxhash64,
)

from coverlake.functions.masking import salted_token
from coverlake.functions.measures import ceil_div, zero_if_null
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import explode_records
from coverlake.plans.book import Book
from coverlake.sources.locations import publish

# 2^14 registers give a standard error of 0.8% in about 16 KB.
HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Hashes are uniform, so a four-digit hex prefix splits each stratum evenly into 65,536 buckets.
SAMPLE_HASH_PREFIX_LENGTH = 4


def build_monthly_sketches(claim_versions: DataFrame) -> DataFrame:
    """Compute exact row counts and HyperLogLog sketches of claim and policy IDs per loss month."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty IDs are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(xxhash64(column), HLL_LG_CONFIG_K)

    return (
        claim_versions.groupBy(trunc("date", "month").alias("month"))
        .agg(
            count("date").alias("staged_rows"),
            build_sketch("claim_id").alias("claim_sketch"),
            build_sketch("policy_id").alias("policy_sketch"),
        )
        .where(col("staged_rows") > 0)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_monthly_sketches` output into monthly, yearly and overall estimates."""
    periods = explode_records(
        [
            {"level": "month", "period_start": col("month")},
            {"level": "year", "period_start": trunc("month", "year")},
            {"level": "all", "period_start": lit(None).cast("date")},
        ]
    )
    return (
        sketches.select("*", periods)
        .groupBy("level", "period_start")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            hll_sketch_estimate(hll_union_agg("claim_sketch")).alias("approx_claims"),
            hll_sketch_estimate(hll_union_agg("policy_sketch")).alias(
                "approx_policies"
            ),
        )
    )


def approx_monthly_distinct(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct claims and policies per period."""
    sketches = build_monthly_sketches(Book(spark, source).claim_versions())
    return estimate_distinct_counts(publish(sketches, "claim_month_sketches", output))


def approx_claim_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim amounts for each policy type."""
    estimates = percentile_approx(
        "claim_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        _claims_with_type(Book(spark, source))
        .where(col("claim_amount").isNotNull())
        .groupBy("policy_type")
        .agg(
            count("*").alias("claims"),
            F.min("claim_amount").alias("min_amount"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
            F.max("claim_amount").alias("max_amount"),
        )
    )


def claims_audit_sample(
    spark: SparkSession, source: str, label: str = "audit-1", one_in: int = 100
) -> DataFrame:
    """Draw a sample (1% by default) stratified by policy type and reproducible from ``label``.

    Selects the claims with the smallest hashes of label and claim ID. Row counts per hash bucket
    determine which buckets are needed, and only those are ranked, each in its own window partition.
    """
    claim_hash = salted_token(col("claim_id"), lit(label))
    # A struct join key also matches the stratum whose policy_type is null.
    bucket_key = struct(
        "policy_type", claim_hash.substr(1, SAMPLE_HASH_PREFIX_LENGTH).alias("first")
    )
    claims = _claims_with_type(Book(spark, source)).withColumn("range", bucket_key)

    stratum_window = Window.partitionBy("range.policy_type").orderBy("range.first")
    preceding_window = stratum_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = stratum_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sample_size = ceil_div(col("stratum_claims"), one_in)
    candidate_buckets = (
        claims.groupBy("range")
        .count()
        .select(
            "range",
            zero_if_null(F.sum("count").over(preceding_window)).alias("lower_tickets"),
            F.sum("count").over(full_window).alias("stratum_claims"),
        )
        .where(col("lower_tickets") < sample_size)
    )
    rank_in_bucket = row_number().over(Window.partitionBy("range").orderBy(claim_hash))
    return (
        claims.join(candidate_buckets, "range")
        .withColumn("place", col("lower_tickets") + rank_in_bucket)
        .where(col("place") <= sample_size)
        .select(
            "claim_id",
            "policy_type",
            "claim_amount",
            "stratum_claims",
            (col("stratum_claims") / sample_size).alias("weight"),
        )
    )


def _claims_with_type(book: Book) -> DataFrame:
    claims = book.claims("policy_id", "claim_amount")
    return lookup_join(claims, book.policies("policy_type"), "policy_id")
