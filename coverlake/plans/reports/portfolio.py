"""Portfolio reports on premiums, claims and underwriting outcomes.

Claims are aggregated per policy before any join. This avoids join fan-out across policyholders
and reduces a policy with many claims to a single row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, grouping, when

from coverlake.functions.measures import ratio, total
from coverlake.functions.repairs import is_possible_credit_score
from coverlake.operators.joins import lookup_join
from coverlake.plans.book import APPROVED, REJECTED, Book
from coverlake.plans.medallion import gold


def customer_overview(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate each customer's known policies and their claims without double counting."""
    book = Book(spark, source)
    claim_totals = (
        book.claims("policy_id", "claim_amount", "date", "investigation_required")
        .groupBy("policy_id")
        .agg(
            count("*").alias("claims"),
            count_if("investigation_required").alias("investigated_claims"),
            F.sum("claim_amount").alias("total_claimed"),
            F.max("date").alias("last_claim_date"),
        )
    )
    policies = book.policies("premium", "coverage_amount").join(
        claim_totals, "policy_id", "left"
    )
    customer_totals = (
        lookup_join(book.holdings(), policies, "policy_id", how="inner")
        .groupBy("customer_id")
        .agg(
            count("*").alias("policies"),
            F.sum("premium").alias("total_premium"),
            F.sum("coverage_amount").alias("total_coverage"),
            *[F.sum(name).alias(name) for name in ("claims", "investigated_claims")],
            F.sum("total_claimed").alias("total_claimed"),
            F.max("last_claim_date").alias("last_claim_date"),
        )
    )
    return (
        book.customers("name", "state")
        .join(customer_totals, "customer_id", "left")
        .fillna(0)
    )


def premium_claims_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Compare non-rejected claims with premiums by policy type and state, with subtotals."""
    book = Book(spark, source)
    claim_totals = (
        book.claims("policy_id", "claim_amount", "status")
        .where(~col("status").eqNullSafe(REJECTED))
        .groupBy("policy_id")
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("claimed"))
    )
    policies = book.policies("customer_id", "policy_type", "premium")
    type_state_totals = (
        lookup_join(
            policies.join(claim_totals, "policy_id", "left"),
            book.customers("state"),
            "customer_id",
        )
        .groupBy("policy_type", "state")
        .agg(
            count("*").alias("policies"),
            total("claims").alias("claims"),
            total("premium").alias("total_premium"),
            total("claimed").alias("total_claimed"),
        )
    )
    measures = ("policies", "claims", "total_premium", "total_claimed")
    level = (
        when(grouping("policy_type") == 1, "all")
        .when(grouping("state") == 1, "type")
        .otherwise("type_state")
    )
    return (
        type_state_totals.rollup("policy_type", "state")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in measures])
        .select(
            "level",
            "policy_type",
            "state",
            *measures,
            ratio(col("total_claimed"), col("total_premium")).alias(
                "claims_to_premium"
            ),
        )
    )


def approval_by_credit_band(
    spark: SparkSession, source: str, band_width: int = 100
) -> DataFrame:
    """Aggregate the gold summary's underwriting outcomes by policy type and credit score band."""
    score = col("credit_score")
    status = col("approval_status")
    band = when(is_possible_credit_score(score), score - score % band_width)
    approved = count_if(status == APPROVED)
    rejected = count_if(status == REJECTED)
    return (
        gold.customer_policies(Book(spark, source).cleaned)
        .where(status.isNotNull())
        .groupBy("policy_type", band.alias("credit_band"))
        .agg(
            count("*").alias("decisions"),
            approved.alias("approved"),
            rejected.alias("rejected"),
            (count("*") - approved - rejected).alias("undecided"),
            ratio(approved, approved + rejected).alias("approval_rate"),
            avg("risk_score").alias("mean_risk_score"),
        )
    )
