"""Coverage reports: periods, earned premium, renewals and point-in-time claim lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    months_between,
    nullif,
    sequence,
    trunc,
    when,
)

from coverlake import schemas
from coverlake.functions.dates import date_literal
from coverlake.functions.measures import total
from coverlake.operators.joins import lookup_join
from coverlake.operators.timelines import (
    as_of_join,
    assign_periods,
    normalize_intervals,
    merge_intervals,
    open_end_date,
)
from coverlake.plans.book import REPORTING_DATE, Book
from coverlake.plans.medallion import cleaning, grains

DAYS_PER_PREMIUM = 365


def cover_periods(spark: SparkSession, source: str) -> DataFrame:
    """Merge each customer's terms into continuous coverage periods, with the lapse before each."""
    # Spark infers this filter for one join side. Applying it to both reuses the scan and shuffle.
    terms = normalize_intervals(Book(spark, source).terms()).where(
        isnotnull("customer_id")
    )
    periods = assign_periods(terms, "customer_id").drop("end_date")
    return (
        lookup_join(terms, periods, "customer_id", "start_date")
        .groupBy("customer_id", "period_start")
        .agg(
            nullif(F.max("end_date"), open_end_date()).alias("period_end"),
            count("*").alias("terms"),
            count_distinct("policy_id").alias("policies"),
            F.max("gap_days").alias("lapse_days"),
        )
    )


def monthly_earned_premium(
    spark: SparkSession,
    source: str,
    first_day: date = cleaning.RELATION_CUTOFF,
    last_day: date = REPORTING_DATE,
) -> DataFrame:
    """Report policies in force, covered days and earned premium by month and policy type."""
    book = Book(spark, source)
    start = greatest("period_start", date_literal(first_day))
    end = least("period_end", date_literal(last_day))
    first_month = trunc(start, "month")
    max_month_offset = months_between(trunc(end, "month"), first_month).cast("int")
    month = add_months(first_month, col("offset"))
    covered_days = datediff(least(end, F.last_day(month)), greatest(start, month)) + 1
    return (
        merge_intervals(book.terms(), "policy_id")
        .where(start <= end)
        .join(book.policies("policy_type", "premium"), "policy_id")
        .withColumn("offset", explode(sequence(lit(0), max_month_offset)))
        .groupBy("policy_id", "policy_type", month.alias("month"))
        .agg(F.sum(covered_days).alias("days"), F.max("premium").alias("premium"))
        .groupBy("month", "policy_type")
        .agg(
            count("*").alias("policies_in_force"),
            F.sum("days").alias("covered_days"),
            total(col("premium") * col("days") / DAYS_PER_PREMIUM).alias(
                "earned_premium"
            ),
        )
    )


def policy_renewal_rates(
    spark: SparkSession,
    source: str,
    first_day: date = cleaning.RELATION_CUTOFF,
    last_day: date = REPORTING_DATE,
    grace_days: int = 30,
) -> DataFrame:
    """Report renewal rates by expiry month and policy type.

    A renewal is a later term that starts within ``grace_days`` before or after the expiry and
    extends coverage. A policy does not expire while a term that started before that window is still
    in force. Expiries whose grace period has not ended by ``last_day`` are excluded to avoid
    counting them as lapsed prematurely.
    """
    book, end = Book(spark, source), col("end_date")
    window = Window.partitionBy("policy_id").orderBy("start_date")
    max_prior_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    gap_days = coalesce(
        datediff(lead("start_date").over(window), end), lit(grace_days + 1)
    )
    in_scope = end.between(
        date_literal(first_day), date_sub(date_literal(last_day), grace_days)
    )
    return (
        normalize_intervals(book.terms())
        .groupBy("policy_id", "start_date")
        .agg(F.max(end).alias("end_date"))
        .withColumn("extends_cover", coalesce(end > max_prior_end, lit(True)))
        .where("extends_cover")
        .withColumns(
            {"expires": gap_days >= -grace_days, "renewed": gap_days <= grace_days}
        )
        .where(col("expires") & in_scope)
        .join(book.policies("policy_type", "premium"), "policy_id")
        .groupBy(trunc(end, "month").alias("month"), "policy_type")
        .agg(
            count("*").alias("expiries"),
            count_if("renewed").alias("renewals"),
            avg(col("renewed").cast("int")).alias("renewal_rate"),
            total(when(~col("renewed"), col("premium"))).alias("lost_premium"),
        )
    )


def claims_outside_cover(spark: SparkSession, source: str) -> DataFrame:
    """Find claims whose loss date is outside all policy terms, with days to the nearest term."""
    book = Book(spark, source)
    claims = book.claims("policy_id", "date", "claim_amount").where(
        col("date").isNotNull()
    )
    periods = merge_intervals(book.terms(), "policy_id")
    end = col("standing.period_end")
    next_start = col("upcoming.period_start")
    reason = (
        when(end.isNull() & next_start.isNull(), "no_term")
        .when(end.isNull(), "before_cover")
        .when(next_start.isNull(), "after_cover")
        .otherwise("in_gap")
    )
    return (
        as_of_join(
            claims, periods, "policy_id", "date", "period_start", look_ahead=True
        )
        .where(end.isNull() | (end < col("date")))
        .select(
            *claims.columns,
            reason.alias("reason"),
            least(datediff("date", end), datediff(next_start, "date")).alias(
                "days_outside"
            ),
        )
    )


def claim_underwriting_asof(spark: SparkSession, source: str) -> DataFrame:
    """Join each claim to the underwriting decision in effect on its loss date."""
    book = Book(spark, source)
    claims = book.claims("policy_id", "date")
    decisions = book.cleaned(schemas.UNDERWRITING).select(
        "policy_id", *grains.DECISION.order
    )
    decision_date = col("standing.src_transaction_date")
    return as_of_join(
        claims, decisions, "policy_id", "date", "src_transaction_date"
    ).select(
        *claims.columns,
        decision_date.alias("decision_date"),
        "standing.risk_score",
        "standing.approval_status",
        datediff("date", decision_date).alias("decision_age_days"),
    )
