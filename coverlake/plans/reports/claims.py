"""Claims reports: development, reserves, coverage exhaustion, duplicates and status transitions."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    lead,
    lit,
    product,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from coverlake.functions.dates import date_literal, quarter_index, quarter_start
from coverlake.functions.measures import zero_if_null, total
from coverlake.operators.joins import lookup_join
from coverlake.operators.latest import max_row_per_key
from coverlake.operators.ordered import OrderedRows
from coverlake.operators.reshape import explode_records
from coverlake.plans.book import REPORTING_DATE, REJECTED, Book


def claim_development_triangle(
    spark: SparkSession, source: str, last_day: date = REPORTING_DATE
) -> DataFrame:
    """Return reported claim counts and amounts by loss quarter, as of each quarter end.

    A claim version is valid from the quarter it was reported until the quarter of the next version.
    Claims with the same validity interval are aggregated before being exploded into quarters.
    """
    versions = (
        Book(spark, source)
        .claim_versions()
        .dropna(subset=["date", "src_transaction_date"])
    )
    latest_per_quarter = max_row_per_key(
        versions.withColumn("known_from", quarter_index(col("src_transaction_date"))),
        ["claim_id", "known_from"],
        ["src_transaction_date", "claim_amount"],
        by_hash=True,
        loss_date=F.min("date"),
    )
    claim_window = Window.partitionBy("claim_id").orderBy("known_from")
    full_window = claim_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_quarter = quarter_index(date_literal(last_day))
    intervals = (
        latest_per_quarter.select(
            quarter_index(F.min("loss_date").over(full_window)).alias("loss"),
            "known_from",
            coalesce(lead("known_from").over(claim_window) - 1, last_quarter).alias(
                "known_to"
            ),
            "claim_amount",
        )
        .groupBy("loss", "known_from", "known_to")
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
    )
    is_effective = col("quarter").between(col("known_from"), col("known_to"))
    return (
        intervals.where(col("loss") <= last_quarter)
        .withColumn("quarter", explode(sequence("loss", last_quarter)))
        .groupBy(
            quarter_start(col("loss")).alias("loss_quarter"),
            (col("quarter") - col("loss")).alias("development"),
        )
        .agg(
            total(when(is_effective, col("claims"))).alias("reported_claims"),
            total(when(is_effective, col("amount"))).alias("reported_amount"),
        )
    )


def claim_reserve_estimates(
    spark: SparkSession, source: str, last_day: date = REPORTING_DATE
) -> DataFrame:
    """Estimate ultimate claim counts and amounts per loss quarter using the chain-ladder method.

    Age-to-age factors are volume-weighted across all older loss quarters. ``outstanding`` is the
    part not yet reported; it is negative when claims tend to be revised downwards.
    """
    value = col("value")
    next_value = col("following")
    measures = explode_records(
        {"measure": name, "value": col(f"reported_{name}").cast("double")}
        for name in ("claims", "amount")
    )
    development_window = Window.partitionBy("measure", "loss_quarter").orderBy(
        "development"
    )
    base = F.sum(when(next_value.isNotNull(), value))
    developed = F.sum(next_value)
    link_ratios = (
        claim_development_triangle(spark, source, last_day)
        .select("loss_quarter", "development", measures)
        .withColumn("following", lead(value).over(development_window))
        .groupBy("measure", "development")
        .agg(
            when((base > 0) & (developed > 0), developed / base)
            .otherwise(1.0)
            .alias("growth"),
            F.max(when(next_value.isNull(), struct("loss_quarter", value))).alias(
                "latest"
            ),
        )
    )
    factor = product("growth").over(
        Window.partitionBy("measure").orderBy(desc("development"))
    )
    reported = col("latest.value")
    return link_ratios.select(
        "latest.loss_quarter",
        "measure",
        "development",
        reported.alias("reported"),
        factor.alias("factor"),
        (reported * factor).alias("ultimate"),
        (reported * (factor - 1)).alias("outstanding"),
    ).where(col("loss_quarter").isNotNull())


def coverage_exhaustion(spark: SparkSession, source: str) -> DataFrame:
    """Find the first claim that takes a policy's calendar-year total over its coverage limit.

    Daily totals (at most 366 per policy and year) identify the date the limit is exceeded, so only
    that day's claims need to be sorted.
    """
    book = Book(spark, source)
    day_keys = ["policy_id", "date"]
    claims = _positive_claims(book, "status").where(~col("status").eqNullSafe(REJECTED))
    policies = book.policies("coverage_amount").where(col("coverage_amount") > 0)

    def exceeds_limit(amount: Column) -> Column:
        return F.round(amount, 2) > col("coverage_amount")

    daily_totals = claims.groupBy(*day_keys).agg(
        count("*").alias("claims"), F.sum("claim_amount").alias("sum")
    )
    year_window = Window.partitionBy("policy_id", "loss_year").orderBy("date")
    preceding_window = year_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = daily_totals.withColumn("loss_year", year("date")).withColumns(
        {
            "claims_before": zero_if_null(F.sum("claims").over(preceding_window)),
            "sum_before": zero_if_null(F.sum("sum").over(preceding_window)),
            "year_total": F.sum("sum").over(full_window),
        }
    )
    breach_days = lookup_join(running_totals, policies, "policy_id", how="inner").where(
        ~exceeds_limit(col("sum_before"))
        & exceeds_limit(col("sum_before") + col("sum"))
    )

    ranked = (
        OrderedRows.of(
            lookup_join(claims, breach_days, *day_keys, how="inner"),
            day_keys,
            ["claim_id"],
        )
        .with_running_sum(place=lit(1), sum_today=col("claim_amount"))
        .rows()
        .withColumns(
            {
                "claim_position": col("claims_before") + col("place"),
                "running_total": F.round(col("sum_before") + col("sum_today"), 2),
                "year_total": F.round("year_total", 2),
            }
        )
    )
    # Always include the day's last claim: a different summation order can round within the limit.
    over_limit = ranked.where(
        exceeds_limit(col("running_total")) | (col("place") == col("claims"))
    )
    claim_struct = struct(
        "coverage_amount",
        "claim_id",
        "date",
        "claim_position",
        "running_total",
        "year_total",
    )
    return (
        over_limit.groupBy("policy_id", "loss_year")
        .agg(F.min(claim_struct).alias("first"))
        .select("policy_id", "loss_year", "first.*")
    )


def duplicate_claim_suspects(
    spark: SparkSession, source: str, within_days: int = 7
) -> DataFrame:
    """Flag claims with the same policy and amount as an earlier claim within ``within_days`` days.

    Matches are counted from daily aggregates to avoid a pairwise self-join.
    """
    day_keys = ["policy_id", "claim_amount", "date"]
    claims = _positive_claims(Book(spark, source))
    lookback_window = (
        Window.partitionBy("policy_id", "claim_amount")
        .orderBy(unix_date("date"))
        .rangeBetween(-within_days, -1)
    )
    suspect_days = (
        claims.groupBy(*day_keys)
        .agg(count("*").alias("claims"), F.max("claim_id").alias("last_id"))
        .withColumns(
            {
                "on_days_before": zero_if_null(F.sum("claims").over(lookback_window)),
                "last_before": F.max(struct("date", "last_id")).over(lookback_window),
            }
        )
        .where(col("claims") + col("on_days_before") > 1)
    )
    same_day_id = col("same_day_id")
    days_apart = when(
        same_day_id.isNull(), datediff("date", "last_before.date")
    ).otherwise(0)
    return (
        OrderedRows.of(
            lookup_join(claims, suspect_days, *day_keys, how="inner"),
            day_keys,
            ["claim_id"],
        )
        .with_running_sum(place=lit(1))
        .with_previous(same_day_id=col("claim_id"))
        .rows()
        .select(
            *claims.columns,
            (col("on_days_before") + col("place") - 1).alias("earlier_matches"),
            coalesce(same_day_id, "last_before.last_id").alias("previous_claim_id"),
            days_apart.alias("days_apart"),
        )
        .where(col("earlier_matches") > 0)
    )


def claim_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count claim status transitions and report their mean and maximum duration in days."""
    order_cols = ["src_transaction_date", "received_at", "status"]
    versions = (
        Book(spark, source)
        .claim_versions()
        .where(col("src_transaction_date").isNotNull() & (col("status") != ""))
        .select("claim_id", *order_cols)
        .distinct()
    )
    duration_days = datediff("src_transaction_date", "previous_start")
    return (
        OrderedRows.of(versions, ["claim_id"], order_cols)
        .with_previous(from_status=col("status"))
        .where(~col("from_status").eqNullSafe(col("status")))
        .with_previous(previous_start=col("src_transaction_date"))
        .rows()
        .where(col("from_status").isNotNull())
        .groupBy("from_status", col("status").alias("to_status"))
        .agg(
            count("*").alias("moves"),
            count_distinct("claim_id").alias("claims"),
            avg(duration_days).alias("mean_days"),
            F.max(duration_days).alias("max_days"),
        )
    )


def _positive_claims(book: Book, *columns: str) -> DataFrame:
    claims = book.claims("policy_id", "date", "claim_amount", *columns)
    return claims.where(col("date").isNotNull() & (col("claim_amount") > 0))
