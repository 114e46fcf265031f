"""Data quality monitoring for null credit scores, claim frequency, load volume and late data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    isnull,
    lit,
    trim,
    trunc,
    unix_date,
    when,
)

from coverlake import schemas
from coverlake.functions.dates import to_utc_date
from coverlake.functions.measures import zero_if_null, ratio, total
from coverlake.functions.parsing import parse_date
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import create_report_df, union_all
from coverlake.plans.book import Book
from coverlake.plans.medallion import cleaning, limits
from coverlake.sources.scratch import materialize, materialize_all


def credit_score_null_alert(spark: SparkSession, source: str) -> DataFrame:
    """Alert on each layer whose credit score null rate exceeds 5% before defaults are applied."""
    book = Book(spark, source)
    policy_ids = (
        book.cleaned(schemas.POLICIES)
        .select("policy_id", lit(1).alias("known"))
        .distinct()
    )
    # Per customer, the gold summary has one row per matched policy and one for all unmatched ones.
    has_unmatched = bool_or(col("known").isNull()).cast("int")
    gold_row_counts = (
        lookup_join(book.holdings(), policy_ids, "policy_id")
        .groupBy("customer_id")
        .agg((count("known") + has_unmatched).alias("rows"))
    )
    is_missing = limits.lacks_credit_score().alias("missing")
    one = lit(1).alias("rows")
    layers = {
        "staging": book.staged(schemas.CUSTOMERS).select(is_missing, one),
        "silver": book.cleaned(schemas.CUSTOMERS).select(is_missing, one),
        "gold": book.customers("credit_score")
        .join(gold_row_counts, "customer_id", "left")
        .select(
            isnull("credit_score").alias("missing"), coalesce("rows", one).alias("rows")
        ),
    }
    labelled = [df.withColumn("layer", lit(layer)) for layer, df in layers.items()]
    report = materialize(
        union_all(
            [*labelled, create_report_df(spark, ({"layer": layer} for layer in layers))]
        )
        .groupBy("layer")
        .agg(*limits.missing_score_figures(col("missing"), col("rows")))
    )
    for metrics in report.collect():
        limits.alert_on_missing_scores(metrics.layer, metrics.asDict())
    return report


def heavy_claimants(spark: SparkSession, source: str) -> DataFrame:
    """Return and alert on customers with more than three claims across their policies."""
    book = Book(spark, source)
    holdings, claims = materialize_all(
        book.holdings(), limits.claims_on_policies(book.cleaned(schemas.CLAIMS))
    )
    claim_counts = limits.claims_per_customer(holdings, claims)
    flagged_customers = materialize(
        claim_counts.where(col("claims") > limits.MAX_CLAIMS)
    )
    limits.alert_on_heavy_claimants(flagged_customers.count())
    return flagged_customers


def load_volume_alert(
    spark: SparkSession, source: str, baseline_days: int = 28, factor: int = 3
) -> DataFrame:
    """Flag days when a feed's row count exceeds ``factor`` times its trailing daily average."""
    book = Book(spark, source)
    loads = book.each_feed(
        lambda staged, _: staged.where(col("received_at").isNotNull()).select(
            to_utc_date(col("received_at")).alias("load_day")
        )
    )
    feed_window = Window.partitionBy("table_name").orderBy(unix_date("load_day"))
    scaled = col("loaded_rows") * baseline_days
    prior = col("prior_rows")
    return (
        loads.groupBy("table_name", "load_day")
        .agg(count("*").alias("loaded_rows"))
        .withColumn(
            "prior_rows",
            zero_if_null(
                F.sum("loaded_rows").over(feed_window.rangeBetween(-baseline_days, -1))
            ),
        )
        .withColumns(
            {
                "ratio": ratio(scaled, prior),
                "alert": (prior > 0) & (scaled > prior * factor),
            }
        )
    )


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Report arrival delays and the rows missed by a three-day lookback, per feed and month.

    Percentiles are exact. They are computed from a histogram of delays to avoid sorting each
    month's rows.
    """
    load_day = to_utc_date(col("received_at"))
    delay = datediff(load_day, parse_date(trim("src_transaction_date"))).alias("delay")
    delays = Book(spark, source).each_feed(
        lambda staged, _: staged.select(
            trunc(load_day, "month").alias("load_month"), delay
        ),
        [
            feed
            for feed, cols in schemas.TEXT_COLUMNS.items()
            if "src_transaction_date" in cols
        ],
    )
    month_window = Window.partitionBy("table_name", "load_month")
    histogram = (
        delays.groupBy("table_name", "load_month", "delay")
        .agg(count("delay").alias("rows"))
        .where(col("rows") > 0)
        .withColumns(
            {
                "up_to": F.sum("rows").over(month_window.orderBy("delay")),
                "in_month": F.sum("rows").over(month_window),
            }
        )
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            when(col("up_to") * 100 >= col("in_month") * percent, col("delay"))
        )

    is_late = col("delay") > cleaning.DATASET_LOOKBACK.days
    return histogram.groupBy("table_name", "load_month").agg(
        F.sum("rows").alias("dated_rows"),
        total(when(is_late, col("rows"))).alias("late_rows"),
        delay_percentile(50).alias("median_days"),
        delay_percentile(95).alias("p95_days"),
        F.max("delay").alias("max_days"),
    )
