"""Unsupervised anomaly scoring for claims, independent of handlers' investigation flags.

Each feature is numeric, with higher values more suspicious. A claim's surprisal for a feature is
the negative log of the fraction of claims of the same policy type with an equal or higher value.
The anomaly score is the sum of these surprisals (based on Li et al., "ECOD", 2022). There are no
weights to tune, and a single extreme outlier cannot distort the scores of other claims.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    desc,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    struct,
    when,
)

from coverlake import schemas
from coverlake.functions.measures import zero_if_null
from coverlake.operators.joins import lookup_join
from coverlake.operators.ordered import OrderedRows
from coverlake.operators.timelines import as_of_join, merge_intervals
from coverlake.plans.book import Book
from coverlake.plans.medallion import cleaning, grains
from coverlake.sources.scratch import materialize

# Features are log-scaled, so each bin spans about 13%. This bounds the bin count for finite values.
BINS_PER_UNIT = 8

DESCRIPTION = (
    "claim_id",
    "policy_id",
    "customer_id",
    "date",
    "claim_amount",
    "flagged",
)


def anomaly_features() -> dict[str, Column]:
    """Return the feature expressions by name. Null features do not contribute to the score."""
    log_amount = log("claim_amount")
    other_claim_count = col("policy_claims") - 1
    leave_one_out_mean = when(
        other_claim_count > 0, (col("policy_log_sum") - log_amount) / other_claim_count
    )
    days_since_coverage_start = datediff("date", "standing.period_start")
    days_outside_coverage = least(
        datediff("date", "standing.period_end"),
        datediff("upcoming.period_start", "date"),
    )
    return {
        "large_for_coverage": log_amount - log("coverage_amount"),
        "large_for_policy": log_amount - leave_one_out_mean,
        "soon_after_cover_began": -log1p(days_since_coverage_start),
        "outside_cover": log1p(greatest(days_outside_coverage, lit(0))),
        "reported_late": log1p(datediff("first_reported", "date")),
        "revised_upwards": log_amount - log("first_amount"),
        "owner_claims_often": log("owner_claims_per_policy"),
        "owner_claimed_before": log1p("claims_history"),
    }


def claim_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all claims by anomalies in amount, timing and revisions, given their policy and owner.

    ``anomaly_rank`` 1 is the most anomalous, and ``main_reason`` is the top contributing feature.
    ``flagged`` marks claims a handler referred for investigation; new leads are the unflagged ones.
    """
    feature_names = list(anomaly_features())
    binned_df = materialize(
        _enrich_claims(Book(spark, source)).select(
            *DESCRIPTION,
            struct("policy_type").alias("peers"),
            *[
                _bin_feature(feature).alias(name)
                for name, feature in anomaly_features().items()
            ],
        )
    )
    surprisals = {
        name: zero_if_null(col(f"{name}_surprise")[col(name)]) for name in feature_names
    }
    top_feature = greatest(
        *[
            struct(surprisals[name].alias("size"), lit(name).alias("name"))
            for name in feature_names
        ]
    )
    scored_df = lookup_join(
        binned_df, _build_surprisal_maps(binned_df, feature_names), "peers"
    ).select(
        *DESCRIPTION,
        sum(surprisals.values()).alias("anomaly_score"),
        when(top_feature["size"] > 0, top_feature["name"]).alias("main_reason"),
    )
    sortable_df = scored_df.withColumns(
        {"everyone": lit(0), "descending": -col("anomaly_score")}
    )
    ordered_rows = OrderedRows.of(sortable_df, ["everyone"], ["descending", "claim_id"])
    return (
        ordered_rows.with_running_sum(anomaly_rank=lit(1))
        .rows()
        .drop("everyone", "descending")
    )


def _enrich_claims(book: Book) -> DataFrame:
    """Enrich the latest version of each claim with its history, policy, owner and coverage."""
    reported_date = col("src_transaction_date")
    amount = col("claim_amount")
    dated_amount = when(
        reported_date.isNotNull() & (amount > 0), struct(reported_date, amount)
    )
    claims_df = materialize(
        grains.CLAIM.latest(
            book.claim_versions(),
            "policy_id",
            "claim_amount",
            "date",
            "investigation_required",
            first_reported=F.min(reported_date),
            first_amount=F.min(dated_amount)["claim_amount"],
        ).withColumn("flagged", col("investigation_required").eqNullSafe(True))
    )
    policies_df = (
        claims_df.groupBy("policy_id")
        .agg(
            count(log(amount)).alias("policy_claims"),
            F.sum(log(amount)).alias("policy_log_sum"),
        )
        .join(
            book.policies("customer_id", "policy_type", "coverage_amount"),
            "policy_id",
            "full",
        )
    )
    policies_df = materialize(policies_df)
    owners_df = (
        policies_df.groupBy("customer_id")
        .agg(avg(zero_if_null("policy_claims")).alias("owner_claims_per_policy"))
        .join(book.customers("claims_history"), "customer_id", "left")
    )

    # Bypass silver's date cutoff: dropping early term records would make older claims look uncovered.
    relations_df = cleaning.clean_relations(
        book.staged(schemas.RELATIONS), cutoff=date.min
    )
    periods_df = merge_intervals(
        grains.TERM.latest(relations_df, "end_date"), "policy_id"
    )
    claim_periods_df = as_of_join(
        claims_df, periods_df, "policy_id", "date", "period_start", look_ahead=True
    )
    return lookup_join(
        claim_periods_df,
        lookup_join(policies_df, owners_df, "customer_id"),
        "policy_id",
    )


def _bin_feature(feature: Column) -> Column:
    return F.round(feature * BINS_PER_UNIT).cast("int")


def _build_surprisal_maps(binned_df: DataFrame, feature_names: list[str]) -> DataFrame:
    """Build a bin-to-surprisal map for each peer group and feature."""
    feature_window = Window.partitionBy("peers", "column_name")
    upper_tail_count = F.sum("count").over(feature_window.orderBy(desc("value")))
    map_entry = struct("value", "surprise")
    return (
        binned_df.unpivot("peers", feature_names, "column_name", "value")
        .where(col("value").isNotNull())
        .groupBy("peers", "column_name", "value")
        .count()
        .withColumn(
            "surprise", log(F.sum("count").over(feature_window) / upper_tail_count)
        )
        .groupBy("peers")
        .agg(
            *[
                map_from_entries(
                    collect_list(when(col("column_name") == name, map_entry))
                ).alias(f"{name}_surprise")
                for name in feature_names
            ]
        )
    )
