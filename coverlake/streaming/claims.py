"""Streaming jobs for the claim feed.

Spark disables adaptive query execution (AQE) for stateful streams. Jobs with downstream joins
therefore materialize each micro-batch and read it back in their own session, where AQE can
optimize skewed joins.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, row_number, when
from pyspark.sql.streaming import DataStreamWriter

from coverlake import schemas
from coverlake.functions.measures import combine_amount_parts, split_amount
from coverlake.operators.changes import UPDATED, with_change_type, find_newer_versions
from coverlake.operators.distinct import count_distinct_via_groups
from coverlake.operators.joins import lookup_join, prune_by_keys
from coverlake.operators.reshape import explode_records
from coverlake.plans.book import Book
from coverlake.plans.medallion import cleaning, grains, limits
from coverlake.sources.locations import open_warehouse
from coverlake.sources.scratch import materialize, materialized
from coverlake.sources.tables import Warehouse
from coverlake.streaming.job import StreamJob, batch_label, replay, deduplicate_stream


class EnrichedClaimStream(StreamJob):
    """Appends deduplicated claim reports, enriched with policy and policyholder attributes.

    The attributes are a snapshot of ``book`` taken when the job is created. Deduplication state is
    unbounded unless ``forget_after`` sets a TTL, such as '90 days'. A TTL never causes data loss,
    but a duplicate that arrives after the original's state has expired is written again.
    """

    name = "claim_reports_enriched"
    feeds = (schemas.CLAIMS,)

    def __init__(
        self, warehouse: Warehouse, book: Book, forget_after: str | None = None
    ):
        super().__init__(warehouse)
        self.forget_after = forget_after
        policies_df = book.policies("customer_id", "policy_type", "coverage_amount")
        customers_df = book.customers("state", "risk_profile")
        self.details = materialize(
            lookup_join(policies_df, customers_df, "customer_id")
        )
        self.reports = warehouse.table(self.name)

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        reports_df = cleaning.clean_claims_with_ids(staged_df).drop("received_at")
        reports_df = deduplicate_stream(reports_df, self.forget_after)
        self.reports.create(self._enrich(reports_df).schema)
        return reports_df.writeStream.foreachBatch(self.take)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, self.spark) as reports_df:
            self.reports.append(self._enrich(reports_df), batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.reports.read()

    def _enrich(self, reports_df: DataFrame) -> DataFrame:
        return lookup_join(reports_df, self.details, "policy_id").select(
            *reports_df.columns,
            *self.details.drop("policy_id").columns,
            (col("claim_amount") > col("coverage_amount")).alias("over_coverage"),
        )


class DailyTotalStream(StreamJob):
    """Maintains totals by loss date. A revision retracts the claim's previous contribution."""

    name = "daily_claim_totals"
    feeds = (schemas.CLAIMS,)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.claims = warehouse.table("daily_claim_versions", grains.CLAIM.keys)
        self.totals = warehouse.table(self.name)

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        recent_df = staged_df.where(
            cleaning.changed_since(schemas.CLAIMS, cleaning.CLAIM_CUTOFF)
        )
        versions_df = cleaning.clean_claims_with_ids(recent_df)
        existing_df = self.claims.create(versions_df.schema).read()
        self.totals.create(
            _sum_by_day(
                _compute_total_deltas(existing_df.withColumn("sign", lit(1)))
            ).schema
        )
        return versions_df.writeStream.foreachBatch(self.take)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the daily totals, then upsert the latest claim versions.

        Totals are committed first so that a retry between the two writes finds the same revisions.
        Claims are written sorted by ID, so a small batch scans few of them.
        """
        existing_df = prune_by_keys(self.claims.read(), batch_df, "claim_id")
        newer_df = find_newer_versions(existing_df, batch_df, grains.CLAIM)
        label = batch_label(batch_id)
        signed_records = [
            {"claim": col("new"), "sign": 1},
            {"claim": col("old"), "sign": -1},
        ]
        with materialized(newer_df, self.spark) as revisions_df:
            signed_df = revisions_df.select(explode_records(signed_records)).where(
                col("claim").isNotNull()
            )
            deltas_df = _compute_total_deltas(signed_df.select("claim.*", "sign"))
            self.totals.replace(
                _sum_by_day(self.totals.read().unionByName(deltas_df)), label
            )
            self.claims.patch(
                with_change_type(
                    revisions_df.select("new.*").sort("claim_id"), UPDATED
                ),
                label,
            )

    def result(self) -> DataFrame:
        total_amount = combine_amount_parts(col("ordinary"), col("outsized")).alias(
            "total_amount"
        )
        return self.totals.read().select(
            "date", "claims", "investigated_claims", total_amount
        )


def _compute_total_deltas(signed_claims_df: DataFrame) -> DataFrame:
    amount_parts = split_amount(col("claim_amount"))
    measures = {
        "claims": lit(1),
        "investigated_claims": when(col("investigation_required"), 1).otherwise(0),
        "outsized_claims": (amount_parts["outsized"] != 0).cast("int"),
        **amount_parts,
    }
    signed_measures = [
        (measure * col("sign")).alias(name) for name, measure in measures.items()
    ]
    return signed_claims_df.select("date", *signed_measures)


def _sum_by_day(contributions_df: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in contributions_df.columns if name != "date"
    ]
    corrected_outsized = when(col("outsized_claims") > 0, col("outsized")).otherwise(
        0.0
    )
    daily_totals_df = (
        contributions_df.groupBy("date")
        .agg(*sum_exprs)
        .withColumn("outsized", corrected_outsized)
    )
    return daily_totals_df.where(col("claims") > 0)


class HeavyClaimantStream(StreamJob):
    """Writes one alert per customer, in the micro-batch where they exceed the claim limit.

    The customer-to-policy mapping is a snapshot of ``book`` taken when the job is created. A batch
    never scans the report history, only the few claims per policy needed to check the limit.
    """

    name = "heavy_claimant_alerts"
    feeds = (schemas.CLAIMS,)

    def __init__(self, warehouse: Warehouse, book: Book):
        super().__init__(warehouse)
        self.holdings = materialize(book.holdings())
        self.reports = warehouse.table("claim_first_reports")
        self.deciding = warehouse.table("deciding_claims", ("policy_id", "claim_id"))
        self.alerts = warehouse.table(self.name)

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        reports_df = cleaning.clean_claims_with_ids(staged_df).select(
            "policy_id", "claim_id", col("src_transaction_date").alias("reported_on")
        )
        self.reports.create(reports_df.schema)
        self.deciding.create(reports_df.select(self.deciding.keys).schema)
        self.alerts.create(_build_alerts(self.holdings, 0).schema)
        return reports_df.writeStream.foreachBatch(self.take)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the reports and recount claims for affected policyholders with no alert yet."""
        label = batch_label(batch_id)
        if self.alerts.has(label):
            return
        self.reports.append(_first_reports(batch_df), label)
        incoming_df = self.reports.written_by(label).select(self.deciding.keys)
        existing_df = prune_by_keys(self.deciding.read(), incoming_df, "policy_id")
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            incoming_df.subtract(existing_df).withColumn("is_new", lit(True))
        )
        inserts_df = (
            limits.first_claims(combined_df, "is_new").where("is_new").drop("is_new")
        )
        self.deciding.patch(with_change_type(inserts_df, UPDATED), label)

        policyholders_df = prune_by_keys(self.holdings, incoming_df, "policy_id")
        unalerted_df = lookup_join(
            policyholders_df, self.alerts.read(), "customer_id", how="left_anti"
        )
        candidate_ids_df = unalerted_df.select("customer_id").distinct()
        candidate_holdings_df = lookup_join(
            self.holdings, candidate_ids_df, "customer_id", how="left_semi"
        )
        with materialized(candidate_holdings_df, self.spark) as holdings_df:
            claims_df = prune_by_keys(self.deciding.read(), holdings_df, "policy_id")
            over_limit_df = limits.customers_over_claim_limit(holdings_df, claims_df)
            self.alerts.append(_build_alerts(over_limit_df, batch_id), label)
        limits.alert_on_heavy_claimants(self.alerts.written_by(label).count())

    def result(self) -> DataFrame:
        """Return alerted customers with their claim count and their fourth claim's report date."""
        reports_df = materialize(_first_reports(self.reports.read()))
        alert_rank = limits.MAX_CLAIMS + 1
        claim_counts_df = count_distinct_via_groups(
            self.holdings, reports_df, "customer_id", "policy_id", "claim_id"
        )
        earliest_claims_df = limits.first_claims(reports_df.dropna(), "reported_on")
        customer_window = Window.partitionBy("customer_id").orderBy(
            "fourth_report_date"
        )
        fourth_reports_df = (
            lookup_join(self.holdings, earliest_claims_df, "policy_id", how="inner")
            .groupBy("customer_id", "claim_id")
            .agg(F.min("reported_on").alias("fourth_report_date"))
            .withColumn("place", row_number().over(customer_window))
            .where(col("place") == alert_rank)
        )
        return (
            self.alerts.read()
            .join(claim_counts_df, "customer_id")
            .join(fourth_reports_df, "customer_id", "left")
            .select("customer_id", col("items").alias("claims"), "fourth_report_date")
        )


def _first_reports(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("policy_id", "claim_id").agg(
        F.min("reported_on").alias("reported_on")
    )


def _build_alerts(customers_df: DataFrame, batch_id: int) -> DataFrame:
    return customers_df.select(
        "customer_id",
        lit(batch_id).cast("bigint").alias("batch_id"),
        current_timestamp().alias("raised_at"),
    )


def stream_claims_enriched(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean and deduplicate streaming claim reports, adding policy and customer data for handlers."""
    return replay(
        EnrichedClaimStream(open_warehouse(spark, output), Book(spark, source)), source
    )


def stream_daily_claim_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain claim counts and amounts by loss date from a stream of new and revised claims."""
    return replay(DailyTotalStream(open_warehouse(spark, output)), source)


def stream_heavy_claimants(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream claims and raise one alert per customer who exceeds three distinct claims."""
    return replay(
        HeavyClaimantStream(open_warehouse(spark, output), Book(spark, source)), source
    )
