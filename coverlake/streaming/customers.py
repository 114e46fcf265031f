"""Streaming jobs for the customer feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from coverlake import schemas
from coverlake.functions.dates import to_utc_date
from coverlake.plans.medallion import limits, silver
from coverlake.sources.files import read_parquet
from coverlake.sources.locations import open_warehouse
from coverlake.streaming.job import AggregateJob, StreamJob, replay


class SilverCustomerStream(StreamJob):
    """Appends valid rows to the silver layer. Spark's file sink guarantees exactly-once writes."""

    name = "silver_customer_stream"
    feeds = (schemas.CUSTOMERS,)

    def writer(self, staged_df: DataFrame) -> DataStreamWriter:
        silver_df = silver.CUSTOMERS.transform(staged_df)
        return silver_df.writeStream.format("parquet").option("path", self._path())

    def result(self) -> DataFrame:
        return read_parquet(
            self.spark, [self._path()], schemas.SILVER[schemas.SILVER_CUSTOMERS]
        )

    def _path(self) -> str:
        return (self.warehouse.folder / self.name).path


class MissingScoreWindows(AggregateJob):
    """Counts rows and missing credit scores over 28-day windows that slide every 7 days."""

    name = "missing_score_windows"
    feeds = (schemas.CUSTOMERS,)
    keys = ("window_start",)

    def aggregate(self, staged_df: DataFrame) -> DataFrame:
        window = col("window")
        return (
            staged_df.select(
                "received_at", limits.lacks_credit_score().alias("missing")
            )
            .groupBy(F.window("received_at", "28 days", "7 days"))
            .agg(*limits.missing_score_figures(col("missing")))
            .select(
                to_utc_date(window["start"]).alias("window_start"),
                to_utc_date(window["end"]).alias("window_end"),
                "*",
            )
            .drop("window")
        )

    def inspect(
        self, updated_df: DataFrame, read_previous: Callable[[], DataFrame]
    ) -> None:
        """Alert on windows that newly exceed the threshold in this micro-batch.

        There is at most one window per week, so collecting them to the driver is safe.
        """
        new_alerts_df = updated_df.where("alert").join(
            read_previous().where("alert"), list(self.keys), "anti"
        )
        for window in sorted(new_alerts_df.collect()):
            period = f"four weeks from {window.window_start}"
            limits.alert_on_missing_scores(period, window.asDict())


def stream_silver_customer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Replay the feed through the silver customer stream, including a stop and restart."""
    return replay(SilverCustomerStream(open_warehouse(spark, output)), source)


def stream_credit_null_alert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Monitor the stream's credit score null rate over sliding four-week windows."""
    return replay(MissingScoreWindows(open_warehouse(spark, output)), source)
