"""Orchestrate the medallion pipeline as a single resumable run."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from coverlake import schemas
from coverlake.operators.reshape import create_report_df
from coverlake.plans.medallion import gold, silver
from coverlake.plans.medallion.bronze import stage_feed
from coverlake.schemas import bronze_name
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_source, open_target, open_warehouse

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
GOLD_LOADS = {
    gold.CLAIM_TABLE: gold.load_claim_table,
    gold.SUMMARY_TABLE: gold.load_summary_through_csv,
}


class MedallionRun:
    """A single attempt at running the pipeline from the source feeds to gold.

    Each completed table is recorded under ``<output>/_runs/<run_id>``. A retry with the same
    ``run_id`` skips those tables; a new ID rebuilds everything. Tables are written to ``output``
    unless ``layer_locations`` maps 'bronze', 'silver' or 'gold' to another directory or a database.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str | None = None,
        run_id: str | None = None,
        layer_locations: Mapping[str, str | None] | None = None,
    ):
        output_dir = open_warehouse(spark, output).folder
        self.spark = spark
        self.output = output_dir.path
        self.run_id = run_id or uuid.uuid4().hex
        self.feeds = open_source(spark, source)
        self.layers = {
            layer: open_target(
                spark, (layer_locations or {}).get(layer) or output_dir.path
            )
            for layer in LAYERS
        }
        self._attempts = output_dir / "_runs" / self.run_id / "attempts"
        self._records = output_dir / "_runs" / self.run_id / "finished"
        self._attempt = len(self._attempts.read_all_json()) + 1
        self._finished = {
            record["table_name"]: record for record in self._records.read_all_json()
        }

    def execute(self) -> DataFrame:
        """Build the remaining tables and return a report on every table in the run.

        Feeds are processed through bronze and silver concurrently. If one fails, the others still
        complete, then its error is raised before any gold load starts.
        """
        self._attempts.publish_json(f"{self._attempt}.json", {})
        log.info("attempt %d of run %s in %s", self._attempt, self.run_id, self.output)
        run_concurrently(self.spark, self._refine, silver.JOBS)
        run_concurrently(self.spark, self._join, GOLD_LOADS)
        report_df = create_report_df(
            self.spark, sorted(self._finished.values(), key=_report_sort_key)
        )
        return report_df.withColumn("attempt", report_df["attempt"].cast("int"))

    def silver_rows(self, job: silver.SilverJob) -> DataFrame:
        bronze_df = self.layers["bronze"].read(
            bronze_name(job.feed), schemas.STAGING[job.feed]
        )
        return job.transform(bronze_df)

    def write_silver(self, job: silver.SilverJob) -> None:
        self.layers["silver"].replace(job.table, self.silver_rows(job))

    def _refine(self, job: silver.SilverJob) -> None:
        bronze_table = bronze_name(job.feed)
        if bronze_table not in self._finished:
            stage_feed(job.feed, self.feeds, self.layers["bronze"])
            self._record("bronze", bronze_table, self.feeds.count(job.feed))
        if job.table not in self._finished:
            self.write_silver(job)
            self._record(
                "silver", job.table, self._finished[bronze_table]["rows_written"]
            )

    def _join(self, table: str) -> None:
        if table not in self._finished:
            GOLD_LOADS[table](
                gold.stored_silver(self.layers["silver"]), self.layers["gold"]
            )
            self._record(
                "gold", table, self._finished[schemas.SILVER_CUSTOMERS]["rows_written"]
            )

    def _record(self, layer: str, table: str, rows_read: int) -> None:
        """Persist a table's completion record, including its row counts."""
        record = {
            "layer": layer,
            "table_name": table,
            "rows_read": rows_read,
            "rows_written": self.layers[layer].count(table),
            "attempt": self._attempt,
        }
        self._records.publish_json(f"{table}.json", record)
        self._finished[table] = record
        log.info(
            "%(table_name)s: %(rows_read)d rows read, %(rows_written)d written", record
        )


def _report_sort_key(record: dict) -> tuple[int, str]:
    return LAYERS.index(record["layer"]), record["table_name"]


def medallion_full_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_id: str | None = None,
    bronze_location: str | None = None,
    silver_location: str | None = None,
    gold_location: str | None = None,
) -> DataFrame:
    """Build all sixteen bronze, silver and gold tables and report their row counts.

    To resume an interrupted run, call this again with the same ``output`` and ``run_id``.
    """
    layer_locations = dict(
        zip(LAYERS, (bronze_location, silver_location, gold_location))
    )
    return (
        MedallionRun(spark, source, output, run_id, layer_locations)
        .execute()
        .drop("attempt")
    )


class SimulatedFailure(RuntimeError):
    """A failure injected to test recovery."""


class InterruptedRun(MedallionRun):
    """A run that fails after writing the silver claims files but before committing the table."""

    def write_silver(self, job: silver.SilverJob) -> None:
        if job is silver.CLAIMS:
            table = open_warehouse(self.spark, self.output).plain_table(job.table)
            table.write_aside(self.silver_rows(job))
            raise SimulatedFailure(f"stopped while writing {job.table}")
        super().write_silver(job)


def medallion_restart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Simulate a failure during the silver claims write, then resume from the persisted state."""
    interrupted_run = InterruptedRun(spark, source, output)
    with suppress(SimulatedFailure):
        interrupted_run.execute()
    resumed_run = MedallionRun(
        spark, source, interrupted_run.output, interrupted_run.run_id
    )
    return resumed_run.execute().select("table_name", "rows_written", "attempt")
