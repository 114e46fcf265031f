"""Load claims incrementally into a latest-version table and a table partitioned by loss month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, trunc

from coverlake import schemas
from coverlake.functions.measures import total
from coverlake.plans.book import Book
from coverlake.plans.incremental.loads import load_periods, merge_latest, register_load
from coverlake.plans.medallion import cleaning, grains, silver
from coverlake.sources.locations import open_warehouse
from coverlake.sources.partitioned import LOAD_PARTITION_COLUMN, PartitionedLoads
from coverlake.sources.tables import Table, Warehouse


def latest_claims_table(warehouse: Warehouse) -> Table:
    return warehouse.table("claims_current", grains.CLAIM.keys)


def merge_claims(warehouse: Warehouse, staged: DataFrame) -> None:
    """Upsert one load of staged claims into the latest-version table."""
    merge_latest(
        latest_claims_table(warehouse),
        cleaning.clean_claims_with_ids(staged),
        grains.CLAIM,
    )


def claims_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    load_days: Sequence[date] = (date(2025, 10, 1), date(2025, 12, 1)),
) -> DataFrame:
    """Upsert successive loads of claims into a table holding the latest version of each claim."""
    staged = Book(spark, source).staged(schemas.CLAIMS)
    warehouse = open_warehouse(spark, output)
    for period_filter in load_periods(load_days).values():
        merge_claims(warehouse, staged.where(period_filter))
    return latest_claims_table(warehouse).read()


def claims_by_month(warehouse: Warehouse) -> PartitionedLoads:
    return PartitionedLoads(warehouse.folder / "claims_by_month", "claim_month")


def append_claims_by_month(
    warehouse: Warehouse, staged: DataFrame, load_id: str
) -> None:
    """Transform one load of staged claims to silver and append it, partitioned by loss month."""
    month = trunc(cleaning.parsed_claim_columns()["date"], "month")
    # Rebalancing coalesces a small month into one file and splits a large one across tasks. Do it
    # before the silver transform, whose ids and hashes triple the row size.
    rebalanced = staged.withColumn("claim_month", month).hint(
        "rebalance", "claim_month"
    )
    table = claims_by_month(warehouse)
    register_load(table.folder, load_id, {schemas.CLAIMS: staged})
    table.add(silver.CLAIMS.transform(rebalanced, "claim_month"), load_id)


def claims_month_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    late_from: date = date(2025, 12, 1),
) -> DataFrame:
    """Write silver claims by loss month, backfill a late load, and report the affected months.

    The late load is submitted twice to simulate a retry; the second attempt is a no-op. Rerunning
    after the feed has changed raises :class:`LoadChanged`.
    """
    staged = Book(spark, source).staged(schemas.CLAIMS)
    warehouse = open_warehouse(spark, output)
    period_filters = load_periods([late_from])
    initial_load_id, late_load_id = period_filters
    for load_id in (initial_load_id, late_load_id, late_load_id):
        append_claims_by_month(
            warehouse, staged.where(period_filters[load_id]), load_id
        )
    late_row_count = count_if(col(LOAD_PARTITION_COLUMN) == late_load_id)
    return (
        claims_by_month(warehouse)
        .read()
        .groupBy("claim_month")
        .agg(
            count("*").alias("stored_rows"),
            late_row_count.alias("late_rows"),
            total("claim_amount").alias("total_amount"),
            (late_row_count > 0).alias("touched"),
        )
    )
