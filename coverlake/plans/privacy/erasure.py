"""Erase customers whose retention period has expired from all storage layers."""

import string
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    current_timestamp,
    isnotnull,
    lit,
    nullif,
    translate,
    trim,
)

from coverlake import schemas
from coverlake.alerts import raise_alert
from coverlake.functions.dates import date_literal, received_since
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import create_report_df, union_all
from coverlake.plans.book import Book
from coverlake.plans.medallion.run import GOLD_LOADS, MedallionRun
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_warehouse
from coverlake.sources.scratch import materialized
from coverlake.sources.tables import Warehouse

RETENTION_CUTOFF = date(2023, 1, 1)
TABLES = (*map(schemas.bronze_name, schemas.STAGING), *schemas.SILVER, *GOLD_LOADS)
LOG_TABLE = "erasure_log"


def due_customers(book: Book, cutoff: date) -> DataFrame:
    """Return the ``customer`` keys due for erasure.

    A customer is due if all their staged rows have a non-null ``received_at`` before the cutoff.
    """
    feeds = [
        feed
        for feed, columns in schemas.TEXT_COLUMNS.items()
        if "customer_id" in columns
    ]
    activity = union_all(
        book.staged(feed).select(_normalised_customer_id(), "received_at")
        for feed in feeds
    )
    is_expired = isnotnull("received_at") & ~received_since(cutoff)
    by_customer = activity.dropna(subset="customer").groupBy("customer")
    return by_customer.agg(bool_and(is_expired).alias("due")).where("due").drop("due")


def erase_due_customers(
    spark: SparkSession, source: str, output: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Delete customers due for erasure from the sixteen tables at ``output`` and log the counts.

    Each table is replaced atomically, so an interrupted run can be completed by repeating the call.
    The library never deletes table versions written by earlier runs. An alert lists them, and the
    erasure is complete only once a retention job has removed them.
    """
    warehouse = open_warehouse(spark, output)
    with materialized(due_customers(Book(spark, source), cutoff), spark) as due_keys:
        counts = run_concurrently(
            spark, lambda table: _erase_customers(warehouse, table, due_keys), TABLES
        )
    report = create_report_df(spark, counts)
    audit_columns = {"cutoff": date_literal(cutoff), "erased_at": current_timestamp()}
    warehouse.table(LOG_TABLE).append(report.withColumns(audit_columns))
    if obsolete_paths := [
        path for table in TABLES for path in warehouse.obsolete_paths(table)
    ]:
        raise_alert(
            "erasure_incomplete",
            f"remove these earlier versions: {', '.join(obsolete_paths)}",
        )
    return report


def customer_erasure(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Build all sixteen tables, erase customers inactive since the cutoff, and report the counts."""
    run = MedallionRun(spark, source, output)
    run.execute()
    return erase_due_customers(spark, source, run.output, cutoff)


def _erase_customers(warehouse: Warehouse, table: str, due_keys: DataFrame) -> dict:
    before = after = _count_rows_and_due_customers(warehouse.read(table), due_keys)
    if before.due_customers:
        keyed_df = warehouse.read(table).select("*", _normalised_customer_id())
        warehouse.replace(
            table,
            lookup_join(keyed_df, due_keys, "customer", how="left_anti").drop(
                "customer"
            ),
        )
        after = _count_rows_and_due_customers(warehouse.read(table), due_keys)
        if after.due_customers:
            raise RuntimeError(
                f"{table} still holds {after.due_customers} due customers"
            )
    return {
        "table_name": table,
        "rows_before": before.rows,
        "erased_rows": before.rows - after.rows,
        "erased_customers": before.due_customers,
        "rows_after": after.rows,
    }


def _count_rows_and_due_customers(df: DataFrame, due_keys: DataFrame):
    """Return a Row with the table's count of ``rows`` and of distinct ``due_customers``."""
    join_key = (
        _normalised_customer_id()
        if "customer_id" in df.columns
        else lit("").alias("customer")
    )
    joined_df = lookup_join(
        df.select(join_key), due_keys.withColumn("found", col("customer")), "customer"
    )
    return joined_df.agg(
        count("*").alias("rows"), count_distinct("found").alias("due_customers")
    ).first()


def _normalised_customer_id() -> Column:
    """Trim ``customer_id`` and uppercase its ASCII letters, returning null if the result is empty."""
    normalised = translate(
        trim("customer_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    return nullif(normalised, lit("")).alias("customer")
