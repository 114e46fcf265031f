"""Ingest one new load of the feeds into all incrementally maintained tables."""

from pyspark.sql import SparkSession

from coverlake import schemas
from coverlake.plans.book import Book
from coverlake.plans.incremental.claims import append_claims_by_month, merge_claims
from coverlake.plans.incremental.history import CustomerHistory
from coverlake.plans.incremental.summary import IncrementalSummary
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_warehouse


def ingest_incremental_load(
    spark: SparkSession, source: str, output: str, load_id: str
) -> None:
    """Merge the feeds at ``source``, which contain only new rows, into the tables at ``output``.

    ``load_id`` identifies the load. After a failure, retry with the same ``load_id``.
    """
    book = Book(spark, source)
    warehouse = open_warehouse(spark, output)
    merges = [
        lambda: IncrementalSummary(warehouse).apply(book.staged, load_id),
        lambda: CustomerHistory(warehouse).merge(book.staged(schemas.CUSTOMERS)),
        lambda: merge_claims(warehouse, book.staged(schemas.CLAIMS)),
        lambda: append_claims_by_month(warehouse, book.staged(schemas.CLAIMS), load_id),
    ]
    run_concurrently(spark, lambda merge: merge(), merges)
