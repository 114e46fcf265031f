"""The seven bronze-to-silver jobs.

Each job cleans one feed and adds run-specific values: random row IDs and the run timestamp. Its
source can contain either the delivered feed or a bronze table written by an earlier run.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp

from coverlake import schemas
from coverlake.functions.keys import content_id, random_id
from coverlake.plans.book import REPORTING_DATE, Book
from coverlake.plans.medallion import cleaning, grains
from coverlake.sources.locations import open_target, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverJob:
    """A transformation from one feed to its silver table."""

    feed: str
    table: str
    finish: Callable[[DataFrame], DataFrame] = lambda cleaned: cleaned

    def transform(self, staged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Transform staged rows to the silver schema, with any ``passthrough_cols`` first."""
        columns = schemas.SILVER[self.table].names
        uuid_exprs = {name: random_id() for name in columns if name.endswith("_uuid")}
        transformed_df = self.finish(cleaning.CLEANERS[self.feed](staged_df))
        return transformed_df.withColumns(uuid_exprs).select(
            *passthrough_cols, *columns
        )

    def rows(
        self, spark: SparkSession, source: str, since: date | None = None
    ) -> DataFrame:
        """Read and transform the feed at ``source``, with an optional additional date cutoff."""
        staged_df = Book(spark, source).staged(self.feed)
        if since:
            staged_df = staged_df.where(cleaning.changed_since(self.feed, since))
        return self.transform(staged_df)


def _stamp_run_time(cleaned: DataFrame) -> DataFrame:
    return cleaned.withColumn("received_at", current_timestamp())


def _keep_latest_terms(reports: DataFrame) -> DataFrame:
    return grains.TERM.latest(reports).withColumns(
        {
            "received_at": coalesce("received_at", current_timestamp()),
            "record_hash_id": cleaning.term_hash(),
        }
    )


def _fill_claim_ids(claims: DataFrame) -> DataFrame:
    filled_df = claims.withColumn("claim_id", coalesce("claim_id", random_id()))
    return _stamp_run_time(
        filled_df.withColumn("record_hash_id", cleaning.claim_hash())
    )


CUSTOMERS = SilverJob(schemas.CUSTOMERS, schemas.SILVER_CUSTOMERS)
IDENTITIES = SilverJob(schemas.IDENTITIES, schemas.SILVER_IDENTITIES)
RELATIONS = SilverJob(schemas.RELATIONS, schemas.SILVER_RELATIONS, _keep_latest_terms)
POLICIES = SilverJob(schemas.POLICIES, schemas.SILVER_POLICIES)
CLAIMS = SilverJob(schemas.CLAIMS, schemas.SILVER_CLAIMS, _fill_claim_ids)
UNDERWRITING = SilverJob(schemas.UNDERWRITING, schemas.SILVER_UNDERWRITING)
DATASET = SilverJob(schemas.DATASET, schemas.SILVER_DATASET, _stamp_run_time)

# Ordered by feed size so the largest jobs start first when run concurrently.
JOBS = (CLAIMS, RELATIONS, UNDERWRITING, POLICIES, CUSTOMERS, DATASET, IDENTITIES)
JOB_OF = {job.feed: job for job in JOBS}


def silver_customer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write complete customer versions since 2020, cleaned and with hashed identity numbers."""
    return publish(CUSTOMERS.rows(spark, source, since), CUSTOMERS.table, output)


def silver_customer_identity(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write identity records that have both Aadhaar and licence numbers, along with hashes."""
    return publish(IDENTITIES.rows(spark, source), IDENTITIES.table, output)


def silver_customer_policy_relation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write the latest record reported since 2024 for each customer-policy term."""
    return publish(RELATIONS.rows(spark, source, since), RELATIONS.table, output)


def silver_policies(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write policy versions that have an ID, owner and type, with amounts parsed as numbers."""
    return publish(POLICIES.rows(spark, source, since), POLICIES.table, output)


def silver_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write typed claim versions that have a policy ID, assigning random claim IDs if missing."""
    return publish(CLAIMS.rows(spark, source, since), CLAIMS.table, output)


def silver_underwriting(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write complete underwriting decisions with a positive risk score, and log the row counts."""
    book = Book(spark, source)
    target = open_target(spark, output)
    target.replace(UNDERWRITING.table, UNDERWRITING.rows(spark, source, since))
    log.info(
        "%s: %d rows before the filter, %d after",
        UNDERWRITING.table,
        book.source.count(book.table_of(UNDERWRITING.feed)),
        target.count(UNDERWRITING.table),
    )
    return target.read(UNDERWRITING.table)


def silver_insurance_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write secondary-source profiles that pass range checks, without raw identity numbers."""
    return publish(DATASET.rows(spark, source, since), DATASET.table, output)


def insurance_recent_days(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_day: date = REPORTING_DATE,
) -> DataFrame:
    """Write secondary-source silver rows that changed at most three days before ``run_day``."""
    recent_df = DATASET.rows(spark, source, since=run_day - cleaning.DATASET_LOOKBACK)
    return publish(recent_df, f"{DATASET.table}_recent", output)


def claim_stable_ids(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing claim IDs with a content hash that is stable across runs and redeliveries."""
    content_cols = [
        name for name in schemas.TEXT_COLUMNS[schemas.CLAIMS] if name != "claim_id"
    ]
    filled_df = (
        Book(spark, source)
        .staged(schemas.CLAIMS)
        .withColumns(
            {
                "id_filled": col("claim_id").isNull(),
                "claim_id": coalesce("claim_id", content_id(*content_cols)),
            }
        )
    )
    return cleaning.clean_claims(filled_df).select(
        "claim_id",
        "id_filled",
        "policy_id",
        "claim_amount",
        "date",
        cleaning.claim_hash().alias("record_hash_id"),
    )
