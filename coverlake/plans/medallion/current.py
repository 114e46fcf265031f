"""Current-state views with the latest version of each customer, policy or claim."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    posexplode,
    sort_array,
    struct,
    unix_micros,
)

from coverlake import schemas
from coverlake.plans.book import Book
from coverlake.plans.medallion import grains
from coverlake.sources.locations import publish


def policies_current(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest silver version of each policy and its row count before deduplication."""
    return grains.POLICY.latest(
        Book(spark, source).cleaned(schemas.POLICIES),
        *schemas.STAGING[schemas.POLICIES].names,
        silver_rows=count("*"),
    )


def customers_current(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the latest silver version of each customer, typed and without raw identity numbers."""
    customers = Book(spark, source).customers(
        "name",
        "dob",
        "age",
        "city",
        "state",
        "country",
        "credit_score",
        "risk_profile",
        "claims_history",
        "masked_aadhaar",
        "masked_dl",
        "src_transaction_date",
    )
    return publish(customers, "customers_current", output)


def claims_preview(spark: SparkSession, source: str, rows: int = 5) -> DataFrame:
    """Return the ``rows`` most recently received claims, numbered in a deterministic order."""
    claims = Book(spark, source).claims(*schemas.STAGING[schemas.CLAIMS].names)
    sort_key = struct(
        col("received_at").isNull().alias("undated"),
        (-unix_micros("received_at")).alias("age"),
        struct(*claims.columns).alias("claim"),
    )
    recent_claims = claims.orderBy(desc_nulls_last("received_at"), "claim_id").limit(
        rows
    )
    ranked_claims = recent_claims.select(posexplode(sort_array(collect_list(sort_key))))
    return ranked_claims.select((col("pos") + 1).alias("position"), "col.claim.*")
