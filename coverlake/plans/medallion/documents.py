"""Ingest the two JSON document tables into the medallion pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    inline,
    lit,
    struct,
)

from coverlake import schemas
from coverlake.functions.documents import (
    get_member_value,
    member_types,
    verbatim_members,
)
from coverlake.operators.reshape import union_all
from coverlake.plans.medallion import silver
from coverlake.schemas import bronze_name
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_source, open_target, publish
from coverlake.sources.scratch import materialize

UNREADABLE_IDENTITIES = "raw_customer_identity_unreadable"
SILVER_PROFILE_DOCUMENTS = "silver_insurance_documents"


def flatten(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract the given top-level JSON fields as strings (case-insensitive) and add is_object."""
    # Unlike a plain column, a generator is not inlined into later filters, so JSON is parsed once.
    parsed = documents.select("*", inline(array(verbatim_members(col("data")))))
    return parsed.select(
        *documents.columns,
        col("keys").isNotNull().alias("is_object"),
        *[
            get_member_value(col("keys"), col("values"), name).alias(name)
            for name in fields
        ],
    )


def identity_json_flatten(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten identity documents into bronze and quarantine those that are not JSON objects."""
    fields = schemas.TEXT_COLUMNS[schemas.IDENTITIES]
    flattened = materialize(
        flatten(_read_documents(spark, source, schemas.RAW_IDENTITIES), fields)
    )
    load_time = current_timestamp().alias("received_at")
    valid_rows = flattened.where("is_object")
    invalid_rows = flattened.where("NOT is_object")
    tables = {
        bronze_name(schemas.RAW_IDENTITIES): valid_rows.select(
            "id", *fields, load_time
        ),
        UNREADABLE_IDENTITIES: invalid_rows.select("id", "data", load_time),
    }
    target = open_target(spark, output)
    run_concurrently(spark, lambda name: target.replace(name, tables[name]), tables)
    return flattened.drop("data")


def insurance_json_to_silver(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the secondary profile source's silver transform to profile documents, keeping ids."""
    flattened = flatten(
        _read_documents(spark, source, schemas.RAW_DATASET), schemas.PROFILE_COLUMNS
    )
    return publish(
        silver.DATASET.transform(flattened, "id"), SILVER_PROFILE_DOCUMENTS, output
    )


def json_key_census(spark: SparkSession, source: str) -> DataFrame:
    """Count documents per top-level key (case-sensitive) and value type to detect schema drift."""
    documents = union_all(
        _read_documents(spark, source, table).withColumn("table_name", lit(table))
        for table in (schemas.RAW_IDENTITIES, schemas.RAW_DATASET)
    )
    non_object_marker = struct(
        lit(None).cast("string").alias("json_key"), lit("not_object").alias("json_type")
    )
    key_types = inline(coalesce(member_types(col("data")), array(non_object_marker)))
    return (
        documents.select("table_name", "id", key_types)
        .groupBy("table_name", "json_key", "json_type")
        .agg(
            count("*").alias("documents"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def _read_documents(spark: SparkSession, source: str, table: str) -> DataFrame:
    return open_source(spark, source).read(table, schemas.DOCUMENTS)
