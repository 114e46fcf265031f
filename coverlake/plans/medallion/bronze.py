"""Bronze layer: store every feed unfiltered, with string columns and a load timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, current_timestamp, length

from coverlake import schemas
from coverlake.functions.measures import total
from coverlake.functions.text import format_as_string
from coverlake.operators.reshape import explode_records, union_all
from coverlake.schemas import bronze_name
from coverlake.session import run_concurrently
from coverlake.sources.locations import (
    Source,
    Target,
    open_source,
    open_target,
    publish,
)


def to_bronze(df: DataFrame) -> DataFrame:
    """Convert all columns to strings and set or overwrite received_at with the load timestamp."""
    fields = [field for field in df.schema if field.name != "received_at"]
    return df.select(
        *[
            format_as_string(df[field.name], field.dataType).alias(field.name)
            for field in fields
        ],
        current_timestamp().alias("received_at"),
    )


def stage_feed(feed: str, source: Source, bronze: Target) -> None:
    """Overwrite a feed's bronze table, including any columns newly added to the feed."""
    bronze.replace(bronze_name(feed), to_bronze(source.read(feed)))


def bronze_stage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the seven feeds into bronze and report row, null and character counts per column."""
    feeds = open_source(spark, source)
    bronze = open_target(spark, output)

    def stage_and_profile(feed: str) -> DataFrame:
        stage_feed(feed, feeds, bronze)
        return _profile_columns(
            bronze_name(feed), bronze.read(bronze_name(feed)).drop("received_at")
        )

    return union_all(run_concurrently(spark, stage_and_profile, schemas.STAGING))


def raw_customers_to_bronze(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the typed customer table's schema and stage it as strings for the silver layer."""
    table_name = schemas.RAW_CUSTOMERS
    raw_customers = open_source(spark, source).read(table_name)
    schemas.check_schema(table_name, raw_customers.schema, schemas.RAW[table_name])
    return publish(
        to_bronze(raw_customers.select(schemas.RAW[table_name].names)),
        bronze_name(table_name),
        output,
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    return df.select(
        explode_records(
            {
                "table_name": table_name,
                "column_name": name,
                "rows_loaded": count("*"),
                "null_values": count("*") - count(name),
                "total_chars": total(length(name)),
            }
            for name in df.columns
        )
    )
