"""Reports on residual privacy risk in masked data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, trunc, when

from coverlake import schemas
from coverlake.functions.measures import total
from coverlake.operators.reshape import explode_records, create_report_df, union_all
from coverlake.plans.book import Book


def shared_identity_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Find identity numbers shared by multiple customers, using only their hashes."""
    masked_numbers = explode_records(
        {"kind": id_type, "masked_number": col(f"masked_{id_type}_number")}
        for id_type in ("aadhaar", "dl")
    )
    return (
        Book(spark, source)
        .cleaned(schemas.IDENTITIES)
        .select("customer_id", masked_numbers)
        .groupBy("kind", "masked_number", "customer_id")
        .count()
        .groupBy("kind", "masked_number")
        .agg(
            count("*").alias("customers"),
            F.min("customer_id").alias("first_customer_id"),
            F.max("customer_id").alias("last_customer_id"),
            F.sum("count").alias("silver_rows"),
        )
        .where(col("customers") > 1)
    )


def reidentification_risk(
    spark: SparkSession, source: str, safe_group: int = 5
) -> DataFrame:
    """Count customers at risk of re-identification by location and date of birth (k-anonymity)."""
    birth_year = trunc("dob", "year")
    city = col("city")
    groupings = [
        {
            "attributes": "state_year",
            "city": lit(None).cast("string"),
            "born": birth_year,
        },
        {"attributes": "city_year", "city": city, "born": birth_year},
        {"attributes": "city_dob", "city": city, "born": col("dob")},
    ]
    group_sizes = (
        Book(spark, source)
        .customers("state", "city", "dob")
        .select("state", explode_records(groupings))
        .groupBy("attributes", "state", "city", "born")
        .agg(count("*").alias("size"))
    )
    placeholder_rows = create_report_df(
        spark, ({"attributes": grouping["attributes"]} for grouping in groupings)
    )
    size = col("size")
    return (
        union_all([group_sizes, placeholder_rows])
        .groupBy("attributes")
        .agg(
            total(size).alias("customers"),
            count(size).alias("group_count"),
            count_if(size == 1).alias("unique_customers"),
            total(when(size < safe_group, size)).alias("exposed_customers"),
            F.min(size).alias("smallest_group"),
        )
    )
