"""Data profiling for staged feeds: type inference, column statistics, duplicate and hot keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    trim,
    when,
    xxhash64,
)

from coverlake import schemas
from coverlake.functions.measures import zero_if_null, total
from coverlake.functions.parsing import parse_date, parse_integer, parse_number
from coverlake.functions.text import blank_to_null
from coverlake.operators.reshape import explode_records, create_report_df, union_all
from coverlake.operators.rules import all_true, not_null_rules
from coverlake.plans.book import Book
from coverlake.plans.medallion import grains

FEED_KEYS = {
    schemas.CUSTOMERS: grains.CUSTOMER.keys,
    schemas.IDENTITIES: grains.IDENTITY.keys,
    schemas.RELATIONS: grains.TERM.keys,
    schemas.POLICIES: grains.POLICY.keys,
    schemas.CLAIMS: grains.CLAIM.keys,
    schemas.UNDERWRITING: grains.DECISION.keys,
    schemas.DATASET: grains.DATASET_PROFILE.keys,
}

JOIN_COLUMNS = {
    schemas.CLAIMS: ("policy_id",),
    schemas.RELATIONS: ("customer_id", "policy_id"),
    schemas.POLICIES: ("customer_id", "policy_id"),
    schemas.UNDERWRITING: ("customer_id", "policy_id"),
}

# A frequent-items sketch of this size has an error below 0.1% of the row count. A 0.75% threshold
# therefore includes every value with a 1% share and none below 0.5%, so at most 200 values qualify.
SKETCH_COUNTERS = 3_000
HOT_KEY_MIN_SHARE = 0.0075
MAX_HOT_KEYS = 200


def staging_type_inference(
    spark: SparkSession, source: str, percent: int = 95
) -> DataFrame:
    """Infer the narrowest type matching at least ``percent``% of each column's non-blank values."""
    value = col("value")
    candidate = col("candidate")
    int_value = col("whole")
    non_integer = when(int_value.isNull(), candidate)
    parsed_by_type = {
        "int": when(int_value.between(-(2**31), 2**31 - 1), int_value),
        "bigint": int_value,
        "double": coalesce(int_value, parse_number(candidate, padded=False)),
        "date": parse_date(non_integer),
    }
    value_count = col("filled_values")
    matching_types = [
        when(
            (value_count > 0) & (col(f"{dtype}_values") * 100 >= value_count * percent),
            dtype,
        )
        for dtype in parsed_by_type
    ]
    return (
        _unpivot_feeds(spark, source)
        .withColumn("value", blank_to_null(trim(value)))
        # Signs, dots and digits sort before ':', so IDs and labels skip pattern matching.
        .withColumn("candidate", when(value < ":", value))
        .withColumn("whole", parse_integer(candidate, "bigint", padded=False))
        .groupBy("table_name", "column_name")
        .agg(
            count(value).alias("filled_values"),
            *[
                count(parsed).alias(f"{dtype}_values")
                for dtype, parsed in parsed_by_type.items()
            ],
        )
        .withColumn("inferred_type", coalesce(*matching_types, lit("string")))
    )


def staging_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count null, blank, padded and distinct values per text column, without exposing the data."""
    value = col("value")
    trimmed = trim(value)

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("rows"))

    return (
        _unpivot_feeds(spark, source)
        .groupBy("table_name", "column_name", "value")
        .agg(count("is_cell").alias("rows"))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("total_rows"),
            total(row_count_if(value.isNull())).alias("null_values"),
            total(row_count_if(trimmed == "")).alias("blank_values"),
            total(row_count_if((trimmed != "") & (trimmed != value))).alias(
                "padded_values"
            ),
            count(value).alias("distinct_values"),
            zero_if_null(F.max(row_count_if(value.isNotNull()))).alias(
                "top_value_rows"
            ),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
        )
    )


def duplicate_key_report(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's duplicate keys and how many of them have conflicting rows.

    For conflicting keys, it matters which row deduplication keeps. Rows are compared by a 64-bit
    hash, and only within the same key, to avoid shuffling their text columns.
    """

    def count_duplicates(staged: DataFrame, feed: str) -> DataFrame:
        keys, row_count = FEED_KEYS[feed], col("rows")
        non_key_cols = [name for name in schemas.TEXT_COLUMNS[feed] if name not in keys]
        row_hash = xxhash64(*non_key_cols, *map(isnull, non_key_cols))
        has_key = all_true(not_null_rules(*keys).values())
        return (
            staged.select(*keys, row_hash.alias("content"))
            .groupBy(*keys)
            .agg(
                count("*").alias("rows"),
                (F.min("content") != F.max("content")).alias("differ"),
            )
            .select(
                total(row_count).alias("total_rows"),
                total(when(~has_key, row_count)).alias("null_key_rows"),
                count_if(has_key).alias("distinct_keys"),
                count_if(has_key & (row_count > 1)).alias("repeated_keys"),
                count_if(has_key & col("differ")).alias("conflicting_keys"),
                zero_if_null(F.max(when(has_key, row_count))).alias("max_rows"),
            )
        )

    return Book(spark, source).each_feed(count_duplicates)


def approx_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find customer and policy IDs with at least 1% of a feed's rows, using only top-k sketches."""

    def estimate_top_keys(staged: DataFrame, feed: str) -> DataFrame:
        sketch_args = lit(MAX_HOT_KEYS), lit(SKETCH_COUNTERS)
        return staged.select(
            explode_records(
                {
                    "column_name": name,
                    "top": call_function("approx_top_k", col(name), *sketch_args),
                    "filled_values": count(name),
                }
                for name in JOIN_COLUMNS[feed]
            )
        )

    return (
        Book(spark, source)
        .each_feed(estimate_top_keys, JOIN_COLUMNS)
        .select(
            "table_name",
            "column_name",
            inline("top").alias("key_value", "approx_rows"),
            "filled_values",
        )
        .where(col("key_value").isNotNull())
        .where(col("approx_rows") >= col("filled_values") * HOT_KEY_MIN_SHARE)
    )


def _unpivot_feeds(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot all text columns, adding a placeholder row per column so empty feeds still appear."""
    unpivoted = Book(spark, source).each_feed(
        lambda staged, feed: staged.unpivot(
            [], schemas.TEXT_COLUMNS[feed], "column_name", "value"
        )
    )
    placeholders = (
        {"table_name": feed, "column_name": name}
        for feed, cols in schemas.TEXT_COLUMNS.items()
        for name in cols
    )
    return union_all(
        [
            unpivoted.withColumn("is_cell", lit(True)),
            create_report_df(spark, placeholders),
        ]
    )
