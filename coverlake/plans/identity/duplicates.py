"""Detect likely duplicate customers with fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, lower

from coverlake.operators.joins import one_to_many_join, lookup_join
from coverlake.operators.similarity import find_similar_pairs
from coverlake.plans.book import Book
from coverlake.sources.scratch import materialize


def customer_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return customer pairs with the same birth date and city and names within edit distance 2.

    Distinct names are matched first. Customers are then joined only to the matched names, which
    avoids generating pairs of customers that do not match.
    """
    blocking_keys = ["dob", "city"]
    customers = materialize(
        Book(spark, source)
        .customers("name", *blocking_keys)
        .where(col("dob").isNotNull() & (col("name") != "") & (col("city") != ""))
        .withColumn("name", lower("name"))
    )
    name_counts = customers.groupBy(*blocking_keys, "name").count()
    fuzzy_matches = find_similar_pairs(
        name_counts.drop("count"), blocking_keys, "name"
    ).select(*blocking_keys, "a.name", col("b.name").alias("other_name"), "distance")
    exact_matches = name_counts.where(col("count") > 1).select(
        *blocking_keys,
        "name",
        col("name").alias("other_name"),
        lit(0).alias("distance"),
    )
    matches = materialize(fuzzy_matches.unionByName(exact_matches))
    pairs = one_to_many_join(
        lookup_join(customers, matches, *blocking_keys, "name", how="inner"),
        customers.withColumnsRenamed({"name": "other_name", "customer_id": "other_id"}),
        *blocking_keys,
        "other_name",
        how="inner",
    )
    return pairs.where(
        (col("distance") > 0) | (col("customer_id") < col("other_id"))
    ).select(
        least("customer_id", "other_id").alias("customer_id_a"),
        greatest("customer_id", "other_id").alias("customer_id_b"),
        *blocking_keys,
        col("distance").alias("name_distance"),
    )
