"""Graph analysis of customers linked by shared identity numbers or policies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, replace, trim

from coverlake import schemas
from coverlake.functions.measures import total
from coverlake.functions.parsing import full_match_or_null
from coverlake.operators.graphs import (
    find_nearest_sources,
    build_star_edges,
    with_components,
)
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import explode_records, union_all
from coverlake.plans.book import REJECTED, Book
from coverlake.sources.scratch import materialize

# Expected digit count for each type of identity number.
IDENTITY_NUMBER_LENGTHS = {"aadhaar_number": 12, "dl_number": 8}


def normalise_identity_number(column: str) -> Column:
    """Remove spaces from an identity number. Return null if it is malformed or all zeros."""
    return full_match_or_null(
        replace(column, lit(" ")),
        rf"(?!0+\z)[0-9]{{{IDENTITY_NUMBER_LENGTHS[column]}}}",
    )


def build_identity_links(book: Book) -> DataFrame:
    """Return distinct (customer_id, kind, link) across sources; link is null if invalid."""
    identity_numbers = explode_records(
        {"kind": name, "link": normalise_identity_number(name)}
        for name in IDENTITY_NUMBER_LENGTHS
    )
    identities = union_all(
        book.staged(feed).select(
            trim("customer_id").alias("customer_id"), *IDENTITY_NUMBER_LENGTHS
        )
        for feed in (schemas.CUSTOMERS, schemas.IDENTITIES, schemas.DATASET)
    )
    return (
        identities.where(col("customer_id") != "")
        .select("customer_id", identity_numbers)
        .distinct()
    )


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster customer ids linked directly or transitively by shared identity numbers."""
    links = materialize(build_identity_links(Book(spark, source)))
    edges = build_star_edges(links.dropna(), "customer_id", "kind", "link")
    members = with_components(
        links.select("customer_id").distinct(), "customer_id", edges
    )
    return members.withColumnsRenamed(
        {"component": "cluster_id", "component_size": "cluster_size"}
    )


def coinsured_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group customers connected by shared policies and compute each group's total coverage."""
    book = Book(spark, source)
    holdings = materialize(book.holdings())
    # All holders of a policy are in the same component, so any one of them can represent it.
    policies = (
        holdings.groupBy("policy_id")
        .agg(F.min("customer_id").alias("customer_id"))
        .join(book.policies("coverage_amount"), "policy_id", "left")
    )
    customers_and_policies = union_all(
        [holdings.select("customer_id").distinct(), policies]
    )
    return (
        with_components(
            customers_and_policies,
            "customer_id",
            build_star_edges(holdings, "customer_id", "policy_id"),
        )
        .groupBy(col("component").alias("group_id"))
        .agg(
            count_if(col("policy_id").isNull()).alias("customers"),
            count("policy_id").alias("policies"),
            total("coverage_amount").alias("total_coverage"),
        )
    )


def investigation_distance(spark: SparkSession, source: str) -> DataFrame:
    """Count the hops from each customer to the nearest owner of an investigated, rejected claim."""
    book = Book(spark, source)
    suspect_claims = book.claims("policy_id", "status", "investigation_required").where(
        col("investigation_required") & (col("status") == REJECTED)
    )
    owners = lookup_join(
        suspect_claims, book.policies("customer_id"), "policy_id", how="inner"
    )
    source_nodes = owners.select(trim("customer_id").alias("customer_id"))
    policy_links = book.holdings().select(
        "customer_id", lit("policy").alias("kind"), col("policy_id").alias("link")
    )
    links = build_identity_links(book).dropna().unionByName(policy_links)
    return find_nearest_sources(links, source_nodes, "customer_id", "kind", "link")
