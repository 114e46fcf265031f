"""Exact distinct counts across a many-to-many relationship, without join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from coverlake.operators.joins import one_to_many_join, lookup_join
from coverlake.sources.scratch import materialize


def count_distinct_via_groups(
    memberships: DataFrame,
    items: DataFrame,
    member_col: str,
    group_col: str,
    item_col: str,
) -> DataFrame:
    """Count the distinct items across each member's groups, returned in the ``items`` column.

    ``memberships`` must have distinct (member, group) rows and ``items`` distinct (group, item)
    rows, without nulls. Joining them directly would multiply a large group's members by its items.
    Instead, sum the group counts per member and subtract the overcount. To compute the overcount,
    all items in the same set of groups are collapsed into one weighted representative.
    """
    memberships = memberships.select(member_col, group_col)
    items = items.select(group_col, item_col)
    group_counts = items.groupBy(group_col).agg(count("*").alias("items"))
    member_counts = lookup_join(
        memberships, group_counts, group_col, how="inner"
    ).select(member_col, "items")

    shared_items = materialize(_collapse_items_by_group_set(items, group_col, item_col))
    candidates = lookup_join(
        memberships,
        shared_items.select(group_col).distinct(),
        group_col,
        how="left_semi",
    )
    multi_group_members = candidates.groupBy(member_col).count().where(col("count") > 1)
    candidates = materialize(
        lookup_join(candidates, multi_group_members, member_col, how="left_semi")
    )
    corrections = (
        one_to_many_join(candidates, shared_items, group_col, how="inner")
        .groupBy(member_col, item_col)
        .agg((F.max("items") - F.sum("items")).alias("items"))
    )
    return (
        member_counts.unionByName(corrections.drop(item_col))
        .groupBy(member_col)
        .agg(F.sum("items").alias("items"))
    )


def _collapse_items_by_group_set(
    items: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Collapse items in the same set of two or more groups into one representative item.

    Return (item, group, items), where ``items`` is the number of items represented.
    """
    digest = [
        bit_xor(xxhash64(lit(seed), group_col)).alias(f"_{seed}") for seed in (0, 1)
    ]
    representatives = (
        items.groupBy(item_col)
        .agg(count("*").alias("_groups"), *digest)
        .where(col("_groups") > 1)
        .groupBy("_groups", "_0", "_1")
        .agg(F.min(item_col).alias(item_col), count("*").alias("items"))
    )
    return lookup_join(
        items, representatives.select(item_col, "items"), item_col, how="inner"
    )
