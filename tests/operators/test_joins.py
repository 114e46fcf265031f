"""Test that skew-safe joins return the same results as plain joins."""

import pytest
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from coverlake.operators.changes import UPDATED, with_change_type
from coverlake.operators.joins import (
    one_to_many_join,
    lookup_join,
    prune_by_keys,
    null_safe_semi_join,
    null_safe_anti_join,
)
from tests.support import get_final_plan, tuples


@pytest.fixture
def many(spark):
    """Skewed child table with a third of its rows on key 0, a null key and a duplicate row."""
    rows = [(0 if n % 3 == 0 else n % 17, n) for n in range(300)] + [(None, 1), (0, 0)]
    return spark.createDataFrame(rows, "key int, child int")


@pytest.fixture
def few(spark):
    rows = [(0, "hot"), (0, "also hot"), (5, "cold"), (99, "alone"), (None, "no key")]
    return spark.createDataFrame(rows, "key int, parent string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(many, few, how):
    assert tuples(lookup_join(many, few, "key", how=how)) == tuples(
        many.join(few, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("rows_per_cell", [1, 20, 1_000])
def test_one_to_many_join_matches_plain_join(many, few, how, rows_per_cell):
    for parents, children in (
        (few, many),
        (many, few),
        (many.toDF("key", "parent"), many),
    ):
        result = one_to_many_join(
            parents, children, "key", how=how, rows_per_cell=rows_per_cell
        )
        assert tuples(result) == tuples(parents.join(children, "key", how))


@pytest.mark.parametrize("sizes", [(1, 30_000), (200, 150), (30_000, 1)])
def test_one_to_many_join_spreads_hot_key_across_partitions(spark, configure, sizes):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    parents, children = (
        spark.range(size).select(
            least("id", lit(0)).alias("key"), col("id").alias(name)
        )
        for name, size in zip(("parent", "child"), sizes)
    )
    by_partition = one_to_many_join(
        parents, children, "key", rows_per_cell=1_000
    ).groupBy(spark_partition_id())
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_aqe_splits_skewed_lookup_join_between_aggregations_on_join_key(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    facts = spark.range(60_000).withColumn("key", skewed_key)
    joined_df = lookup_join(facts, facts.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").sum("id", "count"))


def test_null_safe_semi_and_anti_joins_match_null_keys(many, few):
    assert {
        row.parent for row in null_safe_anti_join(few, many, ["key"]).collect()
    } == {"alone"}
    assert null_safe_semi_join(few, many, ["key"]).count() == 4


def count_scanned_rows(executed_df) -> int:
    leaves = executed_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_prune_by_keys_scans_small_fraction_of_large_table(spark, warehouse, configure):
    configure("spark.sql.adaptive.enabled", "false")
    table = warehouse.table("claims", ["claim_id"])
    claims = spark.range(1_000_000).selectExpr(
        "format_string('CLM%07d', id) AS claim_id", "id"
    )
    table.patch(with_change_type(claims, UPDATED))
    table.patch(
        with_change_type(claims.where("id = 5").withColumn("id", -col("id")), UPDATED)
    )

    pruned_df = prune_by_keys(
        table.read(), claims.where("id IN (5, 700000)"), "claim_id"
    )
    assert tuples(pruned_df) == [("CLM0000005", -5), ("CLM0700000", 700_000)]
    assert 0 < count_scanned_rows(pruned_df) < 50_000

    recent_df = prune_by_keys(
        table.read(), claims.where("id >= 990000 AND id % 2 = 0"), "claim_id"
    )
    assert [row_id for _, row_id in tuples(recent_df)] == list(
        range(990_000, 1_000_000, 2)
    )
    assert 0 < count_scanned_rows(recent_df) < 50_000
