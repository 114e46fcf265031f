"""Tests for deduplication and change detection between table snapshots."""

from pyspark.sql.functions import count

from coverlake.operators.changes import apply_changes, diff_tables, compute_upserts
from coverlake.operators.latest import Grain, max_row_per_key
from tests.support import tuples

SCHEMA = "key string, day int, note string"
GRAIN = Grain(("key",), ("day", "note"))


def test_max_row_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", None, "zz"),
        (None, 1, "Z"),
        (None, 1, "a"),
    ]
    df = spark.createDataFrame(rows + rows[:1], SCHEMA)
    result = max_row_per_key(df, ["key"], ["day", "note"], rows=count("*"))
    assert tuples(result) == [(None, 1, "a", 2), ("a", 2, None, 4)]


def test_latest_picks_same_version_regardless_of_selected_columns(spark):
    df = spark.createDataFrame([("a", 1, "z"), ("a", 2, "b"), ("a", 2, "c")], SCHEMA)
    assert tuples(GRAIN.latest(df, "note")) == [("a", "c")]
    assert tuples(GRAIN.latest(df, "day")) == [("a", 2)]


def test_upserts_ignore_stale_and_unchanged_records(spark):
    target_df = spark.createDataFrame(
        [("a", 5, "x"), ("b", 5, "x"), ("c", 5, "x")], SCHEMA
    )
    batch = [
        ("a", 4, "late"),
        ("b", 5, "x"),
        ("c", 6, None),
        ("c", 7, None),
        ("d", None, None),
    ]
    changes = compute_upserts(target_df, spark.createDataFrame(batch, SCHEMA), GRAIN)
    assert tuples(changes) == [("c", 7, None, "updated"), ("d", None, None, "inserted")]


def test_applying_diffs_in_order_reproduces_latest_snapshot(spark):
    v1_df, v2_df, v3_df = (
        spark.createDataFrame(rows, SCHEMA)
        for rows in (
            [("a", 1, "x"), ("b", 1, None), (None, 1, "x"), ("same", 1, None)],
            [("b", 1, ""), (None, 2, "x"), ("c", 1, "x"), ("same", 1, None)],
            [("a", 3, "back"), ("b", 1, ""), ("same", 1, None)],
        )
    )
    diffs = [diff_tables(v1_df, v2_df, ["key"]), diff_tables(v2_df, v3_df, ["key"])]
    assert tuples(diffs[0].select("key", "_change")) == [
        (None, "updated"),
        ("a", "deleted"),
        ("b", "updated"),
        ("c", "inserted"),
    ]
    assert tuples(apply_changes(v1_df, diffs[:1], ["key"])) == tuples(v2_df)
    assert tuples(apply_changes(v1_df, diffs, ["key"])) == tuples(v3_df)


def test_diff_ignores_columns_missing_from_new_snapshot(spark):
    old_df, new_df = (spark.createDataFrame([("a", 1, note)], SCHEMA) for note in "xy")
    assert diff_tables(old_df, new_df.drop("note"), ["key"]).isEmpty()
