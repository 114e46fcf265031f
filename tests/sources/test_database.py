"""JDBC table tests against an embedded database. All credentials are dummy test values."""

import json
import uuid
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import BooleanType, DecimalType, DoubleType, LongType, StringType

from coverlake import settings
from coverlake.schemas import SchemaMismatch
from coverlake.sources.database import Database, sql_type
from coverlake.sources.locations import open_target
from tests.support import tuples, utc


@pytest.fixture
def database(spark):
    return Database.connect(spark)


@pytest.fixture
def name():
    return f'"some schema"."Table {uuid.uuid4().hex}"'


def count_non_empty_partitions(df) -> int:
    return df.select(spark_partition_id()).distinct().count()


def test_partitioned_read_returns_each_row_once_and_unchanged(spark, database, name):
    texts = [None, "", " a ", "देव𝒳", "long " * 10_000]
    times = [
        None,
        *[utc(f"2025-{month:02d}-01 00:00:00.000001") for month in range(1, 13)],
    ]
    df = spark.createDataFrame(
        [
            (text, time, 2**62, 0.1, True, date(2024, 2, 29))
            for text in texts
            for time in times
        ]
        * 2,
        "Note string, received_at timestamp, big bigint, share double, flag boolean, day date",
    )
    database.replace(name, df)
    result_df = database.read(name)
    assert result_df.columns[0] == "note" and tuples(result_df) == tuples(df)
    assert count_non_empty_partitions(result_df) > 1


def test_string_only_table_is_read_in_parallel(spark, database, name):
    ids = [(f"POL{n}",) for n in range(30)] + [(None,), ("",), ("x",)]
    df = spark.createDataFrame(ids, "policy_id string")
    database.replace(name, df)
    assert tuples(database.read(name)) == tuples(df)
    assert count_non_empty_partitions(database.read(name)) == database.connections


def test_string_only_table_partition_count_is_not_capped(spark, database, name):
    df = spark.createDataFrame(
        [(f"P{n}",) for n in range(200)] + [(None,)], "policy_id string"
    )
    database.replace(name, df)
    result_df = replace(database, connections=25).read(name)
    assert (
        tuples(result_df) == tuples(df) and count_non_empty_partitions(result_df) == 25
    )


@pytest.mark.parametrize("bounds, slices", [({}, 8), ({"bounds": [10, 20]}, 3)])
def test_read_uses_configured_partitioning(spark, configure, name, bounds, slices):
    configure(
        settings.JDBC_SLICES.key, json.dumps({name: {"column": "serial", **bounds}})
    )
    df = spark.createDataFrame(
        [(n % 2, n or None) for n in range(80)], "half long, serial int"
    )
    database = Database.connect(spark)
    database.replace(name, df)
    result_df = database.read(name)
    assert (
        tuples(result_df) == tuples(df)
        and count_non_empty_partitions(result_df) == slices
    )


def test_reload_preserves_constraints(spark, database, name):
    database.reload(name, spark.range(5))
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(f'ALTER TABLE {name} ADD CHECK ("id" < 10)')
    connection.close()
    database.reload(name, spark.range(3))
    with pytest.raises(Exception, match="check constraint"):
        database.reload(name, spark.range(10, 11))


def test_named_connection_has_its_own_settings_and_table_names(spark, configure):
    configure(settings.JDBC_USER.key, "anyone")
    configure("spark.coverlake.jdbc.gold.url", "jdbc:postgresql://db.example/gold")
    configure("spark.coverlake.jdbc.gold.user", "analyst")
    gold = open_target(spark, 'db:gold/"public"."{table}"')
    other = open_target(spark, "db:silver")
    assert gold.url.endswith("/gold") and gold.names == '"public"."{table}"'
    assert (gold.properties["user"], other.properties["user"]) == ("analyst", "anyone")


def test_reload_enforces_schema_and_replace_overwrites_it(spark, database, name):
    database.reload(name, spark.range(5))
    database.reload(name, spark.range(2))
    renamed_df = spark.range(3).toDF("number")
    with pytest.raises(SchemaMismatch):
        database.reload(name, renamed_df)
    assert database.count(name) == 2

    database.replace(name, renamed_df)
    assert database.read(name).columns == ["number"]


def test_load_is_retried_after_duplicate_task_commit(
    spark, database, name, monkeypatch
):
    original_count = Database.count

    def count_after_duplicate_commit(self: Database, table: str) -> int:
        monkeypatch.undo()
        spark.range(2).write.jdbc(self.url, table, "append", self.properties)
        return original_count(self, table)

    monkeypatch.setattr(Database, "count", count_after_duplicate_commit)
    database.replace(name, spark.range(5))
    assert tuples(database.read(name)) == tuples(spark.range(5))


def test_connection_uses_settings_and_hides_them_from_repr(
    spark, configure, monkeypatch
):
    configure(settings.JDBC_URL.key, "jdbc:postgresql://db.example/gold")
    configure(settings.JDBC_USER.key, "loader")
    monkeypatch.setenv(settings.JDBC_PASSWORD.variable, "made-up")
    database = Database.connect(spark)
    assert database.url.endswith("/gold")
    assert (database.properties["user"], database.properties["password"]) == (
        "loader",
        "made-up",
    )
    assert "made-up" not in repr(database) and "example" not in repr(database)


def test_spark_types_map_to_valid_sql_types():
    dtypes = [StringType(), DoubleType(), BooleanType(), LongType(), DecimalType(15, 2)]
    expected = ["TEXT", "DOUBLE PRECISION", "BOOLEAN", "BIGINT", "DECIMAL(15,2)"]
    assert [sql_type(dtype) for dtype in dtypes] == expected
