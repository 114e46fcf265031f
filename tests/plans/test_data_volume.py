"""Tests that jobs minimize bytes written and shuffled. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from coverlake import schemas
from coverlake.functions.keys import random_id, record_hash
from coverlake.operators import joins
from coverlake.operators.joins import (
    lookup_join,
    null_safe_key,
    split_by_key_bitmap,
    null_safe_anti_join,
)
from coverlake.operators.latest import max_row_per_key
from coverlake.plans.reports import star
from coverlake.sources.tables import Warehouse
from tests.support import get_query_plan, sha256, table, tuples, write_feeds


def count_shuffles_with_column(df: DataFrame, column: str) -> int:
    """Count the shuffle exchanges in the query plan whose input includes the given column."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df, "formatted")
    )
    return sum(f"{column}#" in columns for columns in exchange_inputs)


@pytest.fixture
def no_broadcasts(configure) -> None:
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def feeds(tmp_path) -> str:
    """Write feeds for a customer with one known and two unknown policies sharing a claim ID."""
    profile = dict.fromkeys(schemas.PROFILE_COLUMNS, "1") | {
        "src_transaction_date": "2024-01-01"
    }
    policy_ids = [("P1",), ("P2",), ("P3",)]
    tables = {
        schemas.CUSTOMERS: table("customer_id street", ("C", ' a,\r\n"b"'), **profile),
        schemas.RELATIONS: table(
            "policy_id", *policy_ids, customer_id="C", start_date="2024-01-01"
        ),
        schemas.POLICIES: table(
            "policy_id customer_id policy_type", ("P1", "C", "Auto")
        ),
        schemas.CLAIMS: table(
            "policy_id", *policy_ids, claim_id="K", date="2024-02-01"
        ),
        schemas.UNDERWRITING: table(
            "policy_id risk_score",
            ("P1", "10"),
            ("P3", "30"),
            customer_id="C",
            approval_status="A",
        ),
    }
    return write_feeds(tmp_path / "feeds", tables)


def test_stored_hashes_and_uuids_compress_well(spark, warehouse):
    id_columns = record_hash(col("id")).alias("hash"), random_id().alias("uuid")
    warehouse.replace(
        "stamps", spark.range(20_000, numPartitions=1).select(*id_columns)
    )
    assert warehouse.count("stamps") == 20_000
    assert warehouse.folder.size_in_bytes() < 0.65 * 20_000 * (64 + 36)


def test_shuffle_hash_fits_16_bits_and_collisions_do_not_merge_keys(spark):
    df = spark.range(5_000).withColumn("value", col("id"))
    hashes = {value for (value,) in df.select(null_safe_key(["id"])["_hash"]).collect()}
    assert hashes <= set(range(2**16)) and len(hashes) < 5_000
    assert lookup_join(df, df.select("id"), "id", how="inner").count() == 5_000
    assert null_safe_anti_join(df, df.where("id < 2000"), ["id"]).count() == 3_000
    assert max_row_per_key(df, ["id"], ["value"], by_hash=True).count() == 5_000


def test_fact_surrogate_keys_are_added_after_last_shuffle(
    spark, tmp_path, no_broadcasts, monkeypatch
):
    written_tables = {}
    original_replace = Warehouse.replace

    def spy_replace(warehouse: Warehouse, name: str, df: DataFrame) -> None:
        written_tables[name] = df
        original_replace(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "replace", spy_replace)
    tables = {
        schemas.POLICIES: table(
            "policy_id customer_id policy_type", ("P", "C", "Auto")
        ),
        schemas.CLAIMS: table(
            "claim_id date", ("K", "2024-02-01"), ("L", None), policy_id="P"
        ),
    }
    star.claims_star_schema(spark, write_feeds(tmp_path, tables))
    fact_df = written_tables[star.FACT_TABLE]
    assert (
        count_shuffles_with_column(fact_df, "policy_key")
        == count_shuffles_with_column(fact_df, "customer_key")
        == 0
    )
    assert tuples(fact_df.select("claim_id", "policy_key", "customer_key")) == [
        ("K", sha256("P||2024-01-01"), None),
        ("L", None, None),
    ]


@pytest.mark.parametrize(
    "words, most_candidates", [(joins.BITMAP_WORDS, 210), (1, 2_000)]
)
def test_bitmap_split_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch, words, most_candidates
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(2_000).withColumn("key", nullif(col("id"), lit(0)).cast("string"))
    lookup_df = df.where("id < 200")
    candidates, non_candidates = map(
        tuples, split_by_key_bitmap(df, lookup_df.union(lookup_df), ["key"])
    )
    assert sorted(candidates + non_candidates) == tuples(df)
    assert (
        set(tuples(lookup_df)) <= set(candidates) and len(candidates) <= most_candidates
    )
