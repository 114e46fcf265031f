"""Tests for out-of-order, repeated and partially failed incremental loads."""

from datetime import date

import pytest
from pyspark.sql.functions import month

from coverlake import schemas
from coverlake.plans.incremental import claims
from coverlake.plans.incremental.history import CustomerHistory
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    get_parquet_mtimes,
    staged_rows,
    tuples,
)

LOAD_DATES = [date(2025, 10, 1), date(2025, 12, 1)]


def test_failed_merge_preserves_existing_claims(spark, warehouse):
    def build_batch(*claim_ids: str):
        return staged_rows(
            spark,
            schemas.CLAIMS,
            [{"claim_id": k, "policy_id": "P"} for k in claim_ids],
        )

    claims.merge_claims(warehouse, build_batch("K1"))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        claims.merge_claims(
            warehouse, inject_failure(build_batch("K2", "K3"), "claim_id", "K3")
        )
    assert tuples(claims.latest_claims_table(warehouse).read().select("claim_id")) == [
        ("K1",)
    ]


def test_late_load_does_not_rewrite_other_month_partitions(spark, warehouse, tmp_path):
    def append_batch(batch_id: str, *claim_dates: str | None) -> None:
        batch_df = staged_rows(
            spark, schemas.CLAIMS, [{"policy_id": "P", "date": d} for d in claim_dates]
        )
        claims.append_claims_by_month(warehouse, batch_df, batch_id)

    append_batch("first", "2024-01-05", "2024-02-05", None)
    before = get_parquet_mtimes(tmp_path)
    append_batch("late", "2024-02-06")
    append_batch("late", "2024-02-06")

    after = get_parquet_mtimes(tmp_path)
    assert before.items() <= after.items()
    assert [path.parts[-3] for path in after.keys() - before.keys()] == [
        "claim_month=2024-02-01"
    ]
    assert claims.claims_by_month(warehouse).read().count() == 4


def test_late_row_splits_scd2_version_and_correction_merges_it_back(spark, warehouse):
    history = CustomerHistory(warehouse)
    # Synthetic customer profile.
    profile = dict.fromkeys(schemas.PROFILE_COLUMNS, "1")

    def merge(**city_by_month: str) -> list[tuple]:
        months = {
            "january": "2024-01-01",
            "february": "2024-02-01",
            "march": "2024-03-01",
        }
        rows = [
            profile | {"src_transaction_date": months[m], "city": c}
            for m, c in city_by_month.items()
        ]
        history.merge(staged_rows(spark, schemas.CUSTOMERS, rows))
        return tuples(
            history.versions.read().select("version", "city", month("valid_to"))
        )

    assert merge(january="b", march="b") == [(1, "B", None)]
    assert (
        merge(february="a")
        == merge(february="a")
        == [(1, "B", 2), (2, "A", 3), (3, "B", None)]
    )
    assert merge(february="b") == [(1, "B", None)]
