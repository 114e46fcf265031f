"""Tests for the output and reporting of bronze, silver and gold jobs. All test data is synthetic."""

import logging
from datetime import date

import pyarrow.parquet as pq
import pytest

from coverlake import schemas, settings
from coverlake.plans.book import Book
from coverlake.plans.medallion import bronze, documents, run, silver
from coverlake.plans.privacy import masks
from coverlake.plans.quality import monitoring, rejects
from coverlake.sources.locations import open_warehouse
from tests.support import get_query_plan, records, sha256, tuples, utc, write_feeds

TRANSACTION_DATE_FIELD = {"src_transaction_date": "2024-06-01"}
PROFILE = {
    "name": " ana LEE",
    "dob": "1980-05-05",
    "age": "44",
    "risk_profile": "Low",
    **TRANSACTION_DATE_FIELD,
}


@pytest.fixture
def household(tmp_path) -> str:
    """Write feeds where C1 has one known policy (four claims) and two unknown ones; C2 has none."""
    term = {
        "customer_id": "C1",
        "start_date": "2024-01-01",
        "end_date": "2024-12-31",
        **TRANSACTION_DATE_FIELD,
    }
    tables = {
        schemas.CUSTOMERS: [
            {
                "customer_id": "C1",
                "credit_score": "unknown",
                "claims_history": "-2",
                **PROFILE,
            },
            {"customer_id": "C2", "credit_score": "700", **PROFILE},
        ],
        schemas.IDENTITIES: [
            {
                "customer_id": "C1",
                "aadhaar_number": "111122223333",
                "dl_number": "44445555",
            }
        ],
        schemas.RELATIONS: [
            {"policy_id": p, "status": p, **term} for p in ("P1", "X1", "X2")
        ],
        schemas.POLICIES: [
            {
                "policy_id": "P1",
                "customer_id": "C1",
                "policy_type": "auto",
                "premium": "$1,200/yr",
            }
        ],
        schemas.CLAIMS: [{"claim_id": f"K{n % 4}", "policy_id": "P1"} for n in range(6)]
        + [{"claim_id": "K9", "policy_id": unknown_id} for unknown_id in ("X1", "X2")],
    }
    return write_feeds(tmp_path / "feeds", tables)


@pytest.mark.parametrize(
    "job, alert",
    [
        (monitoring.credit_score_null_alert, "missing_credit_scores"),
        (monitoring.heavy_claimants, "heavy_claimants"),
    ],
)
def test_monitor_alerts_only_above_threshold(
    spark, household, empty, alerts, job, alert
):
    job(spark, empty).collect()
    assert alerts() == []
    job(spark, household).collect()
    assert set(alerts()) == {alert}


def test_rerun_overwrites_table_and_logs_row_counts(spark, small, tmp_path, caplog):
    caplog.set_level(logging.INFO, "coverlake")
    counts = [
        silver.silver_underwriting(spark, small, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert (
        counts
        == [open_warehouse(spark, str(tmp_path)).count(schemas.SILVER_UNDERWRITING)] * 2
    )
    assert f"before the filter, {counts[0]} after" in caplog.text


def test_record_hash_uses_generated_claim_id(spark, tmp_path):
    claim_without_id = {"policy_id": "P1", "date": "2024-01-05"}
    source = write_feeds(tmp_path, {schemas.CLAIMS: [claim_without_id] * 2})
    rows = silver.silver_claims(spark, source).collect()
    assert len({row.claim_id for row in rows}) == 2
    assert all(
        row.record_hash_id == sha256(f"{row.claim_id}||P1||2024-01-05") for row in rows
    )


def test_cutoff_date_applies_only_when_requested(spark, tmp_path):
    transaction_dates = ["2023-12-31", "2024-01-01", None]
    claims = [
        {"policy_id": "P1", "src_transaction_date": day} for day in transaction_dates
    ]
    source = write_feeds(tmp_path, {schemas.CLAIMS: claims})
    assert silver.silver_claims(spark, source).count() == 3
    assert silver.silver_claims(spark, source, since=date(2024, 1, 1)).count() == 1


@pytest.mark.parametrize("job", silver.JOBS, ids=lambda job: job.table)
def test_silver_output_matches_declared_schema(spark, small, job):
    assert (
        job.rows(spark, small).schema.simpleString()
        == schemas.SILVER[job.table].simpleString()
    )


def test_raw_table_with_type_drift_raises_schema_mismatch(spark, small, tmp_path):
    raw_df = spark.read.parquet(f"{small}/{schemas.RAW_CUSTOMERS}.parquet")
    drifted_df = raw_df.withColumn(
        "aadhaar_number", raw_df["aadhaar_number"].cast("double")
    )
    drifted_df.write.parquet(str(tmp_path / f"{schemas.RAW_CUSTOMERS}.parquet"))
    with pytest.raises(schemas.SchemaMismatch, match="aadhaar_number double"):
        bronze.raw_customers_to_bronze(spark, str(tmp_path))


def test_non_object_json_documents_are_quarantined_unchanged(spark, tmp_path):
    payloads = ['{"Customer_ID": "C1"}', "[1, 2", None]
    raw_rows = [
        {"id": row_id, "data": payload} for row_id, payload in enumerate(payloads)
    ]
    source = write_feeds(tmp_path / "feeds", {schemas.RAW_IDENTITIES: raw_rows})
    documents.identity_json_flatten(spark, source, str(tmp_path / "lake"))

    warehouse = open_warehouse(spark, str(tmp_path / "lake"))
    flattened_df = warehouse.read(schemas.bronze_name(schemas.RAW_IDENTITIES)).select(
        "id", "customer_id"
    )
    quarantined_df = warehouse.read(documents.UNREADABLE_IDENTITIES).select(
        "id", "data"
    )
    assert (tuples(flattened_df), tuples(quarantined_df)) == (
        [(0, "C1")],
        [(1, "[1, 2"), (2, None)],
    )


def test_quarantine_and_silver_account_for_every_row(spark, odd, tmp_path):
    rejected_count = rejects.customer_quarantine(spark, odd, str(tmp_path)).count()
    valid_count = open_warehouse(spark, str(tmp_path)).count(schemas.SILVER_CUSTOMERS)
    assert rejected_count and valid_count
    assert (
        rejected_count + valid_count
        == spark.read.parquet(f"{odd}/{schemas.CUSTOMERS}.parquet").count()
    )


def test_export_requires_salt_and_does_not_leak_it(
    spark, household, configure, tmp_path, monkeypatch
):
    output = tmp_path / "export"
    configure(settings.TOKEN_SALT.key, "")
    monkeypatch.delenv(settings.TOKEN_SALT.variable, raising=False)
    with pytest.raises(RuntimeError, match=settings.TOKEN_SALT.variable):
        masks.gold_salted_export(spark, household, str(output))

    configure(settings.TOKEN_SALT.key, "pepper")
    exported_df = masks.gold_salted_export(spark, household, str(output))
    tokens = {row.aadhaar_token for row in exported_df.collect()}
    assert tokens == {sha256("pepper:111122223333"), None}
    assert not any(
        b"pepper" in path.read_bytes() for path in output.rglob("*") if path.is_file()
    )
    plan = get_query_plan(
        masks.build_salted_export(Book(spark, household), "pepper"), "formatted"
    )
    assert "pepper" not in plan
