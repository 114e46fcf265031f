"""Tests that a stream that fails after writing a batch reprocesses it without double counting."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from coverlake import schemas
from coverlake.plans.book import Book
from coverlake.plans.medallion.duckdb_sql import SILVER_CUSTOMER
from coverlake.sources.folders import Folder
from coverlake.streaming import claims, customers, duckdb_sql, policies
from coverlake.streaming.job import StreamJob, replay
from tests.support import assert_matches_sql, tuples, utc, write_feeds

EXPECTED = {
    customers.SilverCustomerStream: SILVER_CUSTOMER,
    customers.MissingScoreWindows: duckdb_sql.STREAM_CREDIT_NULL_ALERT,
    policies.LatestTermStream: duckdb_sql.STREAM_RELATION_DEDUPE,
    policies.DecisionMatchStream: duckdb_sql.STREAM_POLICY_UNDERWRITING_MATCH,
    claims.EnrichedClaimStream: duckdb_sql.STREAM_CLAIMS_ENRICHED,
    claims.DailyTotalStream: duckdb_sql.STREAM_DAILY_CLAIM_TOTALS,
    claims.HeavyClaimantStream: duckdb_sql.STREAM_HEAVY_CLAIMANTS,
}


@pytest.fixture
def catch_up(tmp_path):
    """Write a slice of each feed to a job's input directory and process all available data."""

    def run(job: StreamJob, source: str, row_slice: slice = slice(None)) -> None:
        for feed in job.feeds:
            folder = tmp_path / "inbox" / feed
            folder.mkdir(parents=True, exist_ok=True)
            batch = pq.read_table(f"{source}/{feed}.parquet")[row_slice]
            pq.write_table(batch, folder / f"{len(list(folder.iterdir()))}.parquet")
        job.start(str(tmp_path / "inbox"), availableNow=True).awaitTermination()

    return run


def uncommit_last_batch(job: StreamJob) -> None:
    """Delete the last checkpoint commit to simulate a crash before Spark committed the batch."""
    commits_dir = Path(job.checkpoint.path) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("stream", EXPECTED, ids=lambda stream: stream.name)
def test_batch_reprocessing_is_idempotent(spark, odd, warehouse, catch_up, stream):
    def create_job() -> StreamJob:
        needs_book = "book" in inspect.signature(stream).parameters
        return stream(warehouse, Book(spark, odd)) if needs_book else stream(warehouse)

    catch_up(create_job(), odd, slice(1, None, 2))
    uncommit_last_batch(create_job())
    catch_up(create_job(), odd, slice(0, None, 2))
    assert_matches_sql(create_job().result().toArrow(), EXPECTED[stream], odd)


@pytest.mark.parametrize("forget_after, stored", [("1 day", 1), ("1 millisecond", 2)])
def test_claims_are_deduplicated_within_state_retention_period(
    spark, empty, warehouse, catch_up, tmp_path, forget_after, stored
):
    job = claims.EnrichedClaimStream(warehouse, Book(spark, empty), forget_after)
    for claim_id in ("resent", "other", "resent"):
        record = {
            "claim_id": claim_id,
            "policy_id": "P",
            "received_at": utc("2001-01-01"),
        }
        catch_up(job, write_feeds(tmp_path / claim_id, {schemas.CLAIMS: [record]}))
    assert tuples(job.result().groupBy("claim_id").count()) == [
        ("other", 1),
        ("resent", stored),
    ]


def test_alert_fires_once_on_fourth_claim(spark, warehouse, catch_up, tmp_path, alerts):
    day = "2024-01-01"
    term = {
        "customer_id": "C",
        "policy_id": "P",
        "start_date": day,
        "src_transaction_date": day,
    }
    book = Book(spark, write_feeds(tmp_path / "standing", {schemas.RELATIONS: [term]}))
    job = claims.HeavyClaimantStream(warehouse, book)
    for claim_ids in ("1123", "34", "5"):
        records = [{"claim_id": claim_id, "policy_id": "P"} for claim_id in claim_ids]
        catch_up(job, write_feeds(tmp_path / claim_ids, {schemas.CLAIMS: records}))
    assert tuples(job.alerts.read().select("customer_id", "batch_id")) == [("C", 1)]
    assert alerts() == ["heavy_claimants"]


def test_claim_update_fully_retracts_previous_version(
    spark, warehouse, catch_up, tmp_path
):
    job = claims.DailyTotalStream(warehouse)
    for day, amount in (("2024-01-01", "1e300"), ("2024-01-02", "0.3")):
        version = {"claim_id": "K", "policy_id": "P", "claim_amount": amount}
        version |= {"date": day, "src_transaction_date": day}
        catch_up(job, write_feeds(tmp_path / day, {schemas.CLAIMS: [version]}))
    assert [row[1:] for row in tuples(job.result())] == [(1, 0, 0.3)]


def test_window_alerts_only_when_first_exceeding_threshold(
    warehouse, catch_up, tmp_path, alerts
):
    job = customers.MissingScoreWindows(warehouse)
    for day, expected_alert_count in (("2024-01-01", 4), ("2024-01-08", 5)):
        catch_up(
            job,
            write_feeds(
                tmp_path / day, {schemas.CUSTOMERS: [{"received_at": utc(day)}]}
            ),
        )
        assert len(alerts()) == expected_alert_count


def test_every_window_over_threshold_raises_alert(spark, warehouse, tmp_path, alerts):
    unscored_customers = [{"received_at": utc("2024-01-01")}]
    source = write_feeds(tmp_path / "feeds", {schemas.CUSTOMERS: unscored_customers})
    assert replay(customers.MissingScoreWindows(warehouse), source, [1]).count() == 4
    assert alerts() == ["missing_credit_scores"] * 4
    with pytest.raises(ValueError, match="has run"):
        replay(customers.MissingScoreWindows(warehouse), source)


def test_state_partitions_scale_with_sqrt_of_input_size(
    spark, empty, warehouse, monkeypatch
):
    requested = []

    class StubStream(policies.DecisionMatchStream):
        def start(self, inbox: str, most_partitions: int | None = None, **trigger):
            requested.append(most_partitions)
            raise InterruptedError

    for size in (10**10, 10**12):
        monkeypatch.setattr(Folder, "size_in_bytes", lambda folder, size=size: size)
        with pytest.raises(InterruptedError):
            replay(StubStream(warehouse), empty)
    assert (
        spark.sparkContext.defaultParallelism
        <= requested[0]
        < requested[1]
        <= 10 * requested[0]
    )
