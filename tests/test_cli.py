"""Tests for the command-line interface."""

import shutil

from coverlake import schemas
from coverlake.catalog import JOBS
from coverlake.cli import main
from coverlake.plans.incremental.duckdb_sql import CLAIMS_UPSERT
from coverlake.plans.medallion.duckdb_sql import MEDALLION_FULL_RUN
from tests.support import assert_matches_sql, get_parquet_mtimes, run_sql


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_accepts_job_parameters_as_options(small, warehouse, capsys):
    output = ["--output", warehouse.folder.path]
    main(
        [
            "run",
            "silver_claims",
            "--source",
            small,
            "--since=2025-12-01",
            "--show=0",
            *output,
        ]
    )
    df = warehouse.read(schemas.SILVER_CLAIMS)
    assert (
        not df.isEmpty() and df.where("src_transaction_date < '2025-12-01'").isEmpty()
    )

    main(["show", schemas.SILVER_CLAIMS, *output])
    stdout = capsys.readouterr().out
    assert "claim_amount: double" in stdout and "only showing top 5 rows" in stdout


def test_obsolete_lists_path_of_replaced_version(spark, warehouse, capsys):
    spark.range(1).write.parquet(f"{warehouse.folder.path}/numbers")
    warehouse.replace("numbers", spark.range(2))
    main(["obsolete", "numbers", "--output", warehouse.folder.path])
    (obsolete_path,) = capsys.readouterr().out.split()
    assert spark.read.parquet(obsolete_path).count() == 1


def test_separate_commands_build_each_layer_from_upstream_layer(spark, small, tmp_path):
    bronze, silver, gold = (tmp_path / layer for layer in ("bronze", "silver", "gold"))

    def run(job: str, source, output) -> None:
        main(["run", job, "--source", str(source), "--output", str(output), "--show=0"])

    run("bronze_stage", small, bronze)
    for table in schemas.SILVER:
        run(table, bronze, silver)
    silver_mtimes = get_parquet_mtimes(silver)
    run("rebuild_gold_claims", silver, gold)
    run("rebuild_gold_summary", silver, gold)

    assert get_parquet_mtimes(silver) == silver_mtimes
    for table in run_sql(MEDALLION_FULL_RUN, small):
        df = spark.read.parquet(str(tmp_path / table["layer"] / table["table_name"]))
        assert df.count() == table["rows_written"]


def test_deliver_updates_incremental_tables(small, warehouse):
    main(
        [
            "deliver",
            "--source",
            small,
            "--output",
            warehouse.folder.path,
            "--label",
            "monday",
        ]
    )
    assert_matches_sql(warehouse.read("claims_current").toArrow(), CLAIMS_UPSERT, small)
    assert warehouse.count("customer_history") > 0


def test_stream_processes_available_data_and_stops(small, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / schemas.RELATIONS).mkdir(parents=True)
    shutil.copy(f"{small}/{schemas.RELATIONS}.parquet", inbox / schemas.RELATIONS)
    main(
        [
            "stream",
            "terms_current",
            "--inbox",
            str(inbox),
            "--output",
            warehouse.folder.path,
        ]
    )
    assert warehouse.count("terms_current") > 0
