"""Tests that table writes are atomic and labelled writes are idempotent."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from coverlake.operators.changes import DELETED, UPDATED, with_change_type
from coverlake.schemas import SchemaMismatch
from coverlake.sources import scratch
from coverlake.sources.commits import Commit, CommitLog
from coverlake.sources.folders import Folder
from coverlake.sources.partitioned import PartitionedLoads
from coverlake.sources.tables import COMMIT_LOG_DIR, COMPACTION_MIN_COMMITS, REPLACE
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    get_parquet_mtimes,
    get_query_plan,
    tuples,
)


def test_table_can_be_replaced_by_rows_read_from_it(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", warehouse.read("numbers").where("id > 0"))
    assert tuples(warehouse.read("numbers")) == [(1,), (2,)]


def test_plain_parquet_reader_sees_only_latest_version(spark, warehouse, tmp_path):
    for size in (5, 3):
        warehouse.replace("numbers", spark.range(size))
    assert spark.read.parquet(f"{warehouse.folder.path}/numbers").count() == 3
    assert {path.parent.name for path in get_parquet_mtimes(tmp_path)} == {"numbers"}


def test_replace_retains_version_not_written_by_current_run(spark, warehouse):
    spark.range(5).write.parquet(f"{warehouse.folder.path}/numbers")
    warehouse.replace("numbers", spark.range(3))
    (obsolete_path,) = warehouse.obsolete_paths("numbers")
    assert (warehouse.count("numbers"), spark.read.parquet(obsolete_path).count()) == (
        3,
        5,
    )


def test_table_remains_readable_after_failed_move(spark, warehouse, monkeypatch):
    warehouse.replace("numbers", spark.range(5))
    original_move = Folder.move_to

    def fail_on_final_move(self: Folder, target: Folder) -> None:
        if target == warehouse.folder / "numbers":
            raise OSError("cut off")
        original_move(self, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Folder, "move_to", fail_on_final_move)
        warehouse.replace("numbers", spark.range(4))
    assert warehouse.count("numbers") == 4
    warehouse.replace("numbers", warehouse.read("numbers").where("id > 0"))
    assert warehouse.count("numbers") == 3 and not warehouse.obsolete_paths("numbers")


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        warehouse.replace("numbers", inject_failure(spark.range(100), "id", 99))
    assert warehouse.count("numbers") == 3


def test_uncommitted_files_are_not_visible_to_readers(spark, warehouse):
    warehouse.table("loads").write_files(spark.range(3))
    warehouse.plain_table("numbers").write_aside(spark.range(3))
    for name in ("loads", "numbers"):
        with pytest.raises(FileNotFoundError):
            warehouse.read(name)


def test_reload_rejects_schema_mismatch(spark, warehouse):
    warehouse.reload("numbers", spark.range(3))
    with pytest.raises(SchemaMismatch):
        warehouse.reload("numbers", spark.range(3).select(col("id").cast("string")))


def test_labelled_write_is_idempotent(spark, warehouse):
    for label in ("first", "second", "first", "second"):
        warehouse.table("numbers").append(spark.range(2), label)
    assert warehouse.count("numbers") == 4
    assert warehouse.table("numbers").read(before="second").count() == 2


def test_opening_table_does_not_scan_full_commit_log(spark, warehouse, monkeypatch):
    df = spark.range(2)
    log = CommitLog(warehouse.folder / "numbers" / COMMIT_LOG_DIR)
    for batch_id in range(150):
        log.append(Commit(REPLACE, None, df.schema.json(), [], f"batch/{batch_id}"))
    reads, original_read = [], Folder.read_json
    monkeypatch.setattr(
        Folder, "read_json", lambda *args: reads.append(1) or original_read(*args)
    )

    table = warehouse.table("numbers")
    for label in ("batch/0", "batch/77", "batch/150"):
        table.append(df, label)
    assert table.read().count() == 2 and len(reads) < 10


def test_write_that_fails_before_commit_can_be_retried(spark, warehouse, monkeypatch):
    original_publish = Folder.publish_json

    def fail_on_commit(self: Folder, name: str, content: dict) -> None:
        if name[0].isdigit():
            raise OSError("cut off")
        original_publish(self, name, content)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Folder, "publish_json", fail_on_commit)
        warehouse.table("numbers").append(spark.range(1), "first")
    assert not warehouse.table("numbers").has("first")
    for size, label in ((10, "second"), (1, "first"), (1, "first")):
        warehouse.table("numbers").append(spark.range(size), label)
    assert warehouse.count("numbers") == 11


def test_labels_in_unindexed_commit_log_are_recognised(spark, warehouse):
    df = spark.range(2)
    table = warehouse.table("numbers")
    entry = {
        "kind": REPLACE,
        "files": None,
        "schema_json": df.schema.json(),
        "keys": [],
    }
    (table.folder / COMMIT_LOG_DIR).publish_json(
        "00000000.json", entry | {"label": "old"}
    )
    for label in ("old", "new", "old", "new"):
        table.append(df, label)
    assert warehouse.count("numbers") == 2


def test_patch_compaction_preserves_rows(spark, warehouse):
    table, expected = warehouse.table("turns", ["id"]), {}
    for version in range(COMPACTION_MIN_COMMITS + 2):
        df = spark.range(version, version + 3).withColumn("turn", lit(version))
        table.patch(with_change_type(df, DELETED if version == 4 else UPDATED))
        expected |= dict.fromkeys(range(version, version + 3), version)
    assert dict(warehouse.read("turns").collect()) == {
        k: v for k, v in expected.items() if v != 4
    }
    in_use = " ".join(table.read().inputFiles())
    assert table.obsolete_paths() and not any(
        path in in_use for path in table.obsolete_paths()
    )


def test_interrupted_load_is_not_visible_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    loads = PartitionedLoads(warehouse.folder / "loads", "half")
    df = spark.range(4).withColumn("half", col("id") % 2)
    loads.add(df, "first")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(type(warehouse.folder), "publish_json")
        loads.add(df, "2025/12")
    assert loads.read().count() == 4

    loads.add(df, "2025/12")
    assert tuples(loads.read().groupBy("load").count()) == [
        ("2025/12", 4),
        ("first", 4),
    ]


def test_materialized_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    retained_df = scratch.materialize(spark.range(3))
    mtimes_before = get_parquet_mtimes(checkpoint_dir)
    with scratch.materialized(retained_df, spark) as df:
        assert df.count() == 3 and all(
            str(checkpoint_dir) in path for path in df.inputFiles()
        )
    assert get_parquet_mtimes(checkpoint_dir) == mtimes_before


def test_scratch_scope_cleans_up_only_files_written_by_its_threads(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    mtimes_before = get_parquet_mtimes(checkpoint_dir)
    with scratch.scratch_scope(spark):
        assert [
            df.count() for df in scratch.materialize_all(*[spark.range(3)] * 2)
        ] == [3, 3]
    assert get_parquet_mtimes(checkpoint_dir) == mtimes_before
    assert scratch.materialize(spark.range(3)).count() == 3


def test_materialize_bucketed_avoids_shuffle_and_leaves_catalog_empty(spark):
    df = scratch.materialize_bucketed(
        spark.range(6).withColumn("half", col("id") % 2), "half"
    )
    assert tuples(df.groupBy("half").count()) == [(0, 3), (1, 3)]
    assert "Exchange" not in get_query_plan(df.groupBy("half").count())
    assert not spark.catalog.listTables()
