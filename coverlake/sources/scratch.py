"""Materialize intermediate results in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from coverlake.session import is_local, run_concurrently, shuffle_partitions
from coverlake.sources.files import write_parquet
from coverlake.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# Stored as a Spark local property so that a job's child threads inherit it.
SCOPE_PROPERTY = "coverlake.scratch.scope"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverlake-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "coverlake"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet on shared storage and return a scan of the files.

    This truncates the lineage and tolerates executor loss. Downstream steps also get column
    pruning and accurate size statistics for join planning. The files are kept until the
    application, or the enclosing :func:`scratch_scope`, ends.
    """
    return _stored(rows, _new_scratch_folder(rows.sparkSession))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """:func:`materialize` several independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, materialize, dfs)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """:func:`materialize` bucketed by ``key``, so aggregations and joins on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so a task should hold few keys.
    Bucketing requires a catalog table, but the scan stays valid after that table is dropped.
    """
    spark = rows.sparkSession
    table_name = f"coverlake_{uuid.uuid4().hex}"
    folder = _new_scratch_folder(spark)
    num_buckets = min(
        shuffle_partitions(spark), int(spark.conf.get(MAX_BUCKETS_SETTING))
    )
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=(folder / "rows").path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """:func:`materialize` for the duration of a block, yielding a scan bound to ``spark``."""
    with shared_folder(spark).short_lived_child("scratch") as folder:
        yield _stored(rows, folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized within the block when it exits."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(SCOPE_PROPERTY)
    with shared_folder(spark).short_lived_child("scope") as folder:
        sc.setLocalProperty(SCOPE_PROPERTY, folder.path)
        try:
            yield
        finally:
            sc.setLocalProperty(SCOPE_PROPERTY, outer_scope)


def _new_scratch_folder(spark: SparkSession) -> Folder:
    if scope_path := spark.sparkContext.getLocalProperty(SCOPE_PROPERTY):
        return Folder(spark, scope_path).new_child("scratch")
    return shared_folder(spark).new_temporary_child("scratch")


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    write_parquet(rows, path)
    return folder.spark.read.schema(rows.schema).parquet(path)
