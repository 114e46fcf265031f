"""Resolve the location arguments of jobs to table sources and targets.

A location is one of:

* a directory on any file system that Spark can access;
* a JDBC URL;
* ``db:<connection>``, a named database connection from the configuration, optionally followed by
  a slash and a table name pattern, as in ``db:silver/"public"."{table}"``.
"""

import logging
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverlake.sources.database import Database
from coverlake.sources.delivered import FileSource
from coverlake.sources.folders import Folder
from coverlake.sources.scratch import shared_folder
from coverlake.sources.tables import Warehouse

log = logging.getLogger(__name__)


class Source(Protocol):
    """A readable collection of named tables."""

    spark: SparkSession

    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table with lower-case column names, applying ``schema`` if given."""

    def count(self, name: str) -> int:
        """Return the table's row count."""


class Target(Source, Protocol):
    """A readable and writable collection of named tables."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table, including its definition."""

    def reload(self, name: str, df: DataFrame) -> None:
        """Truncate and load the table, creating it from the schema of ``df`` if needed."""


def open_source(spark: SparkSession, location: str) -> Source:
    """Open a location to read tables written by an external system or an upstream job."""
    if _is_database(location):
        return _open_database(spark, location)
    return FileSource(Folder(spark, str(location)))


def open_target(spark: SparkSession, location: str | None) -> Target:
    if _is_database(location):
        return _open_database(spark, location)
    return open_warehouse(spark, location)


def open_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    """Open a warehouse directory, defaulting to a new one under the shared checkpoint directory."""
    if _is_database(location):
        raise ValueError("this job needs a folder as its output, not a database")
    if location:
        return Warehouse(Folder(spark, str(location)))
    output_dir = shared_folder(spark).new_child("output")
    log.info("no output location given: writing to %s", output_dir.path)
    return Warehouse(output_dir)


def publish(df: DataFrame, name: str, location: str | None) -> DataFrame:
    """Overwrite the named table with ``df`` and read it back."""
    target = open_target(df.sparkSession, location)
    target.replace(name, df)
    return target.read(name)


def _is_database(location: str | None) -> bool:
    return str(location).startswith(("jdbc:", "db:"))


def _open_database(spark: SparkSession, location: str) -> Database:
    if location.startswith("jdbc:"):
        return Database.connect(spark, location)
    connection, _, table_pattern = location.removeprefix("db:").partition("/")
    return Database.connect(
        spark, connection=connection, names=table_pattern or "{table}"
    )
