"""Incrementally loaded tables with atomic commits.

Every write goes to a new directory and becomes visible once a small commit file references it::

    claims_current/
        _commits/00000000.json
        rows-5f0c.../part-*.parquet

As a result, a failed write leaves the previous version readable, a job can read the table it
overwrites, and a merge writes only changed rows. Concurrent writers are not supported. This module
never deletes data: :meth:`Table.obsolete_paths` lists what a retention job can remove.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coverlake.operators.changes import CHANGE_TYPE_COLUMN, DELETED, apply_changes
from coverlake.schemas import check_schema
from coverlake.sources.commits import Commit, CommitLog
from coverlake.sources.files import PARQUET, FileFormat, empty_dataframe
from coverlake.sources.folders import Folder
from coverlake.sources.plain import PlainTable

REPLACE = "replace"
APPEND = "append"
PATCH = "patch"
COMMIT_LOG_DIR = "_commits"

# Compact delta commits into one snapshot once both their count and their size relative to it reach
# a threshold, which bounds write amplification. A hard limit on commits forces compaction.
COMPACTION_MIN_COMMITS = 8
COMPACTION_MIN_RATIO = 0.25
FORCE_COMPACTION_COMMITS = 100


class Table:
    """A table with its own directory and commit log. :meth:`patch` requires ``keys``.

    Writes with a ``label`` are idempotent: retrying one, as a restarted job will, is a no-op.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        self.folder = folder
        self._keys = list(keys)
        self._format = file_format
        self._log = CommitLog(folder / COMMIT_LOG_DIR)

    @property
    def keys(self) -> list[str]:
        """The key columns of the latest commit, falling back to those passed to the constructor."""
        last_commit = next(reversed(self._log), None)
        return last_commit.keys if last_commit and last_commit.keys else self._keys

    def exists(self) -> bool:
        return bool(self._log)

    def has(self, label: str | None) -> bool:
        return self._log.position_of(label) is not None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest version, or the one ``before`` a labelled commit, with snapshot isolation."""
        active_commits = self._live(before)
        if not active_commits:
            raise FileNotFoundError(f"no complete table at {self.folder.path}")
        snapshot, *delta_commits = active_commits
        if not (self.keys and delta_commits):
            return self._rows_of(*active_commits).drop(CHANGE_TYPE_COLUMN)
        change_dfs = [self._rows_of(commit) for commit in delta_commits]
        return apply_changes(
            self._rows_of(snapshot).drop(CHANGE_TYPE_COLUMN), change_dfs, self.keys
        )

    def read_apart_from(self, label: str) -> DataFrame:
        """Read the table for a caller that excludes all keys changed by the labelled commit.

        If that commit is the latest and is a patch, merging it is unnecessary and is skipped.
        """
        last_commit = next(reversed(self._log), None)
        is_last_patch = (
            last_commit and last_commit.kind == PATCH and last_commit.label == label
        )
        return self.read(before=label if is_last_patch else None)

    def written_by(self, label: str) -> DataFrame:
        """Return the rows or change records written by the commit with this label."""
        position = self._log.position_of(label)
        if position is None:
            raise KeyError(f"{self.folder.path} has no write labelled {label!r}")
        return self._rows_of(self._log[position])

    def create(self, schema: StructType) -> Table:
        """Create an empty table, or validate the existing table against ``schema``."""
        if self.exists():
            check_schema(self.folder.path, self.read().schema, schema)
        else:
            self._log.append(Commit(REPLACE, None, schema.json(), self.keys))
        return self

    def write_files(self, df: DataFrame) -> str:
        """Write ``df`` to a new directory, invisible until committed, and return its name."""
        self._log.folder.make()
        data_dir = self.folder.new_child("rows")
        self._format.write(df, data_dir.path)
        return data_dir.path.rsplit("/", 1)[1]

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Atomically overwrite the table with ``df``."""
        self._write(REPLACE, df, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        if self.exists() and self.keys:
            raise ValueError(f"{self.folder.path} has keys: patch it instead")
        self._write(APPEND if self.exists() else REPLACE, df, label)

    def patch(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Apply upserts and deletes by key. ``changes_df`` must have at most one row per key."""
        exists = self.exists()
        if not self.keys:
            raise ValueError(f"{self.folder.path} has no keys to patch by")
        if exists:
            self._write(PATCH, changes_df, label)
        else:
            self._write(
                REPLACE, changes_df.where(col(CHANGE_TYPE_COLUMN) != DELETED), label
            )

    def obsolete_paths(self) -> list[str]:
        """List paths of superseded versions and failed writes. Do not call during a write.

        Data needed to retry the latest load is excluded.
        """
        retained_commits = self._live()
        if last_load := next(
            (commit for commit in reversed(self._log) if commit.label), None
        ):
            retained_commits += [last_load, *self._live(before=last_load.label)]
        referenced_names = {commit.files for commit in retained_commits}
        dir_names = [name for name in self.folder.names() if name.startswith("rows-")]
        return [
            (self.folder / name).path
            for name in dir_names
            if name not in referenced_names
        ]

    def _write(self, kind: str, df: DataFrame, label: str | None) -> None:
        if self.has(label):
            return
        if kind != REPLACE:
            stored_schema = StructType(
                [f for f in self._live()[0].schema if f.name != CHANGE_TYPE_COLUMN]
            )
            check_schema(
                self.folder.path, df.drop(CHANGE_TYPE_COLUMN).schema, stored_schema
            )
        self._log.append(
            Commit(kind, self.write_files(df), df.schema.json(), self.keys, label)
        )
        if self._needs_compaction():
            compacted_df = self.read()
            self.replace(compacted_df.sort(self.keys) if self.keys else compacted_df)

    def _needs_compaction(self) -> bool:
        active_commits = self._live()
        if len(active_commits) <= COMPACTION_MIN_COMMITS:
            return False
        snapshot_size, *delta_sizes = [
            (self.folder / c.files).size_in_bytes() if c.files else 0
            for c in active_commits
        ]
        return (
            len(active_commits) > FORCE_COMPACTION_COMMITS
            or sum(delta_sizes) >= COMPACTION_MIN_RATIO * snapshot_size
        )

    def _rows_of(self, *commits: Commit) -> DataFrame:
        spark = self.folder.spark
        schema = commits[0].schema
        paths = [
            (self.folder / commit.files).path for commit in commits if commit.files
        ]
        return (
            self._format.read(spark, paths, schema)
            if paths
            else empty_dataframe(spark, schema)
        )

    def _live(self, before: str | None = None) -> list[Commit]:
        """Return the latest snapshot commit and the delta commits that follow it."""
        end = self._log.position_of(before)
        active_commits = []
        for position in reversed(range(len(self._log) if end is None else end)):
            active_commits.insert(0, self._log[position])
            if active_commits[0].kind == REPLACE:
                break
        return active_commits


@dataclass(frozen=True)
class Warehouse:
    """A directory of named tables, either full-overwrite (plain) or incrementally loaded."""

    folder: Folder
    file_format: FileFormat = PARQUET

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def table(self, name: str, keys: Sequence[str] = ()) -> Table:
        return Table(self.folder / name, keys, self.file_format)

    def plain_table(self, name: str) -> PlainTable:
        return PlainTable(self.folder, name, self.file_format)

    def has(self, name: str) -> bool:
        return self.plain_table(name).files() is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        has_commit_log = (self.folder / name / COMMIT_LOG_DIR).exists()
        df = (
            self.table(name).read()
            if has_commit_log
            else self.plain_table(name).read(schema)
        )
        if schema is not None:
            df = df.select(schema.names)
            check_schema(name, df.schema, schema)
        return df

    def count(self, name: str) -> int:
        return self.read(name).count()

    def replace(self, name: str, df: DataFrame) -> None:
        self.plain_table(name).replace(df)

    def reload(self, name: str, df: DataFrame) -> None:
        self.plain_table(name).reload(df)

    def obsolete_paths(self, name: str) -> list[str]:
        """List the table's directories that a retention job can delete."""
        return (
            self.table(name).obsolete_paths() + self.plain_table(name).obsolete_paths()
        )
