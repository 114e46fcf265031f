"""Full-overwrite tables, stored in a directory that any Parquet or CSV reader can read.

::

    silver_claims/part-*.parquet        exactly one version, always complete
    _work/silver_claims/...             staged and superseded versions

A new version is written to a staging directory and then moved into place, so a failed write leaves
the previous version readable and a job can read the table it overwrites. Concurrent writers are
not supported.

A superseded version is deleted only if the current run wrote it. Others are retained under
``_work``, where :meth:`PlainTable.obsolete_paths` lists them for a retention job.
"""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverlake.schemas import check_schema
from coverlake.sources.files import PARQUET, FileFormat
from coverlake.sources.folders import Folder

CURRENT_RUN_ID = uuid.uuid4().hex
WRITE_METADATA_FILE = "_written.json"


@dataclass(frozen=True)
class PlainTable:
    home: Folder
    name: str
    file_format: FileFormat = PARQUET

    def files(self) -> Folder | None:
        """Return the table directory, falling back to the staged one if a run crashed mid-swap."""
        return next(
            (folder for folder in (self._place, self._finished) if folder.exists()),
            None,
        )

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. Overwriting the table invalidates the returned DataFrame."""
        data_dir = self.files()
        if data_dir is None:
            raise FileNotFoundError(f"no complete table at {self._place.path}")
        if not (data_dir / WRITE_METADATA_FILE).exists():
            return self.file_format.read(data_dir.spark, [data_dir.path], schema)
        stored_schema = StructType.fromJson(
            json.loads(data_dir.read_json(WRITE_METADATA_FILE)["schema"])
        )
        return self.file_format.read(data_dir.spark, [data_dir.path], stored_schema)

    def write_aside(self, df: DataFrame) -> Folder:
        """Stage ``df`` in a new directory hidden from readers, as the first step of an overwrite."""
        staging_dir = self._work.new_child(CURRENT_RUN_ID)
        self.file_format.write(df, staging_dir.path)
        staging_dir.publish_json(
            WRITE_METADATA_FILE, {"run": CURRENT_RUN_ID, "schema": df.schema.json()}
        )
        return staging_dir

    def replace(self, df: DataFrame) -> None:
        try:
            staging_dir = self.write_aside(df)
            if self._finished.exists():
                self._move_into_place()
            staging_dir.move_to(self._finished)
            self._move_into_place()
        finally:
            self._work.remove_children(CURRENT_RUN_ID)

    def reload(self, df: DataFrame) -> None:
        """Overwrite the table's data. If the table exists, its schema must match ``df``."""
        if self.files():
            check_schema(self._place.path, self.read().schema, df.schema)
        self.replace(df)

    def obsolete_paths(self) -> list[str]:
        """List paths of superseded versions and failed writes. Do not call during a write."""
        work_dirs = (self._work / name for name in self._work.names())
        return [folder.path for folder in work_dirs if folder != self._finished]

    def _move_into_place(self) -> None:
        table_dir = self._place
        if table_dir.exists():
            is_current_run = (
                table_dir / WRITE_METADATA_FILE
            ).exists() and table_dir.read_json(WRITE_METADATA_FILE)[
                "run"
            ] == CURRENT_RUN_ID
            table_dir.move_to(
                self._work.new_child(CURRENT_RUN_ID if is_current_run else "replaced")
            )
        self._finished.move_to(table_dir)

    @property
    def _place(self) -> Folder:
        return self.home / self.name

    @property
    def _work(self) -> Folder:
        return self.home / "_work" / self.name

    @property
    def _finished(self) -> Folder:
        return self._work / "finished"
