"""Read a folder of Parquet or CSV tables, including those written by external systems."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverlake import settings
from coverlake.sources.files import read_csv, read_parquet, cast_to_schema
from coverlake.sources.folders import Folder
from coverlake.sources.plain import PlainTable


@dataclass(frozen=True)
class FileSource:
    """Reads tables stored as ``<table>.parquet``, ``<table>.csv`` or a ``<table>`` folder."""

    folder: Folder

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. CSV is read as strings; values that fail to cast to ``schema`` are null."""
        location = self._find(name)
        if location is None:
            raise FileNotFoundError(f"no table {name} in {self.folder.path}")
        if location.path.endswith(".parquet") or not _is_csv(location):
            return read_parquet(self.spark, [location.path], schema)
        single_line_rows = (
            settings.CSV_ONE_LINE_ROWS.get(self.spark) or ""
        ).lower() == "true"
        raw_df = read_csv(
            self.spark,
            [location.path],
            line_end=None if single_line_rows else _detect_line_separator(location),
            quoted_line_breaks=not single_line_rows,
        )
        return raw_df if schema is None else cast_to_schema(name, raw_df, schema)

    def count(self, name: str) -> int:
        return self.read(name).count()

    def _find(self, name: str) -> Folder | None:
        paths = (
            self.folder / f"{name}.{extension}" for extension in ("parquet", "csv")
        )
        return (
            next(filter(Folder.exists, paths), None)
            or PlainTable(self.folder, name).files()
        )


def _is_csv(location: Folder) -> bool:
    first_file = location.first_data_file()
    return location.path.endswith(".csv") or (
        first_file is not None and first_file.path.endswith(".csv")
    )


def _detect_line_separator(location: Folder) -> str | None:
    """Return LF, or None if the header contains CR. Explicit LF preserves line breaks in values."""
    first_file = location.first_data_file()
    header = first_file.head(2**16).partition(b"\n")[0] if first_file else b""
    return None if b"\r" in header else "\n"
