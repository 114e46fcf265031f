"""A directory-partitioned table with exactly-once appends."""

import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, left, length, lit
from pyspark.sql.types import StructType

from coverlake.sources.folders import Folder

LOAD_PARTITION_COLUMN = "load"

# A dot and 32 hex digits.
ATTEMPT_SUFFIX_LENGTH = 33


@dataclass(frozen=True)
class PartitionedLoads:
    """A Parquet table partitioned as ``<column>=<value>/load=<label>.<attempt>/``.

    A load only adds directories, so files from other loads and partitions are never modified.
    It becomes visible once a commit marker records its attempt ID, so readers never see output
    from failed attempts.
    """

    folder: Folder
    column: str

    def add(self, df: DataFrame, label: str) -> None:
        """Append ``df`` unless a load with this label is already committed.

        Each task writes one file per partition value it holds, so rebalance by the column first.
        """
        marker_dir = self.folder / "_loads"
        marker_name = f"{quote(label, safe='')}.json"
        if (marker_dir / marker_name).exists():
            return
        attempt_id = f"{label}.{uuid.uuid4().hex}"
        tagged_df = df.withColumn(LOAD_PARTITION_COLUMN, lit(attempt_id))
        tagged_df.write.mode("append").partitionBy(
            self.column, LOAD_PARTITION_COLUMN
        ).parquet(self.folder.path)
        marker_dir.publish_json(
            marker_name, {"attempt": attempt_id, "schema": tagged_df.schema.jsonValue()}
        )

    def read(self) -> DataFrame:
        """Read all committed loads, with each row tagged by its load label."""
        loads = (self.folder / "_loads").read_all_json()
        if not loads:
            raise FileNotFoundError(f"no complete load at {self.folder.path}")
        return (
            self.folder.spark.read.schema(StructType.fromJson(loads[0]["schema"]))
            .parquet(self.folder.path)
            .where(col(LOAD_PARTITION_COLUMN).isin([load["attempt"] for load in loads]))
            .withColumn(
                LOAD_PARTITION_COLUMN,
                left(
                    LOAD_PARTITION_COLUMN,
                    length(LOAD_PARTITION_COLUMN) - ATTEMPT_SUFFIX_LENGTH,
                ),
            )
        )
