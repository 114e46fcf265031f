"""Run this package's vectorised functions in Spark tasks.

Task functions take Arrow data and return a mapping of column names to arrays. The package is
shipped to the executors on first use, so only its dependencies need to be installed there.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverlake.llm import arrays
from coverlake.sources.scratch import shared_folder

Columns = Mapping[str, Any]
Schema = str | StructType

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_struct_type(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def table_of(columns: Columns, schema: pa.Schema) -> pa.Table:
    return pa.table({name: columns[name] for name in schema.names}, schema)


def to_column_dict(table: pa.Table | pa.RecordBatch) -> dict[str, Any]:
    return dict(zip(table.column_names, table.columns))


def get_partition_id_offset() -> int:
    """Return the first of the 2**33 ids reserved for this partition. Must be called within a task."""
    return TaskContext.get().partitionId() << 33


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to the non-empty Arrow batches of each partition."""
    schema, arrow_schema = _resolve_schemas(df, schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from table_of(columns, arrow_schema).to_batches()
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    schema, arrow_schema = _resolve_schemas(df, schema)

    def process_group(group):
        result = table_of(func(group), arrow_schema)
        _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: Schema,
) -> DataFrame:
    """Like :func:`map_groups` on ``left``, but also pass the rows of ``right`` with matching keys."""
    schema, arrow_schema = _resolve_schemas(left, schema)

    def process_cogroup(left_group, right_group):
        if not left_group.num_rows:
            return arrow_schema.empty_table()
        result = table_of(func(left_group, right_group), arrow_schema)
        _release_memory()
        return result

    return (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(process_cogroup, schema)
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: Schema,
    slice_bytes: int = arrays.SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` derives from ``text``, replacing any with the same name.

    Only ``text`` is sent to the Python workers, and ``func`` receives about ``slice_bytes`` per call.
    """
    schema, arrow_schema = _resolve_schemas(docs, schema)

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        slice_results = map(func, arrays.slices(texts, slice_bytes))
        table = pa.concat_tables(
            table_of(columns, arrow_schema) for columns in slice_results
        )
        return arrays.whole(table.to_struct_array())

    # Mark the UDF as nondeterministic so that filter pushdown does not evaluate it a second time.
    result = compute_columns.asNondeterministic()("text")
    temp_col = f"_{uuid.uuid4().hex}"
    fields = {field: col(temp_col)[field] for field in schema.names}
    return docs.select("*", result.alias(temp_col)).withColumns(fields).drop(temp_col)


def sum_vectors(vectors: DataFrame, length: int) -> np.ndarray:
    """Sum a single column of numeric arrays of size ``length`` element-wise, collecting only the sum."""
    entries = vectors.select(posexplode(vectors.columns[0]).alias("position", "value"))
    sums = entries.where(col("value") != 0).groupBy("position").sum("value").toArrow()
    total = np.zeros(length)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action completes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _resolve_schemas(df: DataFrame, schema: Schema) -> tuple[StructType, pa.Schema]:
    ship_package(df.sparkSession)
    schema = to_struct_type(schema)
    return schema, to_arrow_schema(schema)


def _release_memory() -> None:
    """Release unused memory from Arrow's pool, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors through the shared folder."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive, which the launcher has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = shared_folder(spark).new_temporary_child("code")
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.publish(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / archive_name).path)
