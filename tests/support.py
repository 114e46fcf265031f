"""Helpers to build feeds and to compare Spark results with DuckDB's."""

import hashlib
import math
import re
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timezone
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema

from coverlake import schemas
from coverlake.plans.duckdb_views import FILLED_ID_PREFIX

INPUT_SCHEMAS = {
    **schemas.STAGING,
    **{
        name: schemas.RAW[name]
        for name in (schemas.RAW_CUSTOMERS, schemas.RAW_IDENTITIES, schemas.RAW_DATASET)
    },
}

UUID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")
TEST_START_TIME = datetime.now(timezone.utc)
INJECTED_FAILURE_MESSAGE = "broken on purpose"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_feeds(folder: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and missing values are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def table(columns: str, *rows: tuple, **defaults: object) -> list[dict]:
    """Build rows for :func:`write_feeds` with a default ``src_transaction_date``."""
    defaults = {"src_transaction_date": "2024-01-01", **defaults}
    return [defaults | dict(zip(columns.split(), row)) for row in rows]


def staged_rows(spark: SparkSession, feed: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the feed's staging schema. Missing values are null."""
    schema = schemas.STAGING[feed]
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def inject_failure(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Make any task that reads ``value`` in ``column`` fail with ``INJECTED_FAILURE_MESSAGE``."""
    failure = when(col(column) == value, raise_error(INJECTED_FAILURE_MESSAGE))
    return rows.withColumn(column, failure.otherwise(col(column)))


def records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, to compare with expected rows sorted by :func:`in_order`."""
    return in_order(tuple(row) for row in rows.collect())


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    dtype="string",
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    df = spark.createDataFrame([(value,) for value in inputs], f"value {dtype}")
    return dict(df.select("value", function(df["value"])).collect())


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        rows.explain(mode)
    return stdout.getvalue()


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution."""
    rows.collect()
    return get_query_plan(rows)


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference query from its sibling ``duckdb_sql`` module, if any."""
    module = f"{job.__module__.rpartition('.')[0]}.duckdb_sql"
    return (
        getattr(import_module(module), job.__name__.upper(), None)
        if find_spec(module)
        else None
    )


def run_sql(sql: str, folder: str) -> list[dict]:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert multiset equality over the expected columns, with a floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    floats = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in floats)

    def to_sorted_tuples(rows: list[dict]) -> list[tuple]:
        return in_order(tuple(row[name] for name in columns) for row in rows)

    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        for name, a, b in zip(columns, actual_row, expected_row):
            is_close = (
                name in floats
                and None not in (a, b)
                and math.isclose(a, b, abs_tol=1e-7)
            )
            assert (
                a == b or is_close
            ), f"{name}: {a!r} instead of {b!r} in\n{actual_row}\n{expected_row}"


def assert_matches_sql(
    result: pa.Table, sql: str, folder: str, num_writes: int = 1
) -> None:
    """Assert that the deterministic columns match the reference SQL.

    Also check that UUIDs are unique and that there is at most one run timestamp per write.
    """
    actual = result.to_pylist()
    expected = run_sql(sql, folder)
    columns = set(result.column_names)
    uuid_columns = [name for name in columns if name.endswith("_uuid")]
    uuids = [row[name] for row in actual for name in uuid_columns]
    assert len(set(uuids)) == len(uuids) and all(map(UUID_PATTERN.fullmatch, uuids))

    audit_columns = {"received_at", "ingested_at"} & columns
    if expected:
        assert columns - set(expected[0]) <= {*uuid_columns, *audit_columns}
        for name in audit_columns - set(expected[0]):
            timestamps = {row[name] for row in actual}
            assert len(timestamps) <= num_writes and min(timestamps) >= TEST_START_TIME
    assert_same_rows([*map(_repeatable, actual)], [*map(_repeatable, expected)])


def _repeatable(row: dict) -> dict:
    """Replace generated claim IDs, their record hashes and run timestamps with fixed values."""
    claim_id = row.get("claim_id") or ""
    if claim_id.startswith(FILLED_ID_PREFIX) or UUID_PATTERN.fullmatch(claim_id):
        row = row | {"claim_id": FILLED_ID_PREFIX, "record_hash_id": None}
    if row.get("received_at") and row["received_at"] >= TEST_START_TIME:
        row = row | {"received_at": None}
    return row
