"""Tables in a relational database, read and written in parallel over JDBC."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from coverlake import settings
from coverlake.schemas import check_schema
from coverlake.session import is_local
from coverlake.sources.files import lower_case_columns, empty_dataframe
from coverlake.sources.scratch import materialized

log = logging.getLogger(__name__)

# Spark-to-SQL type mapping. A database that lacks a type uses its closest equivalent.
SQL_TYPES = {
    StringType(): "TEXT",
    IntegerType(): "INTEGER",
    DoubleType(): "DOUBLE PRECISION",
    TimestampType(): "TIMESTAMP",
    DateType(): "DATE",
    LongType(): "BIGINT",
    BooleanType(): "BOOLEAN",
}

# An in-memory database inside this JVM. It ships with Spark and opens no port.
EMBEDDED_URL = "jdbc:derby:memory:coverlake;create=true"

DEFAULT_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
MAX_LOAD_ATTEMPTS = 3

# Column types that support range-partitioned reads, most evenly distributed first.
RANGE_PARTITION_TYPES = (TimestampType, LongType, DateType, IntegerType)


def sql_type(data_type: DataType) -> str:
    return SQL_TYPES.get(data_type) or data_type.simpleString().upper()


def quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC database. Table names are raw SQL, so ``"bronze"."claims"`` is valid.

    ``names`` is a template mapping logical table names to physical ones. ``slicing`` configures
    partitioned reads per table: ``{"column": "id"}`` splits a numeric or temporal column into
    equal ranges, and ``{"column": "claim_id", "bounds": ["CLM5", "CLM8"]}`` splits any column at
    the given bounds, so that each partition's query can use an index on that column.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: dict[str, str] = field(repr=False)
    connections: int = DEFAULT_CONNECTIONS
    names: str = "{table}"
    slicing: dict[str, dict] = field(default_factory=dict)

    @classmethod
    def connect(
        cls,
        spark: SparkSession,
        url: str | None = None,
        connection: str | None = None,
        names: str = "{table}",
    ) -> Database:
        """Return the database at ``url`` or the configured URL, using the configured credentials.

        Settings for a named ``connection`` override the global ones. A local session with no
        URL falls back to a private embedded database.
        """

        def resolve_setting(setting: settings.Setting) -> str | None:
            override = (
                setting.of_connection(connection).get(spark) if connection else None
            )
            return override or setting.get(spark)

        url = url or resolve_setting(settings.JDBC_URL) or _embedded_url(spark)
        properties = {
            "user": resolve_setting(settings.JDBC_USER),
            "password": resolve_setting(settings.JDBC_PASSWORD),
            "driver": resolve_setting(settings.JDBC_CLASS),
            "fetchsize": str(JDBC_BATCH_SIZE),
            "batchsize": str(JDBC_BATCH_SIZE),
            # Derby stores strings as CLOBs, which it cannot compare.
            "pushDownPredicate": "false" if url.startswith("jdbc:derby:") else None,
        }
        return cls(
            spark,
            url,
            {key: value for key, value in properties.items() if value},
            int(resolve_setting(settings.JDBC_CONNECTIONS) or DEFAULT_CONNECTIONS),
            names,
            json.loads(resolve_setting(settings.JDBC_SLICES) or "{}"),
        )

    def has(self, name: str) -> bool:
        """Return whether the table is accessible. Call :meth:`read` to see the underlying error."""
        try:
            self._scan(self._sql_name(name))
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the table in parallel, non-overlapping partitions and lowercase its column names."""
        df = lower_case_columns(self._scan(self._sql_name(name), **self._slices(name)))
        if schema is None:
            return df
        return df.select(
            [col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
        )

    def count(self, name: str) -> int:
        return int(self._first_row("COUNT(*) AS total", name).first()[0])

    def create(self, name: str, schema: StructType) -> None:
        """Create the table if it does not exist; an existing table must match ``schema``."""
        table = self._sql_name(name)
        empty_dataframe(self.spark, schema).write.jdbc(
            self.url, table, "ignore", self.properties
        )
        check_schema(table, self._scan(table).schema, schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, replacing both its data and its definition."""
        self._load(name, df, keep_definition=False)

    def reload(self, name: str, df: DataFrame) -> None:
        """Truncate the table and load ``df``, preserving indexes, grants and views."""
        self.create(name, df.schema)
        self._load(name, df, keep_definition=True)

    def _load(self, name: str, df: DataFrame, keep_definition: bool) -> None:
        """Overwrite the table, retrying if its row count does not match the input.

        Tasks commit independently, so a task retried after committing inserts duplicates.
        The row count check detects this, and the load restarts from the same materialized input.
        """
        with materialized(df, self.spark) as staged_df:
            expected_count = staged_df.count()
            writer = staged_df.repartition(self.connections).write.option(
                "truncate", keep_definition
            )
            for _ in range(MAX_LOAD_ATTEMPTS):
                writer.jdbc(
                    self.url, self._sql_name(name), "overwrite", self.properties
                )
                actual_count = self.count(name)
                if actual_count == expected_count:
                    return
                log.warning(
                    "%s holds %d rows instead of %d", name, actual_count, expected_count
                )
        raise RuntimeError(
            f"{name} could not be loaded in {MAX_LOAD_ATTEMPTS} attempts"
        )

    def _slices(self, name: str) -> dict:
        """Build JDBC partition options from ``slicing``, a column range or a numeric ID suffix."""
        config = self.slicing.get(name, {})
        if "bounds" in config:
            return {
                "predicates": build_range_predicates(config["column"], config["bounds"])
            }
        fields = self._scan(self._sql_name(name)).schema.fields
        range_cols = [
            f.name
            for dtype in RANGE_PARTITION_TYPES
            for f in fields
            if type(f.dataType) is dtype
        ]
        for column in [config["column"]] if config else range_cols:
            bounds_sql = f"MIN({quote_identifier(column)}) AS low, MAX({quote_identifier(column)}) AS high"
            bounds = self._first_row(bounds_sql, name)
            low, high = bounds.select(
                [col(c).cast("string") for c in bounds.columns]
            ).first()
            if low != high:
                return {
                    "partitionColumn": column,
                    "lowerBound": low,
                    "upperBound": high,
                    "numPartitions": self.connections,
                }
        string_cols = [f.name for f in fields if isinstance(f.dataType, StringType)]
        return (
            {
                "predicates": build_numeric_suffix_predicates(
                    string_cols[0], self.connections
                )
            }
            if string_cols
            else {}
        )

    def _first_row(self, aggregates: str, name: str) -> DataFrame:
        return self._scan(f"(SELECT {aggregates} FROM {self._sql_name(name)}) summary")

    def _sql_name(self, name: str) -> str:
        return self.names.replace("{table}", name)

    def _scan(
        self, table: str, predicates: list[str] | None = None, **options
    ) -> DataFrame:
        reader = self.spark.read.options(**options)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )


def build_range_predicates(column: str, bounds: Sequence[str | int]) -> list[str]:
    """Build partition predicates from ascending ``bounds``. Each row matches exactly one."""
    key = quote_identifier(column)
    literals = [
        "'" + b.replace("'", "''") + "'" if isinstance(b, str) else str(b)
        for b in bounds
    ]
    inner_ranges = [
        f"{key} >= {low} AND {key} < {high}"
        for low, high in zip(literals, literals[1:])
    ]
    return [
        f"{key} < {literals[0]} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {literals[-1]}",
    ]


def build_numeric_suffix_predicates(column: str, num_partitions: int) -> list[str]:
    """Build partition predicates on a string's numeric suffix. Each row matches exactly one."""

    def build_digit_sql(position: int) -> str:
        wildcards = "_" * position
        cases = (
            f"WHEN {quote_identifier(column)} LIKE '%{d}{wildcards}' THEN {d * 10**position}"
            for d in range(10)
        )
        return f"CASE {' '.join(cases)} ELSE 0 END"

    num_digits = len(str(num_partitions - 1))
    suffix_sql = " + ".join(map(build_digit_sql, range(num_digits)))
    bounds = [
        10**num_digits * index // num_partitions for index in range(num_partitions + 1)
    ]
    return [
        f"{suffix_sql} BETWEEN {low} AND {high - 1}"
        for low, high in zip(bounds, bounds[1:])
    ]


def _embedded_url(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"set {settings.JDBC_URL} to a database that all executors can reach"
        )
    log.info("%s is not set: using an embedded database", settings.JDBC_URL)
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return EMBEDDED_URL
