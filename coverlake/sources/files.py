"""Read and write Parquet and CSV files."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType, TimestampType

from coverlake.functions.parsing import parse_instant
from coverlake.schemas import SchemaMismatch

# RFC 4180 quoting, with no whitespace trimming. Null is an empty field and an empty string is "".
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Spark reads "" as null by default, so set nullValue to a sentinel that appears in no file.
CSV_NULL_SENTINEL = uuid.uuid4().hex

# Limit file size because multiline CSV files cannot be split across tasks.
CSV_ROWS_PER_FILE = 1_000_000


def lower_case_columns(rows: DataFrame) -> DataFrame:
    names = [name.lower() for name in rows.columns]
    return rows if names == rows.columns else rows.toDF(*names)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return lower_case_columns(reader.parquet(*paths))


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write with Zstandard, which halves the size of hashes and UUIDs that Snappy can't shrink."""
    rows.write.parquet(path, compression="zstd")


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    line_end: str | None = "\n",
    infer_types: bool = False,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with headers, which must match the schema's column names, ignoring case.

    Without a schema, all columns are strings; ``infer_types`` adds a second pass and drops leading
    zeros. If ``line_end`` is None, it is auto-detected and line breaks inside values are normalised
    to match. Files can be split across tasks only when ``quoted_line_breaks`` is False.

    Pass a schema only for :func:`write_csv` output, where a mismatch indicates corruption and fails
    the read. Read other files as strings and apply :func:`cast_to_schema`.
    """
    reader = spark.read.options(
        **CSV_DIALECT,
        multiLine=quoted_line_breaks,
        nullValue=CSV_NULL_SENTINEL,
        enforceSchema="false",
        mode="FAILFAST" if schema else "PERMISSIVE",
        timeZone="UTC",
    )
    df = reader.csv(list(paths), schema, inferSchema=infer_types, lineSep=line_end)
    return lower_case_columns(df)


def cast_to_schema(table: str, raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns and cast them from strings. Invalid values become null."""
    if missing := [name for name in schema.names if name not in raw_df.columns]:
        raise SchemaMismatch(f"{table}: missing {missing}")
    return raw_df.select(
        [
            (
                parse_instant(col(field.name)).alias(field.name)
                if field.dataType == TimestampType()
                else col(field.name).try_cast(field.dataType).alias(field.name)
            )
            for field in schema
        ]
    )


def write_csv(rows: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with uppercase headers. All values round-trip through :func:`read_csv`."""
    rows.toDF(*[name.upper() for name in rows.columns]).write.options(
        **CSV_DIALECT,
        lineSep="\n",
        timestampFormat=CSV_TIMESTAMP_FORMAT,
        timeZone="UTC",
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    ).csv(path, compression=compression)


@dataclass(frozen=True)
class FileFormat:
    read: Callable[[SparkSession, Sequence[str], StructType], DataFrame]
    write: Callable[[DataFrame, str], None]


PARQUET = FileFormat(read_parquet, write_parquet)
CSV = FileFormat(read_csv, write_csv)

# Multiline CSV files are not splittable anyway, so gzip does not reduce parallelism.
GZIPPED_CSV = FileFormat(read_csv, partial(write_csv, compression="gzip"))
