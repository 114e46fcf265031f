"""Load the relational feeds into typed tables, enforcing column types and primary keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, trim

from coverlake import schemas
from coverlake.functions.measures import total
from coverlake.functions.parsing import parse_date, parse_integer, parse_timestamp
from coverlake.operators.latest import max_row_per_key
from coverlake.operators.reshape import create_report_df
from coverlake.operators.rules import all_true
from coverlake.plans.book import Book
from coverlake.session import run_concurrently
from coverlake.sources.locations import Target, open_target

PARSERS = {
    schemas.DATE: parse_date,
    schemas.TIMESTAMP: parse_timestamp,
    schemas.INT: lambda text: parse_integer(text, "int", padded=False),
    schemas.BIGINT: lambda text: parse_integer(text, "bigint", padded=False),
}


@dataclass(frozen=True)
class TypedLoad:
    """A load from one feed into its typed table."""

    feed: str
    table: str
    primary_key: str | None = None

    def run(self, book: Book, target: Target) -> dict[str, str | int]:
        """Load valid rows, deduplicated on the primary key if any, and return counts by outcome."""
        staged_df = book.staged(self.feed)
        cast_exprs = self._typed_columns()
        has_valid_types = all_true(
            col(name).isNull() | expr.isNotNull() for name, expr in cast_exprs.items()
        )
        typed_df = (
            staged_df.where(has_valid_types)
            .withColumns(cast_exprs)
            .select(schemas.RAW[self.table].names)
        )
        if self.primary_key:
            null_key_count = staged_df.where(
                isnull(self.primary_key) & has_valid_types
            ).count()
            duplicate_count = self._load_latest(
                typed_df.dropna(subset=self.primary_key), target
            )
        else:
            null_key_count = duplicate_count = 0
            target.reload(self.table, typed_df)

        rows_read = book.source.count(self.feed)
        rows_loaded = target.count(self.table)
        return {
            "table_name": self.feed,
            "rows_read": rows_read,
            "bad_type": rows_read - null_key_count - duplicate_count - rows_loaded,
            "null_key": null_key_count,
            "repeated_key": duplicate_count,
            "loaded": rows_loaded,
        }

    def _load_latest(self, df: DataFrame, target: Target) -> int:
        """Load the latest row per primary key and return the number of duplicates dropped."""
        key = self.primary_key
        date_col = "src_transaction_date"
        order_cols = [
            date_col,
            *[name for name in df.columns if name not in (key, date_col)],
        ]
        latest_df = max_row_per_key(
            df, [key], order_cols, by_hash=True, others=count("*") - 1
        )
        observation = Observation()
        observed_df = latest_df.observe(observation, total("others").alias("rows"))
        target.reload(self.table, observed_df.select(df.columns))
        return observation.get["rows"]

    def _typed_columns(self) -> dict[str, Column]:
        fields = [
            field for field in schemas.RAW[self.table] if field.dataType in PARSERS
        ]
        return {
            field.name: PARSERS[field.dataType](trim(field.name)) for field in fields
        }


LOADS = (
    TypedLoad(schemas.CLAIMS, schemas.RAW_CLAIMS, "claim_id"),
    TypedLoad(schemas.RELATIONS, schemas.RAW_RELATIONS),
    TypedLoad(schemas.UNDERWRITING, schemas.RAW_UNDERWRITING),
    TypedLoad(schemas.POLICIES, schemas.RAW_POLICIES, "policy_id"),
    TypedLoad(schemas.CUSTOMERS, schemas.RAW_CUSTOMERS, "customer_id"),
)


def raw_typed_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the five typed tables and count the rows rejected for type or key violations."""
    book = Book(spark, source)
    target = open_target(spark, output)
    return create_report_df(
        spark, run_concurrently(spark, lambda load: load.run(book, target), LOADS)
    )
