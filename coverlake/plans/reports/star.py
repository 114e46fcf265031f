"""Claims star schema, with policy and customer dimensions resolved as of the loss date."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, unhex, when

from coverlake import schemas
from coverlake.functions.dates import date_literal
from coverlake.functions.keys import record_hash
from coverlake.operators.joins import lookup_join
from coverlake.operators.latest import Grain
from coverlake.operators.timelines import as_of_join, build_scd2_versions
from coverlake.plans.book import Book
from coverlake.plans.incremental import history
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_target

FACT_TABLE = "fact_claims"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension with a new version for each day a ``tracked`` column changes."""

    thing: str
    feed: str
    tracked: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.thing}"

    @property
    def natural_id(self) -> str:
        return f"{self.thing}_id"

    @property
    def key(self) -> str:
        return f"{self.thing}_key"

    @property
    def first_day(self) -> str:
        return f"{self.thing}_valid_from"

    def key_from(self, valid_from_col: str) -> Column:
        """Build a deterministic surrogate key by hashing the natural key and valid-from date."""
        surrogate_key = record_hash(self.natural_id, valid_from_col)
        return when(isnotnull(valid_from_col), surrogate_key).alias(self.key)

    def packed(self, df: DataFrame) -> DataFrame:
        """Convert the surrogate key from hex to binary to halve its shuffle size."""
        return df.withColumn(self.key, unhex(self.key))

    def versions(self, book: Book) -> DataFrame:
        date_col = "src_transaction_date"
        records = book.cleaned(self.feed).where(isnotnull(date_col))
        daily_latest = Grain(
            (self.natural_id, date_col), ("received_at", *self.tracked)
        ).latest(records)
        versions = build_scd2_versions(
            daily_latest, self.natural_id, date_col, self.tracked
        )
        return versions.select(self.key_from("valid_from"), "*")

    def refer(
        self, facts: DataFrame, versions: DataFrame, *attributes: str
    ) -> DataFrame:
        """Add the valid-from date and ``attributes`` of the version in effect on each fact's date.

        Facts that predate all versions match version 1. The valid-from date is enough to derive
        the surrogate key later, and is much smaller to carry through the joins.
        """
        effective_from = when(col("version") == 1, date_literal(date.min)).otherwise(
            col("valid_from")
        )
        versions = versions.withColumns(
            {"since": effective_from, self.first_day: col("valid_from")}
        )
        added_cols = (self.first_day, *attributes)
        events = versions.select(self.natural_id, "since", *added_cols)
        joined = as_of_join(facts, events, self.natural_id, "date", "since")
        return joined.select(
            *facts.columns, *[f"standing.{name}" for name in added_cols]
        )

    def check(self, facts: DataFrame, versions: DataFrame) -> None:
        """Raise unless every non-null foreign key matches exactly one dimension row."""
        unique_keys = versions.groupBy(self.key).count().where(col("count") == 1)
        foreign_keys = facts.select(self.key).dropna().distinct()
        if invalid_count := foreign_keys.join(
            unique_keys, self.key, "left_anti"
        ).count():
            raise RuntimeError(
                f"{invalid_count} references do not find one row of {self.table}"
            )


POLICY = Dimension(
    "policy",
    schemas.POLICIES,
    ("customer_id", "policy_type", "premium", "coverage_amount", "status"),
)
CUSTOMER = Dimension("customer", schemas.CUSTOMERS, history.TRACKED_COLUMNS)


def claims_star_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the claim facts and SCD2 policy and customer dimensions, and return them joined."""
    book = Book(spark, source)
    target = open_target(spark, output)

    def write_dimension(dimension: Dimension) -> DataFrame:
        target.replace(dimension.table, dimension.versions(book))
        return target.read(dimension.table)

    policies, customers = run_concurrently(spark, write_dimension, [POLICY, CUSTOMER])
    claims = book.claims("policy_id", "date", "claim_amount")
    enriched_claims = POLICY.refer(claims, policies, "customer_id")
    keys = [dimension.key_from(dimension.first_day) for dimension in (POLICY, CUSTOMER)]
    target.replace(
        FACT_TABLE,
        CUSTOMER.refer(enriched_claims, customers).select(*claims.columns, *keys),
    )

    facts = POLICY.packed(CUSTOMER.packed(target.read(FACT_TABLE)))
    policies = POLICY.packed(policies)
    customers = CUSTOMER.packed(customers)
    POLICY.check(facts, policies)
    CUSTOMER.check(facts, customers)
    policy_dim = policies.select(
        POLICY.key,
        col("version").alias("policy_version"),
        "customer_id",
        "policy_type",
        "coverage_amount",
        col("status").alias("policy_status"),
    )
    customer_dim = customers.select(
        CUSTOMER.key, col("version").alias("customer_version"), "state", "risk_profile"
    )
    joined = lookup_join(
        lookup_join(facts, policy_dim, POLICY.key), customer_dim, CUSTOMER.key
    )
    return joined.drop(POLICY.key, CUSTOMER.key)
