"""The insurer's book of business: lazy, cleaned views of the feeds for reports to build on."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coverlake import schemas
from coverlake.functions.parsing import parse_date
from coverlake.functions.text import title_case
from coverlake.operators.reshape import union_all
from coverlake.plans.medallion import cleaning, grains
from coverlake.sources.locations import open_source

# Default reporting date for jobs: the last day of the business year.
REPORTING_DATE = date(2025, 12, 31)

ACTIVE = "Active"
APPROVED = "Approved"
REJECTED = "Rejected"


class Book:
    """Views of the feeds at a source location. Pass only the columns you need to limit shuffling."""

    def __init__(self, spark: SparkSession, source: str):
        self.source = open_source(spark, source)
        self._cleaned: dict[str, DataFrame] = {}

    def table_of(self, feed: str) -> str:
        """Return the feed's table name, or its bronze table name if the source is a bronze layer."""
        bronze_table = schemas.bronze_name(feed)
        return (
            bronze_table
            if not self.source.has(feed) and self.source.has(bronze_table)
            else feed
        )

    def staged(self, feed: str) -> DataFrame:
        """Read a raw feed with its declared schema."""
        return self.source.read(self.table_of(feed), schemas.STAGING[feed])

    def each_feed(
        self,
        transform: Callable[[DataFrame, str], DataFrame],
        feeds: Iterable[str] = tuple(schemas.STAGING),
    ) -> DataFrame:
        """Union ``transform(staged, feed)`` across the feeds, tagging each row with table_name."""
        return union_all(
            transform(self.staged(feed), feed).select(
                lit(feed).alias("table_name"), "*"
            )
            for feed in feeds
        )

    def cleaned(self, feed: str) -> DataFrame:
        """Return all cleaned record versions in a feed that pass the silver rules."""
        if feed not in self._cleaned:
            self._cleaned[feed] = cleaning.CLEANERS[feed](self.staged(feed))
        return self._cleaned[feed]

    def customers(self, *columns: str) -> DataFrame:
        """Return the latest version of each customer, with numeric fields and birth date parsed."""
        latest_df = grains.CUSTOMER.latest(self.cleaned(schemas.CUSTOMERS), *columns)
        typed_cols = {
            **cleaning.parse_profile_integers(),
            "dob": parse_date(col("dob")),
            "risk_profile": title_case(col("risk_profile")),
        }
        return latest_df.select(
            [typed_cols.get(name, col(name)).alias(name) for name in latest_df.columns]
        )

    def policies(self, *columns: str) -> DataFrame:
        """Return the latest version of each policy."""
        return grains.POLICY.latest(self.cleaned(schemas.POLICIES), *columns)

    def claim_versions(self) -> DataFrame:
        """Return all versions of the claims that have an ID."""
        return cleaning.clean_claims_with_ids(self.staged(schemas.CLAIMS))

    def claims(self, *columns: str) -> DataFrame:
        """Return the latest version of each claim that has an ID."""
        return grains.CLAIM.latest(self.claim_versions(), *columns)

    def decisions(self, *columns: str) -> DataFrame:
        """Return the latest underwriting decision for each customer and policy."""
        return grains.DECISION.latest(self.cleaned(schemas.UNDERWRITING), *columns)

    def terms(self) -> DataFrame:
        """Return each term's customer_id, policy_id, start_date and latest reported end_date."""
        return grains.TERM.latest(self.cleaned(schemas.RELATIONS), "end_date")

    def holdings(self) -> DataFrame:
        """Return the distinct (customer_id, policy_id) pairs, both current and historical."""
        return get_distinct_holdings(self.cleaned(schemas.RELATIONS))


def get_distinct_holdings(relations: DataFrame) -> DataFrame:
    return relations.select("customer_id", "policy_id").distinct()
