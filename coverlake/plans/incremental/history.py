"""SCD Type 2 customer history and diffs between policy snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from coverlake import schemas
from coverlake.functions.dates import received_since
from coverlake.functions.text import concat_matching_names
from coverlake.operators.changes import INSERTED, diff_tables, with_change_type
from coverlake.operators.joins import null_safe_semi_join
from coverlake.operators.latest import Grain
from coverlake.operators.timelines import build_scd2_versions
from coverlake.plans.book import ACTIVE, Book
from coverlake.plans.incremental.loads import load_periods, merge_latest
from coverlake.plans.medallion import cleaning, grains
from coverlake.sources.locations import open_warehouse
from coverlake.sources.tables import Warehouse

TRACKED_COLUMNS = (
    "name",
    "door_no",
    "street",
    "city",
    "state",
    "country",
    "credit_score",
    "risk_profile",
)
CUSTOMER_DAY = Grain(
    ("customer_id", "src_transaction_date"), ("received_at", *TRACKED_COLUMNS)
)

COMPARED_POLICY_COLUMNS = ("customer_id", "policy_type", "premium", "coverage_amount")


class CustomerHistory:
    """SCD Type 2 history of each customer, with a validity period per version.

    The latest snapshot for every reported day is stored alongside the versions. A late-arriving
    row can fall between two identical snapshots and split a version, which cannot be detected from
    the versions alone.
    """

    def __init__(self, warehouse: Warehouse):
        self.days = warehouse.table("customer_days", CUSTOMER_DAY.keys)
        self.versions = warehouse.table("customer_history", ("customer_id", "version"))

    def merge(self, staged: DataFrame) -> None:
        """Merge one load. This is idempotent, and a retry completes an interrupted merge."""
        updates = cleaning.clean_customers(staged).select(
            *CUSTOMER_DAY.keys, *CUSTOMER_DAY.order
        )
        merge_latest(self.days, updates, CUSTOMER_DAY)
        if not self.versions.exists():
            self.versions.patch(
                with_change_type(_build_versions(self.days.read()), INSERTED)
            )
            return
        affected_customers = updates.select("customer_id").distinct()
        daily_snapshots, stored_versions = (
            null_safe_semi_join(table.read(), affected_customers, ["customer_id"])
            for table in (self.days, self.versions)
        )
        self.versions.patch(
            diff_tables(
                stored_versions, _build_versions(daily_snapshots), self.versions.keys
            )
        )


def _build_versions(daily_snapshots: DataFrame) -> DataFrame:
    return build_scd2_versions(daily_snapshots, *CUSTOMER_DAY.keys, TRACKED_COLUMNS)


def customer_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    load_days: Sequence[date] = (date(2025, 7, 1),),
) -> DataFrame:
    """Incrementally maintain an SCD Type 2 history of each customer's name, address and risk."""
    staged = Book(spark, source).staged(schemas.CUSTOMERS)
    history = CustomerHistory(open_warehouse(spark, output))
    for period_filter in load_periods(load_days).values():
        history.merge(staged.where(period_filter))
    return history.versions.read()


def policy_snapshot_diff(
    spark: SparkSession, source: str, earlier_than: date = date(2025, 7, 1)
) -> DataFrame:
    """Return the active policies added, removed or changed since an earlier snapshot.

    The earlier snapshot covers rows received before ``earlier_than``. Both snapshots are computed
    in one aggregation, so the feed is read and shuffled once.
    """
    version = struct(*grains.POLICY.order)

    def active_or_null(latest_version):
        return when(latest_version["status"] == ACTIVE, latest_version)

    snapshots = (
        Book(spark, source)
        .cleaned(schemas.POLICIES)
        .groupBy("policy_id")
        .agg(
            active_or_null(F.max(when(~received_since(earlier_than), version))).alias(
                "old"
            ),
            active_or_null(F.max(version)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    changed_columns = concat_matching_names(
        {c: ~old[c].eqNullSafe(new[c]) for c in COMPARED_POLICY_COLUMNS}
    )
    change_type = (
        when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return snapshots.where(change_type.isNotNull()).select(
        "policy_id",
        change_type.alias("change"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
        old["premium"].alias("old_premium"),
        new["premium"].alias("new_premium"),
    )
