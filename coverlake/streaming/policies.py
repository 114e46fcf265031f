"""Streaming jobs for policies, policy terms and underwriting decisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from coverlake import schemas
from coverlake.operators.changes import CHANGE_TYPE_COLUMN, DELETED, INSERTED
from coverlake.operators.reshape import explode_records, union_all
from coverlake.plans.medallion import cleaning, grains
from coverlake.sources.locations import open_warehouse
from coverlake.sources.tables import Warehouse
from coverlake.streaming.job import AggregateJob, StreamJob, replay, write_batch

MAX_WAIT_DAYS = 30

CASE = ("policy_id", "customer_id")
POLICY_CHANGE_KEY = (*CASE, "policy_date")
DECISION_COLUMNS = ("decision_date", "risk_score", "approval_status")
MATCH_COLUMNS = (*DECISION_COLUMNS, "wait_days")


class LatestTermStream(AggregateJob):
    """Keeps the latest record per term in streaming state, without reading the target table."""

    name = "terms_current"
    feeds = (schemas.RELATIONS,)
    keys = grains.TERM.keys

    def aggregate(self, staged: DataFrame) -> DataFrame:
        relations = cleaning.clean_relations(staged)
        terms = grains.TERM.latest(
            relations, "end_date", "status", "src_transaction_date"
        )
        return terms.withColumn("record_hash_id", cleaning.term_hash())


class DecisionMatchStream(StreamJob):
    """Joins policy changes to the underwriting decisions that follow within 30 days.

    Spark's stream-stream outer join permanently evicts a change once the watermark passes it. This
    job instead writes each change as unmatched immediately, then retracts that row when an inner
    join finds a decision. Matches come from the state store, so no table is read back.
    """

    name = "policy_decision_matches"
    feeds = (schemas.POLICIES, schemas.UNDERWRITING)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.matches = warehouse.table(
            self.name, (*POLICY_CHANGE_KEY, *DECISION_COLUMNS)
        )

    def writer(self, policies: DataFrame, underwriting: DataFrame) -> DataStreamWriter:
        date_col = "src_transaction_date"
        changes = cleaning.clean_policies(policies).withColumnRenamed(
            date_col, "policy_date"
        )
        cleaned_underwriting = cleaning.clean_underwriting(
            underwriting
        ).withColumnRenamed(date_col, "decision_date")
        changes = changes.select(*POLICY_CHANGE_KEY).dropna().dropDuplicates()
        decisions = cleaned_underwriting.select(
            *CASE, *DECISION_COLUMNS
        ).dropDuplicates()
        updates = _build_match_updates(
            changes, _join_changes_to_decisions(changes, decisions)
        )
        self.matches.create(updates.drop("stands").schema)
        return updates.writeStream.foreachBatch(
            lambda batch, batch_id: write_batch(
                self.matches, _compute_net_changes(batch), batch_id
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _build_match_updates(changes: DataFrame, matches: DataFrame) -> DataFrame:
    """Emit an unmatched row per change; for each match, insert it and retract the unmatched row."""
    null_columns = {name: lit(None) for name in MATCH_COLUMNS}
    match_columns = {name: col(name) for name in MATCH_COLUMNS}
    match_updates = explode_records(
        [{**match_columns, "stands": True}, {**null_columns, "stands": False}]
    )
    unmatched = changes.withColumn("stands", lit(True))
    return union_all([matches.select(*POLICY_CHANGE_KEY, match_updates), unmatched])


def _compute_net_changes(updates: DataFrame) -> DataFrame:
    """Return a micro-batch's net changes, omitting rows that it both inserts and retracts."""
    change_type = when(bool_and("stands"), INSERTED).when(~bool_or("stands"), DELETED)
    net_changes = updates.groupBy(*POLICY_CHANGE_KEY, *MATCH_COLUMNS).agg(
        change_type.alias(CHANGE_TYPE_COLUMN)
    )
    return net_changes.where(col(CHANGE_TYPE_COLUMN).isNotNull())


def _join_changes_to_decisions(changes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each policy change to every decision that follows within MAX_WAIT_DAYS.

    Dates are grouped into buckets as wide as the match window. A change can match decisions in at
    most two buckets, so each decision is compared with a few dozen changes at most.
    """

    def to_date_bucket(date_col: Column) -> Column:
        return floor(unix_date(date_col) / (MAX_WAIT_DAYS + 1))

    policy_date = col("policy_date")
    window_buckets = sequence(
        to_date_bucket(policy_date),
        to_date_bucket(date_add(policy_date, MAX_WAIT_DAYS)),
    )
    return (
        decisions.withColumn("stretch", to_date_bucket(col("decision_date")))
        .join(
            changes.withColumn("stretch", explode(window_buckets)), [*CASE, "stretch"]
        )
        .withColumn("wait_days", datediff("decision_date", policy_date))
        .where(col("wait_days").between(0, MAX_WAIT_DAYS))
    )


def stream_relation_dedupe(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest silver row per policy term, handling duplicate and late records."""
    return replay(LatestTermStream(open_warehouse(spark, output)), source)


def stream_policy_underwriting_match(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the policy change and underwriting decision streams, regardless of arrival order."""
    return replay(DecisionMatchStream(open_warehouse(spark, output)), source)
