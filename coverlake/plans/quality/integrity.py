"""Referential integrity and consistency checks for silver tables, and reconciliation with gold."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    struct,
    try_multiply,
    when,
    xxhash64,
)

from coverlake import schemas
from coverlake.functions.measures import (
    combine_amount_parts,
    split_amount,
    zero_if_null,
    total,
)
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import explode_records, union_all
from coverlake.operators.rules import all_true
from coverlake.plans.book import ACTIVE, APPROVED, Book
from coverlake.plans.medallion import cleaning, grains, limits, silver
from coverlake.sources.scratch import materialize_all

# The parent feed for each key, and the foreign key columns of each child feed.
PARENT_FEEDS = {"customer_id": schemas.CUSTOMERS, "policy_id": schemas.POLICIES}
FOREIGN_KEYS = {
    silver.IDENTITIES: ("customer_id",),
    silver.RELATIONS: ("customer_id", "policy_id"),
    silver.POLICIES: ("customer_id",),
    silver.CLAIMS: ("policy_id",),
    silver.UNDERWRITING: ("customer_id", "policy_id"),
    silver.DATASET: ("customer_id",),
}

SHARED_ATTRIBUTES = (
    "name",
    "dob",
    "city",
    "state",
    "credit_score",
    "risk_profile",
    "claims_history",
)


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List orphan foreign keys in silver tables, and whether silver filtered out the parent row.

    Parent and child keys are unioned and aggregated once, which avoids a join.
    """
    book = Book(spark, source)
    key_dfs = [
        book.staged(feed).select(
            lit(column).alias("key_column"),
            col(column).alias("key_value"),
            coalesce(all_true(cleaning.RULES[feed]().values()), lit(False)).alias(
                "in_silver"
            ),
        )
        for column, feed in PARENT_FEEDS.items()
    ]
    for child_index, (job, columns) in enumerate(FOREIGN_KEYS.items()):
        child_df = book.cleaned(job.feed)
        if job is silver.RELATIONS:
            child_df = child_df.select(*grains.TERM.keys).distinct()
        key_records = (
            {"key_column": name, "key_value": col(name), "child": child_index}
            for name in columns
        )
        key_dfs.append(child_df.select(explode_records(key_records)))

    tables = [job.table for job in FOREIGN_KEYS]
    in_silver = col("in_silver")
    return (
        union_all(key_dfs)
        .where(col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(
            F.max(in_silver).alias("in_silver"),
            *[
                count_if(col("child") == child_index).alias(name)
                for child_index, name in enumerate(tables)
            ],
        )
        .where(in_silver.isNull() | ~in_silver)
        .select(
            "*",
            explode_records({"child_table": t, "child_rows": col(t)} for t in tables),
        )
        .where(col("child_rows") > 0)
        .select(
            "child_table",
            "key_column",
            "key_value",
            "child_rows",
            when(in_silver.isNull(), "unknown").otherwise("filtered").alias("cause"),
        )
    )


def gold_join_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Compute the gold join's fan-out per customer if silver keys were not deduplicated.

    The join size is derived from row counts per key, without running the join. ``joined_rows`` is
    null where it would overflow a 64-bit integer.
    """
    book = Book(spark, source)

    def count_by_key(df: DataFrame, alias: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(count("*").alias(alias))

    def multiply_counts(*count_columns: str) -> Column:
        result = lit(1).cast("decimal(38,0)")
        for column in count_columns:
            result = try_multiply(result, coalesce(column, lit(1)))
        return result

    holding_keys = ["customer_id", "policy_id"]
    terms = book.cleaned(schemas.RELATIONS).select(*grains.TERM.keys).distinct()
    holding_counts = count_by_key(terms, "terms", *holding_keys).join(
        count_by_key(book.cleaned(schemas.UNDERWRITING), "decisions", *holding_keys),
        holding_keys,
        "left",
    )
    policy_counts = count_by_key(
        book.cleaned(schemas.POLICIES), "policy_rows", "policy_id"
    )
    holdings, claims = materialize_all(
        lookup_join(holding_counts, policy_counts, "policy_id"),
        limits.claims_on_policies(book.cleaned(schemas.CLAIMS)),
    )

    has_policy = col("policy_rows").isNotNull()
    claims_per_policy = claims.groupBy("policy_id").agg(
        F.sum("versions").alias("claim_rows"), F.sum("claims").alias("claims")
    )
    # Unmatched policies all have a null policy_id in gold, so their rows are deduplicated by claim_id.
    unmatched_holdings = holdings.where(~has_policy)
    unmatched_claim_counts = limits.claims_per_customer(
        unmatched_holdings, claims
    ).select("customer_id", "claims")
    has_unmatched_without_claims = bool_or(~has_policy & col("claims").isNull()).cast(
        "int"
    )
    holding_totals = (
        lookup_join(holdings, claims_per_policy, "policy_id")
        .groupBy("customer_id")
        .agg(
            F.sum("terms").alias("relation_rows"),
            F.sum(
                multiply_counts("terms", "policy_rows", "claim_rows", "decisions")
            ).alias("weight"),
            (
                total(when(has_policy, coalesce("claims", lit(1))))
                + has_unmatched_without_claims
            ).alias("rows"),
        )
    )

    profile_feeds = (schemas.CUSTOMERS, schemas.IDENTITIES, schemas.DATASET)
    customers, *other_counts = (
        count_by_key(book.cleaned(f), f, "customer_id") for f in profile_feeds
    )
    for counts_df in (*other_counts, holding_totals, unmatched_claim_counts):
        customers = customers.join(counts_df, "customer_id", "left")
    joined_rows = multiply_counts(*profile_feeds, "weight")
    gold_rows = coalesce("rows", lit(1)) + zero_if_null("claims")
    return customers.select(
        "customer_id",
        zero_if_null("relation_rows").alias("relation_rows"),
        joined_rows.try_cast("bigint").alias("joined_rows"),
        gold_rows.alias("gold_rows"),
        (joined_rows.cast("double") / gold_rows).alias("fanout"),
    )


def claim_amount_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile staged claim rows and amounts by outcome: loaded to gold, or the exclusion reason."""
    book = Book(spark, source)
    customers = book.cleaned(schemas.CUSTOMERS).select(
        "customer_id", lit(True).alias("found")
    )
    policies = (
        lookup_join(book.holdings(), customers.distinct(), "customer_id")
        .groupBy("policy_id")
        .agg(bool_or(col("found").isNotNull()).alias("has_customer"))
    )

    def build_measures(amount: Column) -> dict[str, Column]:
        counts = {"rows": lit(1), "no_amount": amount.isNull().cast("int")}
        return counts | split_amount(amount, "double")

    staged_measures = build_measures(col("claim_amount"))
    claims = (
        book.staged(schemas.CLAIMS)
        .withColumns(cleaning.parsed_claim_columns())
        .groupBy(xxhash64("policy_id", "claim_id"), "policy_id", "claim_id")
        .agg(
            *[F.sum(measure).alias(name) for name, measure in staged_measures.items()],
            F.max(struct("src_transaction_date", "claim_amount")).alias("latest"),
        )
    )

    # For claims that reach gold, only the latest version is kept; the others are superseded.
    has_customer = col("has_customer")
    keep_latest_only = has_customer & col("claim_id").isNotNull()
    current_measures = {
        name: when(keep_latest_only, measure).otherwise(col(name))
        for name, measure in build_measures(col("latest.claim_amount")).items()
    }
    superseded_measures = {
        name: col(name) - measure for name, measure in current_measures.items()
    }
    outcome = (
        when(col("policy_id").isNull(), "no_policy_id")
        .when(has_customer.isNull(), "no_relation")
        .when(~has_customer, "no_customer")
        .otherwise("in_gold")
    )
    return (
        lookup_join(claims, policies, "policy_id")
        .select(
            explode_records(
                [
                    {"fate": outcome, **current_measures},
                    {"fate": "superseded", **superseded_measures},
                ]
            )
        )
        .where(col("rows") > 0)
        .groupBy("fate")
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum("no_amount").alias("no_amount_rows"),
            combine_amount_parts(F.sum("ordinary"), F.sum("outsized")).alias(
                "total_amount"
            ),
        )
    )


def policy_control_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """List the active policies whose owner is not a holder or has no approved underwriting.

    The inputs are unioned and aggregated by policy and customer, which avoids a join.
    """
    book = Book(spark, source)
    keys = ["policy_id", "customer_id"]
    active_policies = book.policies("customer_id", "status").where(
        col("status") == ACTIVE
    )
    inputs = {
        "owns": (active_policies, lit(True)),
        "holds": (book.cleaned(schemas.RELATIONS), lit(True)),
        "decision": (
            book.cleaned(schemas.UNDERWRITING),
            struct(*grains.DECISION.order),
        ),
    }
    owner = struct(
        "customer_id", isnotnull("holds").alias("is_holder"), "decision.approval_status"
    )
    is_compliant = col("owner.is_holder") & col("owner.approval_status").eqNullSafe(
        APPROVED
    )
    return (
        union_all(
            df.select(*keys, expr.alias(name)) for name, (df, expr) in inputs.items()
        )
        .groupBy(xxhash64(*keys), *keys)
        .agg(*[F.max(name).alias(name) for name in inputs])
        .groupBy("policy_id")
        .agg(
            count("holds").alias("holders"),
            F.max(when(col("owns"), owner)).alias("owner"),
        )
        .where(isnotnull("owner") & ~is_compliant)
        .select(
            "policy_id",
            "owner.customer_id",
            "holders",
            col("owner.is_holder").alias("owner_is_holder"),
            "owner.approval_status",
        )
    )


def customer_source_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List customer attributes whose values differ between the two profile sources, ignoring case."""
    book = Book(spark, source)

    def to_string_struct(df: DataFrame, alias: str) -> DataFrame:
        string_columns = [
            col(column).cast("string").alias(column) for column in SHARED_ATTRIBUTES
        ]
        return df.select("customer_id", struct(*string_columns).alias(alias))

    dataset_profiles = grains.DATASET_PROFILE.latest(
        book.cleaned(schemas.DATASET), *SHARED_ATTRIBUTES
    )
    value_pairs = explode_records(
        {
            "attribute": name,
            "customer_value": col("first")[name],
            "dataset_value": col("second")[name],
        }
        for name in SHARED_ATTRIBUTES
    )
    return (
        to_string_struct(book.customers(*SHARED_ATTRIBUTES), "first")
        .join(to_string_struct(dataset_profiles, "second"), "customer_id")
        .select("customer_id", value_pairs)
        .where(~lower("customer_value").eqNullSafe(lower("dataset_value")))
    )
