"""Report silver-layer rejects and silent parse failures, and quarantine or repair invalid rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trim, when

from coverlake import schemas
from coverlake.functions.dates import date_literal
from coverlake.functions.measures import total
from coverlake.functions.repairs import CUSTOMER_REPAIRS
from coverlake.functions.text import concat_matching_names, shape
from coverlake.operators.reshape import explode_records
from coverlake.operators.rules import violates_rule, count_rule_failures
from coverlake.plans.book import REPORTING_DATE, Book
from coverlake.plans.medallion import cleaning, silver
from coverlake.session import run_concurrently
from coverlake.sources.locations import open_target

QUARANTINE_TABLE = "customer_quarantine"


def quality_rule_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's rows before and after its silver filter, and the failures per rule."""
    book = Book(spark, source)
    rules = {feed: build_rules() for feed, build_rules in cleaning.RULES.items()}
    counts = count_rule_failures({feed: book.staged(feed) for feed in rules}, rules)
    return counts.withColumnRenamed("rule", "column_name")


def rejected_customers(staged: DataFrame) -> DataFrame:
    """Return the raw customer rows that fail silver validation, with all failure ``reasons``."""
    violations = {
        name: violates_rule(rule) for name, rule in cleaning.customer_rules().items()
    }
    has_invalid_date = cleaning.parse_transaction_date(schemas.CUSTOMERS).isNull()
    reasons = concat_matching_names(
        {
            "bad_date": has_invalid_date,
            "before_cutoff": violations["src_transaction_date"] & ~has_invalid_date,
            "no_customer_id": violations["customer_id"],
            "no_name": violations["name"],
            "no_dob": violations["dob"],
            "bad_age": violations["age"],
            "no_credit_score": violations["credit_score"],
            "no_risk_profile": violations["risk_profile"],
        }
    )
    return staged.withColumn("reasons", reasons).where(col("reasons") != "")


def customer_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write valid customer rows to silver and quarantine the rest with their rejection reasons."""
    book = Book(spark, source)
    target = open_target(spark, output)
    staged = book.staged(schemas.CUSTOMERS)
    tables = {
        schemas.SILVER_CUSTOMERS: silver.CUSTOMERS.transform(staged),
        QUARANTINE_TABLE: rejected_customers(staged),
    }

    def write_and_count(name: str) -> int:
        target.replace(name, tables[name])
        return target.count(name)

    passed, rejected = run_concurrently(spark, write_and_count, tables)
    source_count = book.source.count(schemas.CUSTOMERS)
    if passed + rejected != source_count:
        raise RuntimeError(
            f"{passed} rows passed and {rejected} were rejected, of {source_count}"
        )
    return target.read(QUARANTINE_TABLE)


def customer_default_rules(spark: SparkSession, source: str) -> DataFrame:
    """Apply the gold defaults and range clamps to staged customers and list the changed columns."""
    customers = (
        Book(spark, source)
        .staged(schemas.CUSTOMERS)
        .where(col("customer_id").isNotNull())
        .withColumns(cleaning.parse_profile_integers())
    )
    repaired = {name: repair(col(name)) for name, repair in CUSTOMER_REPAIRS.items()}
    change_flags = {
        name: ~value.eqNullSafe(col(name)) for name, value in repaired.items()
    }
    return customers.select(
        "customer_id",
        *[value.alias(name) for name, value in repaired.items()],
        concat_matching_names(change_flags).alias("repaired"),
    )


def cutoff_impact(
    spark: SparkSession, source: str, run_day: date = REPORTING_DATE
) -> DataFrame:
    """Count the rows and keys that each feed's date cutoff drops, or would drop if enabled."""
    cutoffs = {
        schemas.CUSTOMERS: ("customer_id", cleaning.CUSTOMER_CUTOFF),
        schemas.RELATIONS: ("policy_id", cleaning.RELATION_CUTOFF),
        schemas.CLAIMS: ("claim_id", cleaning.CLAIM_CUTOFF),
        schemas.POLICIES: ("policy_id", cleaning.POLICY_CUTOFF),
        schemas.DATASET: ("customer_id", run_day - cleaning.DATASET_LOOKBACK),
    }

    def measure_impact(staged: DataFrame, feed: str) -> DataFrame:
        key_name, cutoff = cutoffs[feed]
        key = trim(key_name) if feed in cleaning.TRIMMED_FEEDS else col(key_name)
        is_kept = col("kept")
        conditions = {
            "kept_rows": is_kept,
            "old_rows": ~is_kept,
            "undated_rows": is_kept.isNull(),
        }
        is_key_dropped = col("key").isNotNull() & (col("kept_rows") == 0)
        return (
            staged.select(
                key.alias("key"), cleaning.changed_since(feed, cutoff).alias("kept")
            )
            .groupBy("key")
            .agg(
                *[
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                ]
            )
            .select(
                date_literal(cutoff).alias("cutoff"),
                *[total(name).alias(name) for name in conditions],
                count_if(is_key_dropped).alias("lost_keys"),
            )
        )

    return Book(spark, source).each_feed(measure_impact, cutoffs)


def parse_failure_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Group the amounts, dates and flags that the silver jobs parse as null by format pattern."""
    parsers = {
        schemas.CLAIMS: cleaning.parsed_claim_columns,
        schemas.POLICIES: cleaning.parsed_policy_columns,
    }

    def find_parse_failures(staged: DataFrame, feed: str) -> DataFrame:
        unparsed_values = explode_records(
            {"column_name": name, "value": when(parsed.isNull(), col(name))}
            for name, parsed in parsers[feed]().items()
        )
        return staged.select(unparsed_values).where(col("value").isNotNull())

    return (
        Book(spark, source)
        .each_feed(find_parse_failures, parsers)
        .groupBy("table_name", "column_name", shape(col("value")).alias("shape"))
        .agg(count("*").alias("failed_rows"), F.min("value").alias("example"))
    )
