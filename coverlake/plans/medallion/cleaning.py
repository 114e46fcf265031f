"""Silver-layer validation rules and cleaning transforms for each feed.

Rules are evaluated on the staged strings and named after the column they check. The cleaning
functions are row-level and deterministic, so they work in both batch and streaming jobs.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, upper

from coverlake import schemas
from coverlake.functions.dates import date_literal
from coverlake.functions.keys import record_hash
from coverlake.functions.masking import hash_keeping_end, hash_mask
from coverlake.functions.parsing import (
    parse_date,
    parse_flag,
    parse_integer,
    parse_money,
    parse_money_with_units,
    parse_score,
)
from coverlake.functions.repairs import is_possible_credit_score
from coverlake.functions.text import title_case
from coverlake.operators.reshape import trim_columns
from coverlake.operators.rules import Rules, filter_valid_rows, not_null_rules

# Earliest source transaction date that each job accepts. The first two always apply; the others
# apply only when passed as ``since``.
CUSTOMER_CUTOFF = date(2020, 1, 1)
RELATION_CUTOFF = date(2024, 1, 1)
CLAIM_CUTOFF = date(2024, 1, 1)
POLICY_CUTOFF = date(2000, 1, 1)
DATASET_LOOKBACK = timedelta(days=3)

# Feeds whose string columns are all trimmed of spaces before any other processing.
TRIMMED_FEEDS = (schemas.RELATIONS, schemas.DATASET)

PROFILE_INTEGER_COLUMNS = ("age", "credit_score", "claims_history")


def parse_transaction_date(feed: str) -> Column:
    """Parse the date a staged row changed in the source, returning null if it is unparseable."""
    raw_date = col("src_transaction_date")
    return parse_date(trim(raw_date) if feed in TRIMMED_FEEDS else raw_date)


def changed_since(feed: str, cutoff: date) -> Column:
    return parse_transaction_date(feed) >= date_literal(cutoff)


def parse_profile_integers() -> dict[str, Column]:
    return {name: parse_integer(col(name)) for name in PROFILE_INTEGER_COLUMNS}


def customer_rules() -> Rules:
    return {
        **not_null_rules("customer_id", "name", "dob", "credit_score", "risk_profile"),
        "age": parse_integer(col("age")) > 0,
        "src_transaction_date": changed_since(schemas.CUSTOMERS, CUSTOMER_CUTOFF),
    }


def clean_customers(staged: DataFrame) -> DataFrame:
    """Title-case names and locations and mask identity numbers. The record hash uses raw values."""
    return filter_valid_rows(staged, customer_rules()).withColumns(
        {
            **{
                name: title_case(col(name))
                for name in ("name", "city", "state", "country")
            },
            "src_transaction_date": parse_transaction_date(schemas.CUSTOMERS),
            "record_hash_id": record_hash(
                "customer_id", "name", "dob", "dl_number", "aadhaar_number"
            ),
            "masked_aadhaar": hash_mask(col("aadhaar_number")),
            "masked_dl": hash_mask(col("dl_number")),
        }
    )


def identity_rules() -> Rules:
    return not_null_rules("customer_id", "aadhaar_number", "dl_number")


def clean_identities(staged: DataFrame) -> DataFrame:
    """Mask both identity numbers. The record hash uses the masked values."""
    masked_columns = {
        f"masked_{name}": hash_mask(col(name))
        for name in ("aadhaar_number", "dl_number")
    }
    return (
        filter_valid_rows(staged, identity_rules())
        .withColumns(masked_columns)
        .withColumn("record_hash_id", record_hash("customer_id", *masked_columns))
    )


def relation_rules(cutoff: date = RELATION_CUTOFF) -> Rules:
    return {
        **not_null_rules("customer_id", "policy_id"),
        "start_date": parse_date(trim("start_date")).isNotNull(),
        "src_transaction_date": changed_since(schemas.RELATIONS, cutoff),
    }


def clean_relations(staged: DataFrame, cutoff: date = RELATION_CUTOFF) -> DataFrame:
    """Trim and parse valid policy term records. A term may still have multiple records."""
    valid_rows = filter_valid_rows(staged, relation_rules(cutoff))
    date_columns = ("start_date", "end_date", "src_transaction_date")
    return trim_columns(
        valid_rows, schemas.TEXT_COLUMNS[schemas.RELATIONS]
    ).withColumns(
        {
            "status": upper("status"),
            **{name: parse_date(col(name)) for name in date_columns},
        }
    )


def term_hash() -> Column:
    return record_hash("customer_id", "policy_id", "start_date")


def policy_rules() -> Rules:
    return not_null_rules("policy_id", "customer_id", "policy_type")


def parsed_policy_columns() -> dict[str, Column]:
    return {
        "premium": parse_money_with_units(col("premium")),
        "coverage_amount": parse_money_with_units(col("coverage_amount")),
        "src_transaction_date": parse_transaction_date(schemas.POLICIES),
    }


def clean_policies(staged: DataFrame) -> DataFrame:
    """Parse amounts with units and title-case type and status. The record hash uses raw values."""
    return filter_valid_rows(staged, policy_rules()).withColumns(
        {
            **parsed_policy_columns(),
            **{name: title_case(col(name)) for name in ("policy_type", "status")},
            "record_hash_id": record_hash("policy_id", "customer_id", "policy_type"),
        }
    )


def claim_rules() -> Rules:
    return not_null_rules("policy_id")


def parsed_claim_columns() -> dict[str, Column]:
    return {
        "claim_amount": parse_money(col("claim_amount")),
        "date": parse_date(col("date")),
        "investigation_required": parse_flag(col("investigation_required")),
        "src_transaction_date": parse_transaction_date(schemas.CLAIMS),
    }


def clean_claims(staged: DataFrame) -> DataFrame:
    """Parse amounts, dates and flags. A missing claim_id is left for the caller to fill or drop."""
    return filter_valid_rows(staged, claim_rules()).withColumns(
        {**parsed_claim_columns(), "status": title_case(col("status"))}
    )


def clean_claims_with_ids(staged: DataFrame) -> DataFrame:
    """Return cleaned claims with a non-null claim_id, the key needed to deduplicate versions."""
    return clean_claims(staged.where(col("claim_id").isNotNull()))


def claim_hash() -> Column:
    return record_hash("claim_id", "policy_id", "date")


def underwriting_rules() -> Rules:
    return {
        **not_null_rules("customer_id", "policy_id", "approval_status"),
        "risk_score": parse_score(col("risk_score")) > 0,
        "src_transaction_date": parse_transaction_date(
            schemas.UNDERWRITING
        ).isNotNull(),
    }


def clean_underwriting(staged: DataFrame) -> DataFrame:
    """Parse the risk score and title-case the status. The record hash uses raw values."""
    return filter_valid_rows(staged, underwriting_rules()).withColumns(
        {
            "risk_score": parse_score(col("risk_score")),
            "approval_status": title_case(col("approval_status")),
            "src_transaction_date": parse_transaction_date(schemas.UNDERWRITING),
            "record_hash_id": record_hash("customer_id", "policy_id", "risk_score"),
        }
    )


def dataset_rules() -> Rules:
    parsed_columns = parse_profile_integers()
    return {
        "age": parsed_columns["age"] > 0,
        "credit_score": is_possible_credit_score(parsed_columns["credit_score"]),
        "claims_history": parsed_columns["claims_history"] >= 0,
    }


def clean_dataset(staged: DataFrame) -> DataFrame:
    """Trim and parse the secondary profile source, replacing identity numbers with masked values.

    The staged received_at is set to null because the silver job writes its own run timestamp there.
    """
    valid_rows = trim_columns(
        filter_valid_rows(staged, dataset_rules()), schemas.PROFILE_COLUMNS
    )
    return valid_rows.withColumns(
        {
            **parse_profile_integers(),
            **{name: parse_date(col(name)) for name in ("dob", "src_transaction_date")},
            "received_at": lit(None).cast("timestamp_ltz"),
            "dl_masked": hash_keeping_end(col("dl_number")),
            "aadhaar_masked": hash_keeping_end(col("aadhaar_number")),
        }
    ).drop("dl_number", "aadhaar_number")


RULES = {
    schemas.CUSTOMERS: customer_rules,
    schemas.IDENTITIES: identity_rules,
    schemas.RELATIONS: relation_rules,
    schemas.POLICIES: policy_rules,
    schemas.CLAIMS: claim_rules,
    schemas.UNDERWRITING: underwriting_rules,
    schemas.DATASET: dataset_rules,
}

CLEANERS = {
    schemas.CUSTOMERS: clean_customers,
    schemas.IDENTITIES: clean_identities,
    schemas.RELATIONS: clean_relations,
    schemas.POLICIES: clean_policies,
    schemas.CLAIMS: clean_claims,
    schemas.UNDERWRITING: clean_underwriting,
    schemas.DATASET: clean_dataset,
}
