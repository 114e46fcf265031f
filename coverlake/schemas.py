"""Names and declared schemas of the staging feeds, the typed raw tables and the silver tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

CUSTOMERS = "customer_staging"
IDENTITIES = "customer_identity_staging"
RELATIONS = "customer_policy_relation_staging"
POLICIES = "policies_staging"
CLAIMS = "claims_staging"
UNDERWRITING = "underwriting_staging"
DATASET = "insurance_dataset_staging"

RAW_CUSTOMERS = "raw_customers"
RAW_RELATIONS = "raw_customer_policy_relation"
RAW_POLICIES = "raw_policies"
RAW_CLAIMS = "raw_claims"
RAW_UNDERWRITING = "raw_underwriting"
RAW_IDENTITIES = "raw_customer_identity"
RAW_DATASET = "raw_insurance_dataset"

SILVER_CUSTOMERS = "silver_customer"
SILVER_IDENTITIES = "silver_customer_identity"
SILVER_RELATIONS = "silver_customer_policy_relation"
SILVER_POLICIES = "silver_policies"
SILVER_CLAIMS = "silver_claims"
SILVER_UNDERWRITING = "silver_underwriting"
SILVER_DATASET = "silver_insurance_dataset"

# Customer profile columns, shared by two independent source feeds.
PROFILE_COLUMNS = (
    "customer_id",
    "name",
    "dob",
    "dl_number",
    "aadhaar_number",
    "age",
    "door_no",
    "street",
    "city",
    "state",
    "country",
    "credit_score",
    "risk_profile",
    "claims_history",
    "src_transaction_date",
)

# String columns of each feed. Every feed also has received_at, its ingestion timestamp.
TEXT_COLUMNS = {
    CUSTOMERS: PROFILE_COLUMNS,
    IDENTITIES: ("customer_id", "aadhaar_number", "dl_number"),
    RELATIONS: (
        "customer_id",
        "policy_id",
        "start_date",
        "end_date",
        "status",
        "src_transaction_date",
    ),
    POLICIES: (
        "policy_id",
        "customer_id",
        "policy_type",
        "premium",
        "coverage_amount",
        "status",
        "src_transaction_date",
    ),
    CLAIMS: (
        "claim_id",
        "policy_id",
        "claim_amount",
        "date",
        "status",
        "investigation_required",
        "src_transaction_date",
    ),
    UNDERWRITING: (
        "customer_id",
        "policy_id",
        "risk_score",
        "approval_status",
        "src_transaction_date",
    ),
    DATASET: PROFILE_COLUMNS,
}


def _build_feed_schema(
    feed: str, without: tuple[str, ...] = (), **types: DataType
) -> StructType:
    """Build a schema from a feed's string columns; ``types`` overrides types or appends columns."""
    columns = {name: TEXT for name in TEXT_COLUMNS[feed] if name not in without} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STAGING = {
    feed: _build_feed_schema(feed, received_at=TIMESTAMP) for feed in TEXT_COLUMNS
}

DOCUMENTS = StructType([StructField("id", BIGINT), StructField("data", TEXT)])

RAW = {
    RAW_CUSTOMERS: _build_feed_schema(
        CUSTOMERS,
        dob=DATE,
        dl_number=BIGINT,
        aadhaar_number=BIGINT,
        age=INT,
        door_no=INT,
        credit_score=INT,
        claims_history=INT,
        src_transaction_date=TIMESTAMP,
    ),
    RAW_RELATIONS: _build_feed_schema(
        RELATIONS, start_date=DATE, end_date=DATE, src_transaction_date=TIMESTAMP
    ),
    RAW_POLICIES: _build_feed_schema(POLICIES, src_transaction_date=TIMESTAMP),
    RAW_CLAIMS: _build_feed_schema(CLAIMS, date=DATE, src_transaction_date=TIMESTAMP),
    RAW_UNDERWRITING: _build_feed_schema(
        UNDERWRITING, risk_score=INT, src_transaction_date=TIMESTAMP
    ),
    RAW_IDENTITIES: DOCUMENTS,
    RAW_DATASET: DOCUMENTS,
}

SILVER = {
    SILVER_CUSTOMERS: _build_feed_schema(
        CUSTOMERS,
        src_transaction_date=DATE,
        received_at=TIMESTAMP,
        customer_uuid=TEXT,
        record_hash_id=TEXT,
        masked_aadhaar=TEXT,
        masked_dl=TEXT,
    ),
    SILVER_IDENTITIES: _build_feed_schema(
        IDENTITIES,
        received_at=TIMESTAMP,
        masked_aadhaar_number=TEXT,
        masked_dl_number=TEXT,
        record_uuid=TEXT,
        record_hash_id=TEXT,
    ),
    SILVER_RELATIONS: _build_feed_schema(
        RELATIONS,
        start_date=DATE,
        end_date=DATE,
        src_transaction_date=DATE,
        received_at=TIMESTAMP,
        record_uuid=TEXT,
        record_hash_id=TEXT,
    ),
    SILVER_POLICIES: _build_feed_schema(
        POLICIES,
        premium=DOUBLE,
        coverage_amount=DOUBLE,
        src_transaction_date=DATE,
        received_at=TIMESTAMP,
        policy_uuid=TEXT,
        record_hash_id=TEXT,
    ),
    SILVER_CLAIMS: _build_feed_schema(
        CLAIMS,
        claim_amount=DOUBLE,
        date=DATE,
        investigation_required=BOOLEAN,
        src_transaction_date=DATE,
        received_at=TIMESTAMP,
        claim_uuid=TEXT,
        record_uuid=TEXT,
        record_hash_id=TEXT,
    ),
    SILVER_UNDERWRITING: _build_feed_schema(
        UNDERWRITING,
        risk_score=DOUBLE,
        src_transaction_date=DATE,
        received_at=TIMESTAMP,
        underwriting_uuid=TEXT,
        record_hash_id=TEXT,
    ),
    SILVER_DATASET: _build_feed_schema(
        DATASET,
        without=("dl_number", "aadhaar_number"),
        dob=DATE,
        age=INT,
        credit_score=INT,
        claims_history=INT,
        src_transaction_date=DATE,
        received_at=TIMESTAMP,
        customer_uuid=TEXT,
        dl_masked=TEXT,
        aadhaar_masked=TEXT,
    ),
}


class SchemaMismatch(ValueError):
    """Raised when a table's columns do not match its declared schema."""


def bronze_name(table: str) -> str:
    return f"{table}_with_ts"


def check_schema(table: str, actual: StructType, expected: StructType) -> None:
    """Raise unless ``actual`` has the expected column names and types, ignoring order and case."""

    def get_column_definitions(schema: StructType) -> set[str]:
        return {
            f"{field.name.lower()} {field.dataType.simpleString()}" for field in schema
        }

    missing = sorted(get_column_definitions(expected) - get_column_definitions(actual))
    unexpected = sorted(
        get_column_definitions(actual) - get_column_definitions(expected)
    )
    if missing or unexpected:
        raise SchemaMismatch(f"{table}: missing {missing}, unexpected {unexpected}")
