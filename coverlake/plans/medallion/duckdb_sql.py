"""DuckDB SQL equivalents of the bronze, silver and gold job outputs."""

from coverlake.plans.duckdb_views import (
    FILLED_ID_PREFIX,
    parse_strict_integer,
    dataset_rows,
    day,
    money,
    with_views,
    trim,
    union_all,
    to_utc_date,
)
from coverlake.plans.medallion.gold import CLAIM_COLUMNS, SUMMARY_COLUMNS
from coverlake.schemas import PROFILE_COLUMNS, SILVER, TEXT_COLUMNS


def _typed_load_sql(
    feed: str, primary_key: str | None, dates: str = "", ints: str = "", longs: str = ""
) -> str:
    time_pattern = " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
    cast_exprs = {
        **{name: day(trim(name)) for name in dates.split()},
        **{name: parse_strict_integer(trim(name)) for name in ints.split()},
        **{name: parse_strict_integer(trim(name), "BIGINT") for name in longs.split()},
        "src_transaction_date": day(
            f"regexp_replace({trim('src_transaction_date')}, '{time_pattern}', '')"
        ),
    }
    cast_failed = " OR ".join(
        f"({name} IS NOT NULL AND {expr} IS NULL)" for name, expr in cast_exprs.items()
    )
    return f"""
        SELECT '{feed}' AS table_name, count(*) AS rows_read, count(*) FILTER (bad) AS bad_type,
            count(*) FILTER (NOT bad AND key IS NULL) AS null_key,
            count(key) FILTER (NOT bad) - count(DISTINCT key) FILTER (NOT bad) AS repeated_key,
            count(DISTINCT key) FILTER (NOT bad) AS loaded
        FROM (SELECT {cast_failed} AS bad, {primary_key or "row_number() OVER ()"} AS key FROM {feed})"""


RAW_TYPED_LOAD = union_all(
    [
        _typed_load_sql(
            "customer_staging",
            "customer_id",
            dates="dob",
            ints="age door_no credit_score claims_history",
            longs="dl_number aadhaar_number",
        ),
        _typed_load_sql(
            "customer_policy_relation_staging", None, dates="start_date end_date"
        ),
        _typed_load_sql("claims_staging", "claim_id", dates="date"),
        _typed_load_sql("underwriting_staging", None, ints="risk_score"),
        _typed_load_sql("policies_staging", "policy_id"),
    ]
)

BRONZE_STAGE = union_all(
    f"""SELECT '{feed}_with_ts' AS table_name, '{name}' AS column_name, count(*) AS rows_loaded,
        count(*) - count({name}) AS null_values,
        CAST(coalesce(sum(length({name})), 0) AS BIGINT) AS total_chars FROM {feed}"""
    for feed, columns in TEXT_COLUMNS.items()
    for name in columns
)

RAW_CUSTOMERS_TO_BRONZE = f"""
    SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (
        SELECT * REPLACE ({to_utc_date("src_transaction_date")} AS src_transaction_date)
        FROM raw_customers)"""

SILVER_CUSTOMER = with_views("SELECT * FROM silver_customer")
SILVER_CUSTOMER_IDENTITY = with_views("SELECT * FROM silver_customer_identity")
SILVER_CUSTOMER_POLICY_RELATION = with_views(
    "SELECT * FROM silver_customer_policy_relation"
)
SILVER_POLICIES = with_views("SELECT * FROM silver_policies")
SILVER_UNDERWRITING = with_views("SELECT * FROM silver_underwriting")
SILVER_INSURANCE_DATASET = with_views("SELECT * FROM silver_insurance_dataset")

SILVER_CLAIMS = with_views("""
    SELECT * EXCLUDE (received_at),
        sha256(concat_ws('||', claim_id, policy_id, date)) AS record_hash_id
    FROM silver_claims""")

INSURANCE_RECENT_DAYS = with_views(
    "SELECT * FROM silver_insurance_dataset WHERE src_transaction_date >= DATE '2025-12-28'"
)

_CLAIM_CONTENT_SQL = ", ".join(
    f"coalesce(s.{name}, '<null>')" for name in TEXT_COLUMNS["claims_staging"][1:]
)
CLAIM_STABLE_IDS = f"""
    SELECT *, sha256(concat_ws('||', claim_id, policy_id, date)) AS record_hash_id FROM (
        SELECT coalesce(s.claim_id, sha256(concat_ws('||', {_CLAIM_CONTENT_SQL}))) AS claim_id,
            s.claim_id IS NULL AS id_filled, policy_id,
            {money("claim_amount")} AS claim_amount, {day("date")} AS date
        FROM claims_staging s WHERE policy_id IS NOT NULL)"""

GOLD_CUSTOMER_POLICY_CLAIM = with_views("SELECT * FROM gold_claims")
GOLD_CUSTOMER_POLICY_SUMMARY = with_views("SELECT * FROM gold_summary")

_SILVER_TABLES = {
    feed: f"silver_{feed.removesuffix('_staging')}" for feed in TEXT_COLUMNS
}
_WRITTEN_TABLES = union_all(
    f"""SELECT '{layer}' AS layer, '{table}' AS table_name,
        (SELECT count(*) FROM {source_view}) AS rows_read, count(*) AS rows_written FROM {target_view}"""
    for layer, table, source_view, target_view in [
        *[("bronze", f"{feed}_with_ts", feed, feed) for feed in TEXT_COLUMNS],
        *[("silver", table, feed, table) for feed, table in _SILVER_TABLES.items()],
        ("gold", "gold_customer_policy_claim", "silver_customer", "gold_claims"),
        ("gold", "gold_customer_policy_summary", "silver_customer", "gold_summary"),
    ]
)
MEDALLION_FULL_RUN = with_views(_WRITTEN_TABLES)

MEDALLION_RESTART = with_views(f"""
    SELECT table_name, rows_written,
        if(layer = 'gold' OR table_name = 'silver_claims', 2, 1) AS attempt
    FROM ({_WRITTEN_TABLES})""")

POLICIES_CURRENT = with_views("""
    SELECT * EXCLUDE (record_hash_id) FROM last_policy
    JOIN (SELECT policy_id, count(*) AS silver_rows FROM silver_policies GROUP BY policy_id)
    USING (policy_id)""")

CUSTOMERS_CURRENT = with_views("SELECT * FROM typed_customer")

CLAIMS_PREVIEW = with_views("""
    SELECT CAST(row_number() OVER (ORDER BY received_at DESC NULLS LAST, claim_id) AS INTEGER)
        AS position, *
    FROM last_claim QUALIFY position <= 5""")

_SUMMARY_COLUMNS = """
    customer_id policy_id customer_name aadhaar_number dl_number dob age city state
    country credit_score risk_profile claims_history start_date end_date policy_duration
    policy_status policy_type premium coverage_amount risk_score approval_status ds_credit_score
    ds_risk_profile ds_claims_history masked_aadhaar masked_dl record_uuid record_hash_id
    ingested_at""".split()
DATABASE_GOLD_RELOAD = with_views(
    union_all(
        f"""SELECT '{name}' AS column_name, {position} AS position,
            replace(replace(typeof(min({name})), 'VARCHAR', 'TEXT'), 'DOUBLE', 'DOUBLE PRECISION')
                AS declared_type,
            count(*) AS stored_rows, count({name}) AS filled_values
        FROM (SELECT *, '' AS record_uuid, TIMESTAMP 'epoch' AS ingested_at FROM gold_summary)"""
        for position, name in enumerate(_SUMMARY_COLUMNS, start=1)
    )
)

_JSON_OBJECT_SQL = "CASE WHEN json_valid(data) THEN CASE WHEN json_type(data) = 'OBJECT' THEN data END END"


def _flatten_json_sql(table: str, columns: tuple[str, ...]) -> str:
    select_list = ", ".join(
        f"""json_extract_string(object, '/' ||
            list_filter(json_keys(object), lambda k: lower(k) = '{name}')[1]) AS {name}"""
        for name in columns
    )
    return f"""SELECT id, object IS NOT NULL AS is_object, {select_list}
        FROM (SELECT id, {_JSON_OBJECT_SQL} AS object FROM {table})"""


IDENTITY_JSON_FLATTEN = _flatten_json_sql(
    "raw_customer_identity", TEXT_COLUMNS["customer_identity_staging"]
)

INSURANCE_JSON_TO_SILVER = dataset_rows(
    f"({_flatten_json_sql('raw_insurance_dataset', PROFILE_COLUMNS)})", leading="id,"
)

JSON_KEY_CENSUS = union_all(f"""SELECT '{table}' AS table_name, json_key,
            CASE WHEN kind IS NULL THEN 'not_object' WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
            count(*) AS documents, min(id) AS first_id, max(id) AS last_id
        FROM (
            SELECT *, json_type(object, '/' || replace(replace(json_key, '~', '~0'), '/', '~1'))
                AS kind
            FROM (SELECT *, unnest(coalesce(list_distinct(json_keys(object)), [NULL])) AS json_key
                FROM (SELECT id, {_JSON_OBJECT_SQL} AS object FROM {table})))
        GROUP BY ALL""" for table in ("raw_customer_identity", "raw_insurance_dataset"))


def _column_stats_sql(table_name: str, view: str, columns: list[str]) -> str:
    """Build a column stats query. UUIDs, hashes and run timestamps use fixed-size placeholders."""
    has_run_timestamp = view in (
        "silver_claims",
        "silver_insurance_dataset",
        "silver_customer_policy_relation",
    )

    def build_stats_struct(name: str) -> str:
        expr = name
        if name.endswith(("_uuid", "_hash_id")):
            expr = f"repeat('x', {36 if name.endswith('_uuid') else 64})"
        elif name == "ingested_at" or (name == "received_at" and has_run_timestamp):
            expr = "DATE '2000-01-01'"
        elif name == "claim_id":
            expr = f"if(claim_id LIKE '{FILLED_ID_PREFIX}%', repeat('x', 36), claim_id)"
        total_chars = (
            f"CAST(coalesce(sum(length(CAST({expr} AS VARCHAR))), 0) AS BIGINT)"
        )
        return f"""{{'column_name': '{name}', 'stored_rows': count(*),
            'filled_values': count({expr}),
            'total_chars': if(typeof(any_value({expr})) = 'VARCHAR', {total_chars}, NULL)}}"""

    stats_expr = (
        f"unnest([{', '.join(map(build_stats_struct, columns))}], recursive := true)"
    )
    return f"SELECT '{table_name}' AS table_name, {stats_expr} FROM {view}"


SILVER_FROM_STORED_BRONZE = with_views(
    union_all(
        _column_stats_sql(table, table, schema.names)
        for table, schema in SILVER.items()
    ),
    received_at="TIMESTAMP '2000-01-01'",
)

_GOLD_TABLES = {
    "gold_customer_policy_claim": ("gold_claims", CLAIM_COLUMNS),
    "gold_customer_policy_summary": ("gold_summary", SUMMARY_COLUMNS),
}
_AUDIT_COLUMNS = ["record_uuid", "record_hash_id", "ingested_at"]
DATABASE_LAYERS_RUN = with_views(
    union_all(
        [
            *[
                _column_stats_sql(f"public.{t}", t, schema.names)
                for t, schema in SILVER.items()
            ],
            *[
                _column_stats_sql(f"public.{table}", view, [*columns, *_AUDIT_COLUMNS])
                for table, (view, columns) in _GOLD_TABLES.items()
            ],
        ]
    )
)

_POLICY_TYPE_AGGREGATES = """policy_type, count(*) AS stored_rows, count(DISTINCT customer_id) AS customers,
    count(DISTINCT policy_id) AS policies, coalesce(sum(premium), 0) AS total_premium"""
GOLD_FROM_STORED_SILVER = with_views(f"""
    SELECT unnest(['parquet', 'csv']) AS form, * FROM (
        SELECT 'gold_customer_policy_claim' AS table_name, {_POLICY_TYPE_AGGREGATES},
            count(DISTINCT claim_id) AS claims, coalesce(sum(claim_amount), 0) AS total_claimed
        FROM gold_claims GROUP BY ALL
        UNION ALL
        SELECT 'gold_customer_policy_summary', {_POLICY_TYPE_AGGREGATES}, NULL, NULL
        FROM gold_summary GROUP BY ALL)""")
