"""DuckDB SQL equivalents of the privacy jobs."""

from coverlake.plans.duckdb_views import with_views, trim, union_all
from coverlake.schemas import TEXT_COLUMNS

CUSTOMER_MIDDLE_MASK = """
    SELECT customer_id,
        regexp_replace(aadhaar_number, '^(..).{8}(..)$', '\\1XXXXXX\\2', 's') AS masked_aadhaar,
        regexp_replace(dl_number, '^(..).+(..)$', '\\1XXXXXXX\\2', 's') AS masked_dl,
        coalesce(length(aadhaar_number) NOT IN (0, 12) OR length(dl_number) BETWEEN 1 AND 4, false)
            AS left_clear
    FROM customer_staging"""

GOLD_SALTED_EXPORT = with_views("""
    SELECT sha256('example-salt:' || customer_id) AS customer_token,
        sha256('example-salt:' || policy_id) AS policy_token,
        sha256('example-salt:' || nullif(replace(aadhaar_number, ' ', ''), '')) AS aadhaar_token,
        sha256('example-salt:' || nullif(replace(dl_number, ' ', ''), '')) AS dl_token,
        CAST(year(dob) AS INTEGER) AS birth_year, state, credit_score, policy_type, premium,
        coverage_amount, risk_score, approval_status
    FROM gold_summary""")

SHARED_IDENTITY_NUMBERS = with_views(
    union_all(
        f"""SELECT '{id_type}' AS kind, masked_{id_type}_number AS masked_number,
                count(DISTINCT customer_id) AS customers, min(customer_id) AS first_customer_id,
                max(customer_id) AS last_customer_id, count(*) AS silver_rows
            FROM silver_customer_identity GROUP BY masked_number HAVING customers > 1"""
        for id_type in ("aadhaar", "dl")
    )
)

REIDENTIFICATION_RISK = with_views(
    union_all(
        f"""SELECT '{grouping_name}' AS attributes, CAST(coalesce(sum(n), 0) AS BIGINT) AS customers,
                count(*) AS group_count, count(*) FILTER (n = 1) AS unique_customers,
                CAST(coalesce(sum(n) FILTER (n < 5), 0) AS BIGINT) AS exposed_customers,
                min(n) AS smallest_group
            FROM (SELECT count(*) AS n FROM typed_customer GROUP BY {columns})"""
        for grouping_name, columns in {
            "state_year": "state, year(dob)",
            "city_year": "state, city, year(dob)",
            "city_dob": "state, city, dob",
        }.items()
    )
)


def _normalise_id_sql(expr: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate({trim(expr)}, '{letters}', '{letters.upper()}')"


_CUSTOMER_ACTIVITY = union_all(
    f"SELECT {_normalise_id_sql('customer_id')} AS customer, received_at FROM {feed}"
    for feed, columns in TEXT_COLUMNS.items()
    if "customer_id" in columns
)
_STORED_ROWS = {
    **{f"{feed}_with_ts": feed for feed in TEXT_COLUMNS},
    **{
        table: table
        for table in (f"silver_{f.removesuffix('_staging')}" for f in TEXT_COLUMNS)
    },
    "gold_customer_policy_claim": "gold_claims",
    "gold_customer_policy_summary": "gold_summary",
}
_ERASURE_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(customer) AS erased_rows,
        count(DISTINCT customer) AS erased_customers, rows_before - erased_rows AS rows_after
    FROM {view} LEFT JOIN due
        ON customer = {_normalise_id_sql("''" if "claims" in table else "customer_id")}"""
    for table, view in _STORED_ROWS.items()
)
CUSTOMER_ERASURE = with_views(f"""
    WITH due AS (
        SELECT customer FROM ({_CUSTOMER_ACTIVITY}) WHERE customer <> '' GROUP BY customer
        HAVING count(*) = count(*) FILTER (epoch(received_at) < epoch(DATE '2023-01-01')))
    FROM ({_ERASURE_COUNTS})""")
