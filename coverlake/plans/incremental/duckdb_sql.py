"""DuckDB reference queries for the incremental jobs, computed over all loads at once."""

from coverlake.plans.duckdb_views import latest, with_views, received_before

CLAIMS_UPSERT = with_views("SELECT * FROM last_claim")

CLAIMS_MONTH_BACKFILL = with_views(f"""
    SELECT CAST(date_trunc('month', date) AS DATE) AS claim_month, count(*) AS stored_rows,
        count(*) FILTER (NOT {received_before("2025-12-01")}) AS late_rows,
        coalesce(sum(claim_amount), 0) AS total_amount, late_rows > 0 AS touched
    FROM silver_claims GROUP BY claim_month""")


def versions(table: str, key: str, tracked_columns: str) -> str:
    dated_rows = f"(FROM {table} WHERE src_transaction_date IS NOT NULL)"
    daily_snapshots = latest(
        dated_rows, f"{key}, src_transaction_date", f"received_at, {tracked_columns}"
    )
    return f"""
        SELECT {key}, CAST(row_number() OVER by_day AS INTEGER) AS version, {tracked_columns},
            src_transaction_date AS valid_from, lead(src_transaction_date) OVER by_day AS valid_to,
            valid_to IS NULL AS is_current
        FROM (
            SELECT * FROM ({daily_snapshots})
            QUALIFY row({tracked_columns}) IS DISTINCT FROM
                lag(row({tracked_columns})) OVER (PARTITION BY {key} ORDER BY src_transaction_date))
        WINDOW by_day AS (PARTITION BY {key} ORDER BY src_transaction_date)"""


CUSTOMER_VERSIONS = versions(
    "silver_customer",
    "customer_id",
    "name, door_no, street, city, state, country, credit_score, risk_profile",
)
CUSTOMER_HISTORY = with_views(CUSTOMER_VERSIONS)

_ACTIVE_POLICIES = "SELECT * FROM last_policy WHERE status = 'Active'"
_CHANGED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in ("customer_id", "policy_type", "premium", "coverage_amount")
)
POLICY_SNAPSHOT_DIFF = f"""
    SELECT coalesce(o.policy_id, n.policy_id) AS policy_id,
        CASE WHEN o.policy_id IS NULL THEN 'added' WHEN n.policy_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
        CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS_SQL}) END AS changed_columns,
        o.premium AS old_premium, n.premium AS new_premium
    FROM ({with_views(_ACTIVE_POLICIES, received_before("2025-07-01"))}) o
    FULL JOIN ({with_views(_ACTIVE_POLICIES)}) n ON n.policy_id = o.policy_id
    WHERE concat_ws(',', {_CHANGED_COLUMNS_SQL}) <> ''"""

_SUMMARY = "SELECT * FROM gold_summary"
GOLD_SUMMARY_INCREMENTAL = f"""
    SELECT n.*, CASE WHEN o.customer_id IS NULL THEN 'inserted'
        WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'kept' END AS change
    FROM ({with_views(_SUMMARY)}) n
    LEFT JOIN ({with_views(_SUMMARY, received_before("2025-12-01"))}) o
        ON o.customer_id = n.customer_id AND o.policy_id IS NOT DISTINCT FROM n.policy_id"""
