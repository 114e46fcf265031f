"""DuckDB SQL for the expected output of the streaming jobs once all input is processed."""

from coverlake.plans.duckdb_views import parse_integer, with_views, to_utc_date

STREAM_RELATION_DEDUPE = with_views(
    "SELECT * EXCLUDE (received_at) FROM silver_customer_policy_relation"
)

STREAM_CLAIMS_ENRICHED = with_views("""
    SELECT k.*, p.customer_id, policy_type, coverage_amount, state, risk_profile,
        claim_amount > coverage_amount AS over_coverage
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM claim_versions) k
    LEFT JOIN last_policy p ON p.policy_id = k.policy_id
    LEFT JOIN typed_customer c ON c.customer_id = p.customer_id""")

STREAM_DAILY_CLAIM_TOTALS = with_views("""
    SELECT date, count(*) AS claims,
        count(*) FILTER (investigation_required) AS investigated_claims,
        coalesce(sum(claim_amount), 0) AS total_amount
    FROM last_claim WHERE src_transaction_date >= DATE '2024-01-01' GROUP BY date""")

STREAM_HEAVY_CLAIMANTS = with_views("""
    SELECT customer_id, count(*) AS claims,
        list(reported_on ORDER BY reported_on NULLS LAST)[4] AS fourth_report_date
    FROM (
        SELECT customer_id, claim_id, min(k.src_transaction_date) AS reported_on
        FROM holdings JOIN claim_versions k USING (policy_id) GROUP BY ALL)
    GROUP BY customer_id HAVING claims > 3""")

STREAM_CREDIT_NULL_ALERT = f"""
    SELECT window_start, window_start + 28 AS window_end, count(*) AS total_rows,
        count(*) - count({parse_integer("credit_score")}) AS missing_rows,
        missing_rows / total_rows AS missing_share, missing_share > 0.05 AS alert
    FROM (
        SELECT credit_score,
            {to_utc_date("received_at")} - CAST(unnest(range(28)) AS INTEGER) AS window_start
        FROM customer_staging)
    WHERE (window_start - DATE '1970-01-01') % 7 = 0 GROUP BY window_start"""

STREAM_POLICY_UNDERWRITING_MATCH = with_views("""
    SELECT DISTINCT p.policy_id, p.customer_id, p.src_transaction_date AS policy_date,
        u.src_transaction_date AS decision_date, risk_score, approval_status,
        CAST(decision_date - policy_date AS INTEGER) AS wait_days
    FROM silver_policies p
    LEFT JOIN silver_underwriting u ON u.policy_id = p.policy_id AND u.customer_id = p.customer_id
        AND u.src_transaction_date - p.src_transaction_date BETWEEN 0 AND 30
    WHERE p.src_transaction_date IS NOT NULL""")
