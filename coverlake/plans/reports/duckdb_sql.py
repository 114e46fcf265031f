"""DuckDB reference queries that define the expected output of each report."""

from coverlake.plans.duckdb_views import DECISION_ORDER, latest, with_views
from coverlake.plans.incremental.duckdb_sql import CUSTOMER_VERSIONS, versions

CUSTOMER_OVERVIEW = with_views("""
    WITH held AS (SELECT h.customer_id, policy_id, premium, coverage_amount
        FROM holdings h JOIN last_policy USING (policy_id))
    SELECT * FROM (
        SELECT customer_id, name, state, count(policy_id) AS policies,
            coalesce(sum(premium), 0) AS total_premium,
            coalesce(sum(coverage_amount), 0) AS total_coverage
        FROM typed_customer LEFT JOIN held USING (customer_id) GROUP BY ALL)
    JOIN (
        SELECT customer_id, count(claim_id) AS claims,
            count(*) FILTER (investigation_required) AS investigated_claims,
            coalesce(sum(claim_amount), 0) AS total_claimed, max(date) AS last_claim_date
        FROM typed_customer LEFT JOIN held USING (customer_id)
        LEFT JOIN last_claim USING (policy_id) GROUP BY ALL) USING (customer_id)""")

PREMIUM_CLAIMS_ROLLUP = with_views("""
    SELECT ['type_state', 'type', '', 'all'][grouping(policy_type, state) + 1] AS level,
        policy_type, state, count(*) AS policies, CAST(coalesce(sum(n), 0) AS BIGINT) AS claims,
        coalesce(sum(premium), 0) AS total_premium, coalesce(sum(claimed), 0) AS total_claimed,
        CASE WHEN total_premium > 0 THEN total_claimed / total_premium END AS claims_to_premium
    FROM last_policy LEFT JOIN typed_customer USING (customer_id)
    LEFT JOIN (SELECT policy_id, count(*) AS n, sum(claim_amount) AS claimed FROM last_claim
        WHERE status IS DISTINCT FROM 'Rejected' GROUP BY policy_id) USING (policy_id)
    GROUP BY ROLLUP (policy_type, state) HAVING count(*) > 0""")

APPROVAL_BY_CREDIT_BAND = with_views(
    """
    SELECT policy_type,
        CASE WHEN credit_score BETWEEN 300 AND 900 THEN credit_score // 100 * 100 END
            AS credit_band,
        count(*) AS decisions, count(*) FILTER (approval_status = 'Approved') AS approved,
        count(*) FILTER (approval_status = 'Rejected') AS rejected,
        decisions - approved - rejected AS undecided,
        approved / nullif(approved + rejected, 0) AS approval_rate,
        avg(risk_score) AS mean_risk_score
    FROM gold_summary WHERE approval_status IS NOT NULL GROUP BY policy_type, credit_band"""
)

_TERMS = """terms AS (
    SELECT customer_id, policy_id, start_date, end_date,
        coalesce(end_date, DATE '20000-01-01') AS last_day
    FROM silver_customer_policy_relation WHERE last_day >= start_date)"""

COVER_PERIODS = with_views(f"""
    WITH {_TERMS}, openings AS (
        SELECT DISTINCT customer_id, start_date AS period_start FROM terms t WHERE NOT EXISTS (
            SELECT 1 FROM terms e WHERE e.customer_id = t.customer_id
                AND t.start_date - 1 BETWEEN e.start_date AND e.last_day))
    SELECT *, CAST(period_start - 1
        - lag(period_end) OVER (PARTITION BY customer_id ORDER BY period_start) AS INTEGER)
        AS lapse_days
    FROM (
        SELECT t.customer_id, period_start,
            CASE WHEN count(end_date) = count(*) THEN max(end_date) END AS period_end,
            count(*) AS terms, count(DISTINCT policy_id) AS policies
        FROM terms t
        ASOF JOIN openings o ON o.customer_id = t.customer_id AND t.start_date >= o.period_start
        GROUP BY t.customer_id, period_start)""")

MONTHLY_EARNED_PREMIUM = with_views(f"""
    WITH {_TERMS}, days AS (
        SELECT DISTINCT policy_id, unnest(generate_series(greatest(start_date, DATE '2024-01-01'),
            least(last_day, DATE '2025-12-31'), INTERVAL 1 DAY)) AS covered
        FROM terms)
    SELECT CAST(date_trunc('month', covered) AS DATE) AS month, policy_type,
        count(DISTINCT policy_id) AS policies_in_force, count(*) AS covered_days,
        coalesce(sum(premium) / 365, 0) AS earned_premium
    FROM days JOIN last_policy USING (policy_id) GROUP BY ALL""")

CLAIMS_OUTSIDE_COVER = with_views(
    f"""
    WITH {_TERMS}
    SELECT claim_id, policy_id, date, claim_amount,
        CASE WHEN count(start_date) = 0 THEN 'no_term'
            WHEN min(start_date) > date THEN 'before_cover'
            WHEN max(last_day) < date THEN 'after_cover' ELSE 'in_gap' END AS reason,
        CAST(min(greatest(start_date - date, date - last_day)) AS INTEGER) AS days_outside
    FROM last_claim LEFT JOIN terms USING (policy_id) WHERE date IS NOT NULL
    GROUP BY claim_id, policy_id, date, claim_amount HAVING coalesce(days_outside, 1) > 0"""
)

_UNDERWRITING_CANDIDATES = """(
    SELECT claim_id, k.policy_id, date, u.src_transaction_date, u.received_at, risk_score,
        approval_status
    FROM last_claim k
    LEFT JOIN silver_underwriting u ON u.policy_id = k.policy_id
        AND u.src_transaction_date <= date)"""
CLAIM_UNDERWRITING_ASOF = with_views(f"""
    SELECT claim_id, policy_id, date, src_transaction_date AS decision_date, risk_score,
        approval_status, CAST(date - src_transaction_date AS INTEGER) AS decision_age_days
    FROM ({latest(_UNDERWRITING_CANDIDATES, "claim_id", DECISION_ORDER)})""")

_KNOWN_VERSIONS = """(
    SELECT q.*, v.src_transaction_date, v.claim_amount FROM quarters q LEFT JOIN versions v
    ON v.claim_id = q.claim_id
        AND date_diff('quarter', loss_quarter, v.src_transaction_date) <= n)"""
CLAIM_DEVELOPMENT_TRIANGLE = with_views(f"""
    WITH versions AS (
        SELECT * FROM claim_versions WHERE date IS NOT NULL AND src_transaction_date IS NOT NULL),
    quarters AS (
        SELECT *, unnest(range(date_diff('quarter', loss_quarter, DATE '2026-01-01'))) AS n
        FROM (SELECT claim_id, CAST(date_trunc('quarter', min(date)) AS DATE) AS loss_quarter
            FROM versions GROUP BY claim_id))
    SELECT loss_quarter, CAST(n AS INTEGER) AS development,
        count(src_transaction_date) AS reported_claims,
        coalesce(sum(claim_amount), 0) AS reported_amount
    FROM ({latest(_KNOWN_VERSIONS, "claim_id, n", "src_transaction_date, claim_amount")})
    GROUP BY ALL""")

COVERAGE_EXHAUSTION = with_views(
    """
    SELECT * FROM (
        SELECT policy_id, CAST(year(date) AS INTEGER) AS loss_year, coverage_amount, claim_id, date,
            row_number() OVER in_order AS claim_position,
            round(sum(claim_amount) OVER in_order, 2) AS running_total,
            round(sum(claim_amount) OVER (PARTITION BY policy_id, year(date)), 2) AS year_total
        FROM last_claim k JOIN last_policy USING (policy_id)
        WHERE date IS NOT NULL AND claim_amount > 0 AND coverage_amount > 0
            AND k.status IS DISTINCT FROM 'Rejected'
        WINDOW in_order AS (PARTITION BY policy_id, year(date) ORDER BY date, claim_id))
    WHERE running_total > coverage_amount
    QUALIFY claim_position = min(claim_position) OVER (PARTITION BY policy_id, loss_year)"""
)

DUPLICATE_CLAIM_SUSPECTS = with_views("""
    SELECT k.claim_id, policy_id, k.date, claim_amount, count(*) AS earlier_matches,
        last(e.claim_id ORDER BY e.date, e.claim_id) AS previous_claim_id,
        CAST(min(k.date - e.date) AS INTEGER) AS days_apart
    FROM last_claim k JOIN last_claim e USING (policy_id, claim_amount)
    WHERE claim_amount > 0
        AND (k.date - e.date BETWEEN 1 AND 7 OR (k.date = e.date AND e.claim_id < k.claim_id))
    GROUP BY ALL""")

CLAIM_STATUS_TRANSITIONS = with_views("""
    WITH stays AS (
        SELECT * FROM claim_versions WHERE src_transaction_date IS NOT NULL AND status <> ''
        QUALIFY status IS DISTINCT FROM lag(status) OVER (
            PARTITION BY claim_id ORDER BY src_transaction_date, received_at NULLS FIRST, status))
    SELECT from_status, to_status, count(*) AS moves, count(DISTINCT claim_id) AS claims,
        avg(days) AS mean_days, CAST(max(days) AS INTEGER) AS max_days
    FROM (
        SELECT claim_id, status AS from_status, lead(status) OVER in_order AS to_status,
            lead(src_transaction_date) OVER in_order - src_transaction_date AS days
        FROM stays WINDOW in_order AS (
            PARTITION BY claim_id ORDER BY src_transaction_date, received_at NULLS FIRST, status))
    WHERE to_status IS NOT NULL GROUP BY ALL""")

CLAIMS_AUDIT_SAMPLE = with_views("""
    SELECT claim_id, policy_type, claim_amount,
        count(*) OVER (PARTITION BY policy_type) AS stratum_claims,
        stratum_claims / ((stratum_claims + 99) // 100) AS weight
    FROM last_claim LEFT JOIN last_policy USING (policy_id)
    QUALIFY row_number() OVER (PARTITION BY policy_type ORDER BY sha256('audit-1:' || claim_id))
        <= (stratum_claims + 99) // 100""")

CLAIM_RESERVE_ESTIMATES = f"""
    WITH triangle AS ({CLAIM_DEVELOPMENT_TRIANGLE}),
    cells AS (
        SELECT loss_quarter, development, unnest(['claims', 'amount']) AS measure,
            unnest([CAST(reported_claims AS DOUBLE), reported_amount]) AS reported
        FROM triangle),
    steps AS (
        SELECT a.measure, a.development, sum(b.reported) / sum(a.reported) AS growth
        FROM cells a JOIN cells b ON b.measure = a.measure AND b.loss_quarter = a.loss_quarter
            AND b.development = a.development + 1
        GROUP BY ALL HAVING sum(a.reported) > 0 AND sum(b.reported) > 0)
    SELECT *, reported * factor AS ultimate, reported * (factor - 1) AS outstanding
    FROM (
        SELECT loss_quarter, measure, development, reported, (
            SELECT coalesce(product(growth), 1) FROM steps s
            WHERE s.measure = c.measure AND s.development >= c.development) AS factor
        FROM ({latest("cells", "loss_quarter, measure", "development")}) c)"""

POLICY_RENEWAL_RATES = with_views("""
    WITH terms AS (
        SELECT policy_id, start_date, coalesce(end_date, DATE 'infinity') AS end_date
        FROM silver_customer_policy_relation WHERE end_date IS NULL OR end_date >= start_date),
    expiries AS (
        SELECT DISTINCT policy_id, end_date, EXISTS (
            FROM terms n WHERE n.policy_id = t.policy_id AND n.end_date > t.end_date
                AND n.start_date <= t.end_date + 30) AS renewed
        FROM terms t WHERE end_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-01' AND NOT EXISTS (
            FROM terms r WHERE r.policy_id = t.policy_id AND r.end_date > t.end_date
                AND (r.start_date <= t.start_date OR r.start_date < t.end_date - 30)))
    SELECT CAST(date_trunc('month', end_date) AS DATE) AS month, policy_type, count(*) AS expiries,
        count(*) FILTER (renewed) AS renewals, avg(CAST(renewed AS INTEGER)) AS renewal_rate,
        coalesce(sum(premium) FILTER (NOT renewed), 0) AS lost_premium
    FROM expiries JOIN last_policy USING (policy_id) GROUP BY ALL""")

_POLICY_VERSIONS = versions(
    "silver_policies",
    "policy_id",
    "customer_id, policy_type, premium, coverage_amount, status",
)
CLAIMS_STAR_SCHEMA = with_views(f"""
    SELECT claim_id, k.policy_id, date, claim_amount, p.version AS policy_version, p.customer_id,
        policy_type, coverage_amount, p.status AS policy_status, c.version AS customer_version,
        state, risk_profile
    FROM last_claim k
    LEFT JOIN ({_POLICY_VERSIONS}) p ON p.policy_id = k.policy_id
        AND date >= if(p.version = 1, DATE '-infinity', p.valid_from)
        AND date < coalesce(p.valid_to, DATE 'infinity')
    LEFT JOIN ({CUSTOMER_VERSIONS}) c ON c.customer_id = p.customer_id
        AND date >= if(c.version = 1, DATE '-infinity', c.valid_from)
        AND date < coalesce(c.valid_to, DATE 'infinity')""")
