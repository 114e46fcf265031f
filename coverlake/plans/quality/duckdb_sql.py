"""DuckDB SQL equivalents of the data quality jobs."""

from coverlake.plans.duckdb_views import (
    parse_strict_integer,
    day,
    flag,
    parse_integer,
    money,
    money_with_units,
    number,
    with_views,
    score,
    trim,
    union_all,
    trim_whitespace,
    to_utc_date,
)
from coverlake.schemas import TEXT_COLUMNS

_TRANSACTION_DATE_SQL = day("src_transaction_date")
_TRIMMED_TRANSACTION_DATE_SQL = day(trim("src_transaction_date"))

CREDIT_SCORE_NULL_ALERT = with_views(
    union_all(
        f"""SELECT '{layer}' AS layer, count(*) AS total_rows,
            count(*) - count({parse_integer("c.credit_score")}) AS missing_rows,
            missing_rows / nullif(total_rows, 0) AS missing_share,
            coalesce(missing_share > 0.05, false) AS alert FROM {from_clause}"""
        for layer, from_clause in {
            "staging": "customer_staging c",
            "silver": "silver_customer c",
            "gold": "gold_summary JOIN last_customer c USING (customer_id)",
        }.items()
    )
)

HEAVY_CLAIMANTS = with_views(
    """
    SELECT customer_id, count(DISTINCT claim_id) AS claims,
        count(DISTINCT policy_id) AS claimed_policies, max(date) AS last_claim_date
    FROM holdings JOIN silver_claims USING (policy_id) GROUP BY customer_id HAVING claims > 3"""
)

_DAILY_LOAD_COUNTS = union_all(
    f"""SELECT '{feed}' AS table_name, {to_utc_date("received_at")} AS load_day, count(*) AS loaded_rows
        FROM {feed} WHERE received_at IS NOT NULL GROUP BY load_day"""
    for feed in TEXT_COLUMNS
)
LOAD_VOLUME_ALERT = f"""
    WITH loads AS ({_DAILY_LOAD_COUNTS})
    SELECT *, loaded_rows / (nullif(prior_rows, 0) / 28) AS ratio,
        prior_rows > 0 AND 28 * loaded_rows > 3 * prior_rows AS alert
    FROM (
        SELECT *, (SELECT CAST(coalesce(sum(loaded_rows), 0) AS BIGINT) FROM loads p
            WHERE p.table_name = l.table_name AND l.load_day - p.load_day BETWEEN 1 AND 28)
            AS prior_rows
        FROM loads l)"""

LATE_ARRIVAL_REPORT = union_all(
    f"""SELECT '{feed}' AS table_name, load_month, count(*) AS dated_rows,
            count(*) FILTER (delay > 3) AS late_rows,
            list_sort(list(delay))[(count(*) + 1) // 2] AS median_days,
            list_sort(list(delay))[(95 * count(*) + 99) // 100] AS p95_days, max(delay) AS max_days
        FROM (SELECT CAST(date_trunc('month', {to_utc_date("received_at")}) AS DATE) AS load_month,
            CAST({to_utc_date("received_at")} - {_TRIMMED_TRANSACTION_DATE_SQL} AS INTEGER) AS delay FROM {feed})
        WHERE delay IS NOT NULL GROUP BY load_month"""
    for feed in TEXT_COLUMNS
    if feed != "customer_identity_staging"
)


def _not_null_rules(column_names: str) -> dict[str, str]:
    return {name: f"{name} IS NOT NULL" for name in column_names.split()}


_RULES = {
    "customer_staging": {
        **_not_null_rules("customer_id name dob credit_score risk_profile"),
        "age": f"{parse_integer('age')} > 0",
        "src_transaction_date": f"{_TRANSACTION_DATE_SQL} >= DATE '2020-01-01'",
    },
    "customer_identity_staging": _not_null_rules(
        "customer_id aadhaar_number dl_number"
    ),
    "customer_policy_relation_staging": {
        **_not_null_rules("customer_id policy_id"),
        "start_date": f"{day(trim('start_date'))} IS NOT NULL",
        "src_transaction_date": f"{_TRIMMED_TRANSACTION_DATE_SQL} >= DATE '2024-01-01'",
    },
    "policies_staging": _not_null_rules("policy_id customer_id policy_type"),
    "claims_staging": _not_null_rules("policy_id"),
    "underwriting_staging": {
        **_not_null_rules("customer_id policy_id approval_status"),
        "risk_score": f"{score('risk_score')} > 0",
        "src_transaction_date": f"{_TRANSACTION_DATE_SQL} IS NOT NULL",
    },
    "insurance_dataset_staging": {
        "age": f"{parse_integer('age')} > 0",
        "credit_score": f"{parse_integer('credit_score')} BETWEEN 300 AND 900",
        "claims_history": f"{parse_integer('claims_history')} >= 0",
    },
}


def _failed_rules_sql(rules: dict[str, str]) -> str:
    case_exprs = [
        f"CASE WHEN {rule} THEN [] ELSE ['{name}'] END" for name, rule in rules.items()
    ]
    return " || ".join(case_exprs)


QUALITY_RULE_COUNTS = union_all(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, count(*) AS rows_before,
            count(*) FILTER (len(failed) = 0) AS rows_after,
            count(*) FILTER (list_contains(failed, '{name}')) AS failed_rows,
            count(*) FILTER (failed = ['{name}']) AS only_failure_rows
        FROM (SELECT {_failed_rules_sql(rules)} AS failed FROM {feed})"""
    for feed, rules in _RULES.items()
    for name in rules
)

CUSTOMER_QUARANTINE = f"""
    SELECT *, concat_ws(',',
        CASE WHEN {_TRANSACTION_DATE_SQL} IS NULL THEN 'bad_date' END,
        CASE WHEN {_TRANSACTION_DATE_SQL} < DATE '2020-01-01' THEN 'before_cutoff' END,
        CASE WHEN customer_id IS NULL THEN 'no_customer_id' END,
        CASE WHEN name IS NULL THEN 'no_name' END,
        CASE WHEN dob IS NULL THEN 'no_dob' END,
        CASE WHEN coalesce({parse_integer("age")}, 0) <= 0 THEN 'bad_age' END,
        CASE WHEN credit_score IS NULL THEN 'no_credit_score' END,
        CASE WHEN risk_profile IS NULL THEN 'no_risk_profile' END) AS reasons
    FROM customer_staging WHERE reasons <> ''"""

CUSTOMER_DEFAULT_RULES = f"""
    SELECT customer_id, coalesce(score, 650) AS credit_score, if(years > 0, years, 0) AS age,
        if(history < 0, 0, history) AS claims_history,
        concat_ws(',', CASE WHEN score IS NULL THEN 'credit_score' END,
            CASE WHEN years IS NULL OR years < 0 THEN 'age' END,
            CASE WHEN history < 0 THEN 'claims_history' END) AS repaired
    FROM (
        SELECT customer_id, {parse_integer("credit_score")} AS score, {parse_integer("age")} AS years,
            {parse_integer("claims_history")} AS history
        FROM customer_staging WHERE customer_id IS NOT NULL)"""

CUTOFF_IMPACT = union_all(
    f"""SELECT '{feed}' AS table_name, DATE '{cutoff}' AS cutoff,
            count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS old_rows,
            count(*) - count(kept) AS undated_rows,
            count(DISTINCT key) - count(DISTINCT key) FILTER (kept) AS lost_keys
        FROM (SELECT {key} AS key, {transaction_date} >= DATE '{cutoff}' AS kept FROM {feed})"""
    for feed, key, transaction_date, cutoff in [
        ("customer_staging", "customer_id", _TRANSACTION_DATE_SQL, "2020-01-01"),
        (
            "customer_policy_relation_staging",
            trim("policy_id"),
            _TRIMMED_TRANSACTION_DATE_SQL,
            "2024-01-01",
        ),
        ("claims_staging", "claim_id", _TRANSACTION_DATE_SQL, "2024-01-01"),
        ("policies_staging", "policy_id", _TRANSACTION_DATE_SQL, "2000-01-01"),
        (
            "insurance_dataset_staging",
            trim("customer_id"),
            _TRIMMED_TRANSACTION_DATE_SQL,
            "2025-12-28",
        ),
    ]
)

PARSE_FAILURE_SHAPES = union_all(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name,
            regexp_replace(regexp_replace({name}, '[a-zA-Z]+', 'a', 'g'), '[0-9]+', '9', 'g')
                AS shape,
            count(*) AS failed_rows, min({name}) AS example
        FROM {feed} WHERE {name} IS NOT NULL AND {parse(name)} IS NULL GROUP BY shape"""
    for feed, name, parse in [
        ("claims_staging", "claim_amount", money),
        ("claims_staging", "date", day),
        ("claims_staging", "investigation_required", flag),
        ("claims_staging", "src_transaction_date", day),
        ("policies_staging", "premium", money_with_units),
        ("policies_staging", "coverage_amount", money_with_units),
        ("policies_staging", "src_transaction_date", day),
    ]
)

STAGING_TYPE_INFERENCE = union_all(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, count(v) AS filled_values,
            count({parse_strict_integer("v")}) AS int_values,
            count({parse_strict_integer("v", "BIGINT")}) AS bigint_values,
            count({number("v")}) AS double_values, count({day("v")}) AS date_values,
            CASE WHEN filled_values = 0 THEN 'string'
                WHEN int_values >= 0.95 * filled_values THEN 'int'
                WHEN bigint_values >= 0.95 * filled_values THEN 'bigint'
                WHEN double_values >= 0.95 * filled_values THEN 'double'
                WHEN date_values >= 0.95 * filled_values THEN 'date'
                ELSE 'string' END AS inferred_type
        FROM (SELECT nullif({trim(name)}, '') AS v FROM {feed})"""
    for feed, column_names in TEXT_COLUMNS.items()
    for name in column_names
)

STAGING_COLUMN_PROFILE = union_all(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
            count(*) - count(v) AS null_values, count(*) FILTER ({trim("v")} = '') AS blank_values,
            count(*) FILTER ({trim("v")} <> '' AND (v LIKE ' %' OR v LIKE '% ')) AS padded_values,
            count(DISTINCT v) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows,
            CAST(min(length(v)) AS INTEGER) AS min_length,
            CAST(max(length(v)) AS INTEGER) AS max_length
        FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS copies FROM {feed})"""
    for feed, column_names in TEXT_COLUMNS.items()
    for name in column_names
)

DUPLICATE_KEY_REPORT = union_all(
    f"""SELECT '{feed}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
            CAST(coalesce(sum(n) FILTER (NOT keyed), 0) AS BIGINT) AS null_key_rows,
            count(*) FILTER (keyed) AS distinct_keys,
            count(*) FILTER (keyed AND n > 1) AS repeated_keys,
            count(*) FILTER (keyed AND kinds > 1) AS conflicting_keys,
            coalesce(max(n) FILTER (keyed), 0) AS max_rows
        FROM (
            SELECT {keys.replace(",", " ||")} IS NOT NULL AS keyed, count(*) AS n,
                count(DISTINCT [{", ".join(TEXT_COLUMNS[feed])}]) AS kinds
            FROM {feed} GROUP BY {keys})"""
    for feed, keys in {
        "customer_staging": "customer_id",
        "customer_identity_staging": "customer_id",
        "customer_policy_relation_staging": "customer_id, policy_id, start_date",
        "policies_staging": "policy_id",
        "claims_staging": "claim_id",
        "underwriting_staging": "customer_id, policy_id",
        "insurance_dataset_staging": "customer_id",
    }.items()
)

ORPHAN_KEYS = with_views(
    union_all(
        f"""SELECT 'silver_{child}' AS child_table, '{key}' AS key_column, {key} AS key_value,
                count(*) AS child_rows,
                if({key} IN (SELECT {key} FROM {parent}_staging), 'filtered', 'unknown') AS cause
            FROM silver_{child}
            WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM silver_{parent})
            GROUP BY {key}"""
        for key, parent, children in [
            ("customer_id", "customer", "customer_identity policies insurance_dataset"),
            ("policy_id", "policies", "claims"),
        ]
        for child in [*children.split(), "customer_policy_relation", "underwriting"]
    )
)


def _left_join_fanout_sql(table: str, condition: str) -> str:
    return f"greatest((SELECT count(*) FROM {table} x WHERE {condition}), 1)"


_SAME_CUSTOMER = "x.customer_id = r.customer_id"
_SAME_POLICY = "x.policy_id = r.policy_id"
GOLD_JOIN_FANOUT = with_views(
    f"""
    SELECT customer_id, relation_rows, try_cast(joined AS BIGINT) AS joined_rows, gold_rows,
        joined / gold_rows AS fanout
    FROM (
        SELECT r.customer_id, coalesce(terms, 0) AS relation_rows,
            coalesce(weight, 1) * {_left_join_fanout_sql("silver_customer", _SAME_CUSTOMER)}
                * {_left_join_fanout_sql("silver_customer_identity", _SAME_CUSTOMER)}
                * {_left_join_fanout_sql("silver_insurance_dataset", _SAME_CUSTOMER)} AS joined,
            {_left_join_fanout_sql("gold_claims", _SAME_CUSTOMER)} AS gold_rows
        FROM last_customer r LEFT JOIN (
            SELECT customer_id, count(*) AS terms,
                sum({_left_join_fanout_sql("silver_policies", _SAME_POLICY)}
                    * {_left_join_fanout_sql("silver_claims", _SAME_POLICY)}
                    * {_left_join_fanout_sql("silver_underwriting", f"{_SAME_POLICY} AND {_SAME_CUSTOMER}")}
                ) AS weight
            FROM silver_customer_policy_relation r GROUP BY customer_id) USING (customer_id))"""
)

CLAIM_AMOUNT_RECONCILIATION = with_views("""
    SELECT CASE WHEN policy_id IS NULL THEN 'no_policy_id'
            WHEN policy_id NOT IN (SELECT policy_id FROM holdings) THEN 'no_relation'
            WHEN policy_id NOT IN (
                SELECT policy_id FROM holdings JOIN last_customer USING (customer_id))
                THEN 'no_customer'
            WHEN claim_id IS NOT NULL AND place > 1 THEN 'superseded' ELSE 'in_gold' END AS fate,
        count(*) AS staged_rows, count(*) - count(claim_amount) AS no_amount_rows,
        coalesce(sum(claim_amount), 0) AS total_amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY policy_id, claim_id
            ORDER BY src_transaction_date DESC NULLS LAST, claim_amount DESC NULLS LAST) AS place
        FROM parsed_claims)
    GROUP BY fate""")

POLICY_CONTROL_EXCEPTIONS = with_views("""
    SELECT p.policy_id, p.customer_id, count(h.customer_id) AS holders,
        coalesce(bool_or(h.customer_id = p.customer_id), false) AS owner_is_holder,
        u.approval_status
    FROM last_policy p
    LEFT JOIN holdings h ON h.policy_id = p.policy_id
    LEFT JOIN last_decision u ON u.policy_id = p.policy_id AND u.customer_id = p.customer_id
    WHERE p.status = 'Active' GROUP BY p.policy_id, p.customer_id, u.approval_status
    HAVING NOT owner_is_holder OR u.approval_status IS DISTINCT FROM 'Approved'""")

CUSTOMER_SOURCE_CONFLICTS = with_views(
    union_all(
        f"""SELECT customer_id, '{name}' AS attribute, CAST(c.{name} AS VARCHAR) AS customer_value,
                CAST(d.{name} AS VARCHAR) AS dataset_value
            FROM typed_customer c JOIN last_dataset d USING (customer_id)
            WHERE lower(customer_value) IS DISTINCT FROM lower(dataset_value)"""
        for name in "name dob city state credit_score risk_profile claims_history".split()
    )
)

_NORMALISED_MONEY_SQL = trim_whitespace(
    "replace(replace(lower(staged_text), ',', ''), '-$', '-')"
)
_CURRENCY_PATTERN = r"(\$|usd|rs\.?|inr|₹)"
_MAGNITUDE_PATTERN = "(k|thousand|lakhs?|million|m|crores?)"
POLICY_MONEY_MISREADINGS = rf"""
    WITH parts AS (
        SELECT policy_id, column_name, staged_text,
            regexp_replace({_NORMALISED_MONEY_SQL}, '^{_CURRENCY_PATTERN} ?', '') AS unmarked,
            regexp_replace(unmarked, '( ?{_CURRENCY_PATTERN})? ?(/yr|/year|p\.a\.|/quarter|/mo|/month)?$', '')
                AS sized,
            regexp_replace(sized, ' ?{_MAGNITUDE_PATTERN}$', '') AS digits,
            CASE left(regexp_extract(sized, '{_MAGNITUDE_PATTERN}$'), 1) WHEN 'k' THEN 1e3 WHEN 't' THEN 1e3
                WHEN 'l' THEN 1e5 WHEN 'm' THEN 1e6 WHEN 'c' THEN 1e7 ELSE 1 END AS multiplier,
            CASE WHEN unmarked LIKE '%/mo%' THEN 12 WHEN unmarked LIKE '%/quarter' THEN 4 ELSE 1 END
                AS payments
        FROM (UNPIVOT policies_staging ON premium, coverage_amount
            INTO NAME column_name VALUE staged_text)
        WHERE policy_id || customer_id || policy_type IS NOT NULL
            AND regexp_matches(staged_text, '[0-9]'))
    SELECT *, count(*) AS silver_rows FROM (
        SELECT policy_id, column_name, staged_text,
            {money_with_units("staged_text")} AS silver_value,
            list_filter([{number("digits")} * multiplier * payments], lambda x: isfinite(x))[1]
                AS meant_value,
            CASE WHEN meant_value IS NULL THEN 'unknown_unit'
                WHEN silver_value IS NULL THEN 'unread'
                WHEN payments > 1 THEN 'period' WHEN multiplier > 1 THEN 'multiplier'
                WHEN digits LIKE '%e%' THEN 'exponent' ELSE 'currency_mark' END AS cause
        FROM parts)
    WHERE meant_value IS NULL OR silver_value IS DISTINCT FROM meant_value GROUP BY ALL"""


def _normalise_key_sql(expr: str) -> str:
    whitespace_collapsed = rf"regexp_replace({expr}, '[\s\pZ]+', ' ', 'g')"
    return f"nullif(upper({trim(whitespace_collapsed)}), '')"


_PARENT_IDS = with_views("""
    SELECT 'customer_id' AS key_column, customer_id AS id FROM silver_customer
    UNION SELECT 'policy_id', policy_id FROM silver_policies""")
ORPHAN_KEY_REPAIRS = f"""
    SELECT o.key_column, key_value, min(id) AS repaired_value, child_rows
    FROM (
        SELECT key_column, key_value, CAST(sum(child_rows) AS BIGINT) AS child_rows
        FROM ({ORPHAN_KEYS}) GROUP BY ALL) o
    JOIN ({_PARENT_IDS}) p ON p.key_column = o.key_column AND {_normalise_key_sql("id")} = {_normalise_key_sql("key_value")}
    GROUP BY ALL HAVING count(*) = 1"""

CUSTOMER_AGE_MISMATCHES = with_views("""
    SELECT customer_id, dob, src_transaction_date, age,
        CAST(year(src_transaction_date) - year(dob)
            - if(strftime(src_transaction_date, '%m%d') < strftime(dob, '%m%d'), 1, 0) AS INTEGER)
            AS age_by_birth_date,
        CASE WHEN dob = DATE '1900-01-01' THEN 'placeholder_birth_date'
            WHEN dob > src_transaction_date THEN 'not_yet_born' ELSE 'age_differs' END AS cause
    FROM typed_customer WHERE abs(CAST(age AS BIGINT) - age_by_birth_date) > 1""")
