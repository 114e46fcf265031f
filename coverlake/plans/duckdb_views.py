"""The silver rules and latest versions in DuckDB SQL, shared by the ``duckdb_sql`` modules.

This SQL is written for readability rather than speed, and shares no code with the Spark jobs. It
omits the non-deterministic columns: UUIDs and the run timestamp.
"""

from collections.abc import Iterable

from coverlake.schemas import TEXT_COLUMNS

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Prefix of the placeholder for each missing claim_id that silver would fill with a UUID.
FILLED_ID_PREFIX = "filled:"


def trim(text: str) -> str:
    return f"trim({text}, ' ')"


def day(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END"
    )


def trim_whitespace(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_strict_integer(text: str, sql_type: str = "INTEGER") -> str:
    value = f"try_cast({text} AS {sql_type})"
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN {value} END"


def parse_integer(text: str) -> str:
    return parse_strict_integer(trim_whitespace(text))


def number(text: str, pattern: str = NUMBER_PATTERN) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def score(text: str) -> str:
    return number(text, r"[0-9]+\.?[0-9]*|\.[0-9]+")


def money(text: str, noise: str = "[$,]") -> str:
    return number(trim_whitespace(f"regexp_replace({text}, '{noise}', '', 'g')"))


def money_with_units(text: str) -> str:
    return money(text, "[$,/a-zA-Z]")


def flag(text: str) -> str:
    return (
        f"CASE WHEN {text} IN ('Yes', 'Y', 'True', '1') THEN true "
        f"WHEN {text} IN ('No', 'N', 'False', '0') THEN false END"
    )


def title(text: str) -> str:
    words = f"string_split({trim(text)}, ' ')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || lower(w[2:])), ' ')"


def to_utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def received_before(cutoff_date: str) -> str:
    return (
        f"(received_at IS NULL OR {to_utc_date('received_at')} < DATE '{cutoff_date}')"
    )


def latest(table: str, keys: str, order: str) -> str:
    order_by = ", ".join(f"{name.strip()} DESC NULLS LAST" for name in order.split(","))
    return (
        f"SELECT * FROM {table} "
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"
    )


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def dataset_rows(table: str, leading: str = "") -> str:
    def mask_column(column: str) -> str:
        text = trim(column)
        return (
            f"sha256(left({text}, greatest(length({text}) - 2, 0))) || right({text}, 2)"
        )

    text_cols = (
        "customer_id",
        "name",
        "door_no",
        "street",
        "city",
        "state",
        "country",
        "risk_profile",
    )
    return f"""
        SELECT * FROM (
            SELECT {leading} {", ".join(f"{trim(name)} AS {name}" for name in text_cols)},
                {day(trim("dob"))} AS dob, {parse_integer("age")} AS age,
                {parse_integer("credit_score")} AS credit_score,
                {parse_integer("claims_history")} AS claims_history,
                {day(trim("src_transaction_date"))} AS src_transaction_date,
                {mask_column("dl_number")} AS dl_masked, {mask_column("aadhaar_number")} AS aadhaar_masked
            FROM {table})
        WHERE age > 0 AND credit_score BETWEEN 300 AND 900 AND claims_history >= 0"""


RECENCY_ORDER = "src_transaction_date, received_at"
CUSTOMER_DETAIL_COLUMNS = "age, door_no, street, city, state, country, credit_score, risk_profile, claims_history"
CLAIM_DETAIL_COLUMNS = "claim_amount, date, status, investigation_required"
DECISION_ORDER = f"{RECENCY_ORDER}, risk_score, approval_status"
TRANSACTION_DATE_SQL = f"{day('src_transaction_date')} AS src_transaction_date"

VIEWS = {
    "silver_customer": f"""
        SELECT * REPLACE ({title("name")} AS name, {title("city")} AS city,
                {title("state")} AS state, {title("country")} AS country, {TRANSACTION_DATE_SQL}),
            sha256(concat_ws('||', customer_id, s.name, dob, dl_number, aadhaar_number))
                AS record_hash_id,
            sha256(aadhaar_number) AS masked_aadhaar, sha256(dl_number) AS masked_dl
        FROM loaded_customer_staging s
        WHERE {day("s.src_transaction_date")} >= DATE '2020-01-01' AND {parse_integer("age")} > 0
            AND customer_id || s.name || dob || credit_score || risk_profile IS NOT NULL""",
    "silver_customer_identity": """
        SELECT *, sha256(aadhaar_number) AS masked_aadhaar_number,
            sha256(dl_number) AS masked_dl_number,
            sha256(concat_ws('||', customer_id, masked_aadhaar_number, masked_dl_number))
                AS record_hash_id
        FROM loaded_customer_identity_staging
        WHERE customer_id || aadhaar_number || dl_number IS NOT NULL""",
    "term_reports": f"""
        SELECT *, sha256(concat_ws('||', customer_id, policy_id, start_date)) AS record_hash_id
        FROM (
            SELECT {trim("customer_id")} AS customer_id, {trim("policy_id")} AS policy_id,
                {day(trim("start_date"))} AS start_date, {day(trim("end_date"))} AS end_date,
                upper({trim("status")}) AS status,
                {day(trim("src_transaction_date"))} AS src_transaction_date, received_at
            FROM loaded_customer_policy_relation_staging)
        WHERE src_transaction_date >= DATE '2024-01-01' AND start_date IS NOT NULL
            AND customer_id || policy_id IS NOT NULL""",
    "silver_customer_policy_relation": latest(
        "term_reports",
        "customer_id, policy_id, start_date",
        f"{RECENCY_ORDER}, end_date, status",
    ),
    "silver_policies": f"""
        SELECT * REPLACE ({title("policy_type")} AS policy_type, {title("status")} AS status,
                {money_with_units("premium")} AS premium,
                {money_with_units("coverage_amount")} AS coverage_amount, {TRANSACTION_DATE_SQL}),
            sha256(concat_ws('||', policy_id, customer_id, s.policy_type)) AS record_hash_id
        FROM loaded_policies_staging s
        WHERE policy_id || customer_id || s.policy_type IS NOT NULL""",
    "parsed_claims": f"""
        SELECT * REPLACE ({money("claim_amount")} AS claim_amount, {day("date")} AS date,
            {title("status")} AS status, {TRANSACTION_DATE_SQL},
            {flag("investigation_required")} AS investigation_required)
        FROM loaded_claims_staging""",
    "claim_versions": "SELECT * FROM parsed_claims WHERE claim_id || policy_id IS NOT NULL",
    "silver_claims": f"""
        SELECT * REPLACE (coalesce(claim_id, '{FILLED_ID_PREFIX}' || row_number() OVER ()) AS claim_id)
        FROM parsed_claims WHERE policy_id IS NOT NULL""",
    "silver_underwriting": f"""
        SELECT * REPLACE ({score("risk_score")} AS risk_score,
                {title("approval_status")} AS approval_status, {TRANSACTION_DATE_SQL}),
            sha256(concat_ws('||', customer_id, policy_id, s.risk_score)) AS record_hash_id
        FROM loaded_underwriting_staging s
        WHERE {score("s.risk_score")} > 0 AND {day("s.src_transaction_date")} IS NOT NULL
            AND customer_id || policy_id || s.approval_status IS NOT NULL""",
    "silver_insurance_dataset": dataset_rows("loaded_insurance_dataset_staging"),
    "last_customer": latest(
        "silver_customer",
        "customer_id",
        f"{RECENCY_ORDER}, name, dob, dl_number, aadhaar_number, {CUSTOMER_DETAIL_COLUMNS}",
    ),
    "last_identity": latest(
        "silver_customer_identity",
        "customer_id",
        "received_at, aadhaar_number, dl_number",
    ),
    "last_dataset": latest(
        "silver_insurance_dataset",
        "customer_id",
        f"src_transaction_date, name, dob, {CUSTOMER_DETAIL_COLUMNS}",
    ),
    "holdings": latest(
        "silver_customer_policy_relation", "customer_id, policy_id", "start_date"
    ),
    "last_policy": latest(
        "silver_policies",
        "policy_id",
        f"{RECENCY_ORDER}, customer_id, policy_type, premium, coverage_amount, status",
    ),
    "last_decision": latest(
        "silver_underwriting", "customer_id, policy_id", DECISION_ORDER
    ),
    "last_claim": latest(
        "claim_versions",
        "claim_id",
        f"{RECENCY_ORDER}, policy_id, {CLAIM_DETAIL_COLUMNS}",
    ),
    "last_claim_on_policy": latest(
        "silver_claims",
        "policy_id, claim_id",
        f"src_transaction_date, {CLAIM_DETAIL_COLUMNS}",
    ),
    "typed_customer": f"""
        SELECT customer_id, name, {day("dob")} AS dob, {parse_integer("age")} AS age, city, state,
            country, {parse_integer("credit_score")} AS credit_score,
            {title("risk_profile")} AS risk_profile, {parse_integer("claims_history")} AS claims_history,
            masked_aadhaar, masked_dl, src_transaction_date
        FROM last_customer""",
    "gold_claims": """
        SELECT c.customer_id, p.policy_id, k.claim_id, c.name, c.dob, i.masked_dl_number,
            i.masked_aadhaar_number, p.policy_type, p.premium, p.coverage_amount,
            p.status AS policy_status, c.age, c.door_no, c.street, c.city, c.state, c.country,
            d.credit_score, h.start_date AS policy_start_date, h.end_date AS policy_end_date,
            h.status AS relation_status, u.risk_score AS underwriting_risk_score, u.approval_status,
            d.risk_profile, d.claims_history, k.investigation_required, k.claim_amount,
            k.date AS claim_date, k.status AS claim_status, d.src_transaction_date,
            sha256(concat_ws('||', c.customer_id, p.policy_id, k.claim_id)) AS record_hash_id
        FROM last_customer c
        LEFT JOIN last_identity i ON i.customer_id = c.customer_id
        LEFT JOIN last_dataset d ON d.customer_id = c.customer_id
        LEFT JOIN holdings h ON h.customer_id = c.customer_id
        LEFT JOIN last_policy p ON p.policy_id = h.policy_id
        LEFT JOIN last_decision u ON u.policy_id = h.policy_id AND u.customer_id = c.customer_id
        LEFT JOIN last_claim_on_policy k ON k.policy_id = h.policy_id
        QUALIFY row_number() OVER (
            PARTITION BY c.customer_id, p.policy_id, k.claim_id ORDER BY h.policy_id DESC) = 1""",
    "gold_summary": """
        SELECT c.customer_id, p.policy_id, c.name AS customer_name, i.aadhaar_number, i.dl_number,
            c.dob, c.age, c.city, c.state, c.country, coalesce(c.credit_score, 650) AS credit_score,
            s.risk_profile, if(c.claims_history < 0, 0, c.claims_history) AS claims_history,
            h.start_date, h.end_date, CAST(h.end_date - h.start_date AS INTEGER) AS policy_duration,
            h.status AS policy_status, p.policy_type, p.premium, p.coverage_amount, u.risk_score,
            u.approval_status, d.credit_score AS ds_credit_score, d.risk_profile AS ds_risk_profile,
            d.claims_history AS ds_claims_history,
            left(i.aadhaar_number, 4) || '********' AS masked_aadhaar,
            left(i.dl_number, 2) || '******' AS masked_dl,
            sha256(concat_ws(':', c.customer_id, p.policy_id)) AS record_hash_id
        FROM typed_customer c
        JOIN last_customer s ON s.customer_id = c.customer_id
        LEFT JOIN last_identity i ON i.customer_id = c.customer_id
        LEFT JOIN last_dataset d ON d.customer_id = c.customer_id
        LEFT JOIN holdings h ON h.customer_id = c.customer_id
        LEFT JOIN last_policy p ON p.policy_id = h.policy_id
        LEFT JOIN last_decision u ON u.policy_id = p.policy_id AND u.customer_id = c.customer_id
        QUALIFY row_number() OVER (
            PARTITION BY c.customer_id, p.policy_id ORDER BY h.policy_id DESC) = 1""",
}


def with_views(
    query: str, load_filter: str = "true", received_at: str = "received_at"
) -> str:
    """Prepend the views that ``query`` references as CTEs, filtering each feed by ``load_filter``."""
    select_clause = f"SELECT * REPLACE ({received_at} AS received_at)"
    feed_views = {
        f"loaded_{feed}": f"{select_clause} FROM {feed} WHERE {load_filter}"
        for feed in TEXT_COLUMNS
    }
    statement = f"answer AS ({query})\nSELECT * FROM answer"
    for name, view in reversed((feed_views | VIEWS).items()):
        if name in statement:
            statement = f"{name} AS ({view}),\n{statement}"
    return f"WITH {statement}"
