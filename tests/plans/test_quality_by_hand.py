"""Tests for data quality checks against hand-calculated results. All test data is synthetic."""

from datetime import date

import pytest

from coverlake import schemas
from coverlake.plans.quality import integrity, monitoring, profiling, rejects
from coverlake.schemas import CLAIMS, CUSTOMERS, POLICIES
from tests.support import in_order, table, tuples, utc, write_feeds

FIRST = utc("2024-01-02 23:59:59")
SECOND = utc("2024-01-09")


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> str:
    profile = {"name": "Ann", "dob": "1980-01-01", "risk_profile": "Low"}
    tables = {
        CUSTOMERS: table(
            "customer_id age credit_score claims_history city src_transaction_date received_at",
            ("A", "44", "700", "1", "Alpha", "2024-01-01", FIRST),
            ("A", "44", "700", "1", "Alpha", "2024-01-01", SECOND),
            ("B", "30", "720.0", "-1", " ", "2024-01-06", SECOND),
            ("C", "-1", None, None, " Alpha", "2019-12-31", None),
            ("C", "0", "950", "0", None, "2024-1-5", None),
            (None, "20", "600", "0", "Beta", "2024-01-01", None),
            **profile,
        ),
        schemas.DATASET: table(
            "customer_id age credit_score claims_history city",
            ("A", "44", "710", "1", "ALPHA"),
            **profile,
        ),
        POLICIES: table(
            "policy_id customer_id premium",
            ("P", "A", "$10"),
            ("Q", "B", "Rs. 1,200"),
            ("R", "C", "Rs. 2,500"),
            policy_type="Home",
            status="Active",
        ),
        schemas.RELATIONS: table(
            "customer_id policy_id start_date",
            ("A", "P", "2024-01-01"),
            ("A", "P", "2025-01-01"),
            ("A", "Q", "2024-01-01"),
            ("C", "R", "2024-01-01"),
        ),
        schemas.UNDERWRITING: table(
            "customer_id policy_id approval_status",
            ("A", "P", "Approved"),
            ("B", "Q", "Approved"),
            risk_score="5",
        ),
        CLAIMS: table(
            "claim_id policy_id claim_amount date",
            ("K1", "P", "$1", "2024-02-01"),
            ("K1", "P", "$2", "2024-02-01"),
            ("K1", "Q", "$4", "2024-03-01"),
            ("K2", "P", "(8)", None),
            (None, "P", "$16", None),
            (None, "P", "$16", None),
            ("K3", "R", "$32", None),
            ("K4", "X", "$64", None),
            ("K5", None, "$128", None),
        ),
    }
    return write_feeds(tmp_path_factory.mktemp("feeds"), tables)


CUSTOMERS_TABLE_FILTER = f"table_name = '{CUSTOMERS}'"

# Maps each check to (SQL predicate applied to its output, expected rows after filtering).
EXPECTED = {
    monitoring.credit_score_null_alert: (
        "true",
        [
            ("staging", 6, 2, 1 / 3, True),
            ("silver", 3, 1, 1 / 3, True),
            ("gold", 3, 1, 1 / 3, True),
        ],
    ),
    monitoring.heavy_claimants: ("true", [("A", 4, 2, date(2024, 3, 1))]),
    monitoring.load_volume_alert: (
        "true",
        [
            (CUSTOMERS, date(2024, 1, 2), 1, 0, None, False),
            (CUSTOMERS, date(2024, 1, 9), 2, 1, 56, True),
        ],
    ),
    monitoring.late_arrival_report: (
        "true",
        [(CUSTOMERS, date(2024, 1, 1), 3, 1, 3, 8, 8)],
    ),
    rejects.quality_rule_counts: (
        "failed_rows > 0",
        [
            (CUSTOMERS, "customer_id", 6, 3, 1, 1),
            (CUSTOMERS, "age", 6, 3, 2, 0),
            (CUSTOMERS, "credit_score", 6, 3, 1, 0),
            (CUSTOMERS, "src_transaction_date", 6, 3, 2, 0),
            (CLAIMS, "policy_id", 9, 8, 1, 1),
        ],
    ),
    rejects.customer_default_rules: (
        "customer_id <> 'A'",
        [
            ("B", 650, 30, 0, "credit_score,claims_history"),
            ("C", 650, 0, None, "credit_score,age"),
            ("C", 950, 0, 0, ""),
        ],
    ),
    rejects.cutoff_impact: (
        CUSTOMERS_TABLE_FILTER,
        [(CUSTOMERS, date(2020, 1, 1), 4, 1, 1, 1)],
    ),
    rejects.parse_failure_shapes: (
        "true",
        [
            (CLAIMS, "claim_amount", "(9)", 1, "(8)"),
            (POLICIES, "premium", "a. 9,9", 2, "Rs. 1,200"),
        ],
    ),
    profiling.staging_column_profile: (
        f"{CUSTOMERS_TABLE_FILTER} AND column_name = 'city'",
        [(CUSTOMERS, "city", 6, 1, 1, 1, 4, 2, 1, 6)],
    ),
    profiling.duplicate_key_report: (
        "repeated_keys > 0",
        [(CUSTOMERS, 6, 1, 3, 2, 1, 2), (CLAIMS, 9, 2, 5, 1, 1, 3)],
    ),
    integrity.orphan_keys: (
        "true",
        [
            (schemas.SILVER_CLAIMS, "policy_id", "X", 1, "unknown"),
            (schemas.SILVER_POLICIES, "customer_id", "C", 1, "filtered"),
            (schemas.SILVER_RELATIONS, "customer_id", "C", 1, "filtered"),
        ],
    ),
    integrity.gold_join_fanout: ("true", [("A", 3, 22, 5, 4.4), ("B", 0, 1, 1, 1)]),
    integrity.claim_amount_reconciliation: (
        "true",
        [
            ("in_gold", 5, 1, 38),
            ("superseded", 1, 0, 1),
            ("no_customer", 1, 0, 32),
            ("no_relation", 1, 0, 64),
            ("no_policy_id", 1, 0, 128),
        ],
    ),
    integrity.policy_control_exceptions: (
        "true",
        [("Q", "B", 1, False, "Approved"), ("R", "C", 1, True, None)],
    ),
    integrity.customer_source_conflicts: (
        "true",
        [("A", "credit_score", "700", "710")],
    ),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_quality_check_returns_expected_rows(spark, feeds, job):
    predicate, expected_rows = EXPECTED[job]
    assert tuples(job(spark, feeds).where(predicate)) == [
        pytest.approx(row) for row in in_order(expected_rows)
    ]
