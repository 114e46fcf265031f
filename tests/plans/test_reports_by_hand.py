"""Tests for reports against hand-calculated results. All test data is synthetic."""

from datetime import date

import pytest

from coverlake import schemas
from coverlake.plans.quality import corrections
from coverlake.plans.reports import claims, cover, portfolio, star
from tests.support import in_order, table, tuples, write_feeds

day = date.fromisoformat


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    tables = {
        schemas.CUSTOMERS: table(
            "customer_id name state age credit_score src_transaction_date",
            ("A", "Ann", "West", "45", "710", "2025-08-01"),
            ("A", "Ann", "North", "45", "710", "2025-10-10"),
            ("B", "Bob", "South", "30", "unknown", "2025-01-01"),
            dob="1980-01-01",
            risk_profile="Low",
        ),
        schemas.POLICIES: table(
            "policy_id customer_id policy_type premium coverage_amount src_transaction_date",
            ("P", "A", "Home", "$365", "$900", "2025-07-15"),
            ("P", "A", "Home", "$365", "$250", "2025-10-10"),
            ("Q", "B", "Auto", "730 USD", "$1,000", "2025-07-15"),
            status="Active",
        ),
        schemas.RELATIONS: table(
            "customer_id policy_id start_date end_date",
            ("A", "P", "2025-07-01", "2025-07-31"),
            ("B", "P", "2025-07-21", "2025-08-10"),
            ("B", "Q", "2025-08-11", "2025-08-20"),
            ("A", "P", "2025-12-22", None),
        ),
        schemas.UNDERWRITING: table(
            "customer_id policy_id risk_score approval_status src_transaction_date",
            ("A", "P", "20", "Pending", "2025-07-11"),
            ("A", "P", "30", "Approved", "2025-10-10"),
            ("B", "Q", "80", "Rejected", "2025-08-01"),
        ),
        schemas.CLAIMS: table(
            "claim_id policy_id claim_amount date status src_transaction_date",
            ("K1", "P", "$80", "2025-07-10", "Submitted", "2025-07-12"),
            ("K1", "P", "$100", "2025-07-10", "Settled", "2025-10-02"),
            ("K2", "P", "100.00", "2025-07-17", "Submitted", "2025-07-20"),
            ("K3", "P", "$60", "2025-10-10", "Submitted", "2025-10-11"),
            ("K4", "Q", "$500", "2025-08-01", "Rejected", "2025-10-01"),
            ("K5", " q", "$40", "2025-11-01", "Submitted", "2025-11-01"),
        ),
    }
    return write_feeds(tmp_path_factory.mktemp("book"), tables)


EXPECTED = {
    portfolio.customer_overview: [
        ("A", "Ann", "North", 1, 365, 250, 3, 0, 260, day("2025-10-10")),
        ("B", "Bob", "South", 2, 1095, 1250, 4, 0, 760, day("2025-10-10")),
    ],
    portfolio.premium_claims_rollup: [
        ("type_state", "Home", "North", 1, 3, 365, 260, 260 / 365),
        ("type_state", "Auto", "South", 1, 0, 730, 0, 0),
        ("type", "Home", None, 1, 3, 365, 260, 260 / 365),
        ("type", "Auto", None, 1, 0, 730, 0, 0),
        ("all", None, None, 2, 3, 1095, 260, 260 / 1095),
    ],
    portfolio.approval_by_credit_band: [
        ("Home", 700, 1, 1, 0, 0, 1, 30),
        ("Auto", 600, 1, 0, 1, 0, 0, 80),
    ],
    cover.cover_periods: [
        ("A", day("2025-07-01"), day("2025-07-31"), 1, 1, None),
        ("A", day("2025-12-22"), None, 1, 1, 143),
        ("B", day("2025-07-21"), day("2025-08-20"), 2, 2, None),
    ],
    cover.monthly_earned_premium: [
        (day("2025-07-01"), "Home", 1, 31, 31),
        (day("2025-08-01"), "Home", 1, 10, 10),
        (day("2025-08-01"), "Auto", 1, 10, 20),
        (day("2025-12-01"), "Home", 1, 10, 10),
    ],
    cover.claims_outside_cover: [
        ("K3", "P", day("2025-10-10"), 60, "in_gap", 61),
        ("K4", "Q", day("2025-08-01"), 500, "before_cover", 10),
        ("K5", " q", day("2025-11-01"), 40, "no_term", None),
    ],
    cover.claim_underwriting_asof: [
        ("K1", "P", day("2025-07-10"), None, None, None, None),
        ("K2", "P", day("2025-07-17"), day("2025-07-11"), 20, "Pending", 6),
        ("K3", "P", day("2025-10-10"), day("2025-10-10"), 30, "Approved", 0),
        ("K4", "Q", day("2025-08-01"), day("2025-08-01"), 80, "Rejected", 0),
        ("K5", " q", day("2025-11-01"), None, None, None, None),
    ],
    claims.claim_development_triangle: [
        (day("2025-07-01"), 0, 2, 180),
        (day("2025-07-01"), 1, 3, 700),
        (day("2025-10-01"), 0, 2, 100),
    ],
    claims.claim_reserve_estimates: [
        (day("2025-07-01"), "amount", 1, 700, 1, 700, 0),
        (day("2025-07-01"), "claims", 1, 3, 1, 3, 0),
        (day("2025-10-01"), "amount", 0, 100, 700 / 180, 3500 / 9, 2600 / 9),
        (day("2025-10-01"), "claims", 0, 2, 1.5, 3, 1),
    ],
    claims.coverage_exhaustion: [
        ("P", 2025, 250, "K3", day("2025-10-10"), 3, 260, 260)
    ],
    claims.duplicate_claim_suspects: [("K2", "P", day("2025-07-17"), 100, 1, "K1", 7)],
    claims.claim_status_transitions: [("Submitted", "Settled", 1, 1, 82, 82)],
    corrections.orphan_key_repairs: [("policy_id", " q", "Q", 1)],
    corrections.customer_age_mismatches: [
        ("B", day("1980-01-01"), day("2025-01-01"), 30, 45, "age_differs")
    ],
    star.claims_star_schema: [
        (
            "K1",
            "P",
            day("2025-07-10"),
            100,
            1,
            "A",
            "Home",
            900,
            "Active",
            1,
            "West",
            "Low",
        ),
        (
            "K2",
            "P",
            day("2025-07-17"),
            100,
            1,
            "A",
            "Home",
            900,
            "Active",
            1,
            "West",
            "Low",
        ),
        (
            "K3",
            "P",
            day("2025-10-10"),
            60,
            2,
            "A",
            "Home",
            250,
            "Active",
            2,
            "North",
            "Low",
        ),
        (
            "K4",
            "Q",
            day("2025-08-01"),
            500,
            1,
            "B",
            "Auto",
            1000,
            "Active",
            1,
            "South",
            "Low",
        ),
        ("K5", " q", day("2025-11-01"), 40, *[None] * 8),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_returns_expected_rows(spark, book, job):
    assert tuples(job(spark, book)) == [
        pytest.approx(row) for row in in_order(EXPECTED[job])
    ]


def test_amounts_misparsed_in_silver_are_reported_with_cause(spark, tmp_path):
    expected = {
        "$50k": (50, 50_000, "multiplier"),
        "$1.2M": (1.2, 1_200_000, "multiplier"),
        "5 lakh": (5, 500_000, "multiplier"),
        "$100/mo": (100, 1_200, "period"),
        "50e3": (503, 50_000, "exponent"),
        "Rs.1,200": (0.12, 1_200, "currency_mark"),
        "Rs. 90": (None, 90, "unread"),
        "3 dozen": (3, None, "unknown_unit"),
        "€7": (None, None, "unknown_unit"),
    }
    premium_rows = [
        (text,) for text in (*expected, "$1,200/yr", "-$5", "12 USD", "TBD", "", None)
    ]
    policies = table(
        "premium", *premium_rows, policy_id="P", customer_id="A", policy_type="Home"
    )
    source = write_feeds(tmp_path, {schemas.POLICIES: policies})
    actual = corrections.policy_money_misreadings(spark, source).collect()
    assert {row.staged_text: row[3:6] for row in actual} == expected


def test_renewal_requires_later_term_and_joint_holders_count_as_one_expiry(
    spark, tmp_path
):
    terms = table(
        "policy_id customer_id start_date end_date",
        ("Lost", "A", "2024-01-01", "2024-12-15"),
        ("Lost", "B", "2024-03-01", "2024-12-31"),
        ("Early", "A", "2024-01-01", "2024-12-31"),
        ("Early", "A", "2024-12-20", None),
        ("Just", "A", "2024-01-01", "2024-12-31"),
        ("Just", "A", "2025-01-30", None),
        ("Late", "A", "2024-01-01", "2024-12-31"),
        ("Late", "A", "2025-01-31", None),
    )
    policy_rows = [(name, name) for name in ("Lost", "Early", "Just", "Late")]
    policies = table(
        "policy_id policy_type", *policy_rows, customer_id="A", premium="100"
    )
    source = write_feeds(
        tmp_path, {schemas.RELATIONS: terms, schemas.POLICIES: policies}
    )
    assert tuples(cover.policy_renewal_rates(spark, source)) == [
        (day("2024-12-01"), "Early", 1, 1, 1, 0),
        (day("2024-12-01"), "Just", 1, 1, 1, 0),
        (day("2024-12-01"), "Late", 1, 0, 0, 100),
        (day("2024-12-01"), "Lost", 1, 0, 0, 100),
    ]
