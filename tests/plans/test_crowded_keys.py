"""Test job correctness when key skew triggers salting and broadcast joins are disabled."""

import pytest

from coverlake import schemas
from coverlake.catalog import JOBS
from coverlake.operators.joins import ROWS_PER_CELL
from tests.support import assert_matches_sql, get_reference_sql, write_feeds

HOT_KEY_SIZE = 250


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write synthetic feeds with skewed keys.

    One customer holds many policies, and many customers with the same name share a single
    policy with many claims.
    """
    change_metadata = {"src_transaction_date": "2024-06-01"}
    profile = dict.fromkeys(schemas.PROFILE_COLUMNS, "1") | {
        "dob": "1980-01-01",
        **change_metadata,
    }
    relations = [
        {"customer_id": f"C{n}", "policy_id": "P0"} for n in range(HOT_KEY_SIZE)
    ]
    relations += [
        {"customer_id": "C0", "policy_id": f"P{n + 1}"} for n in range(ROWS_PER_CELL)
    ]
    policy = {"policy_type": "Auto", "coverage_amount": "1500"}
    claim = {"claim_amount": "10", "date": "2024-03-01", **change_metadata}
    tables = {
        schemas.CUSTOMERS: [
            profile | {"customer_id": f"C{n}"} for n in range(HOT_KEY_SIZE)
        ],
        schemas.RELATIONS: [
            relation | {"start_date": "2024-01-01", **change_metadata}
            for relation in relations
        ],
        schemas.POLICIES: [relation | policy for relation in relations[::2]],
        schemas.CLAIMS: [
            claim | {"claim_id": f"K{n % 200}", "policy_id": f"P{max(n - 200, 0)}"}
            for n in range(600)
        ],
    }
    return write_feeds(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "gold_join_fanout",
        "heavy_claimants",
        "customer_near_duplicates",
        "duplicate_claim_suspects",
        "coverage_exhaustion",
    ],
)
def test_job_matches_reference_sql_on_skewed_keys(spark, configure, crowded, name):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_matches_sql(
        JOBS[name](spark, crowded).toArrow(), get_reference_sql(JOBS[name]), crowded
    )
