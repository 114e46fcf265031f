"""Tests that query plans prune their scans and avoid operators that do not scale."""

import inspect
import re

import pytest

from coverlake import schemas
from coverlake.catalog import JOBS_BY_CATEGORY
from coverlake.plans.book import Book
from coverlake.plans.medallion import silver
from tests.support import get_query_plan

REPORT_JOBS = [
    job
    for category in ("Silver", "Data quality", "Privacy", "Reports")
    for job in JOBS_BY_CATEGORY[category]
    if "output" not in inspect.signature(job).parameters
]


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_cross_join_python_udf_or_unpartitioned_window(spark, small, job):
    plan = get_query_plan(job(spark, small))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("job", silver.JOBS, ids=lambda job: job.table)
def test_silver_pushes_down_filters_and_shuffles_only_to_deduplicate(spark, large, job):
    plan = get_query_plan(job.rows(spark, large))
    assert "PushedFilters: [IsNotNull" in plan or job is silver.DATASET
    assert plan.count("Exchange") == (job.feed == schemas.RELATIONS)


def test_latest_version_query_prunes_unused_columns(spark, small):
    plan = get_query_plan(Book(spark, small).claims("policy_id"), "formatted")
    scanned_columns = set(
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1])
    )
    assert scanned_columns == {
        "claim_id",
        "policy_id",
        "src_transaction_date",
        "received_at",
    }
    assert "partial_max" in plan
