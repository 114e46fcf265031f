"""Tests that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from coverlake.plans.duckdb_views import with_views, union_all
from coverlake.plans.quality.profiling import JOIN_COLUMNS, approx_hot_keys
from coverlake.plans.reports import estimates
from tests.support import records, run_sql


@pytest.fixture(params=["large", "odd", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, source):
    period_starts = {
        unit: f"date_trunc('{unit}', date)" for unit in ("month", "year")
    } | {"all": "NULL"}
    exact_sql = union_all(
        f"""SELECT '{level}' AS level, CAST({start} AS DATE) AS period_start, count(*) AS staged,
            count(DISTINCT claim_id) AS claims, count(DISTINCT policy_id) AS policies
        FROM claim_versions WHERE date IS NOT NULL GROUP BY ALL HAVING staged > 0"""
        for level, start in period_starts.items()
    )
    actual, expected = (
        {(row["level"], row["period_start"]): row for row in rows}
        for rows in (
            records(estimates.approx_monthly_distinct(spark, source)),
            run_sql(with_views(exact_sql), source),
        )
    )
    assert actual.keys() == expected.keys()
    for period, expected_row in expected.items():
        assert actual[period]["staged_rows"] == expected_row["staged"]
        for name in ("claims", "policies"):
            assert actual[period][f"approx_{name}"] == pytest.approx(
                expected_row[name], rel=0.05, abs=2
            )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, source):
    exact_sql = with_views("""
        SELECT policy_type, list(claim_amount ORDER BY claim_amount) AS amounts
        FROM last_claim LEFT JOIN last_policy USING (policy_id)
        WHERE claim_amount IS NOT NULL GROUP BY ALL""")
    amounts_by_type = {
        row["policy_type"]: row["amounts"] for row in run_sql(exact_sql, source)
    }
    actual = records(estimates.approx_claim_quantiles(spark, source))
    assert len(actual) == len(amounts_by_type)
    for row in actual:
        amounts = amounts_by_type[row["policy_type"]]
        count = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert row["claims"] == count
        assert (row["min_amount"], row["max_amount"]) == (amounts[0], amounts[-1])
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, source
):
    exact_sql = union_all(
        f"""SELECT '{feed}' AS table_name, '{column}' AS column_name, {column} AS key_value,
            count(*) AS n, sum(n) OVER () AS filled FROM {feed} WHERE {column} IS NOT NULL
        GROUP BY {column}"""
        for feed, columns in JOIN_COLUMNS.items()
        for column in columns
    )
    actual, expected = (
        {(row["table_name"], row["column_name"], row["key_value"]): row for row in rows}
        for rows in (
            records(approx_hot_keys(spark, source)),
            run_sql(exact_sql, source),
        )
    )
    assert {
        key for key, row in expected.items() if row["n"] * 100 >= row["filled"]
    } <= actual.keys()
    for key, row in actual.items():
        exact_count = expected[key]["n"]
        non_null_count = expected[key]["filled"]
        assert row["filled_values"] == non_null_count
        assert (
            abs(row["approx_rows"] - exact_count) <= non_null_count / 200 <= exact_count
        )
