"""Test as-of joins and interval merging against brute-force, day-by-day references."""

import random
from datetime import date, timedelta

from pyspark.sql.functions import col

from coverlake.operators.timelines import as_of_join, merge_intervals, open_end_date
from tests.support import in_order, tuples

INTERVAL_SCHEMA = "key string, start_date date, end_date date"


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def test_as_of_join_finds_current_and_next_events(spark):
    rng = random.Random(3)
    offsets = [None, *range(40)]
    facts = [
        (n, rng.choice([*"abc", None]), day(rng.choice(offsets))) for n in range(120)
    ]
    events = [
        (rng.choice([*"ab", None]), day(rng.choice(offsets)), n) for n in range(40)
    ]

    def find_adjacent_events(key, as_of_date):
        key_events = [
            (d, n) for k, d, n in events if key and as_of_date and d and k == key
        ]
        current_event = max(
            (event for event in key_events if event[0] <= as_of_date),
            default=(None, None),
        )
        return current_event[1], min(
            (d for d, _ in key_events if d > as_of_date), default=None
        )

    result = as_of_join(
        spark.createDataFrame(facts, "id int, key string, day date"),
        spark.createDataFrame(events, "key string, since date, number int"),
        "key",
        "day",
        "since",
        look_ahead=True,
    )
    expected = [
        (fact_id, *find_adjacent_events(key, as_of_date))
        for fact_id, key, as_of_date in facts
    ]
    assert tuples(result.select("id", "standing.number", "upcoming.since")) == expected


def test_merged_intervals_match_consecutive_covered_days(spark):
    rng = random.Random(5)
    starts = [(rng.choice("abc"), rng.randrange(150)) for _ in range(90)]
    intervals = [(key, start, start + rng.randint(-2, 8)) for key, start in starts]
    covered_days = {
        (key, n) for key, start, end in intervals for n in range(start, end + 1)
    }
    period_starts = sorted(
        (key, n) for key, n in covered_days if (key, n - 1) not in covered_days
    )
    period_ends = sorted(
        (key, n) for key, n in covered_days if (key, n + 1) not in covered_days
    )
    expected = [
        (key, day(start), day(end))
        for (key, start), (_, end) in zip(period_starts, period_ends)
    ]

    df = spark.createDataFrame(
        [(key, day(a), day(b)) for key, a, b in intervals], INTERVAL_SCHEMA
    )
    assert tuples(merge_intervals(df, "key")) == in_order(expected)


def test_open_ended_interval_merges_with_all_later_intervals(spark):
    df = spark.createDataFrame(
        [("a", day(0), None), ("a", day(900), date.max)], INTERVAL_SCHEMA
    )
    merged_df = merge_intervals(df, "key")
    assert tuples(
        merged_df.select("period_start", col("period_end") == open_end_date())
    ) == [(day(0), True)]
