"""As-of joins, SCD Type 2 versioning and date interval merging.

Each operator reduces its input to one row per key and date before applying a window. Window
partition size is therefore bounded by the number of dates, however many rows a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from coverlake.functions.dates import date_literal
from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import union_all


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    key: str,
    fact_date_col: str,
    event_date_col: str,
    look_ahead: bool = False,
) -> DataFrame:
    """Add ``standing``: the key's latest event on or before the fact's date, as a struct or null.

    Same-day ties go to the greatest event, comparing columns in order. With ``look_ahead``, also
    add ``upcoming``: the next event strictly after the fact's date.
    """
    event_struct = struct(*[name for name in events.columns if name != key]).alias(
        "_event"
    )
    dated_events = events.where(col(event_date_col).isNotNull())
    key_dates = union_all(
        [
            dated_events.select(
                key, col(event_date_col).alias(fact_date_col), event_struct
            ),
            facts.select(key, fact_date_col),
        ]
    )
    timeline = key_dates.groupBy(key, fact_date_col).agg(
        F.max("_event").alias("_event")
    )

    def get_nearest_event(order: Column, frame_end: int) -> Column:
        window = Window.partitionBy(key).orderBy(order)
        return last("_event", True).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    event_cols = {"standing": get_nearest_event(asc(fact_date_col), Window.currentRow)}
    if look_ahead:
        event_cols["upcoming"] = get_nearest_event(desc(fact_date_col), -1)
    return lookup_join(
        facts, timeline.withColumns(event_cols).drop("_event"), key, fact_date_col
    )


def build_scd2_versions(
    daily_df: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 version per change in ``tracked_cols``, given one row per key and date."""
    window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*tracked_cols)
    valid_to = lead(date_col).over(window)
    return (
        daily_df.withColumn("_changed", ~state.eqNullSafe(lag(state).over(window)))
        .where("_changed")
        .select(
            key,
            row_number().over(window).alias("version"),
            *tracked_cols,
            col(date_col).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def open_end_date() -> Column:
    """Return the sentinel end date for open-ended intervals, later than any parseable date."""
    return date_add(date_literal(date.max), 1)


def normalize_intervals(intervals: DataFrame) -> DataFrame:
    """Fill null end dates with :func:`open_end_date`; drop intervals that end before they start."""
    closed_intervals = intervals.withColumn(
        "end_date", coalesce("end_date", open_end_date())
    )
    return closed_intervals.where(col("end_date") >= col("start_date"))


def assign_periods(intervals: DataFrame, key: str) -> DataFrame:
    """Assign each key and start_date to a continuous coverage period (gaps and islands).

    Intervals include both ends and must be normalized with :func:`normalize_intervals`. The result
    has period_start, the latest end_date for that start_date, and gap_days on the first row after
    a gap.
    """
    window = Window.partitionBy(key).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("gap_days")
    new_period_start = when(gap.isNull() | (gap > 0), col("start_date"))
    return (
        intervals.groupBy(key, "start_date")
        .agg(F.max("end_date").alias("end_date"))
        .withColumn("gap_days", datediff("start_date", prev_max_end) - 1)
        .withColumns(
            {
                "period_start": F.max(new_period_start).over(window),
                "gap_days": when(gap > 0, gap),
            }
        )
    )


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into (period_start, period_end) rows."""
    return (
        assign_periods(normalize_intervals(intervals), key)
        .groupBy(key, "period_start")
        .agg(F.max("end_date").alias("period_end"))
    )
