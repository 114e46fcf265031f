"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    day,
    floor,
    lit,
    make_date,
    month,
    quarter,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def date_literal(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def to_utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def received_since(cutoff_date: date) -> Column:
    """Check whether ``received_at`` is on or after a UTC date. Returns false for nulls."""
    cutoff_ts = lit(f"{cutoff_date.isoformat()} 00:00:00Z").cast("timestamp_ltz")
    return F.col("received_at").isNotNull() & (F.col("received_at") >= cutoff_ts)


def full_years_between(start: Column, end: Column) -> Column:
    """Return the number of completed years from ``start`` to ``end``, as when computing an age."""
    start_mmdd, end_mmdd = (month(col) * 100 + day(col) for col in (start, end))
    return year(end) - year(start) - (end_mmdd < start_mmdd).cast("int")


def quarter_index(date_col: Column) -> Column:
    """Return a sequential calendar quarter index, for computing differences and ranges."""
    return year(date_col) * 4 + quarter(date_col) - 1


def quarter_start(index: Column) -> Column:
    """Return the first day of the quarter with the given :func:`quarter_index`."""
    return make_date(floor(index / 4).cast("int"), index % 4 * 3 + 1, lit(1))
