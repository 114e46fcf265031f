"""Aggregates and ratios for reports, handling nulls, zero denominators and outliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

# A trillion amounts below this threshold can be summed as AMOUNT_DECIMAL_TYPE without overflow.
OUTLIER_AMOUNT_THRESHOLD = 1e13
AMOUNT_DECIMAL_TYPE = "decimal(24,10)"


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide and round up using integers, avoiding floating-point errors at exact multiples."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def split_amount(
    amount: Column, ordinary_type: str = AMOUNT_DECIMAL_TYPE
) -> dict[str, Column]:
    """Split an amount into ``ordinary`` and ``outsized`` parts for sums that support retraction.

    Outliers are kept separate because a single one would destroy the precision of the sum. Other
    amounts are cast to decimal by default, so rounding errors do not accumulate across updates.
    Null is treated as 0.
    """
    is_in_range = F.abs(amount) < OUTLIER_AMOUNT_THRESHOLD
    return {
        "ordinary": zero_if_null(when(is_in_range, amount)).cast(ordinary_type),
        "outsized": zero_if_null(when(~is_in_range, amount)),
    }


def combine_amount_parts(ordinary: Column, outlier: Column) -> Column:
    return ordinary.cast("double") + outlier
