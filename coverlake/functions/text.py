"""String normalization, formatting and profiling helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    initcap,
    lit,
    nullif,
    regexp_replace,
    replace,
    rint,
    trim,
    upper,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from coverlake.functions.dates import to_utc_date


def title_case(text: Column) -> Column:
    """Trim spaces and convert each space-separated word to title case."""
    return initcap(trim(text))


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def without_spaces(text: Column) -> Column:
    """Remove all spaces, returning null if the result is empty."""
    return blank_to_null(replace(text, lit(" ")))


def single_spaced(text: Column) -> Column:
    """Collapse all whitespace to single spaces and trim, returning null if the result is empty."""
    return blank_to_null(trim(regexp_replace(text, r"[\h\v]+", " ")))


def normalize_id(text: Column) -> Column:
    """Uppercase an ID and normalize its whitespace, returning null if it is blank."""
    return upper(single_spaced(text))


def shape(text: Column) -> Column:
    """Return a value's format pattern: ASCII digit runs become '9' and ASCII letter runs 'a'."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[a-zA-Z]+", "a")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a typed value as a string that the silver jobs accept, preserving nulls.

    Timestamps are truncated to their UTC date. Integral floats are written as plain digits, since
    an identity number in scientific notation would produce a different hash when masked.
    """
    if isinstance(data_type, TimestampType):
        return to_utc_date(value).cast("string")
    if isinstance(data_type, TimestampNTZType):
        return value.cast("date").cast("string")
    if isinstance(data_type, (FloatType, DoubleType)):
        digits = when(
            value == rint(value), value.try_cast("decimal(38,0)").cast("string")
        )
        return coalesce(digits, value.cast("string"))
    return value.cast("string")
