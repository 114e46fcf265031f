"""Parse typed values from raw strings. Invalid values become null.

Spark's casts accept more than the feeds allow ('2024-1-5', '1d', 'NaN'), so each cast is guarded
by a regex. That also keeps most invalid values off the cast's slow failure path.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    nanvl,
    regexp_extract,
    replace,
    translate,
    when,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
INTEGER = r"[+-]?[0-9]++"
UNSIGNED_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
NUMBER_PATTERN = rf"[+-]?{UNSIGNED_DECIMAL_PATTERN}(?:[eE]{INTEGER})?"

# Characters stripped from monetary strings that may include a unit such as '/yr' or 'USD'.
MONEY_SYMBOLS_AND_UNITS = "$,/" + string.ascii_letters

# Supported currency markers, multipliers and payment periods, in lowercase.
CURRENCY_PATTERN = r"(?:\$|usd|rs\.?|inr|₹)"
MULTIPLIERS = {
    "k": 1e3,
    "thousand": 1e3,
    "lakh": 1e5,
    "lakhs": 1e5,
    "m": 1e6,
    "million": 1e6,
    "crore": 1e7,
    "crores": 1e7,
}
PAYMENTS_PER_YEAR = {
    "/yr": 1,
    "/year": 1,
    "p.a.": 1,
    "/quarter": 4,
    "/mo": 12,
    "/month": 12,
}

# Accepted boolean flag values. Matching is case- and whitespace-sensitive.
TRUE_VALUES = ("Yes", "Y", "True", "1")
FALSE_VALUES = ("No", "N", "False", "0")


def full_match_or_null(text: Column, pattern: str, padded: bool = False) -> Column:
    """Return ``text`` on a full regex match, else null. ``padded`` allows outer whitespace."""
    padding = r"\s*+" if padded else ""
    return when(text.rlike(rf"\A{padding}(?:{pattern}){padding}\z"), text)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return full_match_or_null(text, DATE_PATTERN).try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-dd, optionally followed by ' HH:mm:ss', as a UTC timestamp."""
    valid = full_match_or_null(text, f"{DATE_PATTERN}(?: {TIME_PATTERN})?")
    utc_suffix = when(text.contains(" "), "Z").otherwise(" 00:00:00Z")
    return concat(valid, utc_suffix).try_cast("timestamp_ltz")


def parse_instant(text: Column) -> Column:
    """Parse an external timestamp with optional fractional seconds and time zone (default UTC)."""
    has_zone = text.rlike(r":[0-9.]++ ?(?:Z|UTC|[+-][0-9:]++)\s*+\z")
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return when(has_zone, text).otherwise(utc_text).try_cast("timestamp_ltz")


def parse_integer(text: Column, width: str = "int", padded: bool = True) -> Column:
    """Parse optionally signed ASCII digits as ``width`` ('int' or 'bigint'); null on overflow."""
    return full_match_or_null(text, INTEGER, padded).try_cast(width)


def parse_number(text: Column, padded: bool = True) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent."""
    return _finite_or_null(
        full_match_or_null(text, NUMBER_PATTERN, padded).try_cast("double")
    )


def parse_score(text: Column) -> Column:
    """Parse an unsigned decimal number with no exponent or surrounding whitespace."""
    return _finite_or_null(
        full_match_or_null(text, UNSIGNED_DECIMAL_PATTERN).try_cast("double")
    )


def parse_money(text: Column) -> Column:
    """Parse an amount after stripping '$' and ','."""
    return parse_number(replace(replace(text, lit("$")), lit(",")))


def parse_money_with_units(text: Column) -> Column:
    """Parse an amount after stripping symbols and letters: 1200 for '$1,200/yr', 50 for '$50K'."""
    return parse_number(translate(text, MONEY_SYMBOLS_AND_UNITS, ""))


def parse_money_factors(text: Column) -> tuple[Column, Column, Column]:
    """Extract (amount, multiplier, payments per year). The amount is null for unknown units."""
    units = [
        f" ?({'|'.join(map(re.escape, lookup))})?"
        for lookup in (MULTIPLIERS, PAYMENTS_PER_YEAR)
    ]
    pattern = rf"\A\s*+(?:{CURRENCY_PATTERN} ?)?+({NUMBER_PATTERN}){units[0]}(?: ?{CURRENCY_PATTERN})?{units[1]}\s*+\z"
    normalized = replace(replace(lower(text), lit(",")), lit("-$"), lit("-"))

    def get_factor(lookup: dict[str, float], group: int) -> Column:
        factors = create_map(*[lit(part) for entry in lookup.items() for part in entry])
        return coalesce(factors[regexp_extract(normalized, pattern, group)], lit(1))

    amount = regexp_extract(normalized, pattern, 1).try_cast("double")
    return amount, get_factor(MULTIPLIERS, 2), get_factor(PAYMENTS_PER_YEAR, 3)


def parse_money_as_meant(text: Column) -> Column:
    """Parse, scale and annualize an amount: 50000 for '$50K', 1200 for '$100/month'."""
    amount, multiplier, payments_per_year = parse_money_factors(text)
    return _finite_or_null(amount * multiplier * payments_per_year)


def parse_flag(text: Column) -> Column:
    """Parse a yes/no flag as a boolean. Unrecognized values become null."""
    return when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def _finite_or_null(number: Column) -> Column:
    """Replace non-finite values with null and normalize -0.0 to 0.0.

    Infinity minus itself is NaN. Using this instead of a conditional avoids parsing the text twice.
    """
    return nanvl(number + (number - number), lit(None))
