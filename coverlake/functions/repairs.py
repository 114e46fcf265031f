"""Fill in or clamp missing and invalid values without dropping the row."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

DEFAULT_CREDIT_SCORE = 650
MIN_CREDIT_SCORE = 300
MAX_CREDIT_SCORE = 900

# Sentinel that source systems use for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def is_possible_credit_score(score: Column) -> Column:
    return score.between(MIN_CREDIT_SCORE, MAX_CREDIT_SCORE)


def repair_credit_score(score: Column) -> Column:
    """Fill null scores with the default. Other scores are unchanged, even if out of range."""
    return coalesce(score, lit(DEFAULT_CREDIT_SCORE))


def repair_age(age: Column) -> Column:
    """Replace null or negative ages with 0."""
    return greatest(age, lit(0))


def repair_claims_history(claims: Column) -> Column:
    """Clamp negative claim counts to 0, preserving nulls."""
    return when(claims < 0, 0).otherwise(claims)


def repair_risk_score(score: Column) -> Column:
    """Replace negative scores with null."""
    return when(score >= 0, score)


CUSTOMER_REPAIRS = {
    "credit_score": repair_credit_score,
    "age": repair_age,
    "claims_history": repair_claims_history,
}
