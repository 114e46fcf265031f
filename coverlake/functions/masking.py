"""Masking functions for identity numbers. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, right, sha2


def hash_mask(text: Column) -> Column:
    """Return the SHA-256 hex digest of ``text``.

    The result still works as a join key, but identity numbers are short enough to brute-force.
    Use :func:`salted_token` for data exported from the warehouse.
    """
    return sha2(text, 256)


def hash_keeping_end(text: Column, visible: int = 2) -> Column:
    """Hash all but the last ``visible`` characters and append those characters unmasked."""
    return concat(
        hash_mask(left(text, length(text) - visible)), right(text, lit(visible))
    )


def mask_keep_prefix(text: Column, visible: int, mask_length: int) -> Column:
    """Keep the first ``visible`` characters and append a fixed-length mask of asterisks."""
    return concat(left(text, lit(visible)), lit("*" * mask_length))


def mask_middle(text: Column, mask: str, visible: int = 2) -> Column:
    """Return the first and last ``visible`` characters with ``mask`` between them."""
    return concat(left(text, lit(visible)), lit(mask), right(text, lit(visible)))


def salted_token(text: Column, salt: Column) -> Column:
    """Return the SHA-256 hex digest of ``<salt>:<text>``."""
    return hash_mask(concat(salt, lit(":"), text))
