"""Record hashes and generated IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, sha2, xxhash64

NULL_MARKER = "<null>"


def record_hash(*parts: Column | str, separator: str = "||") -> Column:
    """Return the SHA-256 hex digest of ``parts`` joined by ``separator``, skipping nulls."""
    return sha2(concat_ws(separator, *parts), 256)


def content_id(*parts: Column | str) -> Column:
    """Return a record hash that preserves null positions, so (a, null) differs from (null, a)."""
    return record_hash(*[coalesce(part, lit(NULL_MARKER)) for part in parts])


def short_hash(*parts: Column | str) -> Column:
    """Return a 16-bit hash, which speeds up sorting by ``parts`` and is cheap to shuffle."""
    return xxhash64(*parts).bitwiseAND(0xFFFF)


def random_id() -> Column:
    """Generate a UUID per row. Add it last: nondeterministic columns block predicate pushdown."""
    return expr("uuid()")
