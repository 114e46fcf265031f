"""Deterministic deduplication."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64

from coverlake.functions.keys import short_hash


def max_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    by_hash: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return each key's maximum row by ``order``. Nulls sort lowest and strings by code point.

    This uses an aggregation rather than a window, so rows are partially aggregated before the
    shuffle and streaming DataFrames are supported. Null keys are treated as equal. The result
    contains the keys, the ``order`` columns and any additional ``aggregates``.

    Spark sorts by the keys to aggregate, which is slow for IDs with a common prefix. ``by_hash``
    sorts by their hash instead, but a later join on the same keys then needs another shuffle.
    """
    # The streaming state store is keyed by the full hash.
    hash_fn = xxhash64 if rows.isStreaming else short_hash
    group_cols = [hash_fn(*keys), *keys] if by_hash else keys
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = rows.groupBy(*group_cols).agg(
        F.max(struct(*order)).alias("_winner"), *extra_aggs
    )
    return grouped.select(*keys, "_winner.*", *aggregates)


@dataclass(frozen=True)
class Grain:
    """A table's business key and the ordering columns that determine a record's latest version."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    by_hash: bool = False

    def latest(
        self, rows: DataFrame, /, *columns: str, **aggregates: Column
    ) -> DataFrame:
        """Return the keys and ``columns`` (default: the ordering columns) of each latest version.

        Tie-breakers after the last requested column cannot change the result, so they are not read.
        """
        value_cols = [name for name in columns or self.order if name not in self.keys]
        order = [*self.order, *[name for name in value_cols if name not in self.order]]
        pruned_order = order[: max(map(order.index, value_cols), default=0) + 1]
        latest_df = max_row_per_key(
            rows, self.keys, pruned_order, self.by_hash, **aggregates
        )
        return latest_df.select(*self.keys, *value_cols, *aggregates)
