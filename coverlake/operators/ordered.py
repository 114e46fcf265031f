"""Running sums and lag values over groups of any size.

A plain window sorts each group in a single task. Here the rows are first range-partitioned by
(key, order) into blocks of roughly equal size, so a large group spans many blocks. Windows run
within each block, and one summary row per block carries state across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from coverlake.sources.scratch import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key. Keys must be non-null and the ordering must have no ties.

    ``cut`` is the subset of ``blocks`` whose keys may span a block boundary. Every transformation
    is applied to both, so carry-over values can be computed without processing the other rows.
    """

    blocks: DataFrame
    cut: DataFrame
    keys: list[str]
    order: list[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_count: int | None = None,
    ) -> OrderedRows:
        """Range-partition ``df`` into blocks. By default, Spark picks the count by data size."""
        partition_args = (
            [block_count, *keys, *order] if block_count else [*keys, *order]
        )
        # Range boundaries come from a random sample, so materialize before anything depends on them.
        blocks = materialize(
            df.repartitionByRange(*partition_args).withColumn(
                BLOCK, spark_partition_id()
            )
        )
        # Only a block's last key can continue into a later block, so this is one row per block.
        last_keys = blocks.groupBy(BLOCK).agg(F.max(struct(*keys)).alias("key"))
        boundary_rows = blocks.join(
            broadcast(last_keys.select("key.*")), list(keys), "left_semi"
        )
        return cls(blocks, boundary_rows, list(keys), list(order))

    def rows(self) -> DataFrame:
        return self.blocks.drop(BLOCK)

    def where(self, condition: Column) -> OrderedRows:
        return self._apply(lambda df: df.where(condition))

    def with_previous(self, **values: Column) -> OrderedRows:
        """Add each value lagged by one row within its key; null for the key's first row."""
        last_values = {
            name: struct(*self.order, value.alias("_value"))
            for name, value in values.items()
        }
        is_first_in_block = row_number().over(self._within_block()) == 1
        columns = {
            name: when(is_first_in_block, col(f"_carried.{name}._value")).otherwise(
                lag(value).over(self._within_block())
            )
            for name, value in values.items()
        }
        return self._with(columns, F.max, last_values)

    def with_running_sum(self, **values: Column) -> OrderedRows:
        """Add a per-key running sum of each non-null value, including the current row."""
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            name: F.sum(value).over(running_window)
            + coalesce(f"_carried.{name}", lit(0))
            for name, value in values.items()
        }
        return self._with(columns, F.sum, values)

    def _apply(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedRows:
        return replace(self, blocks=transform(self.blocks), cut=transform(self.cut))

    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK).orderBy(*self.order)

    def _with(
        self,
        columns: dict[str, Column],
        agg_fn: Callable[[Column | str], Column],
        values: dict[str, Column],
    ) -> OrderedRows:
        """Add ``columns``, which may use ``_carried``: ``values`` aggregated over preceding blocks.

        The broadcast holds at most two rows per block, regardless of table size.
        """
        preceding_blocks = Window.partitionBy(*self.keys).orderBy(BLOCK)
        preceding_blocks = preceding_blocks.rowsBetween(Window.unboundedPreceding, -1)
        carry_struct = struct(
            *[agg_fn(name).over(preceding_blocks).alias(name) for name in values]
        )
        carry_df = broadcast(
            self.cut.groupBy(*self.keys, BLOCK)
            .agg(*[agg_fn(value).alias(name) for name, value in values.items()])
            .select(*self.keys, BLOCK, carry_struct.alias("_carried"))
        )

        def add_columns(df: DataFrame) -> DataFrame:
            joined = df.join(carry_df, [*self.keys, BLOCK], "left")
            return joined.withColumns(columns).drop("_carried")

        return self._apply(add_columns)
