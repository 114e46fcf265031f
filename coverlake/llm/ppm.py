"""Prediction by partial matching (PPM), with the byte context trie stored in two DataFrames.

A byte is coded in the longest context in which it was observed. Each longer context emits an escape
weighted by its number of distinct bytes (method C of Moffat, "Implementing the PPM data compression
scheme", 1990). After an escape, the bytes seen in that context are excluded from shorter contexts.

A *gram* is a byte n-gram: one byte and the ``order`` bytes before it, packed into a big-endian
integer. A *node* is a context prefixed with a 1 bit to distinguish contexts of different lengths.
An *edge* is a node followed by a byte. A node has at most 256 edges, so every group stays small
regardless of trie size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    isnull,
    lead,
    lit,
    log10,
    sequence,
    shiftright,
    when,
)

from coverlake.llm import arrays
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize

# Sentinel bytes that never occur in UTF-8. BEFORE_TEXT left-pads contexts and is never predicted.
BEFORE_TEXT, END_OF_TEXT = 0xFE, 0xFF
ALPHABET_SIZE = 255
MAX_ORDER = 6


def grams_of(order: int, texts: pa.Array) -> pa.ListArray:
    """Return each text's n-grams: one per byte, plus one for the end-of-text marker."""
    offsets, data = arrays.get_offsets_and_bytes(texts)
    separator = np.array([END_OF_TEXT] + [BEFORE_TEXT] * order, np.uint8)
    stream = np.insert(
        data, np.repeat(offsets, len(separator)), np.tile(separator, len(offsets))
    )[1:]
    grams = arrays.sliding_uint64(stream, ">")[: len(stream) - order] >> 8 * (7 - order)
    valid_grams = grams[stream[order:] != BEFORE_TEXT]
    return arrays.to_list_array(
        offsets + np.arange(len(offsets)), valid_grams.view(np.int64)
    )


@dataclass(frozen=True)
class Trie:
    """A context trie stored as ``edges`` (edge, count) and ``nodes`` (node, total, kinds, excluded).

    ``kinds`` is a node's number of edges, and ``total`` is the sum of their counts. ``excluded`` is
    the sum of the counts of the same bytes in the next shorter context.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def of(cls, order: int, gram_counts: DataFrame) -> Trie:
        """Build a trie from (gram, count) rows."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        depth = col("depth")
        edges = materialize(
            gram_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
            .groupBy(_edge("gram", depth).alias("edge"), depth)
            .agg(F.sum("count").alias("count"))
        )
        suffix_counts = edges.where(depth < order).select(
            col("edge").alias("shorter"), col("count").alias("shorter_count")
        )
        edges_with_suffix = edges.withColumn("shorter", _edge("edge", depth - 1))
        nodes = (
            lookup_join(edges_with_suffix, suffix_counts, "shorter")
            .groupBy(shiftright("edge", 8).alias("node"))
            .agg(
                F.sum("count").alias("total"),
                count("*").alias("kinds"),
                F.sum("shorter_count").alias("excluded"),
            )
        )
        return cls(order, edges.drop("depth"), materialize(nodes))

    def log_probabilities(self, grams: DataFrame) -> DataFrame:
        """Return (gram, log10_probability) for each n-gram's last byte. Inputs must be distinct."""
        # Most n-grams are coded in their longest context. Only the rest back off to the root.
        longest_context = lookup_join(
            grams.withColumn("edge", _edge("gram", lit(self.order))), self.edges, "edge"
        )
        min_depth = when(isnull("count"), 0).otherwise(self.order)
        steps = longest_context.select(
            "gram", explode(sequence(min_depth, lit(self.order))).alias("depth")
        )
        edge = _edge("gram", col("depth"))
        steps = steps.withColumns({"edge": edge, "node": shiftright(edge, 8)})
        steps = lookup_join(
            lookup_join(steps, self.edges, "edge"), self.nodes, "node"
        ).fillna(0)

        def get_from_longer_context(col_name: str) -> Column:
            return lead(col_name, 1, 0).over(
                Window.partitionBy("gram").orderBy("depth")
            )

        escape_weight = col("kinds") - get_from_longer_context("kinds")
        total_weight = (
            col("total") - get_from_longer_context("excluded") + escape_weight
        )
        probability = (
            when((get_from_longer_context("count") > 0) | (escape_weight == 0), 1.0)
            .when(col("count") > 0, col("count") / total_weight)
            .otherwise(escape_weight / total_weight)
        )
        # After an escape from the root, all bytes unseen in training are equally likely.
        is_unseen = (col("depth") == 0) & (col("count") == 0)
        probability /= when(is_unseen, ALPHABET_SIZE - col("kinds")).otherwise(1)
        return (
            steps.select("gram", log10(probability).alias("step"))
            .groupBy("gram")
            .agg(F.sum("step").alias("log10_probability"))
        )


def _edge(gram_col: str, depth: Column) -> Column:
    """Return the edge key for an n-gram's last byte with ``depth`` bytes of context."""
    marker_bit = call_function("shiftleft", lit(1).cast("long"), 8 * (depth + 1))
    return col(gram_col).bitwiseAND(marker_bit - 1) + marker_bit
