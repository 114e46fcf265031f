"""Score texts with a pretrained byte-level PPM model and an add-one smoothed word unigram baseline.

Both models are tables that grow with the corpus, so neither is broadcast. The distinct words and
n-grams of each block are joined to the model, and the results are summed per text within the block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from coverlake.llm import arrays, ppm, tasks
from coverlake.llm.blocks import BLOCK, ROW, DocumentBlocks
from coverlake.llm.tasks import Columns
from coverlake.llm.words import Words
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize

ORDER = 4
BLOCK_BYTES = 16 * 2**20

# Splits each text into a list of words or n-grams.
Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model and its word unigram baseline.

    ``word_counts`` has columns (item, count). The end-of-text marker counts as one extra word.
    """

    trie: ppm.Trie
    word_counts: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct_tokens: int

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return (doc_id, n_tokens, n_known, base_score, score, bits_per_byte) for every row.

        ``score`` and ``base_score`` are the log10 probabilities of the text, including its
        end-of-text marker, under the PPM and unigram models respectively. ``n_known`` counts the
        tokens seen in training.

        A null or empty text consists of just the marker, and texts are never truncated. Rows are
        scored independently regardless of id, and other columns are ignored.
        """
        blocks = DocumentBlocks.of(docs.select("doc_id", "text"), block_bytes)
        with tasks.shuffles_released(docs.sparkSession):
            word_sums = materialize(self._word_sums(blocks))
        n_tokens = col("n_words") + 1
        log_denominator = math.log10(self.n_tokens + self.n_distinct_tokens + 1)
        base_score = (
            col("log10_count")
            + math.log10(self.n_texts + 1)
            - n_tokens * log_denominator
        )
        return word_sums.join(self._gram_sums(blocks).drop("doc_id"), ROW).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (col("known").cast("long") + int(self.n_texts > 0)).alias("n_known"),
            base_score.alias("base_score"),
            col("log10_probability").alias("score"),
            (-col("log10_probability") * math.log2(10) / col("n_items")).alias(
                "bits_per_byte"
            ),
        )

    def _word_sums(self, blocks: DocumentBlocks) -> DataFrame:
        block_words = _distinct_items(blocks, _split_words, "binary")
        count = coalesce("count", lit(0))
        values = lookup_join(block_words, self.word_counts, "item").select(
            BLOCK, "slot", count.alias("value")
        )
        measures = {
            "log10_count": lambda counts: np.log10(counts + 1),
            "known": np.sign,
        }
        return _sum_measures_per_text(
            blocks, _split_words, values, measures
        ).withColumnRenamed("n_items", "n_words")

    def _gram_sums(self, blocks: DocumentBlocks) -> DataFrame:
        splitter = partial(ppm.grams_of, self.trie.order)
        block_grams = materialize(
            _distinct_items(blocks, splitter, "long").withColumnRenamed("item", "gram")
        )
        log_probs = self.trie.log_probabilities(block_grams.select("gram").distinct())
        values = lookup_join(block_grams, log_probs, "gram").select(
            BLOCK, "slot", col("log10_probability").alias("value")
        )
        return _sum_measures_per_text(
            blocks, splitter, values, {"log10_probability": np.asarray}
        )


def train(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Train both models by counting all words and n-grams after ASCII lowercasing.

    Null texts are treated as empty, and rows are not deduplicated. With an empty corpus, all bytes
    are equally likely.
    """
    with tasks.shuffles_released(docs.sparkSession):
        gram_counts = _count_items(docs, partial(ppm.grams_of, order), "long")
        trie = ppm.Trie.of(order, gram_counts.withColumnRenamed("item", "gram"))
        word_counts = materialize(_count_items(docs, _split_words, "binary"))
    n_texts, (n_words, n_distinct) = (
        docs.count(),
        word_counts.agg(F.sum("count"), F.count("*")).first(),
    )
    return LanguageModel(
        trie, word_counts, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def _split_words(texts: pa.Array) -> pa.ListArray:
    words = Words.of(texts)
    return arrays.to_list_array(words.offsets, words.as_binary())


def _tokenize_slices(
    splitter: Splitter, texts: arrays.ArrowColumn
) -> Iterator[pa.ListArray]:
    return (splitter(pc.ascii_lower(chunk)) for chunk in arrays.slices(texts))


def _count_items(docs: DataFrame, splitter: Splitter, item_type: str) -> DataFrame:
    """Return (item, count) across all texts, pre-aggregating each batch before the shuffle."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunks = [
                lists.flatten().value_counts()
                for lists in _tokenize_slices(splitter, batch["text"])
            ]
            table = pa.Table.from_struct_array(pa.chunked_array(chunks))
            totals = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield {"item": totals["values"], "count": totals["counts_sum"]}

    counts = tasks.map_partitions(
        docs.select("text"), count_per_batch, f"item {item_type}, count long"
    )
    return counts.groupBy("item").agg(F.sum("count").alias("count"))


def _distinct_items(
    blocks: DocumentBlocks, splitter: Splitter, item_type: str
) -> DataFrame:
    """Return (block, slot, item) for each block's distinct items, numbered by first occurrence."""

    def index_distinct_items(docs: pa.Table) -> Columns:
        chunks = [
            lists.flatten().unique()
            for lists in _tokenize_slices(splitter, docs["text"])
        ]
        items = pa.chunked_array(chunks).unique()
        block_ids = pa.repeat(docs[BLOCK][0], len(items))
        return {BLOCK: block_ids, "slot": np.arange(len(items)), "item": items}

    return blocks.apply(index_distinct_items, f"block long, slot int, item {item_type}")


def _sum_measures_per_text(
    blocks: DocumentBlocks,
    splitter: Splitter,
    values: DataFrame,
    measures: dict[str, Callable],
) -> DataFrame:
    """Count each text's items and sum each measure over their (block, slot, value) entries."""

    def aggregate_block(docs: pa.Table, block_values: pa.Table) -> Columns:
        values_by_slot = np.empty(block_values.num_rows)
        values_by_slot[block_values["slot"].to_numpy()] = block_values[
            "value"
        ].to_numpy()
        chunks = [
            (lists.offsets.to_numpy().copy(), lists.flatten().dictionary_encode())
            for lists in _tokenize_slices(splitter, docs["text"])
        ]
        dictionaries = [items.dictionary for _, items in chunks]
        slots = pa.concat_arrays(dictionaries).dictionary_encode().indices.to_numpy()
        values_by_chunk = np.split(
            values_by_slot[slots], np.cumsum([len(d) for d in dictionaries])
        )
        sums = {
            name: np.concatenate(
                [
                    arrays.row_sums(
                        measure(chunk_values)[items.indices.to_numpy()],
                        offsets,
                        np.float64,
                    )
                    for (offsets, items), chunk_values in zip(chunks, values_by_chunk)
                ]
            )
            for name, measure in measures.items()
        }
        counts = np.concatenate([np.diff(offsets) for offsets, _ in chunks])
        return sums | {ROW: docs[ROW], "doc_id": docs["doc_id"], "n_items": counts}

    measure_schema = ", ".join(f"{name} double" for name in measures)
    return blocks.receiving(values).apply(
        aggregate_block, f"row long, doc_id long, n_items long, {measure_schema}"
    )
