"""Exact token counts for texts of any length, using overlap resynchronisation.

A long text is split into overlapping chunks, which are distributed across the cluster and tokenized
with offsets. A chunk may start mid-word, so its first tokens can be wrong. Adjacent chunks are
therefore spliced at a pre-token boundary that both have in their overlap.

Such a boundary is provably also a boundary of the full text. The split pattern has no lookbehind,
so from a true boundary onwards a chunk is split exactly like the full text. Its lookahead is only
two characters, so the left chunk is correct up to a small margin before its end. Finally, merges
never cross a pre-token boundary. If an overlap has no common boundary, the text is retried with
wider overlaps, in the worst case as a single chunk.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
)

from coverlake.llm import arrays, tasks
from coverlake.llm.encoders import Encoder
from coverlake.llm.tasks import Columns
from coverlake.operators.reshape import union_all
from coverlake.session import shuffle_partitions
from coverlake.sources.scratch import materialize

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 128
OVERLAP_GROWTH_FACTOR = 8
LOOK_AHEAD_CHARS = 2


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, n_chunks) per row, using a byte-level ``tokenizers`` file.

    Special tokens are not added, and each one already in a text counts as one token. A null text is
    treated as empty. Rows are counted independently even if they share an id, and other columns
    are ignored.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    encoder = Encoder(tokenizer_path)
    if not encoder.is_byte_level:
        raise ValueError(
            "splices are proven only for byte-level tokenizers without a normaliser"
        )
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    text = coalesce("text", lit(""))
    docs = docs.select(
        "doc_id", octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    needs_chunking = (col("n_bytes") > chunk_chars) & (length("text") > chunk_chars)
    unchunked = tasks.with_text_columns(
        docs.where(~needs_chunking),
        lambda texts: {"n_tokens": np.diff(encoder_bc.value.encode(texts)[0])},
        "n_tokens long",
        slice_bytes=4 * 2**20,
    )
    counts = [
        unchunked.select("doc_id", "n_bytes", "n_tokens", lit(1).alias("n_chunks"))
    ]

    pending = materialize(
        docs.where(needs_chunking).withColumn("row", monotonically_increasing_id())
    )
    while not pending.isEmpty():
        spliced = materialize(
            _merge_chunk_counts(pending, encoder_bc, chunk_chars, overlap_chars)
        )
        counts.append(pending.join(spliced, "row").select(counts[0].columns))
        pending = pending.join(spliced, "row", "left_anti")
        chunk_chars = chunk_chars * 2
        overlap_chars = overlap_chars * OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars)
    return union_all(counts)


def _merge_chunk_counts(
    docs: DataFrame, encoder: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Return (row, n_tokens, n_chunks) for texts with a common boundary in every overlap.

    ``seam`` ``i`` is the overlap after chunk ``i``. Both chunks emit their token count before each
    boundary, negated for the right chunk. Summing over one common boundary per seam gives the
    token count of the full text.
    """
    chunks = tasks.map_partitions(
        docs.select("row", "text"),
        partial(_split_into_chunks, stride, overlap),
        "row long, chunk int, n_chunks int, text string",
    )
    boundaries = tasks.map_partitions(
        chunks.repartition(shuffle_partitions(docs.sparkSession), "row", "chunk"),
        partial(_find_overlap_boundaries, encoder, stride, overlap),
        "row long, n_chunks int, seam int, offset int, tokens long",
    )
    return (
        boundaries.groupBy("row", "n_chunks", "seam", "offset")
        .agg(F.sum("tokens").alias("tokens"), count("*").alias("sides"))
        .where(col("sides") == 2)
        .groupBy("row", "n_chunks", "seam")
        .agg(max_by("tokens", "offset").alias("tokens"))
        .groupBy("row", "n_chunks")
        .agg(F.sum("tokens").alias("n_tokens"), count("*").alias("seams"))
        .where(col("seams") == col("n_chunks"))
        .drop("seams")
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_id, text in zip(batch["row"].to_pylist(), batch["text"]):
            text = text.as_py()
            starts = range(0, max(len(text) - overlap, 1), stride)
            yield {
                "row": [row_id] * len(starts),
                "chunk": np.arange(len(starts)),
                "n_chunks": [len(starts)] * len(starts),
                "text": [text[start : start + stride + overlap] for start in starts],
            }


def _find_overlap_boundaries(
    encoder: Broadcast, stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the pre-token boundaries in each chunk's overlaps, with overlap-relative offsets."""
    tokenizer = encoder.value.tokenizer
    stable_end = stride + overlap - encoder.value.longest_added_token - LOOK_AHEAD_CHARS
    for batch in batches:
        boundaries = []
        for row_id, chunk, n_chunks, text in zip(*batch.columns):
            row_id, chunk, n_chunks = row_id.as_py(), chunk.as_py(), n_chunks.as_py()
            encoding = tokenizer.encode(text.as_py(), add_special_tokens=False)
            pretoken_starts = arrays.run_offsets(np.array(encoding.word_ids))[
                :-1
            ].tolist()
            for token_index in pretoken_starts if chunk else []:
                if (offset := encoding.token_to_chars(token_index)[0]) >= overlap:
                    break
                boundaries.append((row_id, n_chunks, chunk - 1, offset, -token_index))
            if chunk + 1 == n_chunks:
                # Treat the end of the text as a final seam whose right side has no tokens.
                boundaries += [
                    (row_id, n_chunks, chunk, 0, n_tokens)
                    for n_tokens in (len(encoding), 0)
                ]
                continue
            for token_index in reversed(pretoken_starts):
                if (offset := encoding.token_to_chars(token_index)[0]) < stride:
                    break
                if offset <= stable_end:
                    boundaries.append(
                        (row_id, n_chunks, chunk, offset - stride, token_index)
                    )
        columns = np.array(boundaries, np.int64).reshape(-1, 5).T
        yield dict(zip(("row", "n_chunks", "seam", "offset", "tokens"), columns))
