"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

This is a vector bin packing problem. Each sequence is filled using the dot-product heuristic
(Panigrahy et al., "Heuristics for vector bin packing", 2011): among the pieces that fit, pick the
one whose demand best matches the remaining capacity. Pieces are shuffled into pools of a few
thousand, which is enough to pack tightly while keeping the running time linear.

    sequences = assemble_sequences(pack(split_into_pieces(docs, tokenizer_path, end_id, limits), limits))
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    struct,
    transform,
    xxhash64,
)

from coverlake.llm import arrays, tasks
from coverlake.llm.encoders import Encoder
from coverlake.llm.tasks import Columns

POOL_PIECES = 4_096
SLICE_BYTES = 4 * 2**20

_PIECES_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each example, splitting it only if it would not fit in an empty sequence.

    An example consists of the token ids of the column named by ``prompt``, followed by those of
    ``text`` and then ``end_id``. Only the prompt is excluded from the loss. Each output piece is
    (doc_id, start, length, loss_tokens, doc_tokens, ids). Its loss tokens come last, and its ids
    are little-endian 32-bit integers.

    A null text or prompt is treated as empty, so every row yields at least ``end_id``. Each row is
    a separate example regardless of id, and other columns are ignored.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    examples = docs.select(
        "doc_id", "text", (col(prompt) if prompt else lit("")).alias("prompt")
    )
    return tasks.map_partitions(
        examples, partial(_tokenize_and_split, encoder, end_id, limits), _PIECES_SCHEMA
    )


def split_with_loss_masks(
    examples: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Like :func:`split_into_pieces`, for examples with multiple answers, such as rendered chats.

    ``loss_spans`` holds half-open (start, end) character ranges in ``text``. Tokens that overlap a
    span contribute to the loss, as does ``end_id``. Each piece also gets a ``loss_mask`` with one
    byte (1 or 0) per token.

    Spans may overlap or extend beyond the text. Null spans and spans with a null bound are ignored.
    """
    encoder = examples.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    valid_spans = F.filter("loss_spans", lambda span: span["start"] < span["end"])
    return tasks.map_partitions(
        examples.select("doc_id", "text", valid_spans.alias("spans")),
        partial(_tokenize_and_split_masked, encoder, end_id, limits),
        f"{_PIECES_SCHEMA}, loss_mask binary",
    )


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing those columns if they exist.

    Packing uses only ``length`` and ``loss_tokens``, treating nulls as zero. A piece that exceeds a
    limit by itself gets its own sequence. Pieces are shuffled once and sorted by a hash of all
    their columns, which mixes the sources, breaks ties and makes task retries deterministic.
    """
    temp_names = [f"_{position}" for position in range(len(pieces.columns))]
    demands = [
        coalesce(name, lit(0)).cast("long") for name in ("length", "loss_tokens")
    ]
    shuffled = (
        pieces.select("*", *demands)
        .toDF(*temp_names, "length", "loss_tokens")
        .withColumn("order", xxhash64(*temp_names))
        .hint("rebalance", "order")
        .sortWithinPartitions("order")
    )
    schema = shuffled.select(temp_names).schema.toNullable()
    schema = schema.add("sequence_id", "long").add("offset", "long")
    packed = tasks.map_partitions(
        shuffled, partial(_pack_partition, limits, pool_pieces), schema
    )
    passthrough_columns = [
        col(temp_name).alias(original_name)
        for temp_name, original_name in zip(temp_names, pieces.columns)
        if original_name.lower() not in ("sequence_id", "offset")
    ]
    return packed.select(*passthrough_columns, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated, unpadded ``ids`` and ordered ``segments``.

    If the pieces have a ``loss_mask``, it is concatenated in the same way.
    """
    segment_fields = ["offset", "length", "loss_tokens", "doc_id", "start"]
    payload_fields = ["ids", "loss_mask"] if "loss_mask" in packed.columns else ["ids"]
    pieces = array_sort(collect_list(struct(*segment_fields, *payload_fields)))
    concatenated = [
        aggregate(f"pieces.{name}", lit(b""), lambda acc, x: concat(acc, x)).alias(name)
        for name in payload_fields
    ]
    segments = transform("pieces", lambda piece: piece.dropFields(*payload_fields))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select("sequence_id", "n_tokens", *concatenated, segments.alias("segments"))
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> Iterator[list[int]]:
    """Yield the item indices of each bin. ``demands`` has shape (n_resources, n_items).

    Resources are weighted by total demand relative to capacity, so the scarcest one dominates.
    """
    normalized = demands / capacity[:, None]
    weighted = normalized * normalized.sum(axis=1, keepdims=True) / capacity[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    while unassigned.any():
        items = []
        remaining_capacity = capacity.copy()
        candidates = np.flatnonzero(unassigned)
        while len(candidates):
            item = candidates[
                np.argmax(remaining_capacity @ weighted.take(candidates, axis=1))
            ]
            items.append(item)
            unassigned[item] = False
            remaining_capacity -= demands[:, item]
            fits = (
                demands.take(candidates, axis=1) <= remaining_capacity[:, None]
            ).all(axis=0)
            candidates = candidates[fits & unassigned[candidates]]
        yield items


def _pack_partition(
    limits: SequenceLimits, pool_pieces: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    next_id = tasks.get_partition_id_offset()
    for pool in _iter_pools(batches, pool_pieces):
        lengths = pool["length"].to_numpy()
        demands = np.vstack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bins = list(pack_bins_by_dot_product(demands, np.array(astuple(limits))))
        piece_indices = np.concatenate(bins)
        bin_offsets = arrays.lengths_to_offsets(list(map(len, bins)))
        bin_indices = arrays.offsets_to_row_indices(bin_offsets)
        token_offsets = arrays.lengths_to_offsets(lengths[piece_indices])
        yield tasks.to_column_dict(pool.take(piece_indices)) | {
            "sequence_id": next_id + bin_indices,
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]],
        }
        next_id += len(bins)


def _iter_pools(
    batches: Iterator[pa.RecordBatch], pool_size: int
) -> Iterator[pa.Table]:
    """Yield pools of ``pool_size`` rows. The last includes the remainder to avoid a small pool."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= 2 * pool_size:
            yield table[:pool_size]
            table = table[pool_size:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _tokenize_and_split(
    encoder: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        for texts in arrays.slices(batch["text"], SLICE_BYTES):
            examples, batch = batch[: len(texts)], batch[len(texts) :]
            prompts, answers = (
                _encode_to_bytes(encoder.value, examples[name])
                for name in ("prompt", "text")
            )
            pieces = []
            for doc_id, prompt, answer in zip(
                examples["doc_id"].to_pylist(), prompts, answers
            ):
                ids = prompt + answer + end_id.to_bytes(4, "little")
                n_tokens = len(ids) // 4
                pieces += [
                    (
                        doc_id,
                        start,
                        end - start,
                        loss_tokens,
                        n_tokens,
                        ids[4 * start : 4 * end],
                    )
                    for start, end, loss_tokens in _iter_piece_bounds(
                        len(prompt) // 4, n_tokens, limits
                    )
                ]
            column_names = (
                "doc_id",
                "start",
                "length",
                "loss_tokens",
                "doc_tokens",
                "ids",
            )
            yield dict(zip(column_names, zip(*pieces)))


def _encode_to_bytes(encoder: Encoder, texts: pa.Array) -> list[bytes]:
    offsets, ids = encoder.encode(texts)
    return arrays.as_binary(4 * offsets, ids).to_pylist()


def _iter_piece_bounds(
    n_prompt_tokens: int, n_tokens: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, loss token count) for each piece, making it as long as the limits allow."""
    start = 0
    while start < n_tokens:
        loss_start = max(start, n_prompt_tokens)
        end = min(n_tokens, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end, max(end - loss_start, 0)
        start = end


def _tokenize_and_split_masked(
    encoder: Broadcast,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        pieces = []
        for doc_id, text, spans in zip(*batch.columns):
            text = text.as_py() or ""
            encoding = encoder.value.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array([*encoding.ids, end_id], "<u4")
            loss_mask = np.append(
                _token_overlap_mask(encoding.offsets, spans.as_py() or [], len(text)),
                True,
            )
            pieces += [
                {
                    "doc_id": doc_id.as_py(),
                    "start": start,
                    "length": end - start,
                    "loss_tokens": loss_tokens,
                    "doc_tokens": len(ids),
                    "ids": ids[start:end].tobytes(),
                    "loss_mask": loss_mask[start:end].tobytes(),
                }
                for start, end, loss_tokens in _iter_masked_piece_bounds(
                    loss_mask, limits
                )
            ]
        yield {name: [piece[name] for piece in pieces] for name in pieces[0]}


def _token_overlap_mask(
    token_ranges: list[tuple[int, int]], spans: list[dict], n_chars: int
) -> np.ndarray:
    """Return a boolean mask of the tokens whose character range overlaps any span."""
    bounds = np.array(
        [(span["start"], span["end"]) for span in spans], np.int64
    ).reshape(-1, 2)
    coverage_cumsum = arrays.lengths_to_offsets(
        arrays.span_coverage_mask(n_chars, *bounds.clip(0, n_chars).T)
    )
    starts, ends = np.array(token_ranges, np.int64).reshape(-1, 2).T
    return coverage_cumsum[ends] > coverage_cumsum[starts]


def _iter_masked_piece_bounds(
    loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Like :func:`_iter_piece_bounds`, but with an arbitrary per-token loss mask."""
    mask_cumsum = arrays.lengths_to_offsets(loss_mask)
    start = 0
    while start < len(loss_mask):
        first_over_limit = np.searchsorted(
            mask_cumsum, mask_cumsum[start] + limits.loss_tokens, "right"
        )
        end = min(start + limits.tokens, int(first_over_limit) - 1)
        yield start, end, int(mask_cumsum[end] - mask_cumsum[start])
        start = end
