"""Helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    totals = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=dtype
    )
    return totals


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    size = len(columns[0])
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[[0, size]] = True
    for column in columns:
        is_boundary[1:size] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def span_coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    lengths = ends - starts
    n_blocks = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, n_blocks)
    excess_bits = 8 * np.maximum(block_offsets + 8 - np.repeat(lengths, n_blocks), 0)
    blocks = sliding_uint64(data)[
        np.repeat(starts, n_blocks) + block_offsets
    ] << excess_bits.view(np.uint64)
    totals = row_sums(
        mix64(mix64(blocks) + block_offsets.view(np.uint64)),
        lengths_to_offsets(n_blocks),
        np.uint64,
    )
    return mix64(totals + lengths.astype(np.uint64))


def whole(column: ArrowColumn) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    if isinstance(column, pa.ChunkedArray):
        return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    return column


def get_offsets_and_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary column, treating nulls as empty."""
    texts = whole(texts).cast(pa.large_binary())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def as_binary(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy the byte spans into an Arrow binary array. Spans may overlap."""
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([content[start:end] for start, end in spans], pa.binary())


def get_offsets_and_values(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric list column, treating nulls as empty."""
    lists = whole(lists)
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(texts: ArrowColumn, target_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive row-aligned slices of about ``target_bytes`` bytes to limit memory use."""
    texts = whole(texts)
    boundaries = run_offsets(get_offsets_and_bytes(texts)[0][:-1] // target_bytes)
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        yield texts[start:end]
