"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique", 2016).

Each round replaces every run of a repeated symbol with a new symbol. It then repeatedly partitions
the alphabet into left and right symbols and replaces every left-right pair. A new symbol is
identified by a hash of what it replaces, and that hash determines its side. All tasks therefore
assign the same hashes without a shared dictionary, and identical passages are parsed the same way
at any position, except near their boundaries.

To bound these boundary effects, every symbol tracks its context: the span of words that determined
it. A symbol is interior to a window if the window contains its context. Identical windows have
identical interior symbols.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from coverlake.llm import arrays
from coverlake.llm.words import HASH_BASE

# Each step merges a quarter of the adjacent pairs, so a round shrinks the sequence about fourfold.
PAIR_STEPS = 5


class Symbols(NamedTuple):
    names: np.ndarray
    lengths: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def compute_top_symbols(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of the top-ranked interior symbol of the ``width``-word window at each position.

    ``word_hashes`` holds 64-bit hashes. Each result depends only on the words in its window. Longer
    symbols rank higher, up to a quarter of the window, at which length chance matches are rare.
    Ties go to the shortest context, since it fits in the most windows.
    """
    symbols = Symbols(
        *map(
            np.concatenate,
            zip(*_iter_new_symbols(word_hashes, width.bit_length() // 2)),
        )
    )
    first_windows = symbols.context_ends - width
    end_windows = symbols.context_starts + 1
    lengths = np.minimum(symbols.lengths, min(width // 4, 255)).astype(np.uint64)
    window_counts = np.clip(end_windows - first_windows, 0, 255).astype(np.uint64)
    ranks = lengths << 56 | window_counts << 48 | symbols.names >> 16
    return arrays.mix64(
        _max_over_spans(
            len(word_hashes), np.maximum(first_windows, 0), end_windows, ranks, width
        )
    )


def _iter_new_symbols(word_hashes: np.ndarray, rounds: int) -> Iterator[Symbols]:
    """Yield the initial word symbols, then the symbols created by each compression step."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, np.ones_like(positions), positions, positions + 1)
    yield symbols
    for step_number, compress in enumerate(
        [_compress_runs, *[_compress_pairs] * PAIR_STEPS] * rounds
    ):
        if len(symbols.names) > 1:
            symbols, is_new = compress(symbols, step_number)
            yield symbols.take(np.flatnonzero(is_new))


def _compress_runs(symbols: Symbols, number: int) -> tuple[Symbols, np.ndarray]:
    boundaries = arrays.run_offsets(symbols.names)
    run_starts = boundaries[:-1]
    run_lengths = np.diff(boundaries)
    hashes = symbols.names[run_starts]
    is_run = run_lengths > 1
    hashes[is_run] = _joined(hashes[is_run], arrays.mix64(run_lengths[is_run]), number)
    # The context includes both neighbours, since they delimit the run even if its length is one.
    starts, ends = _padded_contexts(symbols)
    lengths = np.add.reduceat(symbols.lengths, run_starts)
    return Symbols(hashes, lengths, starts[run_starts], ends[boundaries[1:]]), is_run


def _compress_pairs(symbols: Symbols, number: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.names >> number & 1).astype(bool)
    boundaries = np.flatnonzero(
        np.concatenate([[True], ~is_left[:-1] | is_left[1:], [True]])
    )
    first_idx = boundaries[:-1]
    last_idx = boundaries[1:] - 1
    hashes = symbols.names[first_idx]
    is_pair = last_idx > first_idx
    pair_idx = np.flatnonzero(is_pair)
    hashes[pair_idx] = _joined(
        hashes[pair_idx], symbols.names[last_idx[pair_idx]], number
    )
    # An unpaired symbol's context includes the neighbour whose side prevented the merge.
    starts, ends = _padded_contexts(symbols)
    lengths = symbols.lengths[first_idx] + is_pair * symbols.lengths[last_idx]
    contexts = (
        starts[first_idx + is_left[first_idx]],
        ends[last_idx + is_left[last_idx]],
    )
    return Symbols(hashes, lengths, *contexts), is_pair


def _joined(left: np.ndarray, right: np.ndarray, number: int) -> np.ndarray:
    return arrays.mix64(left * HASH_BASE + right + number)


def _padded_contexts(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Prepend a sentinel to the context starts and append one to the ends, both outside any window."""
    start_sentinel = np.int32(-1)
    end_sentinel = np.int32(np.iinfo(np.int32).max)
    return np.append(start_sentinel, symbols.context_starts), np.append(
        symbols.context_ends, end_sentinel
    )


def _max_over_spans(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray, max_length: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the spans that contain it.

    This is a sparse table in reverse: each span is covered by two blocks of power-of-two length,
    and each block propagates its value to its halves, from the largest block size to the smallest.
    """
    maxima = np.zeros(size, np.uint64)
    lengths = ends - starts
    for level in reversed(range(max_length.bit_length())):
        block_size = 1 << level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        span_idx = np.flatnonzero(lengths >> level == 1)
        np.maximum.at(maxima, starts[span_idx], values[span_idx])
        np.maximum.at(maxima, ends[span_idx] - block_size, values[span_idx])
    return maxima
