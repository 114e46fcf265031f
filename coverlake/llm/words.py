"""Vectorised word splitting for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from coverlake.llm import arrays

WHITE_SPACE = r"[\x20\x09-\x0D]"

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def is_white_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` covers words ``offsets[t]:offsets[t + 1]`` and bytes
    ``byte_offsets[t]:byte_offsets[t + 1]``. A null text is treated as empty.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: arrays.ArrowColumn) -> Words:
        byte_offsets, data = arrays.get_offsets_and_bytes(texts)
        in_word = ~is_white_space(data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[byte_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data, byte_offsets, np.searchsorted(starts, byte_offsets), starts, ends
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        return arrays.hash_spans(self.data, self.starts, self.ends)

    @cached_property
    def codes(self) -> np.ndarray:
        """Dictionary codes for this batch. Words share a code if and only if they are equal."""
        return self.as_binary().dictionary_encode().indices.to_numpy()

    def as_binary(self) -> pa.Array:
        word_bytes = self.data[~is_white_space(self.data)]
        return arrays.as_binary(
            arrays.lengths_to_offsets(self.ends - self.starts), word_bytes
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of ``width`` words within one text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def window_hashes(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of each window of ``width`` words, deterministic across tasks."""
        hashes = np.zeros(len(window_starts), np.uint64)
        for offset in range(width if len(window_starts) else 0):
            hashes *= HASH_BASE
            hashes += self.hashes[window_starts + offset]
        return arrays.mix64(hashes)


def factorize_windows(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Dictionary-encode the ``width``-code windows at ``starts``, in order of first appearance."""
    if not len(starts):
        return np.zeros(0, np.int32)
    windows = pa.py_buffer(sliding_window_view(codes, width)[starts])
    keys = pa.Array.from_buffers(
        pa.binary(codes.itemsize * width), len(starts), [None, windows]
    )
    return keys.dictionary_encode().indices.to_numpy()


def duplicate_mask(codes: np.ndarray) -> np.ndarray:
    """Flag repeats of an earlier code. Codes must be numbered in order of first appearance."""
    is_duplicate = np.zeros(len(codes), bool)
    is_duplicate[1:] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return is_duplicate
