"""Exact per-text statistics: word counts, character class counts and repetition metrics."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverlake.llm import arrays
from coverlake.llm.words import Words, duplicate_mask, factorize_windows

# Markup and formatting characters.
SYMBOLS = "#*$%&|<>"

REPEAT_WINDOW = 5


def byte_class(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode("ascii")))


_IS_SYMBOL = byte_class(SYMBOLS)
_CHARACTER_CLASSES = {
    "capitals": byte_class(string.ascii_uppercase),
    "digits": byte_class(string.digits),
    "stops": byte_class(".,"),
    "exclamations": byte_class("!?"),
    "punctuation": byte_class(string.punctuation),
    "line_breaks": byte_class("\n"),
}


def compute_base_counts(words: Words) -> dict[str, np.ndarray]:
    """Count words, word code points, symbols, duplicate lines and repeated-window words by text."""
    word_bytes = arrays.row_sums(words.ends - words.starts, words.offsets)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - _count_bytes(words, words.data & 0xC0 == 0x80),
        "n_symbols": _count_bytes(words, _IS_SYMBOL.take(words.data)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def compute_text_profile(texts: pa.Array) -> np.ndarray:
    """Return a row of ratios per text, independent of vocabulary and largely of text length."""
    words = Words.of(texts)
    counts = compute_base_counts(words)
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    class_counts = {
        name: _count_bytes(words, in_class.take(words.data))
        for name, in_class in _CHARACTER_CLASSES.items()
    }
    run_starts = arrays.run_offsets(
        arrays.offsets_to_row_indices(words.offsets), words.codes
    )[:-1]
    n_runs = np.diff(np.searchsorted(run_starts, words.offsets))
    ratios = [
        *[count / n_chars for count in (counts["n_symbols"], *class_counts.values())],
        counts["n_dup_lines"] / (class_counts["line_breaks"] + 1),
        counts["n_repeat_words"] / n_words,
        (words.counts - n_runs) / n_words,
        arrays.row_sums(word_lengths <= 3, words.offsets) / n_words,
    ]
    return np.column_stack(
        [np.log1p(words.counts), np.log(n_chars / n_words), *np.sqrt(ratios)]
    )


def _count_bytes(words: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_offsets))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line of the same text."""
    lines_by_text = pc.split_pattern(
        arrays.as_binary(words.byte_offsets, words.data), b"\n"
    )
    offsets = lines_by_text.offsets.to_numpy()
    lines = lines_by_text.flatten()
    trimmed = pc.ascii_ltrim_whitespace(lines.view(pa.string()))
    codes = _codes_within_texts(lines.dictionary_encode().indices.to_numpy(), offsets)
    return arrays.row_sums(
        duplicate_mask(codes) & (pc.binary_length(trimmed).to_numpy() > 0), offsets
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by a window (n-gram) that occurs more than once in the same text."""
    window_starts = words.windows(REPEAT_WINDOW)
    codes = _codes_within_texts(words.codes, words.offsets)
    # A window can repeat only if each of its words does.
    singletons_before = arrays.lengths_to_offsets(np.bincount(codes)[codes] == 1)
    window_starts = window_starts[
        singletons_before[window_starts]
        == singletons_before[window_starts + REPEAT_WINDOW]
    ]
    window_codes = factorize_windows(codes, window_starts, REPEAT_WINDOW)
    repeat_starts = window_starts[np.bincount(window_codes)[window_codes] > 1]
    in_repeat = arrays.span_coverage_mask(
        len(words), repeat_starts, repeat_starts + REPEAT_WINDOW
    )
    return arrays.row_sums(in_repeat, words.offsets)


def _codes_within_texts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Re-encode codes in order of first appearance so that no two texts share a code."""
    return (
        pa.array(arrays.offsets_to_row_indices(offsets) << 32 | codes)
        .dictionary_encode()
        .indices.to_numpy()
    )
