"""Exact substring deduplication using recompression.

1. Recompression assigns each window of words a high-level symbol that depends only on its words.
   Adjacent windows usually share a symbol, so there are far fewer symbols than words.
2. Symbols are counted across the corpus. A window whose symbol occurs nowhere else is unique.
3. The remaining windows are merged into passages and shuffled to buckets by symbol. They are then
   compared word by word, so a hash collision costs time but never changes the result.
4. The spans of duplicate windows are shuffled back to their source blocks and removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverlake.llm import arrays, tasks
from coverlake.llm.blocks import (
    BLOCK,
    ROW,
    DocumentBlocks,
    assign_buckets,
    lookup_hash_counts,
)
from coverlake.llm.recompression import compute_top_symbols
from coverlake.llm.tasks import Columns
from coverlake.llm.words import HASH_BASE, Words, duplicate_mask, factorize_windows

WINDOW_WORDS = 20
BLOCK_BYTES = 4 * 2**20

# To avoid skew, windows whose symbol occurs more often than this are bucketed by content hash.
HOT_SYMBOL_THRESHOLD = 2_000
NEARBY_WINDOWS = 256

# Passages overlap, so a block's shuffle output can be several times its size.
BUCKETS_PER_BLOCK = 2

_PASSAGES_SCHEMA = "doc_id long, row long, start int, length int, text binary"
_SPANS_SCHEMA = "row long, start int, length int"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
)


def deduplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    crowded_symbol: int = HOT_SYMBOL_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by word index. Duplicates are detected in the original
    input, before any removal. Every row is returned, with the deduplicated ``text``, the original
    ``n_words``, ``n_removed``, and ``removed_spans`` as half-open ranges of word positions. Words
    are removed with their trailing whitespace, and all other bytes are preserved.

    Null, empty and short texts are unchanged. Rows with the same id are ranked in read order, so a
    duplicate row has its words removed. Null ids sort last. Other columns pass through, unless an
    output column has the same name. Long texts are not truncated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks.of(docs, block_bytes)
    extract_passages = partial(
        _extract_shared_passages,
        window,
        crowded_symbol,
        BUCKETS_PER_BLOCK * blocks.count,
    )
    result = (
        blocks.counting(partial(_symbol_occurrences, window))
        .exchange(
            extract_passages,
            _PASSAGES_SCHEMA,
            partial(_find_duplicate_spans, window),
            _SPANS_SCHEMA,
        )
        .apply(
            _remove_spans,
            StructType(
                [*blocks.document_fields, *tasks.to_struct_type(_RESULT_SCHEMA)]
            ),
        )
    )
    return blocks.with_input_names(result)


def _window_symbols(width: int, words: Words) -> np.ndarray:
    return compute_top_symbols(words.hashes, width)[words.windows(width)]


def _symbol_occurrences(width: int, docs: pa.Table) -> np.ndarray:
    """Return a block's top symbol occurrences, listing a symbol twice if it covers two equal windows.

    Nearby windows with the same symbol count as one occurrence. In periodic text they can be
    identical, so a window also counts if an earlier one has the same symbol, first and last word.
    """
    occurrences = []
    for words in map(Words.of, arrays.slices(docs["text"])):
        windows = words.windows(width)
        symbols = _window_symbols(width, words)
        position_keys = symbols + (windows // NEARBY_WINDOWS).view(np.uint64)
        fingerprints = (
            symbols
            + words.hashes[windows] * HASH_BASE
            + words.hashes[windows + width - 1]
        )
        occurrences.append(
            symbols[~_is_duplicate(position_keys) | _is_duplicate(fingerprints)]
        )
    return np.concatenate(occurrences)


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    return duplicate_mask(pa.array(values).dictionary_encode().indices.to_numpy())


def _extract_shared_passages(
    width: int, crowded_symbol: int, buckets: int, docs: pa.Table, counts: pa.Table
) -> tuple[np.ndarray, Columns]:
    """Extract windows with a non-unique symbol, merging consecutive ones in a bucket into passages.

    A window that duplicates another in the same block needs no further comparison. It is sent to an
    arbitrary bucket as a passage with no text, only so that it is returned with the other duplicates.
    """
    words = Words.of(docs["text"])
    doc_ids = pc.fill_null(
        docs["doc_id"].cast(pa.int64()), np.iinfo(np.int64).max
    ).to_numpy()
    row_ids = docs[ROW].to_numpy()

    word_slices = map(Words.of, arrays.slices(docs["text"]))
    symbols = np.concatenate(
        [_window_symbols(width, word_slice) for word_slice in word_slices]
    )
    run_offsets = arrays.run_offsets(symbols)
    frequencies = np.repeat(
        lookup_hash_counts(symbols[run_offsets[:-1]], counts), np.diff(run_offsets)
    )
    windows = words.windows(width)
    doc_idx = arrays.offsets_to_row_indices(words.offsets)[windows]
    candidates = np.flatnonzero(frequencies > 1)
    candidates = candidates[np.argsort(doc_ids[doc_idx[candidates]], kind="stable")]
    windows = windows[candidates]
    doc_idx = doc_idx[candidates]
    shuffle_keys = symbols[candidates]

    is_local_duplicate = duplicate_mask(factorize_windows(words.codes, windows, width))
    shuffle_keys[is_local_duplicate] = arrays.mix64(
        row_ids[doc_idx[is_local_duplicate]]
    )
    is_hot_key = (frequencies[candidates] > crowded_symbol) & ~is_local_duplicate
    shuffle_keys[is_hot_key] = words.window_hashes(windows[is_hot_key], width)
    bucket_ids = assign_buckets(shuffle_keys, buckets)

    boundaries = arrays.run_offsets(
        windows - np.arange(len(windows)), doc_idx, bucket_ids, is_local_duplicate
    )
    bucket_order = np.argsort(bucket_ids[boundaries[:-1]], kind="stable")
    first_idx = boundaries[:-1][bucket_order]
    last_idx = boundaries[1:][bucket_order] - 1
    start_bytes = words.starts[windows[first_idx]]
    end_bytes = np.where(
        is_local_duplicate[first_idx],
        start_bytes,
        words.ends[windows[last_idx] + width - 1],
    )
    return bucket_ids[first_idx], {
        "doc_id": doc_ids[doc_idx[first_idx]],
        ROW: row_ids[doc_idx[first_idx]],
        "start": windows[first_idx] - words.offsets[doc_idx[first_idx]],
        "length": last_idx - first_idx + width,
        "text": arrays.extract_spans(words.data, start_bytes, end_bytes),
    }


def _find_duplicate_spans(width: int, passages: pa.Table) -> Columns:
    """Return the word spans covered by the duplicate windows in a bucket."""
    doc_ids, row_ids, starts, lengths = (
        passages[name].to_numpy() for name in ("doc_id", ROW, "start", "length")
    )
    words = Words.of(passages["text"])
    window_counts = lengths - width + 1
    offsets = arrays.lengths_to_offsets(window_counts)

    sort_order = np.lexsort((starts, row_ids, doc_ids))
    sort_order = sort_order[words.counts[sort_order] > 0]
    windows = arrays.concat_ranges(words.offsets[sort_order], window_counts[sort_order])
    is_duplicate = np.ones(offsets[-1], bool)
    compared_idx = arrays.concat_ranges(offsets[sort_order], window_counts[sort_order])
    is_duplicate[compared_idx] = duplicate_mask(
        factorize_windows(words.codes, windows, width)
    )

    window_passage_idx = arrays.offsets_to_row_indices(offsets)
    boundaries = arrays.run_offsets(window_passage_idx, is_duplicate)
    is_duplicate_run = is_duplicate[boundaries[:-1]]
    run_starts = boundaries[:-1][is_duplicate_run]
    passage_idx = window_passage_idx[boundaries[:-1][is_duplicate_run]]
    return {
        BLOCK: passages[BLOCK].to_numpy()[passage_idx],
        ROW: row_ids[passage_idx],
        "start": starts[passage_idx] + run_starts - offsets[passage_idx],
        "length": np.diff(boundaries)[is_duplicate_run] + width - 1,
    }


def _remove_spans(docs: pa.Table, spans: pa.Table) -> Columns:
    words = Words.of(docs["text"])
    span_doc_idx = np.searchsorted(docs[ROW].to_numpy(), spans[ROW].to_numpy())
    span_starts = words.offsets[span_doc_idx] + spans["start"].to_numpy()
    is_removed = arrays.span_coverage_mask(
        len(words), span_starts, span_starts + spans["length"].to_numpy()
    )

    word_doc_idx = arrays.offsets_to_row_indices(words.offsets)
    boundaries = arrays.run_offsets(word_doc_idx, is_removed)
    is_removed_run = is_removed[boundaries[:-1]]
    starts = boundaries[:-1][is_removed_run]
    ends = boundaries[1:][is_removed_run]
    doc_idx = word_doc_idx[starts]
    span_offsets = np.searchsorted(doc_idx, np.arange(docs.num_rows + 1))

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    start_bytes = words.starts[starts]
    byte_lengths = (
        np.minimum(next_word_starts, words.byte_offsets[doc_idx + 1]) - start_bytes
    )
    remaining_text = arrays.as_binary(
        words.byte_offsets - arrays.lengths_to_offsets(byte_lengths)[span_offsets],
        np.delete(words.data, arrays.concat_ranges(start_bytes, byte_lengths)),
    )
    positions = [starts - words.offsets[doc_idx], ends - words.offsets[doc_idx]]
    removed_spans = pa.StructArray.from_arrays(positions, ["start", "end"])
    return tasks.to_column_dict(docs) | {
        "text": pc.if_else(
            docs["text"].is_null(), None, remaining_text.view(pa.string())
        ),
        "n_words": words.counts,
        "n_removed": arrays.row_sums(ends - starts, span_offsets),
        "removed_spans": arrays.to_list_array(span_offsets, removed_spans),
    }
