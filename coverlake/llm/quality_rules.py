"""Quality filtering with fixed rules and an n-gram likelihood ratio of trusted to raw text.

Unigrams and bigrams are hashed into a fixed number of buckets. Bucket counts over a trusted corpus
and the raw corpus define two multinomials (Xie et al., "Data selection for language models via
importance resampling", 2023). A text's score is the mean log-likelihood ratio of its n-grams.
The score is compared with a fixed threshold rather than used for sampling, so it is deterministic
whether a text passes.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from coverlake.llm import arrays, tasks
from coverlake.llm.blocks import assign_buckets
from coverlake.llm.tasks import Columns
from coverlake.llm.text_statistics import compute_base_counts, byte_class
from coverlake.llm.words import HASH_BASE, Words, is_white_space
from coverlake.session import run_concurrently

BUCKETS = 2**16

# A hash table of this many ids takes about 250 MB.
MAX_BROADCAST_IDS = 5_000_000

# Additive smoothing: the pseudocount added to every bucket of both multinomials. Buckets with a low
# expected trusted count get a log ratio near zero, rather than penalising every unseen n-gram.
PRIOR_PER_BUCKET = 4

_SPACE, _LETTER, _PUNCTUATION = range(3)
_BYTE_KINDS = np.select(
    [is_white_space(np.arange(256)), byte_class(string.punctuation)],
    [_SPACE, _PUNCTUATION],
    _LETTER,
).astype(np.uint8)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for word count, percentage of words in repeated windows, and mean log ratio.

    The log ratio threshold is in nats per n-gram. It is negative so that a text fails only when it
    is clearly more similar to the raw corpus than to the trusted one.
    """

    least_words: int = 10
    most_repeated_percent: int = 20
    least_log_ratio: float = -0.25


def filter_by_doc_ids(
    docs: DataFrame, ids: DataFrame, broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``. Broadcast up to ``broadcast_ids`` to avoid shuffling text."""
    ids = ids.select("doc_id").distinct()
    return docs.join(
        broadcast(ids) if ids.count() <= broadcast_ids else ids, "doc_id", "left_semi"
    )


def fit_log_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Estimate the log-likelihood ratio of each bucket from all texts in both DataFrames.

    Raw counts are scaled to the size of the trusted corpus. If it is empty, all log ratios are zero.
    Only ``buckets`` counts per DataFrame are collected to the driver.
    """
    trusted_counts, raw_counts = run_concurrently(
        raw_docs.sparkSession,
        partial(_count_ngrams_per_bucket, buckets),
        [trusted_docs, raw_docs],
    )
    expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
    return np.log(
        (trusted_counts + PRIOR_PER_BUCKET) / (expected_counts + PRIOR_PER_BUCKET)
    )


def apply_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add count metrics, ``log_ratio``, ``base_failed`` (count-based rules only) and ``kept``.

    Null and empty texts get zero counts and log ratio, and fail. Long texts are not truncated, and
    a log ratio equal to the threshold passes. Results depend only on the text, so ids may be null
    or duplicated. Other columns pass through, unless an output column has the same name.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    metrics = tasks.with_text_columns(
        docs, partial(_compute_metrics, broadcast_ratios), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    too_repetitive = (
        100 * col("n_repeat_words") > thresholds.most_repeated_percent * n_words
    )
    base_failed = (n_words < thresholds.least_words) | too_repetitive
    passes_rules = ~base_failed & (col("log_ratio") >= thresholds.least_log_ratio)
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the hash buckets of each token and the bigram ending at it.

    A token is a run of ASCII punctuation, or a run of any other non-whitespace bytes.
    """
    byte_offsets, data = arrays.get_offsets_and_bytes(texts)
    kinds = _BYTE_KINDS.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = kinds[1:] != kinds[:-1]
    is_boundary[byte_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & (kinds != _SPACE))
    ends = np.flatnonzero(is_boundary[1:] & (kinds != _SPACE)) + 1
    offsets = np.searchsorted(starts, byte_offsets)
    token_hashes = arrays.hash_spans(data, starts, ends)

    previous_hashes = np.append(np.uint64(0), token_hashes)
    previous_hashes[offsets] = 0
    bigram_hashes = arrays.mix64(previous_hashes[:-1] * HASH_BASE + token_hashes)
    return 2 * offsets, assign_buckets(
        np.column_stack([token_hashes, bigram_hashes]).ravel(), buckets
    )


def _count_ngrams_per_bucket(buckets: int, docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in arrays.slices(batch["text"]):
                counts += np.bincount(hash_ngrams(texts, buckets)[1], minlength=buckets)
        yield {"part": [counts]}

    partial_counts = tasks.map_partitions(
        docs.select("text"), count_partition, "part array<long>"
    )
    return tasks.sum_vectors(partial_counts, buckets)


def _compute_metrics(log_ratios: Broadcast, texts: pa.Array) -> Columns:
    offsets, ngram_buckets = hash_ngrams(texts, len(log_ratios.value))
    totals = arrays.row_sums(log_ratios.value[ngram_buckets], offsets, np.float64)
    return compute_base_counts(Words.of(texts)) | {
        "log_ratio": totals / np.maximum(np.diff(offsets), 1)
    }
