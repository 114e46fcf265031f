"""Exact top-k inner product search using the threshold algorithm.

See Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware" (2003). Candidates are
hash-partitioned into shards, and each shard is sorted once per dimension. A query scans all sorted
lists in lockstep, descending for its positive components and ascending for its negative ones, and
computes the full score of each vector it sees. The values at the current depth give an upper bound
on the score of every unseen vector, and the scan stops when that bound falls below the k-th best
score. Spark cogroups query blocks with shards and merges the results.

Queries are scanned in batches, so one matrix product scores the vectors seen by any of them, and
each query terminates at its own depth. Termination is earlier when fewer dimensions dominate the
scores. The result is always exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from coverlake.llm import arrays, tasks
from coverlake.llm.tasks import Columns
from coverlake.sources.scratch import materialize_all

# Target number of vector components per shard and per query block. Each is replicated to every
# partition of the other side, so neither should be small.
SHARD_COMPONENTS = 2**21
BLOCK_COMPONENTS = 2**21

# Maximum rows and columns of a score matrix, chosen so that it fits in the CPU cache.
QUERIES_PER_WALK = 512
VECTORS_PER_STEP = 1_024

# Numeric dtypes, fastest first, with the number of integer bits each represents exactly.
_EXACT_BITS = ((np.float32, 24), (np.float64, 53), (np.int64, 63))


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component to floor(scale * x). Return null if any is null or non-finite."""
    doubles = transform(vector, lambda x: x.cast("double"))
    is_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(doubles, lambda x: floor(scale * x)))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for up to ``k`` highest inner products per query.

    Both inputs need ``vec_id`` and ``vector``, an array of integers; other columns are ignored.
    Ties go to the smaller id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter or empty vectors are zero-padded. The
    search fails if a reported score overflows 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = materialize_all(
        _get_valid_vectors(queries), _get_valid_vectors(candidates)
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_blocks = _compute_num_partitions(queries, block_components)
    n_shards = max(
        _compute_num_partitions(candidates, shard_components), parallelism // n_blocks
    )
    hits = tasks.map_cogroups(
        _partition_and_replicate(queries, "block", n_blocks, "shard", n_shards),
        _partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks),
        ["block", "shard"],
        partial(_search_shard, k, skip_own_id),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = hits.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


class SortedLists:
    """Per-dimension sorted index of vectors: all descending lists, then all ascending lists."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.vstack([ascending[:, ::-1], ascending], dtype=np.int32)

    def top(
        self, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's ranked top-k row indices, their scores and the number of rows scored.

        Ties go to the earlier row, so a scan continues while its bound equals the k-th score. Every
        scan is seeded with the first ``k`` rows, which are already the result for a zero query.
        """
        scores = queries @ self._vectors[:k].T
        rows = np.argsort(-scores, axis=1, kind="stable")
        scores = np.take_along_axis(scores, rows, axis=1)
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        seen = np.arange(len(self._vectors)) < k
        n_scored = np.full(len(queries), seen.sum())
        active = np.flatnonzero((queries != 0).any(axis=1))
        depth = 0
        while len(active) and not seen.all():
            upper_bounds = weights[active] @ self._values_at(depth)
            active = active[upper_bounds >= scores[active, -1]]
            previously_seen = seen.copy()
            next_depth = 2 * depth + 1
            seen[self._lists[(weights[active] != 0).any(axis=0), depth:next_depth]] = (
                True
            )
            new_rows = np.flatnonzero(seen & ~previously_seen)
            depth = next_depth
            n_scored[active] += len(new_rows)
            for start in range(0, len(new_rows), VECTORS_PER_STEP):
                batch = new_rows[start : start + VECTORS_PER_STEP]
                rows[active], scores[active] = _merge_top_k(
                    rows[active],
                    scores[active],
                    batch,
                    queries[active] @ self._vectors[batch].T,
                )
        return rows, scores, n_scored

    def _values_at(self, depth: int) -> np.ndarray:
        dimensions = np.arange(len(self._lists)) % self._vectors.shape[1]
        return self._vectors[self._lists[:, depth], dimensions]


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's top k and return the updated rows and scores."""
    n_queries, k = rows.shape
    query_indices, columns = np.divmod(
        np.flatnonzero(new_scores >= scores[:, -1:]), len(new_rows)
    )
    new_rows = new_rows[columns]
    new_scores = new_scores[query_indices, columns]
    outranks_kth = (new_scores > scores[query_indices, -1]) | (
        new_rows < rows[query_indices, -1]
    )
    query_indices = np.concatenate(
        [np.repeat(np.arange(n_queries), k), query_indices[outranks_kth]]
    )
    rows = np.concatenate([rows.ravel(), new_rows[outranks_kth]])
    scores = np.concatenate([scores.ravel(), new_scores[outranks_kth]])
    query_starts = arrays.lengths_to_offsets(np.bincount(query_indices))[:-1]
    top_indices = np.lexsort((rows, -scores, query_indices))[
        query_starts[:, None] + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector").cast("array<long>")
    valid_rows = df.where(isnotnull("vec_id") & forall(vector, isnotnull))
    return valid_rows.groupBy("vec_id").agg(F.max(vector).alias("vector"))


def _compute_num_partitions(df: DataFrame, components_per_partition: int) -> int:
    n_rows, n_dims = df.agg(count("*"), F.max(size("vector"))).first()
    return max(-(-n_rows * (n_dims or 1) // components_per_partition), 1)


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Hash-partition rows by id and replicate each to every partition of the other side."""
    return df.select(
        pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(partition_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        "vec_id",
        "vector",
    )


def _search_shard(
    k: int, skip_own_id: bool, queries: pa.Table, shard: pa.Table
) -> Columns:
    """Return at least each query's top ``k`` in a shard. Fetch one extra if skipping its own id."""
    shard = shard.sort_by("vec_id")
    matrix = _to_padded_matrix(
        pa.chunked_array(queries["vector"].chunks + shard["vector"].chunks)
    )
    query_vectors = matrix[: len(queries)]
    index = SortedLists(matrix[len(queries) :])
    batch_results = [
        index.top(
            query_vectors[start : start + QUERIES_PER_WALK], k + 1 if skip_own_id else k
        )
        for start in range(0, len(query_vectors), QUERIES_PER_WALK)
    ]
    rows, scores, _ = map(np.concatenate, zip(*batch_results))
    query_ids = np.repeat(queries["vec_id"].to_numpy(), rows.shape[1])
    candidate_ids = shard["vec_id"].to_numpy()[rows.ravel()]
    keep_mask = (candidate_ids != query_ids) | (not skip_own_id)
    return {
        "query_id": query_ids[keep_mask],
        "vec_id": candidate_ids[keep_mask],
        "score": scores.ravel()[keep_mask].astype(np.int64),
    }


def _to_padded_matrix(vectors: arrays.ArrowColumn) -> np.ndarray:
    """Return a zero-padded matrix in the fastest dtype that keeps every partial score exact."""
    offsets, values = arrays.get_offsets_and_values(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    max_abs = max(int(matrix.max()), -int(matrix.min()))
    score_bits = (max_abs**2 * matrix.shape[1]).bit_length()
    return matrix.astype(
        next((dtype for dtype, bits in _EXACT_BITS if score_bits <= bits), object)
    )
