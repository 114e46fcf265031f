import random

import numpy as np
import pytest

from coverlake.llm.top_k import SortedLists, quantize, search
from tests.llm.corpora import with_conflicting_columns
from tests.support import in_order, tuples


def make_vectors_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, vector array<long>")


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        results += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return in_order(results)


@pytest.mark.parametrize(
    "spread, width", [(1, 3), (200, 24)], ids=["many ties", "wide"]
)
def test_search_matches_brute_force_across_shards_and_blocks(spark, spread, width):
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) for _ in range(width)])
        for n in range(-50, 500)
    ]
    rows += [
        (600, [0] * width),
        (601, []),
        (602, [spread]),
        (603, [-spread] * (width + 2)),
    ]
    queries = rows[:-4:23] + rows[-4:]
    result = search(
        make_vectors_df(spark, queries),
        make_vectors_df(spark, rows),
        5,
        True,
        150 * width,
        block_components=99,
    )
    assert tuples(result) == brute_force(queries, rows, 5)


def test_sorted_list_scan_terminates_early_for_sparse_queries():
    points = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 3))
    queries = np.array([[5, -2, 0], [0, 0, 1], [0, 0, 0], [3, 3, -3]])
    indices, scores, n_scored = SortedLists(points).top(queries, 5)
    dot_products = queries @ points.T
    assert (indices == np.argsort(-dot_products, axis=1, kind="stable")[:, :5]).all()
    assert (scores == np.take_along_axis(dot_products, indices, axis=1)).all()
    scored_2d, scored_1d, scored_0d, scored_3d = n_scored
    assert scored_0d < scored_1d < scored_2d < scored_3d < len(
        points
    ) and scored_2d < 0.15 * len(points)


@pytest.mark.parametrize("largest", [2**11, 2**13, 2**25, 2**28])
def test_scores_keep_integer_precision_at_large_magnitudes(spark, largest):
    rows = [(n, [largest - 1, n % 7, 1]) for n in range(80)]
    df = make_vectors_df(spark, rows)
    assert tuples(search(df, df, 3)) == brute_force(rows, rows, 3)


def test_search_handles_heavily_duplicated_vector_and_multiple_query_batches(spark):
    rng = random.Random(3)
    rows = [
        (n, [rng.randint(-9, 9) for _ in range(3)] if n % 3 else [9] * 3)
        for n in range(700)
    ]
    df = make_vectors_df(spark, rows)
    assert tuples(search(df, df, 5)) == brute_force(rows, rows, 5)


def test_search_deduplicates_ids_and_drops_rows_with_nulls(spark):
    valid_rows = [(1, [2, 0]), (2, [3, 1]), (3, [2**40, -(2**40)])]
    rows = [
        *valid_rows,
        valid_rows[0],
        (2, [1, 9]),
        (None, [5, 5]),
        (4, None),
        (5, [9, None]),
    ]
    df = with_conflicting_columns(make_vectors_df(spark, rows))
    assert tuples(search(df, df, 5)) == brute_force(valid_rows, valid_rows, 5)


def test_self_matches_are_optional_and_empty_inputs_return_no_rows(spark):
    single_df = make_vectors_df(spark, [(1, [2])])
    empty_df = make_vectors_df(spark, [])
    assert tuples(search(single_df, single_df, 3, skip_own_id=False)) == [(1, 1, 1, 4)]
    assert [
        search(a, b, 3).count()
        for a, b in (
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        )
    ] == [0] * 3


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame([(row,) for row in rows], "vector array<float>")
    actual = [row[0] for row in df.select(quantize("vector", 256)).collect()]
    assert actual == [[128, -1], [], None, None, None, None]
