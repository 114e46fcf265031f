"""Tests for the kernel quality classifier and the likelihood-ratio quality rules."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, crc32, when

from coverlake.llm import quality_classifier, queries
from coverlake.llm.quality_classifier import FourierFeatures, fit_isotonic
from coverlake.llm.quality_rules import (
    QualityThresholds,
    apply_rules,
    fit_log_ratios,
    filter_by_doc_ids,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import in_order, tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def make_mixed_corpus(size: int) -> list[tuple]:
    """Generate (doc_id, text) rows where every fourth document is junk and the rest are prose."""
    rng = random.Random(size)
    return [
        (n, (prose if n % 4 else junk)(rng, rng.randrange(30, 300)))
        for n in range(size)
    ]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(40, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=1)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.allclose(
        features @ features.T - 1, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = fit_isotonic(
        [(0.0, 0, 1), (1.0, 1, 1), (6.0, 0, 3), (3.0, 1, 1)]
    )
    assert (list(knots), list(probabilities)) == ([0.0, 1.75, 3.0], [0.0, 0.25, 1.0])


def test_classifier_detects_unlabelled_junk_and_scores_edge_cases(spark):
    rows = make_mixed_corpus(400)
    edge_cases = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        rows[1],
        (None, prose(random.Random(0), 50_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_cases))
    label_rows = [(n, int(n % 4 > 0)) for n in range(200)]
    model = quality_classifier.fit(
        docs, labels(spark, [*label_rows, label_rows[0], (300, None), (None, 0)])
    )
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    scores = scored_df.select("doc_id", "text", "score").collect()
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        (r.score >= 0.3) == (r.doc_id % 4 > 0) for r in scores if (r.doc_id or 0) >= 200
    )
    assert len({round(row.score, 9) for row in scores if not row.text}) == 1


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_classifier_returns_constant_score_for_empty_or_single_class_labels(
    spark, known, score
):
    docs = documents(spark, make_mixed_corpus(4))
    model = quality_classifier.fit(docs, labels(spark, known))
    assert {row.score for row in model.score(docs).collect()} == {score}


def test_model_weights_match_with_and_without_broadcast(spark):
    docs = documents(spark, make_mixed_corpus(80))
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in [*range(40), 0, 999]])
    shuffle_model, broadcast_model = (
        quality_classifier.fit(docs, labels_df, broadcast_ids=n) for n in (0, 100)
    )
    assert shuffle_model.weights == pytest.approx(broadcast_model.weights, abs=1e-6)


def test_held_out_accuracy_on_sample_data(spark, medium):
    labels_df = queries.read_table(spark, medium, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    accuracy_expr = avg((col("predicted") == col("quality")).cast("int"))
    accuracy = dict(held_out_df.groupBy("quality").agg(accuracy_expr).collect())
    assert accuracy[1] >= 0.95 and accuracy[0] >= 0.8


def test_held_out_labels_do_not_leak_into_scores(spark):
    docs = documents(spark, make_mixed_corpus(120))
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n in range(120)])
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_df = labels_df.withColumn(
        "quality", when(is_held_out, 1 - labels_df.quality).otherwise(labels_df.quality)
    )
    original_scores, flipped_scores = (
        dict(queries.with_quality_scores(docs, df).select("doc_id", "score").collect())
        for df in (labels_df, flipped_df)
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


def compute_expected_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_rule_counts_match_brute_force(spark):
    rng = random.Random(2)
    fragments = ["a ", "a ", "é#\n", "\n", " \r\n", "<b> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 20_000) * 2]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    docs = with_conflicting_columns(documents(spark, rows))
    result = apply_rules(docs, fit_log_ratios(docs, docs))
    assert tuples(result.select("doc_id", *COUNT_COLUMNS, "row")) == in_order(
        (doc_id, *compute_expected_counts(text), "extra") for doc_id, text in rows
    )


def test_rules_at_threshold_boundaries(spark):
    def make_text(n_unique: int, n_repeats: int = 0) -> str:
        return " ".join(f"w{n}" for n in range(n_unique)) + " a b c d e" * n_repeats

    docs = documents(
        spark,
        enumerate(
            [make_text(9), make_text(10), make_text(39, 2), make_text(40, 2), None]
        ),
    )
    result = apply_rules(
        docs,
        fit_log_ratios(docs.limit(0), docs),
        QualityThresholds(least_log_ratio=0.0),
    )
    assert [row.kept for row in result.orderBy("doc_id").collect()] == [0, 1, 0, 1, 0]


def test_likelihood_ratio_rejects_junk_that_passes_base_rules(spark):
    docs = documents(spark, make_mixed_corpus(800))
    trusted_docs = docs.where((col("doc_id") % 4 > 0) & (col("doc_id") < 400))
    for row in apply_rules(docs, fit_log_ratios(trusted_docs, docs)).collect():
        assert not row.base_failed and row.kept == (row.doc_id % 4 > 0)


@pytest.mark.parametrize("broadcast_ids", [0, 10])
def test_filter_by_doc_ids_with_and_without_broadcast(spark, broadcast_ids):
    docs = documents(spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    ids = labels(spark, [(1, 1), (1, 1), (None, 1), (3, 1)])
    assert tuples(filter_by_doc_ids(docs, ids, broadcast_ids)) == [(1, "a")] * 2


def test_empty_input(spark):
    docs = documents(spark, [])
    labels_df = labels(spark, [])
    assert queries.with_quality_scores(docs, labels_df).collect() == []
    assert queries.with_rule_verdicts(docs, labels_df).collect() == []
