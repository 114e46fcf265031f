"""Kernel-based text quality classifier with calibrated scores.

Each text is reduced to a few standardised statistics. Random Fourier features of these approximate
a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel machines", 2007), so
ridge regression on the features gives kernel regression at linear cost. Each partition computes a
partial sum of the normal equations, and only the fixed-size total is solved on the driver. Isotonic
regression on leave-one-out scores maps ridge scores to probabilities. All labelled rows are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, avg, broadcast, col, count, stddev_pop

from coverlake.llm import arrays, tasks
from coverlake.llm.quality_rules import MAX_BROADCAST_IDS
from coverlake.llm.tasks import Columns
from coverlake.llm.text_statistics import compute_text_profile
from coverlake.operators.joins import lookup_join
from coverlake.sources.scratch import materialize

FOURIER_FEATURES = 256
RIDGE_PENALTY = 0.05

# Ridge scores are mapped to (-pi/2, pi/2) with arctan and binned at this width before collection.
CALIBRATION_STEP = 0.002

_NUM_STATISTICS = compute_text_profile(pa.array([""])).shape[1]


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel plus a constant."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random frequencies. ``scales`` holds the kernel length scale of each statistic."""
        directions = np.random.default_rng(seed).standard_normal(
            (len(centre), n_features // 2)
        )
        return cls(centre, directions / scales[:, None])

    def __len__(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier. Calibration maps ``knots`` (ascending ridge scores) to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that a text is high quality.

        Null texts are scored as empty, and long texts are not truncated. The score depends only on
        the text, so identical texts tie and ids may be null or duplicated. Other columns pass through.
        """
        return tasks.with_text_columns(docs, self._scores, "score double")

    def _scores(self, texts: pa.Array) -> Columns:
        ridge_scores = self.features(compute_text_profile(texts)) @ self.weights
        return {"score": np.interp(ridge_scores, self.knots, self.probabilities)}


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = FOURIER_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
    broadcast_ids: int = MAX_BROADCAST_IDS,
) -> QualityModel:
    """Fit the classifier on the documents whose ``doc_id`` has a label of 0 or 1.

    Null labels and null ids are ignored, and multiple labels for one id are averaged. If no
    document is labelled, the model scores every text as 0.5.

    Text is never shuffled. With up to ``broadcast_ids`` labels, a broadcast semi join ensures that
    only labelled texts are profiled. Above that, all texts are profiled and their statistics are
    joined to the labels. Both paths produce the same model.
    """
    targets = labels.groupBy("doc_id").agg(avg(label_col).alias("target")).dropna()
    docs = docs.select("doc_id", "text")
    if labels.count() <= broadcast_ids:
        docs = docs.join(broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    profiles = tasks.with_text_columns(
        docs,
        lambda texts: {"statistics": list(compute_text_profile(texts))},
        "statistics array<double>",
    )
    examples = lookup_join(profiles, targets, "doc_id", how="inner").select(
        "statistics", "target"
    )
    examples = materialize(examples)

    means, stddevs = _compute_moments(examples)
    features = FourierFeatures.draw(
        means, stddevs * np.sqrt(_NUM_STATISTICS), n_features, seed
    )
    dim = len(features)
    partial_sums = tasks.map_partitions(
        examples, partial(_normal_equations, features), "part array<double>"
    )
    equations = tasks.sum_vectors(partial_sums, dim * (dim + 1)).reshape(dim, dim + 1)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that forked a JVM.
    inverse = np.linalg.pinv(equations[:, :-1] + penalty * np.eye(dim), hermitian=True)
    weights = inverse @ equations[:, -1]

    loo_scores = tasks.map_partitions(
        examples,
        partial(_leave_one_out_scores, features, inverse, weights),
        "ridge double, target double",
    )
    bins = loo_scores.groupBy(
        F.round(atan("ridge") / CALIBRATION_STEP).alias("step")
    ).agg(F.sum("ridge"), F.sum("target"), count("*"))
    return QualityModel(
        features, weights, *fit_isotonic([row[1:] for row in sorted(bins.collect())])
    )


def fit_isotonic(bins: list[tuple[float, float, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression by pooling adjacent violators, and return its knots and values.

    Each bin is a tuple of (sum of scores, sum of targets, number of examples).
    """
    pools: list[np.ndarray] = []
    for bin_totals in bins or [(0.0, 0.5, 1)]:
        pool = np.array(bin_totals, float)
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, target_sums, counts = np.transpose(pools)
    return score_sums / counts, target_sums / counts


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each statistic's mean and standard deviation. Constant statistics get a stddev of 1."""
    columns = [col("statistics")[index] for index in range(_NUM_STATISTICS)]
    moments = examples.agg(*map(avg, columns), *map(stddev_pop, columns)).first()
    means, stddevs = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    return means, np.where(stddevs > 1e-9, stddevs, 1.0)


def _feature_batches(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        statistics = arrays.get_offsets_and_values(batch["statistics"])[1].reshape(
            -1, _NUM_STATISTICS
        )
        yield features(statistics), batch["target"].to_numpy()


def _normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield one partition's partial sum of Z'Z, with Z'y appended as the last column."""
    total = np.zeros((len(features), len(features) + 1))
    for design_matrix, targets in _feature_batches(features, batches):
        total += design_matrix.T @ np.column_stack([design_matrix, targets])
    yield {"part": [total.ravel()]}


def _leave_one_out_scores(
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield each example's leave-one-out score, using the closed form for ridge regression."""
    for design_matrix, targets in _feature_batches(features, batches):
        leverage = np.einsum("ij,ij->i", design_matrix @ inverse, design_matrix)
        yield {
            "ridge": (design_matrix @ weights - leverage * targets) / (1 - leverage),
            "target": targets,
        }
