"""Fit linear, logistic and Poisson models with MLlib and return them as column expressions.

A fitted model is a small set of coefficients, so scoring runs as Spark-generated code. All
parameters, including the means used for imputation, are computed from the training set only.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_set,
    exp,
    from_json,
    greatest,
    least,
    lit,
    log,
    pmod,
    sort_array,
)

# Hash buckets per categorical column. Unseen categories fall back to the baseline.
CATEGORY_HASH_BUCKETS = 2**14

# MLlib's Poisson solver supports at most 4,096 features in total.
RATE_CATEGORY_HASH_BUCKETS = 2**10

# Minimal regularization to keep the fit well defined with collinear features or few rows.
REG_PARAM = 1e-3


@dataclass(frozen=True)
class Features:
    """Numeric feature expressions and categorical column names. Any feature value may be null."""

    numbers: Sequence[Column]
    labels: Sequence[str] = ()


def fit_probability(train_df: DataFrame, label: Column, features: Features) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label`` is true.

    Returns 0.5 if the training set is empty, and 0 or 1 if it contains only one class.
    """
    target = label.cast("double")
    stats = _compute_training_stats(train_df, target, features)
    if not stats.varies:
        return lit(0.5 if stats.mean is None else stats.mean)
    estimator = LogisticRegression(regParam=REG_PARAM)
    return 1 / (
        1 + exp(-_fit_linear_predictor(estimator, train_df, target, features, stats))
    )


def fit_estimate(train_df: DataFrame, target: Column, features: Features) -> Column:
    """Fit a linear regression and return its prediction, clipped to the training target's range.

    Returns null if the training set is empty.
    """
    target = target.cast("double")
    stats = _compute_training_stats(train_df, target, features)
    if not stats.varies:
        return lit(stats.mean).cast("double")
    estimator = LinearRegression(regParam=REG_PARAM)
    prediction = _fit_linear_predictor(estimator, train_df, target, features, stats)
    return least(greatest(prediction, lit(stats.low)), lit(stats.high))


def fit_rate(
    train_df: DataFrame, events: Column, exposure: Column, features: Features
) -> Column:
    """Fit a Poisson regression and return the expected ``events`` per unit of ``exposure``.

    The rate is clipped to the range predicted on the training set and calibrated to match its
    event total. Rows with more events are down-weighted so that one outlier cannot dominate the
    coefficients. Returns 0 if the training set has no events.
    """
    events = events.cast("double")
    stats = _compute_training_stats(train_df, events / exposure, features)
    if not stats.varies:
        return lit(stats.mean or 0.0)
    estimator = GeneralizedLinearRegression(
        family="poisson",
        offsetCol="_offset",
        weightCol="_weight",
        regParam=REG_PARAM,
        tol=1e-3,
    )
    weighted_df = train_df.withColumns(
        {"_offset": log(exposure), "_weight": 1 / (1 + events)}
    )
    log_rate = _fit_linear_predictor(estimator, weighted_df, events, features, stats)
    min_log_rate, max_log_rate, scale = train_df.select(
        F.min(log_rate),
        F.max(log_rate),
        F.sum(events) / F.sum(exp(log_rate) * exposure),
    ).first()
    return scale * exp(least(greatest(log_rate, lit(min_log_rate)), lit(max_log_rate)))


def _compute_training_stats(
    train_df: DataFrame, target: Column, features: Features
) -> Row:
    return train_df.select(
        avg(target).alias("mean"),
        F.min(target).alias("low"),
        F.max(target).alias("high"),
        (F.min(target) < F.max(target)).alias("varies"),
        array(
            *[coalesce(avg(feature), lit(0.0)) for feature in features.numbers]
        ).alias("means"),
    ).first()


def _fit_linear_predictor(
    estimator, train_df: DataFrame, target: Column, features: Features, stats: Row
) -> Column:
    """Fit a linear predictor on mean-imputed numerics, null indicators and hashed categoricals."""
    numeric_exprs = [
        expr.cast("double")
        for feature, mean in zip(features.numbers, stats.means)
        for expr in (coalesce(feature, lit(mean)), feature.isNull())
    ]
    input_cols = [f"_number_{i}" for i in range(len(numeric_exprs))]
    features_df = train_df.withColumns(
        {**dict(zip(input_cols, numeric_exprs)), "label": target}
    )

    num_buckets = (
        RATE_CATEGORY_HASH_BUCKETS
        if isinstance(estimator, GeneralizedLinearRegression)
        else CATEGORY_HASH_BUCKETS
    )
    buckets = [pmod(F.hash(name), lit(num_buckets)) for name in features.labels]
    seen_buckets_by_col = train_df.select(
        [sort_array(collect_set(b)) for b in buckets]
    ).first()
    for name, bucket, seen_buckets in zip(
        features.labels, buckets, seen_buckets_by_col
    ):
        # Encode only the buckets seen in training to keep the solver's matrix small.
        category_index = _lookup_by_index(
            np.searchsorted(seen_buckets, np.arange(num_buckets)), bucket
        )
        nominal_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": len(seen_buckets) + 1}
        }
        features_df = features_df.select(
            "*", category_index.alias(f"_slot_{name}", metadata=nominal_metadata)
        )
        input_cols.append(f"_flags_{name}")
        encoder = OneHotEncoder(inputCol=f"_slot_{name}", outputCol=input_cols[-1])
        features_df = encoder.fit(features_df).transform(features_df)

    model = estimator.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            features_df
        )
    )
    split_indices = np.cumsum([len(numeric_exprs), *map(len, seen_buckets_by_col)])
    numeric_weights, *categorical_weights = np.split(
        model.coefficients.toArray(), split_indices
    )
    terms = [
        expr * float(weight) for expr, weight in zip(numeric_exprs, numeric_weights)
    ]
    for bucket, seen_buckets, weights in zip(
        buckets, seen_buckets_by_col, categorical_weights
    ):
        terms.append(
            _lookup_by_index(np.bincount(seen_buckets, weights, num_buckets), bucket)
        )
    return sum(terms, lit(model.intercept))


def _lookup_by_index(values: np.ndarray, index: Column) -> Column:
    """Return ``values[index]``. The array is sent as JSON to avoid one Spark call per element."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")[index]
