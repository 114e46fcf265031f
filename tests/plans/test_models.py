"""Tests for model performance on held-out data, label leakage and robustness to poor input."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coverlake import schemas
from coverlake.plans.models import predictions
from coverlake.plans.models.anomalies import claim_anomaly_scores
from coverlake.plans.models.frequency import claim_frequency_model
from coverlake.plans.models.linear import Features, fit_estimate, fit_probability
from coverlake.plans.models.segments import FEATURE_COLUMNS, customer_segments
from tests.support import tuples, write_feeds

# Maps each model to (key columns, prediction column, lower bound, upper bound).
MODELS = {
    predictions.investigation_model: (["claim_id"], "probability", 0, 1),
    predictions.approval_model: (["customer_id", "policy_id"], "probability", 0, 1),
    predictions.claim_severity_model: (["claim_id"], "predicted_amount", 1e-300, 1e300),
    predictions.credit_score_imputation: (["customer_id"], "predicted_score", 300, 900),
}


def get_train_test_splits(result_df) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = result_df.toArrow().to_pandas()
    return pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    u_statistic = (
        scores.rank()[is_positive].sum()
        - is_positive.sum() * (is_positive.sum() + 1) / 2
    )
    return u_statistic / (is_positive.sum() * (~is_positive).sum())


def error(y_true, y_pred) -> float:
    return np.sqrt(np.mean((y_true - y_pred) ** 2))


@pytest.mark.parametrize(
    "model, least",
    [(predictions.investigation_model, 0.65), (predictions.approval_model, 0.85)],
)
def test_classifiers_meet_minimum_auc_on_held_out_data(spark, large, model, least):
    _, test = get_train_test_splits(model(spark, large))
    assert len(test) >= 2_000
    assert compute_roc_auc(test["label"], test["probability"]) >= least


def test_severity_model_beats_geometric_mean_baseline(spark, large):
    train, test = get_train_test_splits(predictions.claim_severity_model(spark, large))
    y_true = np.log(test["claim_amount"])
    baseline = np.log(train["claim_amount"]).mean()
    assert error(y_true, np.log(test["predicted_amount"])) <= 0.92 * error(
        y_true, baseline
    )


def test_imputed_scores_beat_mean_baseline(spark, large):
    train, test = get_train_test_splits(
        predictions.credit_score_imputation(spark, large)
    )
    y_true = test["credit_score"]
    baseline = train["credit_score"].mean()
    assert error(y_true, test["predicted_score"]) <= 0.85 * error(y_true, baseline)


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_every_key_gets_one_prediction_in_range(spark, odd, empty, model):
    key_columns, prediction_column, lower_bound, upper_bound = MODELS[model]
    pdf = model(spark, odd).toArrow().to_pandas()
    assert len(pdf) and not pdf.duplicated(key_columns).any()
    assert pdf[prediction_column].between(lower_bound, upper_bound).all()
    assert model(spark, empty).isEmpty()


def test_held_out_labels_do_not_affect_probabilities(spark, tmp_path):
    def predict_probabilities(held_out_status: str) -> list[float]:
        decisions = [
            {
                "customer_id": "C",
                "policy_id": f"P{score}",
                "risk_score": str(score),
                "src_transaction_date": "2025-06-30" if score % 2 else "2025-07-01",
                "approval_status": (
                    ("Approved", "Rejected")[score > 50]
                    if score % 2
                    else held_out_status
                ),
            }
            for score in range(1, 100)
        ]
        source = write_feeds(
            tmp_path / held_out_status, {schemas.UNDERWRITING: decisions}
        )
        scored_df = predictions.approval_model(spark, source).select(
            "policy_id", "probability"
        )
        return [probability for _, probability in tuples(scored_df)]

    assert predict_probabilities("Approved") == pytest.approx(
        predict_probabilities("Rejected")
    )


def test_empty_or_single_label_training_data_gives_constant_prediction(spark):
    df = spark.range(3)
    features = Features([col("id")])
    empty_df = df.where("id < 0")
    predictions_df = df.select(
        fit_probability(empty_df, lit(True), features),
        fit_probability(df, lit(True), features),
        fit_estimate(empty_df, lit(7), features),
        fit_estimate(df, lit(7), features),
    )
    assert tuples(predictions_df.distinct()) == [(0.5, 1.0, None, 7.0)]


def test_uninformative_features_predict_the_mean(spark):
    df = spark.range(4)
    features = Features([lit(None).cast("double"), lit(1.0)])
    predictions_df = df.select(
        fit_probability(df, col("id") > 0, features),
        fit_estimate(df, col("id"), features),
    )
    assert tuple(predictions_df.first()) == pytest.approx((0.75, 1.5))


@pytest.mark.parametrize("feeds", ["large", "odd"])
def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, request, feeds):
    pdf = customer_segments(spark, request.getfixturevalue(feeds)).toArrow().to_pandas()
    features = pdf[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(pdf["segment"]).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(pdf)), pdf["segment"]]

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        np.allclose(assigned_distances, pdf["squared_distance"])
        and assigned_distances.mean() <= 1.4
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-9) >= 0.95


def test_fewer_distinct_points_than_segments_gives_one_segment_per_point(
    spark, empty, tmp_path
):
    # Synthetic customers who differ only in age.
    profile = {
        "name": "a",
        "dob": "",
        "risk_profile": "",
        "src_transaction_date": "2024-01-01",
    }
    profile |= {"credit_score": "700", "claims_history": "0"}
    customers = [
        profile | {"customer_id": f"C{n}", "age": str(30 + n % 3)} for n in range(9)
    ]
    segments_df = customer_segments(
        spark, write_feeds(tmp_path, {schemas.CUSTOMERS: customers})
    )
    assignments_df = segments_df.select(
        "age", "segment", F.round("squared_distance", 9)
    ).distinct()
    assert tuples(assignments_df) == [(30, 0, 0.0), (31, 1, 0.0), (32, 2, 0.0)]
    assert customer_segments(spark, empty).isEmpty()


def test_injected_fraudulent_claim_ranks_first(spark, tmp_path):
    normal_claim = {
        "claim_amount": "500",
        "date": "2024-06-01",
        "src_transaction_date": "2024-06-03",
    }
    fraud_claim = {"claim_id": "fraud", "policy_id": "P0", "date": "2024-01-02"}
    owners = [{"policy_id": f"P{n}", "customer_id": f"C{n}"} for n in range(40)]
    term = {"start_date": "2024-01-01", "src_transaction_date": "2024-01-01"}
    tables = {
        schemas.POLICIES: [
            o | {"policy_type": "Auto", "coverage_amount": "10000"} for o in owners
        ],
        schemas.RELATIONS: [owner | term for owner in owners],
        schemas.CLAIMS: [
            *[
                normal_claim | {"claim_id": f"K{n}", "policy_id": f"P{n % 40}"}
                for n in range(80)
            ],
            fraud_claim | {"claim_amount": "900", "src_transaction_date": "2024-03-01"},
            fraud_claim
            | {"claim_amount": "9900", "src_transaction_date": "2024-04-01"},
        ],
    }
    top_anomaly_df = claim_anomaly_scores(spark, write_feeds(tmp_path, tables)).where(
        "anomaly_rank = 1"
    )
    assert tuples(top_anomaly_df.select("claim_id", "flagged")) == [("fraud", False)]


def test_every_claim_has_finite_score_and_unique_rank(spark, odd, empty):
    pdf = (
        claim_anomaly_scores(spark, odd)
        .toArrow()
        .to_pandas()
        .sort_values("anomaly_rank")
    )
    assert list(pdf["anomaly_rank"]) == list(range(1, pdf["claim_id"].nunique() + 1))
    assert np.isfinite(pdf["anomaly_score"]).all()
    assert pdf["anomaly_score"].is_monotonic_decreasing
    assert claim_anomaly_scores(spark, empty).isEmpty()


def test_anomalous_claims_have_higher_flag_rate(spark, medium):
    pdf = claim_anomaly_scores(spark, medium).toArrow().to_pandas()
    is_top_decile = pdf["anomaly_rank"] <= len(pdf) / 10
    assert (
        pdf["flagged"][is_top_decile].mean()
        > 1.3 * pdf["flagged"][~is_top_decile].mean()
    )


def test_rarest_of_many_categories_has_its_own_coefficient(spark):
    rows = [
        (f"kind {n}", 0.0, 10.0 * (n == 39)) for n in range(40) for _ in range(45 - n)
    ]
    train_df = spark.createDataFrame(rows, "kind string, size double, cost double")
    prediction = fit_estimate(train_df, col("cost"), Features([col("size")], ["kind"]))
    actual = dict(train_df.select("kind", prediction).collect())
    assert (actual["kind 38"], actual["kind 39"]) == pytest.approx((0, 10), abs=0.1)


def test_frequency_model_matches_training_total_and_meets_minimum_auc(spark, large):
    train, test = get_train_test_splits(claim_frequency_model(spark, large))
    assert train["expected_claims"].sum() == pytest.approx(train["claims"].sum())
    assert compute_roc_auc(test["claims"] > 0, test["expected_claims"]) >= 0.70


def test_frequency_model_counts_exposure_and_claims_only_within_cover(spark, tmp_path):
    cover_periods = [
        ("2024-12-01", "2024-12-10"),
        ("2024-12-05", "2024-12-12"),
        ("2024-12-30", None),
    ]
    term = {"customer_id": "C", "policy_id": "P", "src_transaction_date": "2024-06-01"}
    claim_dates = ["2024-12-12", "2024-12-13", "2024-12-31", "2025-03-01", None]
    tables = {
        schemas.POLICIES: [
            {"policy_id": "P", "customer_id": "C", "policy_type": "Home"}
        ],
        schemas.RELATIONS: [
            term | {"start_date": start, "end_date": end}
            for start, end in cover_periods
        ],
        schemas.CLAIMS: [
            {"claim_id": str(day), "policy_id": "P", "date": day} for day in claim_dates
        ],
    }
    result_df = claim_frequency_model(spark, write_feeds(tmp_path, tables))
    assert tuples(result_df) == [
        ("P", 2024, "train", 14, 2, pytest.approx(2)),
        ("P", 2025, "test", 365, 1, pytest.approx(365 / 7)),
    ]


def test_frequency_is_finite_on_edge_case_and_empty_feeds(spark, odd, empty):
    assert all(
        0 <= row.expected_claims < 1e9
        for row in claim_frequency_model(spark, odd).collect()
    )
    assert claim_frequency_model(spark, empty).isEmpty()
