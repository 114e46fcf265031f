"""Four prediction and imputation models. Each marks a holdout set for evaluation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, lit, log, when

from coverlake.functions.dates import date_literal
from coverlake.functions.masking import hash_mask
from coverlake.functions.repairs import DEFAULT_CREDIT_SCORE, is_possible_credit_score
from coverlake.operators.joins import lookup_join
from coverlake.plans.book import APPROVED, REJECTED, Book
from coverlake.plans.models.linear import Features, fit_estimate, fit_probability
from coverlake.sources.scratch import materialize

TEST_START_DATE = date(2025, 7, 1)

# Values above these limits are assumed to be data errors and treated as null.
MAX_AGE = 120
MAX_CLAIMS_HISTORY = 50
MAX_RISK_SCORE = 100

CUSTOMER_COLUMNS = ("age", "credit_score", "risk_profile", "claims_history")
POLICY_COLUMNS = ("policy_type", "premium", "coverage_amount")


def investigation_model(
    spark: SparkSession, source: str, first_test_day: date = TEST_START_DATE
) -> DataFrame:
    """Train an investigation classifier and score all claims, including unlabelled ones."""
    book = Book(spark, source)
    claims_df = book.claims(
        "policy_id", "claim_amount", "date", "investigation_required"
    )
    labelled_df = claims_df.withColumnRenamed("investigation_required", "label")
    samples_df = lookup_join(labelled_df, policies_with_owners(book), "policy_id")
    features = risk_features(log("claim_amount"))
    scored_df = _classify(samples_df, _split_by_date("date", first_test_day), features)
    return scored_df.select("claim_id", "split", "label", "probability")


def approval_model(
    spark: SparkSession, source: str, first_test_day: date = TEST_START_DATE
) -> DataFrame:
    """Train an underwriting approval classifier and score all cases, including undecided ones."""
    book = Book(spark, source)
    status = col("approval_status")
    samples_df = lookup_join(
        book.decisions(), book.customers(*CUSTOMER_COLUMNS), "customer_id"
    ).withColumn("label", when(status.isin(APPROVED, REJECTED), status == APPROVED))
    features = Features(
        [
            _null_if_out_of_range("risk_score", MAX_RISK_SCORE),
            _valid_credit_score(),
            *_age_and_history_features(),
        ],
        ["risk_profile"],
    )
    scored_df = _classify(
        samples_df, _split_by_date("src_transaction_date", first_test_day), features
    )
    return scored_df.select("customer_id", "policy_id", "split", "label", "probability")


def claim_severity_model(
    spark: SparkSession, source: str, first_test_day: date = TEST_START_DATE
) -> DataFrame:
    """Predict typical claim severity from policy features, as an initial reserve for new claims."""
    book = Book(spark, source)
    claims_df = book.claims("policy_id", "claim_amount", "date").where(
        col("claim_amount") > 0
    )
    samples_df = materialize(
        lookup_join(
            claims_df, book.policies(*POLICY_COLUMNS), "policy_id", how="inner"
        ).withColumn("split", _split_by_date("date", first_test_day))
    )
    features = Features(_log_policy_amounts(), ["policy_type"])
    log_amount = fit_estimate(_training_rows(samples_df), log("claim_amount"), features)
    return samples_df.select(
        "claim_id", "split", "claim_amount", exp(log_amount).alias("predicted_amount")
    )


def credit_score_imputation(spark: SparkSession, source: str) -> DataFrame:
    """Predict every customer's credit score from other attributes, replacing a constant default.

    A quarter of the known scores, selected by a hash of the customer ID, is held out for testing.
    """
    is_holdout = hash_mask(col("customer_id")) < "4"
    split = (
        when(_valid_credit_score().isNull(), "missing")
        .when(is_holdout, "test")
        .otherwise("train")
    )
    customers_df = materialize(
        Book(spark, source)
        .customers(*CUSTOMER_COLUMNS)
        .withColumns({"split": split, "credit_score": _valid_credit_score()})
    )
    features = Features(_age_and_history_features(), ["risk_profile"])
    estimate = fit_estimate(_training_rows(customers_df), col("credit_score"), features)
    predicted_score = coalesce(estimate, lit(float(DEFAULT_CREDIT_SCORE))).alias(
        "predicted_score"
    )
    return customers_df.select("customer_id", "split", "credit_score", predicted_score)


def policies_with_owners(book: Book) -> DataFrame:
    """Join current policies to their owners to supply the columns for :func:`risk_features`."""
    policies_df = book.policies("customer_id", *POLICY_COLUMNS)
    return lookup_join(policies_df, book.customers(*CUSTOMER_COLUMNS), "customer_id")


def risk_features(*extra_features: Column) -> Features:
    """Return the policy and owner risk features, preceded by any numeric ``extra_features``."""
    return Features(
        [
            *extra_features,
            *_log_policy_amounts(),
            _valid_credit_score(),
            *_age_and_history_features(),
        ],
        ["policy_type", "risk_profile"],
    )


def _classify(df: DataFrame, split: Column, features: Features) -> DataFrame:
    label = col("label")
    df = materialize(
        df.withColumn("split", when(label.isNull(), "unlabelled").otherwise(split))
    )
    return df.withColumn(
        "probability", fit_probability(_training_rows(df), label, features)
    )


def _split_by_date(column: str, first_test_day: date) -> Column:
    return when(col(column) >= date_literal(first_test_day), "test").otherwise("train")


def _training_rows(df: DataFrame) -> DataFrame:
    return df.where(col("split") == "train")


def _null_if_out_of_range(column: str, max_value: int) -> Column:
    return when(col(column).between(0, max_value), col(column))


def _valid_credit_score() -> Column:
    return when(is_possible_credit_score(col("credit_score")), col("credit_score"))


def _age_and_history_features() -> list[Column]:
    return [
        _null_if_out_of_range("age", MAX_AGE),
        _null_if_out_of_range("claims_history", MAX_CLAIMS_HISTORY),
    ]


def _log_policy_amounts() -> list[Column]:
    return [log("premium"), log("coverage_amount")]
