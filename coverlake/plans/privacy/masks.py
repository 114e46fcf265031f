"""Mask and tokenise customer PII for display and analyst exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, when, year

from coverlake import schemas, settings
from coverlake.functions.masking import mask_middle, salted_token
from coverlake.functions.text import without_spaces
from coverlake.plans.book import Book
from coverlake.plans.medallion import gold
from coverlake.sources.locations import publish


def customer_middle_mask(spark: SparkSession, source: str) -> DataFrame:
    """Mask the middle of identity numbers and flag those left unmasked because of their length."""
    aadhaar = col("aadhaar_number")
    licence = col("dl_number")
    mask_rules = {
        "masked_aadhaar": (aadhaar, length(aadhaar) == 12, "XXXXXX"),
        "masked_dl": (licence, length(licence) > 4, "XXXXXXX"),
    }
    unmasked_flags = [
        (number != "") & ~is_maskable for number, is_maskable, _ in mask_rules.values()
    ]
    return (
        Book(spark, source)
        .staged(schemas.CUSTOMERS)
        .select(
            "customer_id",
            *[
                when(is_maskable, mask_middle(number, mask))
                .otherwise(number)
                .alias(name)
                for name, (number, is_maskable, mask) in mask_rules.items()
            ],
            greatest(*unmasked_flags, lit(False)).alias("left_clear"),
        )
    )


def build_salted_export(book: Book, salt: str) -> DataFrame:
    """Build the gold summary with IDs and identity numbers tokenised and ``dob`` reduced to a year."""
    # Pass the salt as a local relation: a literal would leak into query plans and event logs.
    salt_subquery = book.source.spark.sql("VALUES (:salt)", {"salt": salt}).scalar()

    def tokenise(value: Column) -> Column:
        return salted_token(value, col("salt"))

    summary_df = gold.customer_policies(
        book.cleaned, gold.identity_numbers(book.cleaned)
    )
    return summary_df.withColumn("salt", salt_subquery).select(
        tokenise(col("customer_id")).alias("customer_token"),
        tokenise(col("policy_id")).alias("policy_token"),
        tokenise(without_spaces(col("aadhaar_number"))).alias("aadhaar_token"),
        tokenise(without_spaces(col("dl_number"))).alias("dl_token"),
        year("dob").alias("birth_year"),
        "state",
        "credit_score",
        "policy_type",
        "premium",
        "coverage_amount",
        "risk_score",
        "approval_status",
    )


def gold_salted_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the gold summary for analysts, replacing identifiers with salted tokens.

    The salt is read from settings. Keep it secret: it allows the original values to be brute-forced.
    """
    salt = settings.TOKEN_SALT.get(spark)
    if not salt:
        raise RuntimeError(f"set {settings.TOKEN_SALT} before exporting")
    return publish(
        build_salted_export(Book(spark, source), salt), "gold_salted_export", output
    )
