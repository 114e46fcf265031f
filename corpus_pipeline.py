"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
``sf_dir`` is the input directory, which also contains the labels.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from coverlake.llm import queries
from coverlake.llm.jaccard_join import drop_near_duplicates
from coverlake.llm.substring_dedup import deduplicate_substrings
from coverlake.sources.scratch import materialize, materialized, scratch_scope

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_predicted_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, all documents are kept.

    Null text is scored as empty text, and duplicate rows get the same prediction. This stage and
    the next three preserve nulls in other columns, drop extra columns and return an empty result
    for empty input.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    scored = queries.with_quality_scores(docs.select(DOCUMENT_COLUMNS), labels)
    return scored.where(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, short, repetitive or dissimilar to those labelled good."""
    labels = queries.read_table(spark, sf_dir, "labels")
    evaluated = queries.with_rule_verdicts(docs.select(DOCUMENT_COLUMNS), labels)
    return evaluated.where("kept").select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows.

    Texts with no words belong to no cluster and are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents that lose all their words as a result.

    ``n_chars`` is recomputed for modified texts. Null, empty and short texts are unchanged.
    """
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduplicate_substrings(docs.select(DOCUMENT_COLUMNS))
        .where(is_unchanged | (col("n_removed") < col("n_words")))
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences. Null or empty text yields only the end token.

    Returns one row per document segment, with its IDs. Use ``packing.assemble_sequences`` to get
    one row per sequence.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_predicted_good),
    ("quality_rules", keep_within_rules),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    Once a stage is written, its scratch files and the previous stage's output are deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for _, stage in STAGES:
            with stack.pop_all(), scratch_scope(spark):
                docs = stack.enter_context(
                    materialized(stage(spark, docs, sf_dir), spark)
                )
        return materialize(docs)
