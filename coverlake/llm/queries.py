"""Jobs that run each operator with its production settings on a directory of Parquet tables.

Jobs return hash digests where an operator's full output would be large.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from coverlake.llm import (
    byte_bpe,
    lm_scoring,
    packing,
    quality_classifier,
    quality_rules,
    top_k,
)
from coverlake.llm.chat_format import format_chats
from coverlake.llm.encoders import resolve_tokenizer_path
from coverlake.llm.jaccard_join import find_near_duplicate_groups
from coverlake.llm.substring_dedup import deduplicate_substrings
from coverlake.llm.token_counts import count_tokens
from coverlake.llm.words import WHITE_SPACE

ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"

END_OF_DOCUMENT_ID = 1
TOKEN_LIMIT = 512
MIN_QUALITY_SCORE = 0.3

NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50
VECTOR_SCALE = 256


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and hash the remaining text."""
    deduplicated = deduplicate_substrings(_texts(spark, source).fillna({"text": ""}))
    # The pattern skips single spaces, by far the most common case, to avoid no-op replacements.
    normalised_text = regexp_replace("text", rf"{WHITE_SPACE}{{2,}}|[\x09-\x0D]", " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalised_text), 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and hash the token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary(
        resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir)
    )
    encoded = byte_bpe.encode(_texts(spark, source), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicates connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicate_groups(_texts(spark, source))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels, and score every document."""
    scored = with_quality_scores(
        _texts(spark, source), read_table(spark, source, "labels")
    )
    return scored.select(
        "doc_id", _in_holdout_fold().alias("held_out"), "score", "predicted"
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return the placement of each piece."""
    return pack_documents(_texts(spark, source), tokenizer_dir, with_ids=False)


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 512 tokens."""
    counts = count_tokens(
        _texts(spark, source),
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir),
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate every document on fixed rules and on similarity to those labelled high quality."""
    evaluated = with_rule_verdicts(
        _texts(spark, source), read_table(spark, source, "labels")
    )
    return evaluated.select(*evaluated.drop("text", "log_ratio").columns, "log_ratio")


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a PPM model and a unigram baseline on six of seven folds, and score every document."""
    docs = _texts(spark, source)
    held_out = _in_fold(2, of=7)
    model = lm_scoring.train(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def top_k_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th vector."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", top_k.quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.search(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def chat_formatting(spark: SparkSession, source: str) -> DataFrame:
    """Apply the minimum-cost role repair to every conversation, and render it as ChatML."""
    return format_chats(read_table(spark, source, "conversations"))


def with_quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted``, holding out 20% of the labels for evaluation."""
    model = quality_classifier.fit(docs, labels.where(~_in_holdout_fold()))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return model.score(docs).withColumn("predicted", predicted)


def with_rule_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add rule metrics and ``kept``, using documents labelled high quality as the trusted corpus."""
    trusted_docs = quality_rules.filter_by_doc_ids(
        docs, labels.where(col("quality") == 1)
    )
    return quality_rules.apply_rules(
        docs, quality_rules.fit_log_ratios(trusted_docs, docs)
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pack documents, and return each piece's placement, checksum and, optionally, token ids."""
    vocabulary_path = resolve_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = packing.split_into_pieces(docs, vocabulary_path, END_OF_DOCUMENT_ID)
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    packed = packing.pack(pieces if with_ids else pieces.drop("ids"))
    leading_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return packed.select(*leading_columns, *packed.drop(*leading_columns).columns)


def _texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _in_holdout_fold() -> Column:
    return _in_fold(0, of=5)
