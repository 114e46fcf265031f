"""Check jobs against reference SQL or tokenizer libraries, using sample and edge-case data."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from coverlake.llm import byte_bpe, duckdb_sql, queries
from coverlake.llm.__main__ import main
from coverlake.llm.encoders import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, in_order, records, sha256, tuples


def run_sql(sql: str, data_dir: str) -> list[dict]:
    connection = duckdb.connect()
    for name in ("documents", "embeddings", "conversations"):
        if name in sql:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    result = connection.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture(scope="module", params=["sample", "odd"])
def source(request, medium, tmp_path_factory) -> str:
    if request.param == "sample":
        return medium
    data_dir = tmp_path_factory.mktemp("odd")
    passage = prose(random.Random(1), 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"\t{text}  {passage}\r\n{text} " for text in EDGE_CASE_TEXTS),
    ] * 2
    vectors = [
        [0.5, -1.0],
        [0.5, -1.0],
        None,
        [None, 1.0],
        [float("nan"), 0.0],
        [0.0, 0.0],
    ] * 10
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    tables = {
        "documents": {"doc_id": range(len(texts)), "text": texts},
        "labels": {"doc_id": [10], "quality": [1]},
        "embeddings": {"vec_id": range(-300, 300, 10), "embedding": embeddings},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_document_texts(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in run_sql("FROM documents", data_dir)
    }


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.substring_dedup, duckdb_sql.SUBSTRING_DEDUP),
        (queries.jaccard_join, duckdb_sql.JACCARD_JOIN),
        (queries.rule_verdicts, duckdb_sql.RULE_COUNTS),
        (queries.top_k_search, duckdb_sql.TOP_K_SEARCH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, source, job, sql):
    assert_same_rows(records(job(spark, source)), run_sql(sql, source))


def test_byte_bpe_round_trip_matches_tiktoken(spark, source):
    ranks = byte_bpe.Vocabulary(
        resolve_tokenizer_path(queries.ENCODING_VOCABULARY)
    ).ranks
    tokenizer = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert tuples(queries.byte_bpe_round_trip(spark, source)) == in_order(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text in read_document_texts(source).items()
        for ids in [tokenizer.encode_ordinary(text)]
    )


def test_token_counts_match_reference_tokenizer(spark, source):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.COUNTING_VOCABULARY))
    )
    assert tuples(queries.token_counts(spark, source)) == in_order(
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text in read_document_texts(source).items()
        for count in [len(tokenizer.encode(text))]
    )


def test_cli_renders_and_writes_every_sample_turn(spark, small, tmp_path):
    main(["chat_formatting", "--source", small, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "chat_formatting"))
    rendered = dict(output_df.select("conv_id", "text").collect())
    for turn in run_sql("FROM conversations", small):
        assert (
            f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>"
            in rendered[turn["conv_id"]]
        )
