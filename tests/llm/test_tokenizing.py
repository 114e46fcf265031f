"""Test byte-level BPE, the caching encoder and chunked token counts against reference libraries."""

import json
import random

import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from coverlake.llm import byte_bpe, queries
from coverlake.llm.encoders import Encoder, resolve_tokenizer_path
from coverlake.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import in_order, tuples

# Combinations of these fragments exercise edge cases in the pre-tokenizer split patterns.
FRAGMENTS = [*"  \n\t.,'as1é字́  \x1c\x85Σ", "'ll", "'re", "<|endoftext|>", "<|", "😀"]


def make_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def make_edge_case_rows(texts: list[str]) -> list[tuple]:
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "no id"), (0, "another text under a used id")]


@pytest.fixture(scope="module")
def vocabulary() -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary(resolve_tokenizer_path(queries.ENCODING_VOCABULARY))


def test_encoding_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(5)
    rows = make_edge_case_rows(
        [*make_edge_case_texts(300, 40), *(prose(rng, n) for n in (10, 300, 40_000))]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    result = byte_bpe.decode(
        byte_bpe.encode(docs, vocabulary, block_bytes=4_000), vocabulary
    )
    reference = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    assert tuples(result) == in_order(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_encoding_handles_empty_input(spark, vocabulary, rows):
    result = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), vocabulary), vocabulary
    )
    assert tuples(result) == [(doc_id, [], b"") for doc_id, _ in rows]


def test_unknown_and_null_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    ids = [[valid_id, valid_id], None, [valid_id, None], [-1], [valid_id, 10**6], []]
    encoded_df = spark.createDataFrame(
        list(enumerate(ids)), "n int, ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in byte_bpe.decode(encoded_df, vocabulary).collect()]
    assert decoded == [b"aa", None, None, None, None, b""]


@pytest.mark.parametrize(
    "name", [queries.COUNTING_VOCABULARY, queries.PACKING_VOCABULARY]
)
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = Encoder(resolve_tokenizer_path(name))
    reference = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    for texts in (
        make_edge_case_texts(2_000, 25),
        EDGE_CASE_TEXTS,
        make_edge_case_texts(1_000, 25),
        [None],
    ):
        offsets, ids = encoder.encode(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert (
                list(ids[start:end])
                == reference.encode(text or "", add_special_tokens=False).ids
            )


@pytest.mark.parametrize(
    "chunk_chars, overlap_chars", [(16_384, 128), (40, 24), (30, 2)]
)
def test_chunked_token_counts_match_full_text_counts(spark, chunk_chars, overlap_chars):
    path = resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    rng = random.Random(6)
    no_boundary_text = f"{prose(rng, 30)} {'xy' * 9_000} {prose(rng, 30)}{' ' * 700}end"
    rows = make_edge_case_rows(
        [*make_edge_case_texts(200, 150), prose(rng, 6_000), no_boundary_text]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    counts = count_tokens(docs, path, chunk_chars, overlap_chars).collect()
    reference = Tokenizer.from_file(str(path))
    assert in_order(row[:3] for row in counts) == in_order(
        (doc_id, len((text or "").encode()), len(reference.encode(text or "")))
        for doc_id, text in rows
    )
    assert max(row.n_chunks for row in counts) > 2


def test_count_tokens_handles_empty_input(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    ).isEmpty()


def test_tokenizer_without_safe_splits_encodes_full_text_and_rejects_chunking(
    spark, tmp_path
):
    config = json.loads(resolve_tokenizer_path(queries.COUNTING_VOCABULARY).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    text = "first,second\nthird."
    _, ids = Encoder(path).encode(pa.array([text]))
    assert list(ids) == Tokenizer.from_file(str(path)).encode(text).ids
    with pytest.raises(ValueError, match="proven"):
        count_tokens(documents(spark, []), path)
