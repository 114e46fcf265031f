import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from coverlake.llm import queries
from coverlake.llm.chat_format import format_chats
from coverlake.llm.encoders import resolve_tokenizer_path
from coverlake.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    split_into_pieces,
    split_with_loss_masks,
    pack_bins_by_dot_product,
    pack,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_dot_product_packing_pairs_items_with_complementary_demands():
    demands = np.array([[6, 6, 4, 4, 3, 3], [1, 1, 1, 1, 1, 1], [1, 1, 9, 9, 1, 1]])
    bins = [
        sorted(items)
        for items in pack_bins_by_dot_product(demands, np.array([10, 4, 10]))
    ]
    assert bins == [[0, 2], [1, 3], [4, 5]]


def test_every_token_is_packed_exactly_once_without_gaps(spark, ids_of):
    rng = random.Random(4)
    texts = [
        *(prose(rng, int(rng.expovariate(1 / 250))) for _ in range(500)),
        prose(rng, 30_000),
    ]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    pieces = queries.pack_documents(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in rows}

    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= 2048 and sum(
        seq_lengths.values()
    ) > 0.98 * 2048 * len(seq_lengths)


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, ids_of):
    rng = random.Random(5)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (n, prose(rng, rng.randrange(70)), prose(rng, rng.randrange(30)))
        for n in range(300)
    ]
    rows += [(n, None, None) for n in range(300, 320)]
    examples = spark.createDataFrame(rows, "doc_id long, question string, text string")
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    pieces = split_into_pieces(examples, tokenizer_path, 7, limits, prompt="question")

    tokens_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack(pieces, limits, pool_pieces=100)).collect():
        ids, segments = np.frombuffer(sequence.ids, "<u4"), sequence.segments
        assert len(ids) == sequence.n_tokens <= 128 and len(segments) <= 4
        assert sum(segment.loss_tokens for segment in segments) <= 48
        for segment in segments:
            for pos in range(segment.length):
                is_loss_token = pos >= segment.length - segment.loss_tokens
                tokens_by_doc[segment.doc_id][segment.start + pos] = (
                    ids[segment.offset + pos],
                    is_loss_token,
                )
    for doc_id, question, answer in rows:
        tokens = [(i, False) for i in ids_of(question)] + [
            (i, True) for i in [*ids_of(answer), 7]
        ]
        assert tokens_by_doc[doc_id] == dict(enumerate(tokens))


def test_packed_chat_loss_mask_selects_only_assistant_tokens_and_eos(spark, ids_of):
    # The chats are synthetic test data.
    rng = random.Random(6)
    limits = SequenceLimits(tokens=256, segments=3, loss_tokens=40)
    turns = [
        (
            chat,
            turn,
            ("user", "assistant")[turn % 2],
            f"{prose(rng, rng.randrange(20))} end",
        )
        for chat in range(60)
        for turn in range(2 * (1 + chat % 4))
    ]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string"
    )
    chats = format_chats(turns_df).withColumnRenamed("conv_id", "doc_id")
    pieces = split_with_loss_masks(
        chats, resolve_tokenizer_path(queries.PACKING_VOCABULARY), 7, limits
    )

    tokens_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack(pieces, limits)).collect():
        tokens = list(
            zip(np.frombuffer(sequence.ids, "<u4"), sequence.loss_mask, strict=True)
        )
        assert (
            len(tokens) <= 256
            and len(sequence.segments) <= 3
            and sum(sequence.loss_mask) <= 40
        )
        for segment in sequence.segments:
            segment_tokens = tokens[segment.offset : segment.offset + segment.length]
            tokens_by_doc[segment.doc_id].update(
                enumerate(segment_tokens, segment.start)
            )
    for chat in chats.collect():
        tokens = [token for _, token in sorted(tokens_by_doc[chat.doc_id].items())]
        answers = [
            text
            for conv_id, turn, _, text in turns
            if conv_id == chat.doc_id and turn % 2
        ]
        assert [token for token, _ in tokens] == [*ids_of(chat.text), 7]
        assert [token for token, is_loss_token in tokens if is_loss_token] == [
            *ids_of(" ".join(answers)),
            7,
        ]


def test_loss_masks_handle_edge_case_texts_and_spans(spark):
    rows = [
        (1, None, [(0, 5)]),
        (2, "a b c", None),
        (3, "a b c", [None, (None, 3), (3, 1)]),
        (4, "a b c", [(-4, 1), (4, 99), (4, 5)]),
        (None, "é b c", [(2, 3)]),
    ]
    schema = (
        "doc_id long, text string, loss_spans array<struct<start: long, end: long>>"
    )
    examples = with_conflicting_columns(spark.createDataFrame(rows, schema))
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    pieces = split_with_loss_masks(examples, tokenizer_path, 7).collect()
    assert {piece.doc_id: list(piece.loss_mask) for piece in pieces} == {
        1: [1],
        2: [0, 0, 0, 1],
        3: [0, 0, 0, 1],
        4: [1, 0, 1, 1],
        None: [0, 1, 0, 1],
    }
    assert split_with_loss_masks(examples.limit(0), tokenizer_path, 7).collect() == []


def test_packing_is_independent_of_input_order(spark):
    pieces = spark.range(500).selectExpr(
        "id", "id % 90 + 1 AS length", "id % 7 AS loss_tokens"
    )
    first, second = (
        tuples(pack(df, SequenceLimits(tokens=100), pool_pieces=60))
        for df in (pieces, pieces.orderBy(-pieces.id))
    )
    assert first == second


def test_duplicate_rows_and_null_ids_are_packed_as_separate_examples(spark):
    pieces = queries.pack_documents(documents(spark, [(1, ""), (1, ""), (None, None)]))
    assert tuples(pieces.select("doc_id", "length")) == [(None, 1), (1, 1), (1, 1)]
    assert tuples(pieces.select("offset")) == [(0,), (1,), (2,)]


def test_handles_oversized_and_null_demands_and_conflicting_columns(spark):
    rows = [(9, 0, "x", "y"), (None, None, "x", "y"), (4, 1, "x", "y")]
    pieces = spark.createDataFrame(
        rows, "length int, loss_tokens int, offset string, piece string"
    )
    packed = pack(pieces, SequenceLimits(tokens=4)).select(
        "length", "piece", "sequence_id", "offset"
    )
    assert tuples(packed) == [(None, "y", 1, 4), (4, "y", 1, 0), (9, "y", 0, 0)]


def test_empty_input(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []
