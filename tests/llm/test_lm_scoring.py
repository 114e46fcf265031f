import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from coverlake.llm import lm_scoring, ppm, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import in_order


class ReferencePpm:
    """Reference byte-level PPM model using escape method C with exclusion."""

    def __init__(self, order: int, texts: list):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for backoff in range(order + 1):
                    self.followers[context[backoff:]][byte] += 1

    def steps(self, text):
        data = b"\xfe" * self.order + ascii_lower(text).encode() + b"\xff"
        return [
            (data[n - self.order : n], data[n]) for n in range(self.order, len(data))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            byte_counts = {
                b: n
                for b, n in self.followers[context[backoff:]].items()
                if b not in excluded
            }
            denominator = sum(byte_counts.values()) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / denominator
            escape_prob *= len(byte_counts) / denominator if byte_counts else 1
            excluded.update(byte_counts)
        return escape_prob / (255 - len(excluded))

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def tokenize(text) -> list:
    return [*split_words(ascii_lower(text)), None]


@pytest.mark.parametrize("order", [0, 4, 6])
def test_scores_match_reference_models(spark, order):
    rng = random.Random(order)
    train_texts = [
        *(prose(rng, rng.randrange(80)) for _ in range(50)),
        None,
        "Same",
        "Same",
    ]
    texts = [*train_texts[:5], prose(rng, 4_000), junk(rng, 50), *EDGE_CASE_TEXTS]
    rows = [*enumerate(texts), (0, texts[0]), (None, "the end")]
    model = lm_scoring.train(
        with_conflicting_columns(documents(spark, enumerate(train_texts))), order
    )
    scored = model.score(
        with_conflicting_columns(documents(spark, rows)), block_bytes=600
    )

    reference_ppm = ReferencePpm(order, train_texts)
    counts = Counter(t for x in train_texts for t in tokenize(x))
    expected = in_order(
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokenize(text)
            ),
            reference_ppm.score(text),
        )
        for doc_id, text in rows
    )
    assert model.n_tokens == counts.total()
    assert in_order(row[:5] for row in scored.collect()) == list(
        map(pytest.approx, expected)
    )


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    trie = lm_scoring.train(
        documents(spark, [(1, "abracadabra"), (2, "cobra")]), order=3
    ).trie
    ngrams = [
        (int.from_bytes(context + bytes([byte])),)
        for context in (b"bra", b"xra", b"xxa", b"xxx", b"\xfe\xfe\xfe")
        for byte in range(256)
        if byte != ppm.BEFORE_TEXT
    ]
    scored = trie.log_probabilities(spark.createDataFrame(ngrams, "gram long"))
    totals = scored.groupBy(shiftright("gram", 8)).agg(
        F.sum(F.pow(10, "log10_probability"))
    )
    assert [total for _, total in totals.collect()] == pytest.approx([1] * 5)


def test_empty_training_and_scoring_input(spark):
    model = lm_scoring.train(documents(spark, []))
    row = model.score(documents(spark, [(1, "a b")])).first()
    assert row[:5] == pytest.approx((1, 3, 0, 0.0, -4 * math.log10(255)))
    assert model.score(documents(spark, [])).collect() == []


def test_job_holds_out_one_seventh_of_documents_from_training(spark, small):
    rows = queries.language_model_scores(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out_scores = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 3
