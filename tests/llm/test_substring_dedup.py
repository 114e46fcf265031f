import random

import numpy as np
import pytest

from coverlake.llm import arrays
from coverlake.llm.recompression import compute_top_symbols
from coverlake.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_final_plan, in_order


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            (doc_id, len(words), len(removed), remaining_words, sorted(removed))
        )
    return in_order(results)


def collect_dedup_results(result) -> list[tuple]:
    return in_order(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            split_words(row.text),
            [pos for span in row.removed_spans for pos in range(span.start, span.end)],
        )
        for row in result.collect()
    )


@pytest.mark.parametrize("alphabet", [2, 3, 1_000])
def test_identical_windows_share_top_symbol_regardless_of_context(alphabet):
    rng = np.random.default_rng(alphabet)
    for _ in range(100):
        window = rng.integers(alphabet, size=20)
        symbols = set()
        for prefix_len, suffix_len in rng.integers(0, 12, (6, 2)):
            segments = [
                rng.integers(alphabet, size=prefix_len),
                window,
                rng.integers(alphabet, size=suffix_len),
            ]
            symbols.add(
                compute_top_symbols(arrays.mix64(np.concatenate(segments) + 1), 20)[
                    prefix_len
                ]
            )
        assert len(symbols) == 1


def test_most_adjacent_windows_share_top_symbol():
    symbols = compute_top_symbols(arrays.mix64(np.arange(1, 50_000)), 20)
    assert len(arrays.run_offsets(symbols)) < len(symbols) / 4


@pytest.mark.parametrize("crowded_symbol", [2, 2_000])
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, crowded_symbol
):
    rng = random.Random(1)
    passage = prose(rng, 60)
    originals = [prose(rng, rng.randrange(5, 200)) for _ in range(60)]
    texts = [
        *originals,
        *EDGE_CASE_TEXTS,
        *originals[:10],
        "la " * 90,
        "tick tock " * 11,
        "x y z " * 30,
    ]
    texts += [apply_random_edits(rng, text, 2) for text in originals[10:30]]
    texts += [f"{prose(rng, 9)} {passage} {prose(rng, 30)}" for _ in range(40)]
    texts += [" ".join(split_words(passage)[5 : 5 + n]) for n in (19, 20, 21)]
    texts += [prose(rng, 30_000) + " " + passage]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = deduplicate_substrings(
        documents(spark, rows), block_bytes=6_000, crowded_symbol=crowded_symbol
    )
    assert collect_dedup_results(result) == brute_force(rows, 20)


@pytest.mark.parametrize("width", [1, 3, 12])
def test_two_word_vocabulary_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(80)]
    rng.shuffle(rows)
    result = deduplicate_substrings(documents(spark, rows), width, block_bytes=1_000)
    assert collect_dedup_results(result) == brute_force(rows, width)


def test_detects_overlapping_repeats_within_a_document(spark):
    rows = [(1, "so " * 21), (2, "to and fro " * 8)]
    assert collect_dedup_results(
        deduplicate_substrings(documents(spark, rows))
    ) == brute_force(rows, 20)


def test_preserves_null_texts_and_whitespace_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc\n y \n"), (3, "z a b c"), (4, None)]
    result = deduplicate_substrings(documents(spark, rows), window=3)
    assert dict(result.select("doc_id", "text").collect()) == {
        1: "a b c",
        2: " x\ty \n",
        3: "z ",
        4: None,
    }


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [(None, "a b c d"), (7, "a b c"), (7, "a b c"), (None, None)]
    result = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), window=3
    )
    assert collect_dedup_results(result) == brute_force(rows, 3)
    assert set(result.select("block", "row", "`with.dot`").collect()) == {
        ("extra",) * 3
    }
    assert result.columns.count("n_words") == 1


def test_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_materialized_texts_are_not_shuffled(spark):
    plan = get_final_plan(
        deduplicate_substrings(documents(spark, [(1, "a b c")]), window=2)
    )
    assert plan.split("Initial Plan")[0].count("Exchange hashpartitioning") == 4
