"""Test the similarity join against a brute-force pairwise comparison of random strings."""

import random
from itertools import combinations

import pytest

from coverlake.operators.similarity import SHORT_TEXT_LENGTH, find_similar_pairs


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def make_misspellings() -> list[tuple[int, str]]:
    rng, alphabet = random.Random(11), "ab é𝒳"

    def add_typos(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(text))
            inserted = rng.choice(["", *alphabet])
            text = text[:pos] + inserted + text[pos + rng.randint(0, 1) :]
        return text

    lengths = [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        9,
        14,
        SHORT_TEXT_LENGTH - 1,
        SHORT_TEXT_LENGTH,
        SHORT_TEXT_LENGTH + 2,
        70,
    ]
    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    return sorted(
        {(block, add_typos(text)) for block in (1, 2) for text in originals * 14}
    )


@pytest.mark.parametrize("crowded_block", [0, 3, 10_000])
def test_each_similar_pair_is_returned_exactly_once(spark, crowded_block):
    texts = make_misspellings()
    distances = [
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(texts, 2)
        if block == other_block and abs(len(a) - len(b)) <= 2
    ]
    df = spark.createDataFrame(texts, "block int, name string")
    pairs = find_similar_pairs(df, ["block"], "name", crowded_block).collect()
    actual = [
        (row.block, *sorted([row.a.name, row.b.name]), row.distance) for row in pairs
    ]
    assert sorted(actual) == [pair for pair in distances if pair[-1] <= 2]


@pytest.mark.parametrize(
    "starts", [["x" * 33], ["x" * 33, "y" * 33]], ids=["one", "two"]
)
def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark, starts):
    rng = random.Random(4)
    names = [starts[n % len(starts)] + rng.randbytes(6).hex() for n in range(50_000)]
    df = spark.createDataFrame(
        [(1, name) for name in [*names, names[7][1:]]], "block int, name string"
    )
    pairs = (
        find_similar_pairs(df, ["block"], "name")
        .select("a.name", "b.name", "distance")
        .collect()
    )
    assert (*sorted([names[7], names[7][1:]]), 1) in pairs
    assert all(edit_distance(a, b) == distance for a, b, distance in pairs)
