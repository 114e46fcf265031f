"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "no break wide\x1fand\x85next   é ß İ 字 👩‍👩‍👧 é \x00 end",
    "it's they'll we'RE 12,345.6 x.y,z <|endoftext|>  <|endoftext|>after  \n\n  spaces   ",
    "a" * 5_000,
    "letters too new for some engines: x՘y 1\U00011de02 ",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "block",
    "row",
    "bucket",
    "score",
    "count",
    "n_words",
    "ids",
    "node",
    "carried_2",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words, some of which occur frequently."""
    syllables = [
        "th",
        "er",
        "on",
        "an",
        "re",
        "he",
        "in",
        "ed",
        "nd",
        "ha",
        "at",
        "en",
        "és",
    ]

    def generate_word() -> str:
        letters = "".join(rng.choices(syllables, k=rng.choice([1, 2, 3, 3, 4])))
        return letters + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    words = split_words(prose(rng, n_words))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(word + rng.choice("#$%&") * 3 for word in words),
            " ".join(word.upper() + "!!" for word in words),
        ]
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        n_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMN_NAMES, "with.dot")}
    )
