"""Find all pairs of strings within an edit distance of two, without an all-pairs comparison.

Strings are compared only if they share a signature, which every similar pair is guaranteed to do:

* Segment signatures: split a string into three segments. Two edits leave one segment intact, at
  nearly the same position in the other string (Li, Deng, Wang and Feng, "Pass-Join", 2011). This
  needs 15 signatures at any length, but pairs up all strings in a block that share a segment.
* Deletion signatures: delete up to two characters in every possible way. Similar strings share a
  variant (Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). This
  needs many more signatures but yields few false positives, so it is used for short strings in
  large blocks.

Long strings that share a high-frequency segment are not compared directly either. The segment is
removed and the remainders form a new block, whose signatures are generated in the same way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    col,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    least,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import union_all
from coverlake.sources.scratch import materialize

MAX_EDITS = 2
LARGE_BLOCK_THRESHOLD = 200
SHORT_TEXT_LENGTH = 40


def find_similar_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    block_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the distinct pairs of rows within each block whose strings are one or two edits apart.

    ``df`` must have one row per blocking key and string, with no nulls in either. The result has
    the blocking keys, each row's other columns as structs ``a`` and ``b``, and their ``distance``.
    """
    row_struct = struct(*[name for name in df.columns if name not in block_keys])
    texts = df.select(
        *block_keys,
        xxhash64(*block_keys).alias("_part"),
        row_struct.alias("_row"),
        col(text_col).alias("_rest"),
    )
    candidates = []
    while texts is not None:
        pairs, texts = _find_candidate_pairs(
            materialize(_strip_common_affixes(texts, block_threshold)),
            block_keys,
            block_threshold,
        )
        candidates.append(pairs)

    a, b = col("a")[text_col], col("b")[text_col]
    return (
        union_all(candidates)
        .where(a != b)
        .select(
            *block_keys,
            when(a < b, col("a")).otherwise(col("b")).alias("a"),
            when(a < b, col("b")).otherwise(col("a")).alias("b"),
            levenshtein(a, b, MAX_EDITS).alias("distance"),
        )
        .where(col("distance") > 0)
        .distinct()
    )


def _strip_common_affixes(texts: DataFrame, block_threshold: int) -> DataFrame:
    """Strip the common prefix and suffix within each large block, which preserves edit distances.

    Large blocks are flagged as ``_crowded``, and single-row blocks are dropped.
    """
    remainder = col("_rest")
    is_large_block = count("*") > block_threshold
    block_stats = (
        texts.groupBy("_part")
        .agg(
            count("*").alias("_texts"),
            is_large_block.alias("_crowded"),
            F.min(F.length(remainder)).alias("_shortest"),
            when(is_large_block, _common_prefix_length(remainder))
            .otherwise(0)
            .alias("_start"),
            when(is_large_block, _common_prefix_length(reverse(remainder)))
            .otherwise(0)
            .alias("_end"),
        )
        .where(col("_texts") > 1)
    )
    affix_length = least(col("_start") + col("_end"), "_shortest")
    return (
        lookup_join(texts, block_stats, "_part", how="inner")
        .withColumn(
            "_rest",
            remainder.substr(col("_start") + 1, F.length(remainder) - affix_length),
        )
        .select(*texts.columns, "_crowded")
        .hint("rebalance", "_part", "_rest")
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length, found by comparing its min and max."""
    min_chars, max_chars = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
    char_matches = array_append(
        zip_with(min_chars, max_chars, lambda x, y: x.eqNullSafe(y)), False
    )
    return least(array_position(char_matches, False) - 1, F.length(F.min(text))).cast(
        "int"
    )


def _find_candidate_pairs(
    texts: DataFrame, block_keys: Sequence[str], block_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs (a, b) that share a signature, and any sub-blocks for frequent segments."""
    remainder = col("_rest")
    length = F.length("_rest")
    is_large_block = col("_crowded")
    empty_array = array().cast("array<bigint>")
    # The shorter string of a pair, a, determines which signature type is used to match it.
    index_signatures = when(
        is_large_block & (length <= SHORT_TEXT_LENGTH), _deletion_signatures(remainder)
    )
    index_signatures = index_signatures.otherwise(
        _split_into_segments(remainder)["_signature"]
    )
    probes = _segment_probes(remainder)
    probe_signatures = concat(
        when(
            is_large_block & (length <= SHORT_TEXT_LENGTH + MAX_EDITS),
            _deletion_signatures(remainder),
        ).otherwise(empty_array),
        when(
            ~is_large_block | (length > SHORT_TEXT_LENGTH), probes["_signature"]
        ).otherwise(empty_array),
    )
    shorter, longer = (
        texts.select(
            *block_keys,
            "_part",
            col("_row").alias(side),
            struct(length.alias("length"), xxhash64("_row").alias("tie")).alias(
                f"_{side}"
            ),
            explode(array_distinct(signatures)).alias("_signature"),
        )
        for side, signatures in (("a", index_signatures), ("b", probe_signatures))
    )

    join_keys = ("_signature", "_part")
    long_texts = texts.where(is_large_block & (length > SHORT_TEXT_LENGTH))
    sub_blocks = None
    if not long_texts.isEmpty():
        hot_segments = (
            long_texts.select("_part", inline(_split_into_segments(remainder)))
            .groupBy(*join_keys)
            .count()
        )
        hot_segments = materialize(hot_segments.where(col("count") > block_threshold))
        shorter = lookup_join(shorter, hot_segments, *join_keys, how="left_anti")
        without_segment = overlay(remainder, lit(""), col("_place"), col("_size"))
        sub_blocks = (
            lookup_join(
                long_texts.select("*", inline(probes)),
                hot_segments,
                *join_keys,
                how="left_semi",
            )
            .select(
                *block_keys,
                xxhash64(*join_keys).alias("_part"),
                "_row",
                without_segment.alias("_rest"),
            )
            .distinct()
        )
    pairs = (
        shorter.hint("merge")
        .join(longer, [*join_keys, *block_keys])
        .where(col("_a") <= col("_b"))
    )
    return pairs.select(*block_keys, "a", "b"), sub_blocks


def _extract_segment(
    text: Column, length: Column, index: int, shift: int = 0
) -> Column:
    """Extract segment ``index`` of ``text``, using the bounds for ``length`` offset by ``shift``."""
    start, end = (
        floor(length * n / (MAX_EDITS + 1)).cast("int") for n in (index, index + 1)
    )
    position, size = start + (shift + 1), end - start
    signature = xxhash64(length, lit(index), text.substr(position, size))
    return struct(
        signature.alias("_signature"), position.alias("_place"), size.alias("_size")
    )


def _split_into_segments(text: Column) -> Column:
    return array(
        *[
            _extract_segment(text, F.length(text), index)
            for index in range(MAX_EDITS + 1)
        ]
    )


def _segment_probes(text: Column) -> Column:
    """Return the segments ``text`` could share with a similar string of equal or shorter length.

    At least one intact segment has no more edits than segments on each side, which bounds the shift.
    """
    return array(
        *[
            _extract_segment(text, F.length(text) - length_diff, index, shift)
            for length_diff in range(MAX_EDITS + 1)
            for index in range(MAX_EDITS + 1)
            for shift in range(-index, index + 1)
            if abs(length_diff - shift) <= MAX_EDITS - index
        ]
    )


def _deletion_signatures(text: Column) -> Column:
    """Hash each variant of ``text`` with up to two deletions. Deleting past the end is a no-op."""

    def delete_char(value: Column, position: Column) -> Column:
        return overlay(value, lit(""), position, lit(1))

    past_end = F.length(text) + 1
    return flatten(
        transform(
            sequence(lit(1), past_end),
            lambda i: transform(
                sequence(i, past_end),
                lambda j: xxhash64(delete_char(delete_char(text, i), j)),
            ),
        )
    )
