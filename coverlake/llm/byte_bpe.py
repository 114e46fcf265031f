"""Byte-level BPE that encodes each distinct word of the corpus once.

Each block of documents is split into pre-tokens ("words") and dictionary-encoded. Its distinct
words are shuffled by hash, so all occurrences of a word land in the same bucket and it is encoded
once. The token ids are shuffled back, joined to the word positions and reassembled. Positions are
never shuffled, and even the most frequent word costs only one entry per block.
"""

from __future__ import annotations

import base64
import sys
from functools import cache, cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from coverlake.llm import arrays, tasks
from coverlake.llm.blocks import BLOCK, DocumentBlocks, assign_buckets
from coverlake.llm.tasks import Columns

# The split pattern that the common byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 12 * 2**20

# A private-use character that no Unicode version classifies as a letter, number or whitespace.
_UNCLASSIFIED_CHAR = chr(0xE000)


class Vocabulary:
    """A BPE vocabulary loaded from a rank file with one base64 token and its id per line."""

    def __init__(self, path: str | Path, pattern: str = SPLIT_PATTERN) -> None:
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._pattern = regex.compile(pattern)
        self._too_new = _characters_unknown_to_tiktoken()

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes, with null for unused ids."""
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return the split pattern's matches in each text, treating null as empty."""
        texts = texts.fill_null("")
        masked_texts = pc.replace_substring_regex(
            texts, self._too_new, _UNCLASSIFIED_CHAR
        )
        words = [
            (
                self._pattern.findall(text)
                if text == masked_text
                else [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked_text)
                ]
            )
            for text, masked_text in zip(texts.to_pylist(), masked_texts.to_pylist())
        ]
        return pa.array(words, pa.list_(pa.string()))

    def merge(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as little-endian 32-bit integers."""
        ids = map(self._merger.encode_ordinary, words.view(pa.string()).to_pylist())
        offsets, values = arrays.get_offsets_and_values(
            pa.array(ids, pa.list_(pa.int32()))
        )
        return arrays.as_binary(4 * offsets, values)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return _build_encoding("(?s).+", self.ranks)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (doc_id, ids) for every row, matching ``tiktoken`` without special tokens.

    Null or empty text produces no ids, and long text is never truncated. Each row is encoded
    independently, regardless of its id, and other columns are ignored.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    blocks = DocumentBlocks.of(docs.select("doc_id", "text"), block_bytes)
    return blocks.exchange(
        partial(_bucket_distinct_words, broadcast_vocab, blocks.count),
        "word binary",
        partial(_encode_words, broadcast_vocab),
        "ids binary",
    ).apply(
        partial(_reassemble_token_ids, broadcast_vocab), "doc_id long, ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, replacing any column of that name.

    The id-to-bytes lookup table is no larger than the vocabulary, so it is broadcast to avoid a
    shuffle. The result is null if ``ids`` is null or contains a null or unknown id.
    """
    tasks.ship_package(encoded_df.sparkSession)
    lookup_table = encoded_df.sparkSession.sparkContext.broadcast(
        vocabulary.token_bytes
    )

    @arrow_udf("binary")
    def decode_batch(ids: pa.Array) -> pa.Array:
        boundaries = arrays.run_offsets(ids.offsets.to_numpy()[:-1] // 2**19)
        chunks = [
            _decode_ids(ids[start:end], lookup_table.value)
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return pa.concat_arrays(chunks)

    return encoded_df.withColumn("decoded", decode_batch("ids"))


def _decode_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = token_bytes.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    )
    offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return pc.if_else(
        ids.is_null(), None, pc.binary_join(arrays.to_list_array(offsets, tokens), b"")
    )


def _pretokenize(vocabulary: Vocabulary, docs: pa.Table):
    """Return document offsets, each position's word index, the distinct words and their hashes.

    The distinct words are sorted by hash, and therefore by bucket.
    """
    chunks = [vocabulary.split(texts) for texts in arrays.slices(docs["text"])]
    offsets = arrays.lengths_to_offsets(
        np.concatenate([chunk.value_lengths() for chunk in chunks])
    )
    words = pa.chunked_array([chunk.flatten() for chunk in chunks]).dictionary_encode()
    words = words.combine_chunks()
    byte_offsets, data = arrays.get_offsets_and_bytes(words.dictionary)
    hashes = arrays.hash_spans(data, byte_offsets[:-1], byte_offsets[1:])
    order = np.argsort(hashes, kind="stable")
    word_indices = pa.array(np.argsort(order), pa.int32()).take(words.indices)
    return (
        offsets,
        word_indices,
        words.dictionary.take(order).view(pa.binary()),
        hashes[order],
    )


def _bucket_distinct_words(
    vocabulary: Broadcast, buckets: int, docs: pa.Table
) -> tuple[np.ndarray, Columns]:
    _, _, words, hashes = _pretokenize(vocabulary.value, docs)
    return assign_buckets(hashes, buckets), {"word": words}


def _encode_words(vocabulary: Broadcast, mentions: pa.Table) -> Columns:
    words = arrays.whole(mentions["word"]).dictionary_encode()
    ids = vocabulary.value.merge(words.dictionary)
    return {BLOCK: mentions[BLOCK], "ids": ids.take(words.indices)}


def _reassemble_token_ids(
    vocabulary: Broadcast, docs: pa.Table, answers: pa.Table
) -> Columns:
    offsets, word_indices, _, _ = _pretokenize(vocabulary.value, docs)
    ids = arrays.whole(answers["ids"]).take(word_indices)
    _, byte_offsets, data = ids.buffers()
    id_offsets = np.frombuffer(byte_offsets, np.int32)[offsets] // 4
    values = np.frombuffer(data or b"", "<i4", id_offsets[-1])
    return {"doc_id": docs["doc_id"], "ids": arrays.to_list_array(id_offsets, values)}


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _characters_unknown_to_tiktoken() -> str:
    """Return a character class of letters and numbers found only in ``regex``'s newer Unicode."""
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    all_chars = "".join(map(chr, code_points))
    pattern = r"[\p{L}\p{N}]"
    byte_encoding = _build_encoding(
        pattern, {bytes([byte]): byte for byte in range(256)}
    )
    known = set(bytes(byte_encoding.encode_ordinary(all_chars)).decode())
    unknown = np.array(
        sorted(
            map(ord, {*regex.findall(pattern, all_chars), _UNCLASSIFIED_CHAR} - known)
        )
    )
    boundaries = arrays.run_offsets(unknown - np.arange(len(unknown)))
    ranges = zip(unknown[boundaries[:-1]], unknown[boundaries[1:] - 1])
    return "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in ranges) + "]"
