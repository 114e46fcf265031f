"""Tokenizer file lookup, and an encoder that caches token ids to avoid re-tokenizing words."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from coverlake.llm import arrays
from coverlake.llm.words import is_white_space

TOKENIZER_DIR = "TOKENIZER_DIR"

# Approximate number of words cached per worker. No eviction, as common words are seen first.
WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 1_000

# The split pattern of word-level vocabularies, which discards all whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizers that never act across a word boundary.
WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_MAY_END_WHITE_SPACE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get(TOKENIZER_DIR)
    if not directory:
        raise ValueError(f"pass the folder that holds {name}, or set {TOKENIZER_DIR}")
    return Path(directory) / name


class Encoder:
    """Encode text with a ``tokenizers`` file, without added special tokens, truncation or padding.

    The file's contents are sent to executors, so they do not need access to its path.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= {"post_processor": None, "truncation": None, "padding": None}
        self._json = json.dumps(config)
        added_tokens = config.get("added_tokens") or []
        self.longest_added_token = max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        respects_word_boundaries = not any(map(_crosses_word_boundary, added_tokens))
        self.is_byte_level = respects_word_boundaries and _is_byte_level(config)
        self._drops_white_space = respects_word_boundaries and _is_word_level(config)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return row offsets and ids that match the tokenizer exactly, treating null as empty."""
        byte_offsets, data = arrays.get_offsets_and_bytes(texts)
        split_offsets = self._safe_cuts(byte_offsets, data)
        words = arrays.as_binary(split_offsets, data).view(pa.string())
        if self._drops_white_space:
            words = pc.ascii_ltrim_whitespace(words)
        words = words.dictionary_encode()
        offsets, ids = arrays.get_offsets_and_values(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return offsets[np.searchsorted(split_offsets, byte_offsets)], ids

    def _safe_cuts(self, byte_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return byte offsets where the tokenizer always splits, regardless of wider context.

        Byte-level and word-level tokenizers both split at the start of whitespace, and between a
        letter and a period or comma. For any other tokenizer, texts are left unsplit.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.is_byte_level or self._drops_white_space:
            before_space = np.flatnonzero(is_white_space(data[1:]))
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_boundary[before_space + 1] = ~_MAY_END_WHITE_SPACE[data[before_space]]
            is_boundary[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
        is_boundary[byte_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        match_indices = pc.index_in(self._known_words, words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_ids = self._tokenize(new_words.to_pylist())
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if len(self._known_words) < WORD_CACHE_SIZE:
            is_short = pc.less(pc.binary_length(new_words), 32)
            self._known_words = pa.concat_arrays(
                [self._known_words, new_words.filter(is_short)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, new_ids.filter(is_short)]
            )
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, words: list[str]) -> pa.ListArray:
        ids, counts = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        return arrays.to_list_array(
            arrays.lengths_to_offsets(counts), np.array(ids, np.int32)
        )


def _crosses_word_boundary(added_token: dict) -> bool:
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return is_context_sensitive or bool(re.search(r"[\s.,]", added_token["content"]))


def _is_byte_level(config: dict) -> bool:
    match config.get("pre_tokenizer"):
        case {"type": "ByteLevel", "add_prefix_space": False} as splitter:
            return splitter.get("use_regex", True) and not config.get("normalizer")
    return False


def _is_word_level(config: dict) -> bool:
    normalizer = config.get("normalizer") or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    if any(step not in WORDWISE_NORMALIZERS for step in steps):
        return False
    match (config.get("pre_tokenizer") or {}).get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel"},
        ]:
            return pattern == WORD_PATTERN
    return False
