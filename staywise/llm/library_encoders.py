"""Encode texts with the ``tokenizers`` library, without adding special tokens."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from staywise.llm.piece_cache import TOKEN_LIST_TYPE, PieceCache, concat_lists

# Preprocessing used by common lowercasing word tokenizers: drop whitespace and split letters from punctuation.
_WORD_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# ASCII and accented Latin-1 letters, and the punctuation that can follow them without forming a contraction.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(ord("À"), 256)])))
_PUNCTUATION = ".,;:!?)#$%&*"


class TextEncoder:
    """Encodes whole texts, which is correct for any tokenizer. Truncation and padding are disabled."""

    def __init__(self, definition: str):
        self.definition = definition

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Texts must be non-null."""
        return pa.array(list(map(self._ids, texts.to_pylist())), TOKEN_LIST_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class WordEncoder(TextEncoder):
    """Matches ``TextEncoder`` but is about ten times faster, for tokenizers that encode each word independently.

    Each distinct word is encoded once. Words that differ only in case or trailing punctuation share a cache entry.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._cache = PieceCache(128 * 2**20)

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        return concat_lists(
            self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices),
            words.offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as two parts: (letters, trailing punctuation) if it has that form, else (word, "")."""
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
            pc.binary_length(words),
        )
        part_arrays = [
            pc.if_else(is_splittable, pc.utf8_lower(letters), words),
            pc.if_else(is_splittable, punctuation, ""),
        ]
        parts = pa.concat_arrays(part_arrays).dictionary_encode()
        ids = self._cache.look_up(
            parts.dictionary.to_numpy(zero_copy_only=False).tolist(), self._encode_parts
        )
        return concat_lists(
            ids.take(parts.indices.to_numpy().reshape(2, -1).T.ravel()),
            2 * np.arange(len(words) + 1),
        )

    def _encode_parts(self, parts: Sequence[str]) -> pa.Array:
        """Encode parts, passing letter-only ones directly to the model, as offset tracking would triple the cost."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings

        def encode_part(part: str) -> list[int]:
            if part.strip(_LETTERS):
                return self._ids(part)
            return [
                token.id
                for token in tokenize(
                    part if part.isascii() else part.translate(translation_table)
                )
            ]

        return pa.array(list(map(encode_part, parts)), TOKEN_LIST_TYPE)

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """Translation table mapping each letter to its byte-level representation after pre-tokenization."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS}


def load_encoder(spark: SparkSession, path: str) -> TextEncoder:
    """Load a tokenizer from a JSON file and return the fastest encoder that reproduces its output exactly."""
    definition = spark.read.text(path, wholetext=True).first()[0]
    config = json.loads(definition)
    is_word_tokenizer = all(
        config.get(name) == expected
        for name, expected in _WORD_TOKENIZER_CONFIG.items()
    )
    added_tokens_bracketed = all(
        re.fullmatch(r"<\S+>", token["content"])
        for token in config.get("added_tokens", [])
    )
    return (
        WordEncoder(definition)
        if is_word_tokenizer and added_tokens_bracketed
        else TextEncoder(definition)
    )
