"""Tokenize text with a ``tokenizers`` vocabulary file, caching results so each distinct word is encoded once."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickmood.llm.arrays import Ragged
from tickmood.llm.frames import WorkerCache

ENCODING_SLICE_BYTES = 3 << 20
_WORD_CACHE_SIZE = 400_000

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Normalizer and pre-tokenizer configs that never cross a word boundary.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
_WORD_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]
# In all of these, a space followed by Latin-1 letters is one pre-token, and a trailing period or comma is another.
_PLAIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f"( [{_PLAIN_LETTERS}]+)([.,]?)")

EncodeTexts = Callable[[list[str]], list[list[int]]]


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def encode_full_texts(
    encode: EncodeTexts, texts: pa.Array, at_once: int = 4096
) -> Ragged:
    """Tokenize a string or binary column by calling ``encode`` directly on batches of ``at_once`` texts."""
    texts = texts.cast(pa.string())
    batches = (
        texts[start : start + at_once].to_numpy(zero_copy_only=False)
        for start in range(0, len(texts), at_once)
    )
    encoded_batches = [
        Ragged.of_rows(encode(batch.tolist()), np.int32) for batch in batches
    ]
    return (
        Ragged.joined(encoded_batches)
        if encoded_batches
        else Ragged.of_rows([], np.int32)
    )


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode`` only for cache misses.

    A word includes its leading whitespace. The token ids match full-text encoding for any tokenizer that never
    crosses a word boundary. The cache retains only the ``capacity`` most frequently used words.
    """

    def __init__(self, encode: EncodeTexts, capacity: int = _WORD_CACHE_SIZE) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.binary())
        self._ids = Ragged.of_rows([], np.int32)
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 encoded text."""
        boundaries = _word_boundaries(texts)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, Ragged(texts.values, boundaries).as_binary()]
        ).dictionary_encode()
        ids = Ragged.joined(
            [self._ids, encode_full_texts(self._encode, words.dictionary[n_cached:])]
        )
        ids_by_word = ids.take(words.indices[n_cached:])
        counts = np.bincount(words.indices[n_cached:], minlength=len(ids))
        counts[:n_cached] += self._uses
        top_k = np.argsort(-counts, kind="stable")[: self._capacity]
        self._words, self._ids, self._uses = (
            words.dictionary.take(top_k),
            ids.take(top_k),
            counts[top_k],
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, texts.offsets)],
        )


def _word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries and of each space or newline after a known non-whitespace character."""
    data = texts.values
    separators = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    previous_bytes = data[separators - 1]
    can_split = previous_bytes > 0x20
    multibyte = np.flatnonzero(previous_bytes >= 0x80)
    lead_bytes = data.take(separators[multibyte, None] - [2, 3], mode="clip")
    can_split[multibyte] = ~np.isin(lead_bytes, _WHITESPACE_LEAD_BYTES).any(axis=1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[separators[can_split]] = is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class DocumentEncoder:
    """Tokenizes each text without adding special tokens, then appends ``end_id``."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            CachedWordEncoder(self._word_encoder())
            if _supports_wordwise_encoding(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text in a string column, which must not contain nulls."""
        ids = (
            self._memo.encode(Ragged.of_bytes(texts))
            if self._memo
            else encode_full_texts(self._ask, texts, at_once=16)
        )
        return Ragged(
            np.insert(ids.values, ids.offsets[1:], self._end_id),
            ids.offsets + np.arange(len(ids) + 1),
        )

    def _word_encoder(self) -> EncodeTexts:
        """Build an encoder whose plain-word fast path normalizes and pre-tokenizes via a character lookup table."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        char_map = {}
        suffix_ids = dict(zip(["", ".", ","], self._ask(["", ".", ","])))
        for char in f" {_PLAIN_LETTERS}":
            pre_tokens = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(char) if normalizer else char
            )
            char_map[ord(char)] = "".join(pre_token for pre_token, _ in pre_tokens)

        def encode_plain_word(word: str, suffix: str) -> list[int]:
            return [
                token.id for token in model.tokenize(word.translate(char_map))
            ] + suffix_ids[suffix]

        def encode_words(words: list[str]) -> list[list[int]]:
            matches = list(map(_PLAIN_WORD.fullmatch, words))
            fallback_ids = iter(
                self._ask([word for word, match in zip(words, matches) if not match])
            )
            return [
                encode_plain_word(*match.groups()) if match else next(fallback_ids)
                for match in matches
            ]

        return encode_words

    def _ask(self, texts: list[str]) -> list[list[int]]:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def shared_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> WorkerCache[DocumentEncoder]:
    """Create an encoder for use in tasks. The tokenizer file is read on the driver, so executors need no copy."""
    return WorkerCache(
        spark, DocumentEncoder, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, supported: list[dict]) -> bool:
        return any(
            all(step.get(name) == value for name, value in settings.items())
            for settings in supported
        )

    def is_safe_added_token(token: dict) -> bool:
        """Check that an added token can neither span whitespace nor match inside a plain word."""
        content = token["content"]
        return not (
            token["rstrip"]
            or re.search(r"\s", content)
            or set(content) <= {*_PLAIN_LETTERS, ".", ","}
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        bool(pre_tokenizers)
        and matches_any(pre_tokenizers[0], _WORD_PRE_TOKENIZERS)
        and all(
            matches_any(step, [_BYTE_LEVEL_PRE_TOKENIZER])
            for step in pre_tokenizers[1:]
        )
        and all(
            matches_any(step, _WORDWISE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers")
        )
        and all(map(is_safe_added_token, config["added_tokens"]))
        and not config["model"].get("dropout")
    )
