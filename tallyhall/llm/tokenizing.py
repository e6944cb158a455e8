"""Tokenize text with a ``tokenizers`` JSON file, encoding each distinct word only once."""

from __future__ import annotations

import json
import re
from functools import partial
from itertools import chain
from pathlib import Path
from weakref import WeakKeyDictionary, proxy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallyhall.llm.arrays import (
    flatten_bytes,
    is_space,
    list_array,
    lengths_to_offsets,
    in_byte_range,
)
from tallyhall.llm.word_table import TOKEN_IDS_TYPE, WordTokenCache, split_words
from tallyhall.shipping import ship_library

# Per-word caching requires this config: lowercase the text, drop whitespace, and encode letter
# runs, single digits and symbol runs independently. Other tokenizers encode the full text.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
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
]

_WORDS_PER_CALL = 64
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_COMBINING_BYTE = 0xCC

_encoders: WeakKeyDictionary[Broadcast, Encoder] = WeakKeyDictionary()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size scales with the vocabulary."""
    ship_library(spark)
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def get_encoder(tokenizer: Broadcast) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks.

    The encoder is freed with the broadcast, which a worker drops once it moves on to other work.
    """
    if tokenizer not in _encoders:
        _encoders[tokenizer] = Encoder(tokenizer.value)
    return _encoders[tokenizer]


class Encoder:
    """Batch encoder that matches the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())

        config = json.loads(tokenizer_json)
        suffix = config["model"].get("end_of_word_suffix")
        self._wordwise = bool(
            suffix
            and (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORDWISE_SPLITTERS
            and not any(token["normalized"] for token in config["added_tokens"])
        )
        self._added = "|".join(
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        for token, token_id in vocabulary.items():
            self._ends_word[token_id] = self._wordwise and token.endswith(suffix)
        # A weak proxy avoids a reference cycle, so the encoder is freed without waiting for the GC.
        self._table = WordTokenCache(partial(Encoder._segment, proxy(self)))

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with ``eos_id`` after each text, and the per-text offsets."""
        if self._wordwise and self._added:
            skip_cache = pc.match_substring_regex(
                texts, self._added, ignore_case=True
            ).fill_null(False)
        else:
            skip_cache = pa.array(np.full(len(texts), not self._wordwise))
        ids, offsets = self._table.encode(*_words(pc.if_else(skip_cache, "", texts)))

        suffixes = [[eos_id] for _ in range(len(texts))]
        for row in pc.indices_nonzero(skip_cache).to_pylist():
            suffixes[row] = [*self._library_ids(texts[row].as_py() or ""), eos_id]
        lengths = np.array([len(suffix) for suffix in suffixes], np.int64)
        ids = np.insert(
            ids, np.repeat(offsets[1:], lengths), list(chain.from_iterable(suffixes))
        )
        return ids, offsets + lengths_to_offsets(lengths)

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _segment(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, r"^ ?[a-zÀ-ÖØ-öø-ÿ]+$").to_numpy(
            False
        )
        other_ids = [
            self._library_ids(word) for word in words.filter(~is_alpha).to_pylist()
        ]
        ids = pa.concat_arrays(
            [
                pa.array(other_ids, TOKEN_IDS_TYPE),
                self._segment_plain(words.filter(is_alpha)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _segment_plain(self, words: pa.Array) -> pa.Array:
        """Tokenize alphabetic words in batches, then split on each word's one end-of-word token."""
        word_list = words.to_pylist()
        id_batches = (
            self._library_ids(" ".join(word_list[start : start + _WORDS_PER_CALL]))
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        return list_array(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed token boundaries, normalizing case and spacing the tokenizer ignores."""
    data, offsets = flatten_bytes(texts)
    data = data.copy()
    is_word_start = is_space(data)
    data[in_byte_range(data, "\t", "\r")] = ord(" ")

    upper_idx = np.flatnonzero(in_byte_range(data, "A", "Z"))
    data[
        upper_idx[data.take(upper_idx + 1, mode="clip") < _FIRST_COMBINING_BYTE]
    ] |= 0x20

    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev = data.take(punct_idx - 1, mode="clip")
    lead = data.take(punct_idx - 2, mode="clip")
    # In UTF-8, the letters U+00E0 to U+00F6 are the lead byte C3 followed by A0 to B6.
    after_letter = in_byte_range(prev, "a", "z") | (
        (lead == 0xC3) & in_byte_range(prev, "\xa0", "\xb6")
    )
    is_word_start[punct_idx[after_letter]] = True
    return split_words(data, offsets, is_word_start)
