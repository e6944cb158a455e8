"""Encode texts using a cache of token ids for each distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import binary_array, lengths_to_offsets, ragged_range

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each text slice is matched against the entire cache, so slices are larger here than elsewhere.
SLICE_BYTES = 4 << 20

# Above this size, a worker evicts the newer half of its cache. Frequent words tend to be seen
# first, so they stay cached.
TABLE_BYTES = 32 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Give the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return str(Path(folder, name))


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at each word start. Return the words and the index of each text's first word."""
    is_word_start = np.append(is_word_start, True)
    is_word_start[offsets] = True
    boundaries = np.flatnonzero(is_word_start)
    return binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class WordTokenCache:
    """Cache of token ids by word. Words are tokenized only on a cache miss."""

    def __init__(
        self, segment: Callable[[pa.Array], pa.Array], preloaded: pa.Table | None = None
    ) -> None:
        self._segment = segment
        self._words = (
            preloaded["word"].combine_chunks()
            if preloaded
            else pa.array([], pa.string())
        )
        self._ids = (
            preloaded["ids"].combine_chunks().cast(TOKEN_IDS_TYPE)
            if preloaded
            else pa.array([], TOKEN_IDS_TYPE)
        )

    def encode(
        self, words: pa.Array, first_word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids in word order and the per-text offsets."""
        cache_idx = self._entries(words)
        cache_offsets = self._ids.offsets.to_numpy()
        lengths = np.diff(cache_offsets)[cache_idx]
        offsets = lengths_to_offsets(lengths)
        cached_ids = self._ids.values.to_numpy()
        ids = np.empty(offsets[-1], np.int32)
        # Gather in small chunks so the index arrays fit in the CPU cache.
        for start in range(0, len(cache_idx), 1 << 14):
            chunk = slice(start, start + (1 << 14))
            gather_idx = ragged_range(cache_offsets[cache_idx[chunk]], lengths[chunk])
            ids[offsets[start] : offsets[start] + len(gather_idx)] = cached_ids[
                gather_idx
            ]
        while self._words.nbytes + self._ids.nbytes > TABLE_BYTES:
            num_retained = len(self._words) // 2
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids, offsets[first_word_idx]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Add missing words to the cache and return each word's cache index."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words.cast(words.type), words]
        ).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._segment(encoded.dictionary[num_cached:])]
        )
        self._words = encoded.dictionary
        return encoded.indices.to_numpy()[num_cached:]
