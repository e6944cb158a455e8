"""Compute shingle sets and their parity sketches for a batch of texts.

Each shingle toggles the bit selected by its hash. Shingles common to two sets cancel out, so the
Hamming distance between two sketches is at most the size of the sets' symmetric difference. The
same bound applies to the number of differing *segments* (contiguous bit ranges). A segment's
signature is the XOR of its full hashes, which avoids chance collisions between sparse segments.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import (
    flatten_bytes,
    hash_spans,
    is_space,
    mix64,
    lengths_to_offsets,
    ragged_range,
    find_run_starts,
    find_true_spans,
    in_byte_range,
)

_LOWEST_BAND = 5
_BITS_PER_SEGMENT_LOG = 3


class SketchSegments(NamedTuple):
    """Segmented sketches for a batch of sets.

    Each set has a sketch in its own size band. It is also replicated, as a *guest*, to every
    lower band that could contain a similar set, so each pair is compared in the smaller set's band.
    """

    owners: np.ndarray
    bands: np.ndarray
    spare: np.ndarray
    names: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Matches texts whose ``words``-word shingle sets have Jaccard similarity >= ``percent``%."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 13 <= self.percent <= 100:
            raise ValueError(
                "words must be positive and percent must lie between 13 and 100."
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        data, offsets = flatten_bytes(texts)
        starts, lengths = find_true_spans(~is_space(data), offsets)
        word_hashes = hash_spans(
            data | in_byte_range(data, "A", "Z").view(np.uint8) << 5, starts, lengths
        )
        word_offsets = np.searchsorted(starts, offsets)

        # Zero-pad each text so that one with too few words still yields a single, shorter shingle.
        padding = self.words - 1
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        window_hashes = np.zeros(len(padded) - padding, np.uint64)
        for position, factor in enumerate(
            mix64(np.arange(1, padding + 2, dtype=np.uint64)) | 1
        ):
            window_hashes += padded[position : position + len(window_hashes)] * factor
        word_counts = np.diff(word_offsets)
        counts = np.maximum(word_counts - padding, word_counts > 0)
        text_starts = word_offsets[:-1] + padding * np.arange(len(counts))
        hashes = mix64(window_hashes[ragged_range(text_starts, counts)])
        bounds = lengths_to_offsets(counts)
        for start, stop in zip(bounds, bounds[1:]):
            hashes[start:stop].sort()
        unique_indices = find_run_starts(hashes, bounds)
        return hashes[unique_indices], np.searchsorted(unique_indices, bounds)

    def segments(self, hashes: np.ndarray, offsets: np.ndarray) -> SketchSegments:
        """Compute signatures for each sketch's non-empty segments, and how many can be pruned.

        This is prefix filtering: if a set differs from a match in at most d shingles, they share
        one of its first d + 1 segments under any global ordering. ``spare`` counts the rest.
        """
        sizes = np.diff(offsets)
        min_bands = get_size_bands(-(-sizes * self.percent // 100))
        band_counts = np.where(sizes > 0, get_size_bands(sizes) - min_bands + 1, 0)
        set_indices = np.repeat(np.arange(len(sizes)), band_counts)
        bands = ragged_range(min_bands, band_counts)
        sizes = sizes[set_indices]

        hashes = hashes[ragged_range(offsets[set_indices], sizes)]
        bounds = lengths_to_offsets(sizes)
        unused_bits = (64 - self._segments_log(bands)).astype(np.uint8)
        starts = find_run_starts(hashes >> np.repeat(unused_bits, sizes), bounds)
        signatures = np.bitwise_xor.reduceat(hashes, starts)
        bounds = np.searchsorted(starts, bounds)

        is_guest = bands < get_size_bands(sizes)
        max_match_sizes = np.where(
            is_guest, (2 << bands) - 1, sizes * 100 // self.percent
        )
        n_prunable = np.diff(bounds) - self.most_differences(sizes, max_match_sizes) - 1
        # If a sketch has so few segments that all may differ, add an empty one as a common join key.
        is_sparse = n_prunable < 0
        signatures = np.insert(signatures, bounds[1:][is_sparse], 0)
        bounds = bounds + lengths_to_offsets(is_sparse)
        signatures = mix64(
            signatures + np.repeat(bands.astype(np.uint64), np.diff(bounds))
        )
        return SketchSegments(
            set_indices, bands, np.maximum(n_prunable, 0), signatures, bounds
        )

    def sketches(
        self, hashes: np.ndarray, offsets: np.ndarray, band: int
    ) -> np.ndarray:
        """Return each set's parity sketch for the given band, as a row of 64-bit words."""
        log2_bits = max(6, int(self._segments_log(band)) + _BITS_PER_SEGMENT_LOG)
        sketches = np.zeros((len(offsets) - 1, 1 << log2_bits - 6), np.uint64)
        bits = hashes >> 64 - log2_bits
        rows = np.repeat(np.arange(len(sketches)), np.diff(offsets))
        np.bitwise_xor.at(
            sketches, (rows, (bits >> 6).view(np.int64)), np.uint64(1) << (bits & 63)
        )
        return sketches

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _segments_log(self, bands: np.ndarray | int) -> np.ndarray:
        """Return log2 of each band's segment count.

        The count is at least 1.5 times the symmetric difference allowed for its largest sets.
        """
        segments_per_shingle = 3 * max(100 - self.percent, 1) / self.percent
        return np.maximum(bands + int(np.ceil(np.log2(segments_per_shingle))), 1)


def get_size_bands(sizes: np.ndarray) -> np.ndarray:
    """Map sizes in [2^b, 2^(b+1)) to band b, clamping smaller sizes to the lowest band."""
    return np.maximum(np.frexp(sizes)[1].astype(np.int64) - 1, _LOWEST_BAND)


def hash_sets(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one 64-bit hash per set."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return mix64(np.diff(prefix_sums[offsets])).view(np.int64)
