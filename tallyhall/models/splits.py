"""Histogram aggregation, split selection and tree traversal for the rows within a single task.

The root is node 1, and the children of node n are 2n on the left and 2n + 1 on the right.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from random import Random
from typing import NamedTuple

import numpy as np

from tallyhall.models.binning import Bins
from tallyhall.settings import Settings

LEAF = -1

# Votes are fixed-point integers, so their sum does not depend on Spark's aggregation order.
VOTE_SCALE = 1 << 40

# Nodes are processed in batches whose histograms have at most this many entries per label.
_TALLY_CELLS = 1 << 19

# Rows are routed through splits in chunks that fit in the CPU cache.
_ROWS_PER_CHUNK = 1 << 15

# Filtering out rows that have reached a leaf costs more than keeping them for a few more steps.
_STEPS_PER_PASS = 4
_MIN_ACTIVE_FRACTION = 0.6


class WeightedSample(NamedTuple):
    """Weighted rows. ``codes`` is indexed by (column, row), with the labels in ``codes[-1]``."""

    codes: np.ndarray
    weights: np.ndarray

    def take(self, indices: np.ndarray) -> WeightedSample:
        return WeightedSample(
            self.codes.take(indices, axis=1), self.weights.take(indices)
        )


class Nodes(NamedTuple):
    """Fitted nodes, each with a split and its impurity decrease, or a leaf vote for label 1."""

    numbers: np.ndarray
    splits: np.ndarray
    gains: np.ndarray
    votes: np.ndarray


class CandidateSplits:
    """All candidate splits, one per bin code of each column.

    A row goes right if it has the split's code or, in a numeric column, a higher one.
    """

    def __init__(self, bins: Bins) -> None:
        self._widths = bins.widths
        self._numeric = len(bins.thresholds)
        self.code_type, self.lines = (
            np.min_scalar_type(max(self._widths)),
            len(self._widths) + 1,
        )
        self._columns = np.repeat(np.arange(len(self._widths)), self._widths)
        self._lows = np.concatenate(
            [np.arange(n, dtype=self.code_type) for n in self._widths]
        )
        is_numeric = self._columns < self._numeric
        bins_above = np.take(self._widths, self._columns) - 1 - self._lows
        self._spans = (bins_above * is_numeric).astype(self.code_type)
        indicators = self._numeric - 1 + np.cumsum(~is_numeric & (self._lows > 0))
        self.features = np.where(is_numeric, self._columns, indicators)
        self._feature_count = self._numeric + sum(bins.indicators)

    def tally(
        self, sample: WeightedSample, node_idx: np.ndarray, count: int
    ) -> np.ndarray:
        """Sum the right-child weight by (split, label, node). A final slice holds the totals."""
        offsets = np.multiply(sample.codes[-1], count, dtype=np.intp) + node_idx
        hist = np.empty((len(self.features) + 1, 2 * count))
        flat_idx = np.empty_like(offsets)
        start = 0
        for column, width in enumerate(self._widths):
            np.multiply(sample.codes[column], 2 * count, out=flat_idx, dtype=np.intp)
            flat_idx += offsets
            sums = np.bincount(flat_idx, sample.weights, width * 2 * count).reshape(
                width, 2 * count
            )
            hist[start:][:width] = (
                np.tri(width).T @ sums if column < self._numeric else sums
            )
            start += width
        hist[-1] = sums.sum(axis=0)
        return hist.reshape(len(hist), 2, count)

    def decide(
        self, hist: np.ndarray, tree_id: int, nodes: np.ndarray, settings: Settings
    ) -> Nodes:
        """Pick each node's best Gini split among its sampled features, or a leaf if no gain."""
        totals = hist[-1].sum(axis=0)
        positives = hist[-1, 1]
        splittable = np.flatnonzero(
            hist[-1].all(axis=0) & (nodes < 1 << settings.forest_depth)
        )
        is_candidate = self._drawn_features(settings.seed, tree_id, nodes[splittable])[
            self.features
        ]
        is_candidate[self._lows == 0] = False
        split_idx, splittable_idx = np.divmod(
            np.flatnonzero(is_candidate), len(splittable)
        )
        node_idx = splittable.take(splittable_idx)
        flat_idx = split_idx * 2 * len(nodes) + node_idx
        total = totals.take(node_idx)
        right_positives = hist.take(flat_idx + len(nodes))
        right = hist.take(flat_idx) + right_positives
        numerator = (
            2 * (right_positives * total - positives.take(node_idx) * right) ** 2
        )
        gains = np.zeros((len(splittable), len(is_candidate)))
        gains[splittable_idx, split_idx] = numerator / np.maximum(
            total * right * (total - right), 1
        )

        best_splits = np.zeros(len(nodes), np.intp)
        best_gains = np.zeros(len(nodes))
        best_splits[splittable] = gains.argmax(axis=1)
        best_gains[splittable] = gains[
            np.arange(len(splittable)), best_splits[splittable]
        ]
        votes = np.rint(positives / np.maximum(totals, 1) * VOTE_SCALE).astype(np.int64)
        splits = np.where(best_gains > 0, best_splits, LEAF)
        return Nodes(nodes, splits, best_gains, votes * (splits == LEAF))

    def grow(
        self, sample: WeightedSample, tree_id: int, root: int, settings: Settings
    ) -> Nodes:
        """Grow the full subtree under ``root`` from all the rows that reach it."""
        pending = [(np.array([root]), sample, np.zeros(len(sample.weights), np.intp))]
        fitted = []
        batch_size = max(_TALLY_CELLS // len(self.features), 1)
        while pending:
            level = _TreeLevel(self, *pending.pop())
            while 0 < len(level.nodes) <= batch_size:
                fitted.append(self.decide(level.tally, tree_id, level.nodes, settings))
                level.divide(fitted[-1].splits)
            for start in range(0, len(level.nodes), batch_size):
                pending.append(level.rows_of(slice(start, start + batch_size)))
        return Nodes(*map(np.concatenate, zip(*fitted)))

    def descend(self, splits: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, given a tree's splits in node order."""
        is_internal = splits != LEAF
        leaves = np.zeros(codes.shape[1], np.intp)
        # Leaves point to themselves, so finished rows need not be filtered out at every step.
        left_children = np.where(
            is_internal, 2 * np.cumsum(is_internal) - 1, np.arange(len(splits))
        )
        right_ranges = self.right_sides(splits)
        steps = min(_STEPS_PER_PASS, len(splits) // 2)
        for start in range(0, len(leaves), _ROWS_PER_CHUNK):
            chunk = np.ascontiguousarray(codes[:, start : start + _ROWS_PER_CHUNK])
            goes_right = right_ranges.test(chunk)
            chunk_leaves = leaves[start : start + _ROWS_PER_CHUNK]
            row_idx = np.arange(len(chunk_leaves))
            node_idx = np.zeros_like(chunk_leaves)
            while len(row_idx):
                for _ in range(steps):
                    node_idx = left_children.take(node_idx, mode="wrap") + goes_right(
                        row_idx, node_idx
                    )
                chunk_leaves[row_idx] = node_idx
                active = np.flatnonzero(is_internal.take(node_idx))
                row_idx = row_idx.take(active)
                node_idx = node_idx.take(active)
        return leaves

    def right_sides(self, splits: np.ndarray) -> _CodeRanges:
        """Return the code range that each split routes right. A leaf's range matches no rows."""
        lows = np.where(
            splits == LEAF, np.iinfo(self.code_type).max, self._lows[splits]
        )
        return _CodeRanges(
            self._columns[splits], lows, self._spans[splits] * (splits != LEAF)
        )

    def _drawn_features(self, seed: int, tree_id: int, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of each node's sampled features. Hashing keeps it the same across tasks."""
        count = self._feature_count
        hashes = (np.arange(count)[:, None] + nodes * count).astype(np.uint64)
        hashes += np.uint64(Random(f"{seed}/{tree_id}").getrandbits(64))
        # Constants from the SplitMix64 generator.
        for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes *= np.uint64(multiplier)
            hashes ^= hashes >> np.uint64(30)
        kth = math.ceil(math.sqrt(count)) - 1
        return hashes <= np.partition(hashes, kth, axis=0)[kth]


class _CodeRanges(NamedTuple):
    """A column and a range of bin codes for each node. Ranges wrap around on overflow."""

    columns: np.ndarray
    lows: np.ndarray
    spans: np.ndarray

    def inverted(self, mask: np.ndarray) -> _CodeRanges:
        lows = np.where(mask, self.lows + self.spans + 1, self.lows)
        return _CodeRanges(
            self.columns, lows, np.where(mask, ~self.spans - 1, self.spans)
        )

    def test(self, codes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Build a predicate that checks whether each row's code is in its node's range."""
        column_offsets = self.columns * codes.shape[1]
        flat_codes = codes.ravel()

        def in_range(row_idx: np.ndarray, node_idx: np.ndarray) -> np.ndarray:
            flat_idx = column_offsets.take(node_idx, mode="wrap")
            flat_idx += row_idx
            # Codes are unsigned, so a code below the range wraps around and exceeds the span.
            deltas = flat_codes.take(flat_idx, mode="wrap") - self.lows.take(
                node_idx, mode="wrap"
            )
            return deltas <= self.spans.take(node_idx, mode="wrap")

        return in_range


class _TreeLevel:
    """The frontier ``nodes`` of a subtree, with their rows and their histogram (``tally``).

    Most splits are unbalanced, so only the lower-weight child's rows are moved and aggregated.
    The heavier child reuses its parent's *slot* and gets its histogram by subtraction.
    """

    def __init__(
        self,
        splits: CandidateSplits,
        nodes: np.ndarray,
        sample: WeightedSample,
        node_idx: np.ndarray,
    ):
        self._splits = splits
        self._sizes = np.bincount(node_idx, minlength=len(nodes))
        self.tally = splits.tally(sample, node_idx, len(nodes))
        self._hold(nodes, sample, node_idx)

    def divide(self, splits: np.ndarray) -> None:
        """Apply each node's split and advance to the child nodes."""
        internal = np.flatnonzero(splits != LEAF)
        splits = splits[internal]
        slots = self._slots[internal]
        sizes = self._sizes[internal]
        hist = self.tally.take(internal, axis=2)
        parent_idx = np.arange(len(internal))
        right_is_heavy = 2 * hist[splits, :, parent_idx].sum(axis=1) > hist[-1].sum(
            axis=0
        )

        right_ranges = self._splits.right_sides(self._by_slot(slots, splits, LEAF))
        light_rows = self._rows_in(
            right_ranges.inverted(self._by_slot(slots, right_is_heavy, False))
        )
        node_idx = self._by_slot(slots, parent_idx, -1).take(
            self._row_slots.take(light_rows)
        )
        light_hist = self._splits.tally(
            self._sample.take(light_rows), node_idx, len(internal)
        )
        light_sizes = np.bincount(node_idx, minlength=len(internal))
        self._row_slots[light_rows] = self._slot_count + node_idx

        heavy_nodes = 2 * self.nodes[internal] + right_is_heavy
        hist -= light_hist
        self.nodes, self.tally = np.append(heavy_nodes, heavy_nodes ^ 1), np.append(
            hist, light_hist, axis=2
        )
        self._sizes = np.append(sizes - light_sizes, light_sizes)
        self._slots = np.append(slots, self._slot_count + parent_idx)
        self._slot_count += len(internal)
        if sizes.sum() < _MIN_ACTIVE_FRACTION * len(self._row_slots):
            self._hold(*self.rows_of(slice(None)))

    def rows_of(
        self, node_slice: slice
    ) -> tuple[np.ndarray, WeightedSample, np.ndarray]:
        """Return a slice of the nodes, their rows, and each row's node index within the slice."""
        slots = self._slots[node_slice]
        row_idx = np.flatnonzero(
            self._by_slot(slots, True, False).take(self._row_slots)
        )
        node_idx = self._by_slot(slots, np.arange(len(slots)), -1).take(
            self._row_slots.take(row_idx)
        )
        return self.nodes[node_slice], self._sample.take(row_idx), node_idx

    def _hold(
        self, nodes: np.ndarray, sample: WeightedSample, node_idx: np.ndarray
    ) -> None:
        self.nodes, self._sample, self._row_slots = nodes, sample, node_idx
        self._slots, self._slot_count = np.arange(len(nodes)), len(nodes)

    def _by_slot(
        self, slots: np.ndarray, values: np.ndarray | bool, fill_value: int
    ) -> np.ndarray:
        slot_values = np.full(self._slot_count, fill_value)
        slot_values[slots] = values
        return slot_values

    def _rows_in(self, ranges: _CodeRanges) -> np.ndarray:
        in_range = ranges.test(self._sample.codes)
        mask = np.empty(len(self._row_slots), bool)
        for start in range(0, len(mask), _ROWS_PER_CHUNK):
            end = min(start + _ROWS_PER_CHUNK, len(mask))
            mask[start:end] = in_range(
                np.arange(start, end), self._row_slots[start:end]
            )
        return np.flatnonzero(mask)


def get_child_nodes(nodes: np.ndarray) -> np.ndarray:
    return (2 * nodes[:, None] + (0, 1)).ravel()
