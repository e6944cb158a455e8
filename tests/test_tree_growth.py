"""Tests for the computational cost of growing a decision tree, using randomly generated data."""

import numpy as np

from tallyhall import Settings
from tallyhall.models.binning import Bins
from tallyhall.models.splits import VOTE_SCALE, LEAF, WeightedSample, CandidateSplits


def test_histograms_are_computed_only_for_smaller_child(monkeypatch):
    rng = np.random.default_rng(5)
    bins = Bins([list(range(31))] * 3, [17, 6, 21])
    bin_codes = np.array(
        [rng.integers(0, width, 20_000) for width in (*bins.widths, 2)], np.uint8
    )
    splits = CandidateSplits(bins)
    original_tally = CandidateSplits.tally
    scanned_row_counts = []

    def spy_on_tally(self, sample, node_indices, node_count):
        scanned_row_counts.append(len(node_indices))
        return original_tally(self, sample, node_indices, node_count)

    monkeypatch.setattr(CandidateSplits, "tally", spy_on_tally)
    tree = splits.grow(WeightedSample(bin_codes, np.ones(20_000)), 0, 1, Settings())
    node_ids, split_ids, _, votes = (
        column[np.argsort(tree.numbers)] for column in tree
    )
    leaves = splits.descend(split_ids, bin_codes)
    node_visits = sum(int(node_id).bit_length() for node_id in node_ids[leaves])
    assert node_visits > 10 * 20_000 and sum(scanned_row_counts) < node_visits / 3

    leaf_sizes, positives = (
        np.bincount(leaves, weights)[split_ids == LEAF]
        for weights in (None, bin_codes[-1])
    )
    assert (
        votes[split_ids == LEAF] == np.rint(positives / leaf_sizes * VOTE_SCALE)
    ).all()
