"""Tests for decision tree traversal, using randomly generated data."""

import tracemalloc

import numpy as np

from tallyhall.models.binning import Bins
from tallyhall.models.splits import LEAF, CandidateSplits


def test_traversal_assigns_leaves_with_low_peak_memory():
    splits = CandidateSplits(Bins([[0.5, 1.5]], [2]))
    bin_codes = np.random.default_rng(5).integers(0, 3, (2, 1_000_001), np.uint8)
    # The root splits on numeric feature >= 1; its right child splits on the second indicator.
    tree = np.array([1, LEAF, 5, LEAF, LEAF])
    tracemalloc.start()
    try:
        leaves = splits.descend(tree, bin_codes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (leaves == np.where(bin_codes[0] == 0, 1, 3 + (bin_codes[1] == 2))).all()
    assert peak_bytes < 1.5 * leaves.nbytes
    assert not splits.descend(np.array([LEAF]), bin_codes).any()
    assert splits.descend(tree, bin_codes[:, :0]).shape == (0,)
