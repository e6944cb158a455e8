"""Test the parity-sketch similarity join against brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm import near_copies, queries, tiles
from tallyhall.llm.near_copies import find_near_duplicate_components
from tallyhall.llm.sketches import Similarity, get_size_bands
from tests.llm.corpus import (
    compute_components_brute_force,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, rows_of


def make_numbered_words(start, stop, prefix="w"):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_near_duplicate_cases():
    """Build threshold and cross-band pairs, a chain, a loose cluster, shared text and duplicates."""
    texts = [generate_text(1, 59_000), "A  b", "a B\n", "a b c", "É", "é"]
    for size in (3, 48, 63, 96, 126):
        texts += [
            make_numbered_words(0, 4 + size * thirds // 3, f"s{size}-")
            for thirds in (3, 4)
        ]
        texts += [
            make_numbered_words(0, 4 + num_shingles, f"t{size}-")
            for num_shingles in (size, size * 4 // 3 + 1)
        ]
    texts += [
        make_numbered_words(10 * step, 10 * step + 80, "chain") for step in range(12)
    ]
    texts += [
        apply_random_edits(generate_text(7, 130), seed, 1 + seed % 4)
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(8, 80)} {generate_text(seed, 9 + seed % 30)}"
        for seed in range(100, 200)
    ]
    return [
        *make_edge_case_rows(),
        *enumerate([*texts, *texts[1::4], *[texts[7]] * 60], 100),
    ]


def test_edge_cases_match_brute_force_with_small_blocks(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(tiles, "BLOCK_WEIGHT", 3000)
    monkeypatch.setattr(near_copies, "_MIN_REPEATS", 20)
    rows = make_near_duplicate_cases()
    assert_same_rows(
        find_near_duplicate_components(documents(spark, rows)),
        compute_components_brute_force(rows),
    )


def test_custom_shingle_width_and_threshold(spark):
    rows = [
        (n, make_numbered_words(n * n, 2 * n * n + 5, f"g{n % 5}-")) for n in range(40)
    ]
    result = find_near_duplicate_components(
        documents(spark, rows), Similarity(words=2, percent=30)
    )
    assert_same_rows(result, compute_components_brute_force(rows, 2, 30))


def test_matches_brute_force_on_sample_data(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert_same_rows(
        queries.near_duplicates(spark, small_dir), compute_components_brute_force(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (2, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    result = find_near_duplicate_components(documents(spark, rows))
    assert sorted(rows_of(result)) == [(doc_id, 0, doc_id) for doc_id, _ in rows]


@given(
    percent=st.sampled_from([13, 50, 75, 90, 100]),
    shared=st.integers(1, 600),
    share_of_first=st.floats(0, 1),
    seed=st.integers(0, 10**6),
)
@settings(max_examples=500, deadline=None, database=None)
def test_pairs_at_similarity_threshold_pass_parity_and_prefix_filters(
    percent, shared, share_of_first, seed
):
    similarity = Similarity(words=1, percent=percent)
    num_differences = shared * 100 // percent - shared
    num_left_only = round(num_differences * share_of_first)
    word_ranges = [
        (0, num_left_only + shared),
        (num_left_only, shared + num_differences),
    ]
    hashes, offsets = similarity.shingles(
        pa.array([make_numbered_words(*bounds, f"{seed}-") for bounds in word_ranges])
    )
    band = get_size_bands(np.diff(offsets)).min()

    left, right = similarity.sketches(hashes, offsets, band)
    assert np.bitwise_count(left ^ right).sum() <= num_differences
    assert num_differences <= similarity.most_differences(*np.diff(offsets))

    segments = similarity.segments(hashes, offsets)
    sketches = zip(
        np.split(segments.names, segments.offsets[1:-1]), segments.spare, segments.bands
    )
    left, right = (
        np.sort(keys)[: len(keys) - suffix_length]
        for keys, suffix_length, sketch_band in sketches
        if sketch_band == band
    )
    assert set(left) & set(right)
