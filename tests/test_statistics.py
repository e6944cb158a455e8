"""Tests for one-hot encoding, correlation, chi-square statistics and dataset splitting."""

import math
import random
from collections import Counter

import pandas as pd
import pytest

from tallyhall.operators import splitting
from tallyhall.operators.contingency import (
    run_chi_square_tests,
    build_contingency_table,
)
from tallyhall.operators.correlation import (
    compute_pairwise_correlations,
    to_symmetric_matrix,
)
from tallyhall.operators.encoding import Encoding
from tallyhall.operators.reshaping import local_table
from tallyhall.queries import statistics
from tests.support import (
    assert_same_rows,
    query_expected_rows,
    get_physical_plan,
    rows_of,
)


def test_first_level_and_null_encode_as_zeros(spark):
    df = local_table(
        spark, zip(["b", "B", "it's", None], range(4)), "kind string, n int"
    )
    encoding = Encoding.fit(df, ["n", "absent"], ["absent too", "kind"])
    feature_names = [row[1] for row in sorted(rows_of(encoding.features()))]
    assert feature_names == encoding.widen(df).columns == ["n", "kind_b", "kind_it's"]
    assert rows_of(encoding.widen(df)) == [(0, 1, 0), (1, 0, 0), (2, 0, 1), (3, 0, 0)]

    restored = Encoding.from_table(encoding.to_table())
    new_df = local_table(
        spark, [("b", 5), ("B", 5), ("new", 5), (None, 5)], "kind string, n int"
    )
    assert rows_of(
        restored.locate(new_df).select(restored.vector(), "has_unseen_level")
    ) == [
        ([5, 1, 0], False),
        ([5, 0, 0], False),
        ([5, 0, 0], True),
        ([5, 0, 0], False),
    ]


def test_encoding_supports_high_cardinality_columns(spark, large_plans):
    df = spark.range(20_001).selectExpr("id", "lpad(id, 5, '0') AS kind")
    encoding = Encoding.fit(df, [], ["kind"])
    indexed_df = encoding.locate(df)
    assert encoding.size == 20_000 and len(get_physical_plan(indexed_df)) < 5000
    assert (
        indexed_df.where("coalesce(get(indicator_positions, 0), 0) = id").count()
        == 20_001
    )


@pytest.mark.parametrize("row_count", [0, 1, 200])
def test_correlations_exclude_nulls_pairwise(spark, row_count):
    rng = random.Random(1)
    rows = []
    for _ in range(row_count):
        sparse = rng.choice([None, rng.random()])
        # "step" and the "rare" indicator are constant wherever "sparse" is non-null.
        step = 0.1 if sparse is not None else rng.random()
        kind = rng.choice(["a", "b", None] + ["rare"] * (sparse is None))
        rows.append((1e5 + rng.random(), sparse, step, 0.1, kind, rng.choice("xyz")))
    numeric = ["large", "sparse", "step", "constant"]
    categorical = ["kind", "axis"]
    schema = ", ".join(
        [f"{n} double" for n in numeric] + [f"{c} string" for c in categorical]
    )

    pdf = pd.DataFrame(rows, columns=numeric + categorical)
    corr_matrix = (
        pd.get_dummies(pdf, columns=categorical, drop_first=True).astype(float).corr()
    )
    expected = [
        (a, b, None if math.isnan(corr_matrix[a][b]) else float(corr_matrix[a][b]))
        for a in corr_matrix
        for b in corr_matrix
    ]
    corr_df = compute_pairwise_correlations(
        local_table(spark, rows, schema), numeric, categorical
    )
    assert_same_rows(to_symmetric_matrix(corr_df).drop("pair_count"), expected)


@pytest.mark.parametrize(
    ("counts", "chi2", "freedom", "p_value"),
    [
        ([[10, 20], [30, 40]], 0.446429, 1, 0.504036),
        ([[10, 10], [10, 11]], 0, 1, 1),
        ([[10, 20], [30, 40], [25, 5]], 18.095238, 2, 0.000117671),
        ([[4, 0], [0, 4], [2, 2]], 8, 2, math.exp(-4)),
        ([[10, 20]], 0, 0, 1),
        ([[10], [20]], 0, 0, 1),
        ([], 0, 0, 1),
    ],
)
def test_chi_square_on_known_tables(spark, counts, chi2, freedom, p_value):
    rows = [
        (r, c)
        for r, row in enumerate(counts)
        for c, n in enumerate(row)
        for _ in range(n)
    ]
    df = local_table(spark, [*rows, (None, 1), (0, None)], "level int, flag int")
    result = run_chi_square_tests(
        build_contingency_table(df, ["level"], "flag"), ["level"]
    ).first()
    assert result[1:] == pytest.approx((len(rows), chi2, freedom, p_value), rel=1e-5)


def test_chi_square_queries_match_reference_sql(spark, awkward_dir):
    by_attribute = rows_of(statistics.chi_square_by_attribute(spark, awkward_dir))
    expected = query_expected_rows(awkward_dir, "chi_square_statistics")
    assert_same_rows([row[:-1] for row in by_attribute], expected)
    by_postcode = [row[1:] for row in by_attribute if row[0] == "postcode"]
    assert_same_rows(statistics.chi_square(spark, awkward_dir), by_postcode)


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ({0: 6, 1: 6}, 0.25, {0: 2, 1: 1}),
        ({0: 7, 1: 3}, 0.25, {0: 2, 1: 1}),
        ({1: 5}, 0.25, {1: 2}),
        ({0: 50, 1: 50}, 0.07, {0: 4, 1: 3}),
        ({}, 0.25, {}),
    ],
)
def test_allocates_test_counts_per_class(sizes, share, quotas):
    assert splitting.allocate_test_counts(sizes, share) == quotas


def test_stratified_split_has_exact_sizes_and_depends_only_on_keys_and_seed(spark):
    df = spark.range(30_001).selectExpr("id", "int(id % 10 = 0) AS label")

    def collect_test_rows(input_df, seed):
        split_col = splitting.stratified_split(input_df, ["id"], "label", 0.25, seed)
        return set(rows_of(input_df.where(split_col == splitting.TEST)))

    test_rows = collect_test_rows(df, 42)
    assert Counter(label for _, label in test_rows) == {0: 6751, 1: 750}
    assert 0.47 < sum(key < 15_000 for key, _ in test_rows) / len(test_rows) < 0.53
    assert collect_test_rows(df.repartition(3), 42) == test_rows
    assert 0.2 < len(collect_test_rows(df, 43) & test_rows) / len(test_rows) < 0.3


@pytest.mark.parametrize("row_count", [3, 5, 10_003])
def test_fold_sizes_differ_by_at_most_one(spark, row_count):
    df = spark.range(row_count)
    fold_counts = Counter(rows_of(df.select(splitting.assign_fold(df, ["id"], 5, 42))))
    sizes = [fold_counts[fold,] for fold in range(1, 6)]
    assert sum(sizes) == row_count
    assert max(sizes) - min(sizes) <= 1
