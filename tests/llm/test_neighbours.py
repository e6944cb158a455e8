"""Test graph-based nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tallyhall.llm import neighbours, queries
from tallyhall.llm.small_world import Graph
from tallyhall.operators.reshaping import local_table
from tests.llm.corpus import read_table_rows, add_conflicting_columns
from tests.support import assert_same_rows, rows_of


def create_vector_df(spark, rows):
    df = local_table(spark, rows, "vec_id long, embedding array<double>")
    return add_conflicting_columns(df).selectExpr("*", "-1 AS shard", "-1 AS block")


def find_neighbours_brute_force(rows, query_rows, count):
    for query_id, query in query_rows:
        candidates = sorted(
            (-math.fsum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(candidates[:count], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("spread_of_lengths", [0, 1])
def test_graph_search_finds_largest_inner_products(spread_of_lengths):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(
        0, spread_of_lengths, (3000, 1)
    )
    graph = Graph.build(vectors, degree=8, beam=48)
    assert [layer.shape for layer in graph.layers] == [
        (3000, 17),
        (375, 8),
        (46, 8),
        (5, 8),
    ]
    assert all(layer.max() < len(layer) for layer in graph.layers)
    query_vectors = rng.normal(size=(100, 24))
    exact_top_k = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :10]
    assert (
        np.mean(
            [
                np.isin(*pair)
                for pair in zip(exact_top_k, graph.search(query_vectors, 80))
            ]
        )
        > 0.95
    )


def test_handles_edge_cases_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [3, 4]),
        (3, [3, 4]),
        (3, [3, 4]),
        (4, [-2]),
        (5, [1e30, 1, 7]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    df = create_vector_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 1])]
    )
    result = neighbours.search_index(neighbours.build_index(df, shard_rows=2), df, 20)
    assert_same_rows(
        result,
        list(find_neighbours_brute_force(valid_rows, dict(valid_rows).items(), 20)),
    )


def test_merges_shards_and_blocks_and_breaks_ties_by_id(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 16))
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = create_vector_df(spark, rows)
    index = neighbours.build_index(df, shard_rows=500)
    query_df = df.filter("vec_id % 50 = 0")
    assert sorted(i for (ids,) in rows_of(index.select("ids")) for i in ids) == list(
        range(1500)
    )

    exact = neighbours.search_brute_force(index, query_df, 5, block_queries=12)
    assert_same_rows(exact, list(find_neighbours_brute_force(rows, rows[::50], 5)))
    approximate = neighbours.search_index(index, query_df, 5, beam=30, block_queries=12)
    assert neighbours.recall(approximate, exact) > 0.95
    assert [row[2] for row in sorted(rows_of(approximate))[:5]] == [3, 6, 9, 12, 15]


def test_handles_empty_tables(spark):
    empty_df = create_vector_df(spark, [])
    single_row_df = create_vector_df(spark, [(1, [1.0])])
    assert not rows_of(
        neighbours.search_index(neighbours.build_index(empty_df), single_row_df, 3)
    )
    index = neighbours.build_index(single_row_df)
    assert not rows_of(neighbours.search_index(index, empty_df, 3))
    assert not rows_of(neighbours.search_index(index, single_row_df, 3))


def test_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    exact = find_neighbours_brute_force(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    exact = {(query_id, vec_id): score for query_id, _, vec_id, score in exact}
    approximate = rows_of(queries.nearest_vectors(spark, data_dir))
    matches = [
        row
        for row in approximate
        if row[3] == pytest.approx(exact.get(row[::2], math.nan))
    ]
    assert len(approximate) == len(exact) and len(matches) >= 0.98 * len(exact)
