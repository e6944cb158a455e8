"""Nearest neighbour search by inner product, merging results from one small-world graph per shard.

Vector tables have ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null or its
vector is null, empty, all zeros or contains a null or non-finite value. Shorter vectors are
zero-padded, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.arrays import (
    list_array,
    lengths_to_offsets,
    ragged_range,
    find_run_starts,
)
from tallyhall.llm.small_world import Graph, rescale_vectors
from tallyhall.shipping import ship_library
from tallyhall.sources.scratch import materialize

SHARD_ROWS = 10_000
BLOCK_QUERIES = 2_000

_QUERY_BATCH_SIZE = 256

# Each distinct vector in a shard is a node. ``members`` holds the offset of each node's sorted ids.
_INDEX_SCHEMA = (
    "shard long, ids array<long>, members array<long>, vectors array<double>, "
    "layer_sizes array<long>, neighbours array<array<int>>"
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    *,
    shard_rows: int = SHARD_ROWS,
    degree: int = 16,
    beam: int = 64,
) -> DataFrame:
    """Build and store an index with one row per shard: its vectors and graph as flat arrays.

    Rows are hash-partitioned by id, so duplicate vectors are distributed evenly across shards.
    Within a shard, duplicates share a node. Empty input produces an empty index.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2.")
    ship_library(vectors.sparkSession)
    valid_df = _filter_valid_vectors(vectors)
    num_shards = valid_df.count() // shard_rows + 1
    sharded = valid_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    )
    # Use several partitions per shard so that shards rarely end up in the same task.
    grouped = sharded.repartition(4 * num_shards, "shard").groupBy("shard")
    return materialize(
        grouped.applyInArrow(
            lambda shard: _build_shard(shard, degree, beam), _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    beam: int = 200,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``count`` hits.

    Scores are exact, in double precision, with ties broken by the smaller id. Rows with the
    query's own id are excluded, and other duplicate rows are listed individually. A duplicate
    query id is searched once, using its lexicographically smallest vector. A wider ``beam``
    improves recall but takes longer.
    """
    candidate_fn = partial(_graph_candidates, beam=max(beam, count + 1))
    return _search(index, queries, count, block_queries, candidate_fn)


def search_brute_force(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    *,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Score every vector to produce an exact baseline for evaluating `search_index`."""
    return _search(
        index,
        queries,
        count,
        block_queries,
        partial(_brute_force_candidates, count=count),
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.join(
        retrieved.select(*join_keys, F.lit(1).alias("hit")).distinct(),
        join_keys,
        "left",
    )
    return hits.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    return df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda v: v != 0)
    )


def _search(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    block_queries: int,
    candidate_fn: Callable,
) -> DataFrame:
    """Run every query block against every shard and merge the results."""
    ship_library(index.sparkSession)
    queries = _filter_valid_vectors(queries)
    num_blocks = queries.count() // block_queries + 1
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def replicate_and_group(
        df: DataFrame, key_col: str, num_replicas: int
    ) -> DataFrame:
        replicated = df.withColumn(
            key_col, F.expr(f"explode(sequence(0L, {num_replicas - 1}L))")
        )
        return replicated.repartition(
            2 * num_shards * num_blocks, "shard", "block"
        ).groupBy("shard", "block")

    query_blocks = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
    )
    hits = (
        replicate_and_group(index, "block", num_blocks)
        .cogroup(replicate_and_group(query_blocks, "shard", num_shards))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, count, candidate_fn),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {count}"
    )


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    vectors, nodes = np.unique(
        _to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[nodes.ravel()]
    layers = Graph.build(vectors, degree, beam).layers
    neighbours = np.concatenate([layer.ravel() for layer in layers])
    fields = {
        "ids": ids[np.lexsort((ids, nodes))],
        "members": lengths_to_offsets(np.bincount(nodes)),
        "vectors": vectors.ravel(),
        "layer_sizes": np.array([len(layer) for layer in layers]),
        "neighbours": list_array(
            neighbours, lengths_to_offsets([layer.size for layer in layers])
        ),
    }
    columns = {
        name: list_array(values, [0, len(values)]) for name, values in fields.items()
    }
    return pa.table({"shard": rows["shard"][:1], **columns})


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, candidate_fn: Callable
) -> pa.Table:
    if not len(shard) or not len(block):
        return _HIT_SCHEMA.empty_table()
    ids, id_offsets, vectors, layer_sizes = (
        shard[name][0].values.to_numpy()
        for name in ("ids", "members", "vectors", "layer_sizes")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    flat_layers = (layer.values.to_numpy() for layer in shard["neighbours"][0].values)
    layers = [layer.reshape(size, -1) for layer, size in zip(flat_layers, layer_sizes)]
    graph = Graph(rescale_vectors(vectors), layers)

    query_ids = block["vec_id"].to_numpy()
    queries = _to_matrix(block["embedding"], vectors.shape[1])
    order = np.lexsort((*queries.T[::-1], query_ids))
    order = order[find_run_starts(query_ids[order])]
    hits = []
    for indices in np.array_split(order, -(-len(order) // _QUERY_BATCH_SIZE)):
        batch = queries[indices, : vectors.shape[1]]
        for query_id, query, nodes in zip(
            query_ids[indices], batch, candidate_fn(graph, batch)
        ):
            nodes = nodes[nodes >= 0]
            id_counts = id_offsets[nodes + 1] - id_offsets[nodes]
            candidate_ids = ids[ragged_range(id_offsets[nodes], id_counts)]
            scores = np.repeat(
                np.cumsum(vectors[nodes] * query, axis=1)[:, -1], id_counts
            )
            top_k = np.lexsort((candidate_ids, -scores))
            top_k = top_k[candidate_ids[top_k] != query_id][:count]
            hits.append(
                (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HIT_SCHEMA
    )


def _graph_candidates(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    return graph.search(queries, beam)


def _brute_force_candidates(
    graph: Graph, queries: np.ndarray, count: int
) -> np.ndarray:
    """Return the top nodes of a full scan, over-fetching to allow for rounding and self-matches."""
    return np.argsort(-queries @ graph.vectors.T, axis=1)[:, : 4 * count]


def _to_matrix(embeddings: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    embeddings = embeddings.combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(lengths.max(), min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix
