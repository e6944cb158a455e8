"""Verify candidates from the pigeonhole similarity join without materialising candidate pairs.

Nodes that share a segment within a band form a *bucket*, whose *leader* is its minimum node id.
Nodes with the same minimum leader are assigned to one *block*, which is salted if the bucket is
too large. A *tile* is a unit of work for one task, with nodes from one or two blocks. A node's
shingle set is shuffled once per tile, regardless of how many segments assign it to that tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import flatten_bytes
from tallyhall.llm.sketches import Similarity, get_size_bands
from tallyhall.operators.components import component_roots
from tallyhall.operators.joins import lookup
from tallyhall.sources.scratch import materialize

# A node's weight is its shingle count plus a fixed overhead, which bounds both the byte size and
# the node count of a block.
BLOCK_WEIGHT = 400_000
_NODE_WEIGHT = 100

# The first pass only reduces work for the second, so a few leaders per node are enough.
_LEADERS_PER_NODE = 4


def find_connected_components(
    probes: DataFrame, shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each non-root ``node`` and its ``component``, the minimum node id connected to it.

    ``probes`` has ``node``, ``size``, ``band``, ``is_guest`` and the ``segments`` to join on.
    ``shingles`` has one row per ``node``, with its packed ``shingles``.
    """
    initial_label = F.col("node").alias("component")
    leader_tiles = _build_leader_tiles(
        _assign_blocks(probes.select("*", initial_label))
    )
    components = _merge(
        leader_tiles, shingles.select("*", initial_label), similarity
    ).toDF("node", "component")

    def with_component(df: DataFrame) -> DataFrame:
        joined = df.join(components, "node", "left")
        return joined.withColumn("component", F.coalesce("component", "node"))

    node_blocks = materialize(_assign_blocks(with_component(probes)).drop("leaders"))
    if node_blocks.isEmpty():
        return components
    new_roots = _merge(
        _build_block_pair_tiles(node_blocks), with_component(shingles), similarity
    )
    relabelled = lookup(
        components,
        new_roots.toDF("component", "root"),
        ["component"],
        spread_by=["node"],
    )
    relabelled = relabelled.select(
        "node", F.coalesce("root", "component").alias("component")
    )
    return relabelled.union(new_roots)


def _assign_blocks(probes: DataFrame) -> DataFrame:
    """Return the ``block``, bucket ``leaders`` and ``buckets`` of nodes in unresolved buckets.

    A bucket is unresolved if it spans multiple components and has a non-guest node. ``stray``
    flags nodes outside the bucket's minimum component. A component's id is the minimum of its
    node hashes, so the minimum component is almost always the largest.
    """
    postings = probes.withColumn("segment", F.explode("segments")).selectExpr(
        "node",
        "size",
        "band",
        "is_guest",
        "component",
        "xxhash64(band, segment) AS bucket",
    )
    unresolved_buckets = (
        postings.groupBy("bucket")
        .agg(
            F.min("component").alias("least"),
            F.max("component").alias("greatest"),
            F.bool_and("is_guest").alias("only_guests"),
            F.min("node").alias("leader"),
            F.sum(F.col("size") + _NODE_WEIGHT).alias("weight"),
        )
        .filter("least < greatest AND NOT only_guests")
    )
    membership = F.struct(
        "bucket", (F.col("component") != F.col("least")).alias("stray")
    )
    node_buckets = (
        lookup(
            postings, unresolved_buckets, ["bucket"], spread_by=["node"], how="inner"
        )
        .groupBy("node", "band", "component")
        .agg(
            F.max(F.struct(F.bitwise_not("leader"), "weight"))["weight"].alias(
                "weight"
            ),
            F.slice(F.sort_array(F.collect_set("leader")), 1, _LEADERS_PER_NODE).alias(
                "leaders"
            ),
            F.collect_list(membership).alias("buckets"),
        )
    )
    n_salts = F.ceil(F.col("weight") / BLOCK_WEIGHT)
    block_id = F.xxhash64(
        "band", F.get("leaders", 0), F.pmod(F.xxhash64("node"), n_salts)
    )
    return node_buckets.withColumn("block", block_id).drop("weight")


def _build_leader_tiles(node_blocks: DataFrame) -> DataFrame:
    """Build one tile per block, containing the block's nodes and their leaders."""
    tile_node = F.explode(F.array_append("leaders", F.col("node"))).alias("node")
    return node_blocks.select(F.col("block").alias("tile"), "band", tile_node)


def _build_block_pair_tiles(node_blocks: DataFrame) -> DataFrame:
    """Build one tile per block pair, from nodes with an unresolved candidate in the other block.

    Nodes flagged ``stray`` are joined to every block in their bucket, and the rest only to blocks
    that contain such a node. The cost of a very large component with a few outliers therefore
    stays linear in its size.
    """
    postings = node_blocks.select(
        "node", "band", "component", "block", F.inline("buckets")
    )
    block_stats = postings.groupBy("bucket", F.col("block").alias("other")).agg(
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
        F.bool_or("stray").alias("has_strays"),
    )
    block_stats = block_stats.withColumn(
        "stray", F.expr("explode(array_distinct(array(true, !has_strays)))")
    )
    candidates = lookup(
        postings, block_stats, ["bucket", "stray"], spread_by=["node"], how="inner"
    )
    tile_id = F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias(
        "tile"
    )
    unresolved = candidates.filter("least != component OR greatest != component")
    return unresolved.select(tile_id, "band", "node")


def _merge(
    tile_nodes: DataFrame, shingles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare nodes within each tile and return ``node`` and ``root`` for merged components."""
    tile_nodes = materialize(tile_nodes.distinct())
    tile_shingles = lookup(
        tile_nodes, shingles, ["node"], spread_by=["tile"], how="inner"
    )
    edges = tile_shingles.groupBy("tile", "band").applyInArrow(
        lambda tile: find_spanning_edges(tile, similarity), "one long, other long"
    )
    return component_roots(edges, "one", "other")


def find_spanning_edges(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return edges from each component in a tile to the minimum one reached by verified matches."""
    data, offsets = flatten_bytes(tile["shingles"])
    hashes = data.view(np.uint64)
    offsets = offsets // 8
    sets = np.split(hashes, offsets[1:-1])
    sizes = np.diff(offsets)
    band = tile["band"][0].as_py()
    sketches = similarity.sketches(hashes, offsets, band)
    components = tile["component"].to_numpy()
    roots = components.copy()

    order = np.argsort(sizes)
    upper_bounds = np.searchsorted(
        sizes[order], sizes * 100 // similarity.percent, "right"
    )
    for rank, i in enumerate(order[get_size_bands(sizes[order]) == band]):
        candidates = order[rank + 1 : upper_bounds[i]]
        candidates = candidates[roots[candidates] != roots[i]]
        max_diffs = similarity.most_differences(sizes[i], sizes[candidates])
        is_close = (
            np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            <= max_diffs
        )
        for j, max_diff in zip(candidates[is_close], max_diffs[is_close]):
            if (
                roots[j] != roots[i]
                and _symmetric_difference_size(sets[i], sets[j]) <= max_diff
            ):
                min_root, max_root = sorted((roots[i], roots[j]))
                roots[roots == max_root] = min_root
    return pa.table(
        {"one": components[components != roots], "other": roots[components != roots]}
    )


def _symmetric_difference_size(one: np.ndarray, other: np.ndarray) -> int:
    """Return the size of the symmetric difference of two sets."""
    combined = np.sort(np.concatenate([one, other]))
    return len(combined) - 2 * np.count_nonzero(combined[1:] == combined[:-1])
