"""A random forest stored as a DataFrame, for datasets whose trees would not fit on the driver.

1. Rows with the same bin codes and label are counted and serialized into blocks. Each tree weights
   a distinct row by a Poisson draw with its count as the mean, bootstrapping the original rows.
2. While a node has too many rows for one task, Spark aggregates its histograms across blocks,
   one level per pass. Only these few top nodes of each tree are collected to the driver.
3. The rows under each remaining node are shuffled to one task, which builds that subtree.

For scoring, blocks of distinct rows are cogrouped with groups of trees, and Spark sums the votes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from functools import partial
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.models.binning import Bins
from tallyhall.models.inputs import LABEL, is_complete, add_prediction_columns
from tallyhall.models.splits import (
    VOTE_SCALE,
    LEAF,
    Nodes,
    WeightedSample,
    CandidateSplits,
    get_child_nodes,
)
from tallyhall.operators.encoding import Encoding
from tallyhall.operators.joins import lookup
from tallyhall.operators.reshaping import local_table, with_rank
from tallyhall.operators.sizes import reusable
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.shipping import ship_library
from tallyhall.sources.scratch import materialize

# Limit on the distinct rows a task holds when building a subtree or scoring.
MAX_SUBTREE_ROWS = 500_000

_MAX_DEPTH = 30
_ROWS_PER_TRAINING_TASK = 4_000_000
_NODES_PER_SCORING_TASK = 1_000_000

_BINS_SCHEMA = "thresholds array<array<double>>, indicators array<int>"
_SERIALIZED_SAMPLE_SCHEMA = "codes binary, weights binary"
_TREE_PARTS_SCHEMA = (
    "tree long, size long, numbers array<int>, splits array<int>, votes array<long>, "
    "features array<long>, gains array<double>"
)


class LargeForest(NamedTuple):
    """A fitted forest. ``parts`` has one row per subtree or top node, with its gain per feature."""

    encoding: Encoding
    bins: Bins
    parts: DataFrame

    def score(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Add ``probability`` and ``prediction``; both are null if any numeric feature is null."""
        code_cols = self.bins.names
        binned_df = reusable(
            self.encoding.locate(df).select("*", *self.bins.codes(self.encoding))
        )
        votes_df = materialize(
            self._shares(materialize(binned_df.select(code_cols).distinct()))
        )
        scored_df = lookup(binned_df, votes_df, code_cols, spread_by=df.columns)
        probability = F.when(
            F.expr(is_complete(self.encoding.numeric)), F.col("_share")
        )
        return add_prediction_columns(scored_df, probability, prefix).drop(
            "_share", *code_cols
        )

    def _shares(self, distinct_df: DataFrame) -> DataFrame:
        spark, bins = distinct_df.sparkSession, self.bins
        ship_library(spark)
        num_trees, num_nodes = self.parts.agg(F.max("tree") + 1, F.sum("size")).first()
        num_blocks = distinct_df.count() // MAX_SUBTREE_ROWS + 1
        num_cores = spark.sparkContext.defaultParallelism
        num_groups = min(
            num_trees,
            math.ceil(max(num_nodes / _NODES_PER_SCORING_TASK, num_cores / num_blocks)),
        )

        def partition_by_tile(df: DataFrame, block: Column, group: Column) -> DataFrame:
            keyed_df = df.withColumn("block", block).withColumn("group", group)
            tiled_df = keyed_df.withColumn(
                "tile", F.expr(f"int(block * {num_groups} + group)")
            )
            return tiled_df.drop("block", "group").repartitionById(
                num_blocks * num_groups, "tile"
            )

        codes_df = partition_by_tile(
            distinct_df,
            F.pmod(F.xxhash64(*bins.names), F.lit(num_blocks)),
            _explode_range(num_groups),
        )
        parts_df = self.parts.drop("features", "gains")
        parts_df = partition_by_tile(
            parts_df, _explode_range(num_blocks), F.col("tree") % num_groups
        )
        schema = ", ".join([*(f"{name} int" for name in bins.names), "votes long"])
        cogrouped = codes_df.groupBy("tile").cogroup(parts_df.groupBy("tile"))
        votes_df = cogrouped.applyInArrow(
            lambda block, group: _sum_tree_votes(block, group, bins), schema
        )
        return votes_df.groupBy(bins.names).agg(
            (F.sum("votes") / (num_trees * VOTE_SCALE)).alias("_share")
        )

    def importance_table(self) -> DataFrame:
        """Return features ranked by importance (normalized decrease in impurity)."""
        gains_df = self.parts.selectExpr("tree", "inline(arrays_zip(features, gains))")
        normalized_gain = F.col("gains") / F.sum("gains").over(
            Window.partitionBy("tree")
        )
        gain_sums = (
            gains_df.withColumn("share", normalized_gain)
            .groupBy("features")
            .sum("share")
            .toArrow()
        )
        totals = np.bincount(
            *(column.to_numpy() for column in gain_sums.columns), self.encoding.size
        )
        importance_df = self.encoding.named(totals / (totals.sum() or 1), "importance")
        return with_rank(importance_df, F.desc("importance"), "feature")

    def write(self, spark: SparkSession, path: str) -> None:
        local_table(spark, [self.bins], _BINS_SCHEMA).write.parquet(f"{path}/bins")
        self.parts.write.parquet(f"{path}/parts")

    @classmethod
    def read(cls, spark: SparkSession, path: str, encoding: Encoding) -> LargeForest:
        bins = Bins(*spark.read.parquet(f"{path}/bins").first())
        return cls(encoding, bins, spark.read.parquet(f"{path}/parts"))


def fit_large_forest(
    train: DataFrame,
    encoding: Encoding,
    settings: Settings = DEFAULT_SETTINGS,
    branch_rows: int = MAX_SUBTREE_ROWS,
) -> LargeForest:
    """Fit the forest on all rows. ``branch_rows`` affects work distribution, not the result."""
    if not 0 <= settings.forest_depth <= _MAX_DEPTH:
        raise ValueError(f"forest_depth must lie between 0 and {_MAX_DEPTH}")
    spark = train.sparkSession
    ship_library(spark)
    bins = Bins.fit(train, encoding)
    binned_df = encoding.locate(train).select(*bins.codes(encoding), LABEL)
    counts_df = materialize(binned_df.groupBy(binned_df.columns).count())
    # A row that occurs n times is left out of a bootstrap sample with probability exp(-n).
    num_distinct, expected_rows = counts_df.selectExpr(
        "count(*)", "sum(1 - exp(-count))"
    ).first()
    builder = _TreeBuilder(
        CandidateSplits(bins),
        settings,
        {tree: {} for tree in range(settings.forest_trees)},
    )

    # Bootstrap sampling depends on row position, so blocks must be determined by the data alone.
    num_blocks = math.ceil(num_distinct / settings.forest_task_rows)
    blocks_df = materialize(
        counts_df.withColumn(
            "block", F.pmod(F.xxhash64(*binned_df.columns), F.lit(num_blocks))
        )
        .repartitionByRange(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda block: builder.pack(block),
            f"block long, {_SERIALIZED_SAMPLE_SCHEMA}",
        )
    )

    top_nodes, subtree_roots = [], {}
    frontier = [(tree, 1, expected_rows) for tree in builder.crowns]
    while True:
        large_nodes = {}
        for tree, node, num_rows in frontier:
            (large_nodes if num_rows > branch_rows else subtree_roots).setdefault(
                tree, []
            ).append(node)
        if not large_nodes:
            break
        histograms_df = blocks_df.mapInArrow(
            partial(builder.tally, wanted=large_nodes),
            "tree long, node long, tally binary",
        )
        splits_df = histograms_df.groupBy("tree", "node").applyInArrow(
            lambda group: builder.decide(group),
            f"{_TREE_PARTS_SCHEMA}, child_rows array<long>",
        )
        frontier = []
        for part in splits_df.collect():
            top_nodes.append(part)
            tree, (node,), (split,) = part.tree, part.numbers, part.splits
            if split != LEAF:
                builder.crowns[tree][node] = split
                frontier += [
                    (tree, *child) for child in enumerate(part.child_rows, 2 * node)
                ]

    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(
        num_distinct * settings.forest_trees / _ROWS_PER_TRAINING_TASK / num_cores
    )
    subtrees_df = (
        blocks_df.mapInArrow(
            partial(builder.deal, wanted=subtree_roots),
            f"tree long, node long, {_SERIALIZED_SAMPLE_SCHEMA}",
        )
        .withColumn("task", F.expr(f"int(pmod(tree + hash(node), {num_tasks}))"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tree", "node")
        .applyInArrow(lambda samples: builder.grow(samples), _TREE_PARTS_SCHEMA)
    )
    return LargeForest(
        encoding,
        bins,
        materialize(
            subtrees_df.union(local_table(spark, top_nodes, _TREE_PARTS_SCHEMA))
        ),
    )


class _TreeBuilder(NamedTuple):
    """Executor-side training steps. ``crowns`` holds the splits chosen so far, by tree and node."""

    splits: CandidateSplits
    settings: Settings
    crowns: dict[int, dict[int, int]]

    def pack(self, block: pa.Table) -> pa.Table:
        *columns, counts, _ = (column.to_numpy() for column in block.columns)
        codes = np.array(columns, self.splits.code_type)
        sorted_sample = WeightedSample(codes, counts).take(np.lexsort(codes[::-1]))
        return pa.Table.from_pylist(
            [{"block": block["block"][0].as_py(), **_serialize_sample(sorted_sample)}]
        )

    def tally(
        self, blocks: Iterator[pa.RecordBatch], wanted: Mapping[int, list[int]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield weight and row-count histograms for each block and each node in ``wanted``."""
        for tree, samples in self._samples(blocks, wanted):
            histograms = []
            for node, (codes, weights) in samples.items():
                variants = (
                    WeightedSample(codes, weights.astype(float)),
                    WeightedSample(codes, None),
                )
                node_indices = np.zeros(len(weights), np.intp)
                histogram = np.array(
                    [self.splits.tally(sample, node_indices, 1) for sample in variants]
                )
                histograms.append(
                    {"tree": tree, "node": node, "tally": histogram.tobytes()}
                )
            yield pa.RecordBatch.from_pylist(histograms)

    def decide(self, histograms: pa.Table) -> pa.Table:
        tree = histograms["tree"][0].as_py()
        node = histograms["node"][0].as_py()
        merged = sum(
            np.frombuffer(histogram.as_buffer()) for histogram in histograms["tally"]
        )
        weights, row_counts = merged.reshape(2, -1, 2, 1)
        decision = self.splits.decide(weights, tree, np.array([node]), self.settings)
        right = int(row_counts[decision.splits].sum())
        total = int(row_counts[-1].sum())
        return pa.table(
            {**self._part(tree, decision), "child_rows": [[total - right, right]]}
        )

    def deal(
        self, blocks: Iterator[pa.RecordBatch], wanted: Mapping[int, list[int]]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a serialized sample for each block and each node in ``wanted``."""
        for tree, samples in self._samples(blocks, wanted):
            yield pa.RecordBatch.from_pylist(
                [
                    {"tree": tree, "node": node, **_serialize_sample(sample)}
                    for node, sample in samples.items()
                ]
            )

    def grow(self, samples: pa.Table) -> pa.Table:
        tree = samples["tree"][0].as_py()
        node = samples["node"][0].as_py()
        codes, weights = zip(*map(self._unpacked, samples["codes"], samples["weights"]))
        sample = WeightedSample(np.hstack(codes), np.concatenate(weights, dtype=float))
        return pa.table(
            self._part(tree, self.splits.grow(sample, tree, node, self.settings))
        )

    def _samples(
        self, blocks: Iterator[pa.RecordBatch], wanted: Mapping[int, list[int]]
    ) -> Iterator[tuple[int, dict[int, WeightedSample]]]:
        """For each block and tree, yield the bootstrap rows that reach each node in ``wanted``."""
        for batch in blocks:
            for block_id, *serialized in zip(*batch.columns):
                codes, counts = self._unpacked(*serialized)
                for tree, nodes in wanted.items():
                    seed = Random(
                        f"{self.settings.seed}/{tree}/{block_id.as_py()}"
                    ).getrandbits(64)
                    weights = np.random.default_rng(seed).poisson(counts)
                    sample = WeightedSample(codes, weights).take(
                        np.flatnonzero(weights > 0)
                    )
                    if not self.crowns[tree]:
                        yield tree, {1: sample}
                        continue
                    node_ids = self._reached(self.crowns[tree], sample.codes)
                    yield tree, {
                        node: sample.take(np.flatnonzero(node_ids == node))
                        for node in nodes
                    }

    def _reached(self, top_splits: Mapping[int, int], codes: np.ndarray) -> np.ndarray:
        nodes = np.append(1, get_child_nodes(np.array(sorted(top_splits), np.int64)))
        splits = np.array([top_splits.get(node, LEAF) for node in nodes.tolist()])
        return nodes.take(self.splits.descend(splits, codes))

    def _unpacked(self, codes: pa.Scalar, weights: pa.Scalar) -> WeightedSample:
        code_matrix = np.frombuffer(codes.as_py(), self.splits.code_type).reshape(
            self.splits.lines, -1
        )
        buffer = weights.as_py()
        num_rows = code_matrix.shape[1]
        return WeightedSample(
            code_matrix,
            np.frombuffer(buffer, f"u{len(buffer) // num_rows if num_rows else 1}"),
        )

    def _part(self, tree: int, nodes: Nodes) -> dict[str, list]:
        is_internal = nodes.splits != LEAF
        gains = np.bincount(
            self.splits.features[nodes.splits[is_internal]], nodes.gains[is_internal]
        )
        return {
            "tree": [tree],
            "size": [len(is_internal)],
            "numbers": [nodes.numbers.astype(np.int32)],
            "splits": [nodes.splits.astype(np.int32)],
            "votes": [nodes.votes],
            "features": [np.flatnonzero(gains)],
            "gains": [gains[gains > 0].astype(float)],
        }


def _serialize_sample(sample: WeightedSample) -> dict[str, bytes]:
    """Serialize a sample to bytes, downcasting the weights to the smallest dtype that fits."""
    weights = sample.weights.astype(np.min_scalar_type(sample.weights.max(initial=0)))
    return {"codes": sample.codes.tobytes(), "weights": weights.tobytes()}


def _sum_tree_votes(block: pa.Table, parts: pa.Table, bins: Bins) -> pa.Table:
    """Sum the tree votes for each row. ``parts`` must contain complete trees."""
    splits = CandidateSplits(bins)
    votes = np.zeros(len(block), np.int64)
    codes = np.array([block[name].to_numpy() for name in bins.names], splits.code_type)
    for tree in parts["tree"].unique():
        tree_parts = parts.filter(pc.equal(parts["tree"], tree)).select(
            ["numbers", "splits", "votes"]
        )
        node_ids, node_splits, node_votes = (
            pc.list_flatten(column).to_numpy() for column in tree_parts.columns
        )
        order = np.argsort(node_ids)
        votes += node_votes[order].take(splits.descend(node_splits[order], codes))
    return block.select(bins.names).append_column("votes", pa.array(votes))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
