"""Near-duplicate detection: an exact Jaccard self-join on word shingles, using parity sketches.

1. Documents with the same shingle set are collapsed into one *node*.
2. Sketches are split into segments per size band. By the pigeonhole principle, two similar nodes
   match on one of the rarest segments of each, so those segments are the join keys. Most nodes
   share none of their keys and need no further processing.
3. Nodes that share a key are compared in *tiles* of bounded size. The Hamming distance between
   sketches prunes most pairs, and the rest are verified against the full sets. A tile only emits
   edges that connect two components, so a group of n near duplicates produces about n edges.

Step 3 runs twice. The first pass compares each node only with the leaders of its keys, merging
large groups in linear time. The second compares all nodes that still share a key across
components, so no edge is missed. Shingles and whole sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm import documents
from tallyhall.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    mix64,
    lengths_to_offsets,
    make_text_udf,
    lookup_hashes,
    ragged_range,
    find_run_starts,
    struct_array,
    text_slices,
)
from tallyhall.llm.sketches import Similarity, get_size_bands, hash_sets
from tallyhall.llm.tiles import find_connected_components
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import get_shuffle_parallelism
from tallyhall.sources.scratch import materialize

# Segments are counted in buckets, each covering about this many shingles.
BUCKET_SHINGLES = 2_000_000

# Maximum number of very common segments (hot keys) to broadcast and spread across all buckets.
# They still take part in the join, but their exact counts are not needed.
MAX_COMMON_SEGMENTS = 1 << 17
_MIN_REPEATS = 64

# For the shuffle, a segment is encoded as 30 bits of its hash plus 2 bits for the depth below the
# node's own band. Hash collisions within a bucket only add extra candidates.
_CODE_BITS, _DEPTH_BITS = 30, 2

_REPEATS_TYPE = "array<struct<name long, repeats long>>"
_SUMMARY_SCHEMA = (
    f"node long, size long, band int, spare array<long>, repeated {_REPEATS_TYPE}"
)
_SHARED_SEGMENT_SCHEMA = (
    "node long, depth int, segment long, frequency long, count long"
)


def find_near_duplicate_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum connected id).

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    one shingle. Null or blank text has no shingles and matches nothing. Duplicate rows are
    preserved, and a null id identifies a component only if it has no other id. Other columns are
    ignored and empty input produces empty output.
    """
    sets, members = _find_duplicate_groups(docs, similarity)
    return sets.join(members.select("key", "leader"), "key", "left").select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader", "key")["doc_id"].alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row with the minimum id per component, and all rows without words."""
    return documents.deduplicate_groups(
        docs, _find_duplicate_groups(docs, similarity)[1]
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set summary and the members of multi-document components."""
    docs = docs.select("doc_id", "text")
    summary_udf = make_text_udf(
        partial(_summarize_shingle_sets, similarity=similarity), _SUMMARY_SCHEMA
    )
    summaries = documents.keyed_texts(docs).select(
        "key", summary_udf("text").alias("set")
    )
    sets = materialize(summaries.select("key", F.lit(1).alias("copies"), "set.*"))
    nonempty_sets = sets.filter("size > 0").drop("repeated")
    probes = materialize(
        _build_probes(_find_shared_segments(docs, sets, similarity), nonempty_sets)
    )

    shingle_udf = make_text_udf(
        lambda batch: binary_array(*similarity.shingles(batch)), "binary"
    )
    candidates = documents.inner_join_annotations(
        documents.keyed_texts(docs), probes.select("key", "node")
    )
    candidates = candidates.dropDuplicates(["key"])
    shingles = materialize(
        candidates.select("node", shingle_udf("text").alias("shingles"))
    )

    components = find_connected_components(probes, shingles, similarity)
    labelled = lookup(nonempty_sets, components, ["node"], spread_by=["key"])
    labelled = labelled.select(
        "key", "copies", F.coalesce("component", "node").alias("component")
    )
    return sets, materialize(
        documents.get_duplicate_group_members(materialize(labelled), ["component"])
    )


def _summarize_shingle_sets(texts: pa.Array, similarity: Similarity) -> pa.Array:
    """Return each text's node summary, with the batch's ``repeated`` segments split across rows."""
    hashes, offsets = similarity.shingles(texts)
    nodes = hash_sets(hashes, offsets)
    segments = similarity.segments(hashes, offsets)
    is_first = np.zeros(len(nodes), bool)
    is_first[np.unique(nodes, return_index=True)[1]] = True
    text_indices = np.repeat(segments.owners, np.diff(segments.offsets))
    segment_ids, counts = np.unique(
        segments.names[is_first[text_indices]], return_counts=True
    )
    repeated = struct_array(
        name=segment_ids[counts > 1].view(np.int64), repeats=counts[counts > 1] - 1
    )
    row_indices = np.arange(len(nodes) + 1)
    return struct_array(
        node=nodes,
        size=np.diff(offsets),
        band=get_size_bands(np.diff(offsets)).astype(np.int32),
        spare=list_array(segments.spare, np.searchsorted(segments.owners, row_indices)),
        repeated=list_array(repeated, row_indices * len(repeated) // len(nodes)),
    )


def _find_common_segments(sets: DataFrame) -> np.ndarray:
    """Return the hashes of the segments that repeat most within batches, most frequent first."""
    repeats = (
        sets.select(F.inline("repeated"))
        .groupBy("name")
        .agg(F.sum("repeats").alias("count"))
    )
    most_common = repeats.filter(f"count >= {_MIN_REPEATS}").orderBy(
        F.desc("count"), "name"
    )
    return (
        most_common.limit(MAX_COMMON_SEGMENTS)
        .toArrow()["name"]
        .to_numpy()
        .view(np.uint64)
    )


def _find_shared_segments(
    docs: DataFrame, sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each node's shared segments per band, in `_count_shared_segments` format."""
    common_bc = docs.sparkSession.sparkContext.broadcast(_find_common_segments(sets))
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        total_shingles // BUCKET_SHINGLES + 1, get_shuffle_parallelism(sets)
    )

    def bucket_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for rows in text_slices(batch["text"]):
                new_sets = _deduplicate_sets(
                    *similarity.shingles(batch["text"][rows]), seen
                )
                yield _pack_segments_by_bucket(
                    *new_sets, similarity, common_bc.value, num_buckets
                )

    return (
        docs.select(documents.text_or_empty())
        .mapInArrow(bucket_segments, "bucket long, codes binary, nodes binary")
        .repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_count_shared_segments, _SHARED_SEGMENT_SCHEMA)
    )


def _deduplicate_sets(
    hashes: np.ndarray, offsets: np.ndarray, seen: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Drop previously seen shingle sets and add the hashes of new ones to ``seen``."""
    keep_indices = []
    for row, node in enumerate(hash_sets(hashes, offsets).tolist()):
        if node not in seen:
            seen.add(node)
            keep_indices.append(row)
    sizes = np.diff(offsets)[keep_indices]
    return hashes[ragged_range(offsets[keep_indices], sizes)], lengths_to_offsets(sizes)


def _pack_segments_by_bucket(
    hashes: np.ndarray,
    offsets: np.ndarray,
    similarity: Similarity,
    common_segments: np.ndarray,
    num_buckets: int,
) -> pa.RecordBatch:
    """Pack the sets' segments into one row per bucket, using 12 bytes per segment.

    The lowest codes are reserved for common segments, which are salted by node to avoid skew.
    """
    segments = similarity.segments(hashes, offsets)
    counts = np.diff(segments.offsets)
    nodes = np.repeat(hash_sets(hashes, offsets)[segments.owners], counts)
    depths = get_size_bands(np.diff(offsets))[segments.owners] - segments.bands

    codes = segments.names.view(np.int64) & ((1 << _CODE_BITS) - 1)
    codes[codes < MAX_COMMON_SEGMENTS] += MAX_COMMON_SEGMENTS
    bucket_ids = (segments.names >> _CODE_BITS).view(np.int64) % num_buckets
    ranks = np.argsort(common_segments)
    matches, positions = lookup_hashes(common_segments[ranks], segments.names)
    codes[matches], bucket_ids[matches] = (
        ranks[positions],
        (nodes[matches] ^ positions) % num_buckets,
    )
    codes = (codes << _DEPTH_BITS | np.repeat(depths, counts)).astype(np.uint32)

    order = np.argsort(bucket_ids << 32 | codes)
    bucket_offsets = np.append(find_run_starts(bucket_ids[order]), len(order))
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[bucket_offsets[:-1]]],
            "codes": binary_array(codes[order], bucket_offsets),
            "nodes": binary_array(nodes[order], bucket_offsets),
        }
    )


def _count_shared_segments(parcels: pa.Table) -> pa.Table:
    """Count segments shared by multiple nodes, unless all those nodes belong to higher bands.

    Near duplicates share most of their segments, so each segment is rekeyed by a hash of its
    nodes, and segments with the same nodes are aggregated into one row with a ``count``.
    """
    packed = flatten_bytes(parcels["codes"])[0].view(np.uint32)
    nodes = flatten_bytes(parcels["nodes"])[0].view(np.int64)
    order = np.argsort(packed)
    order = order[_is_shared(packed[order])]
    # Deduplicate across tasks: a node is emitted once by every task that read a copy of it.
    order = order[np.lexsort((nodes[order], packed[order]))]
    order = order[find_run_starts(nodes[order], find_run_starts(packed[order]))]
    order = order[_is_shared(packed[order])]

    codes, depths = np.divmod(packed[order].astype(np.int64), 1 << _DEPTH_BITS)
    starts = find_run_starts(codes)
    codes = codes[starts]
    counts = np.diff(starts, append=len(order))
    node_set_hashes = np.add.reduceat(
        mix64((nodes[order] + depths).view(np.uint64)), starts
    ).view(np.int64)
    is_common = codes < MAX_COMMON_SEGMENTS
    shared = {
        "node": nodes[order],
        "depth": depths.astype(np.int32),
        "segment": np.repeat(np.where(is_common, codes, node_set_hashes), counts),
        "frequency": np.repeat(
            np.where(is_common, np.iinfo(np.int64).max - codes, counts), counts
        ),
    }
    grouped = pa.table(shared).group_by(list(shared), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "count"})


def _is_shared(packed: np.ndarray) -> np.ndarray:
    """Return a mask of sorted entries whose segment is common, or repeats and occurs at depth 0."""
    codes, depths = np.divmod(packed, 1 << _DEPTH_BITS)
    starts = find_run_starts(codes)
    counts = np.diff(starts, append=len(codes))
    is_repeated = (counts > 1) & (depths[starts] == 0)
    return np.repeat(is_repeated | (codes[starts] < MAX_COMMON_SEGMENTS), counts)


def _build_probes(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the shared ``segments`` per node and band, prefix-filtered to drop the most frequent.

    A node has no more segments than its text has words, which bounds each window and list.
    """
    nodes = sets.groupBy("node").agg(
        F.min(F.struct("key", "size", "band", "spare")).alias("first")
    )
    frequency_window = Window.partitionBy("node", "depth").orderBy(
        F.desc("frequency"), "segment"
    )
    return (
        shared.join(nodes.select("node", "first.*"), "node")
        .withColumn("so_far", F.sum("count").over(frequency_window))
        .filter("so_far > element_at(spare, -1 - depth)")
        .groupBy(
            "key",
            "node",
            "size",
            (F.col("band") - F.col("depth")).alias("band"),
            (F.col("depth") > 0).alias("is_guest"),
        )
        .agg(F.collect_set("segment").alias("segments"))
    )
