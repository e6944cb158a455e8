"""Build padding-free training sequences by splitting documents into power-of-two-length chunks.

Implements dataset decomposition (Pouransari et al., 2024). A document of 2,437 tokens is split
into chunks of 2048, 256, 128, 4 and 1. Chunks are bucketed by length and batches are sampled
per bucket. Each chunk is a separate sequence, so attention never crosses document boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.llm.arrays import binary_array, lengths_to_offsets, text_slices
from tallyhall.llm.documents import sort_by_document_key
from tallyhall.llm.tokenizing import get_encoder, broadcast_tokenizer
from tallyhall.llm.word_table import SLICE_BYTES
from tallyhall.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, task long, place long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and split the tokens into sequences.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length`` (the bucket),
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence (always 0) and ``ids``, packed
    as little-endian uint32. Sequence ids are consecutive from 0, ordered by descending length,
    then document and start, and do not depend on the input partitioning.

    Null or empty text produces one chunk containing only ``end_id``. Rows with duplicate
    ``doc_id`` values are all packed, null ids sort last and other columns are ignored. Empty
    input produces no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two.")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    bucket_lengths = max_length >> np.arange(max_length.bit_length())

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer)
        bucket_counts = dict.fromkeys(bucket_lengths, 0)
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
                doc_indices, lengths = _decompose(np.diff(offsets), bucket_lengths)
                chunk_offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": chunk_offsets[:-1] - offsets[doc_indices],
                        "length": lengths,
                        "doc_tokens": np.diff(offsets)[doc_indices],
                        "task": np.full(len(lengths), TaskContext.get().partitionId()),
                        "place": _assign_bucket_positions(lengths, bucket_counts),
                        "ids": binary_array(ids, chunk_offsets),
                    }
                )

    chunks = materialize(
        sort_by_document_key(docs).mapInArrow(chunk_partition, _PIECE_SCHEMA)
    )
    return chunks.join(
        materialize(_compute_sequence_offsets(chunks)), ["length", "task"]
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("first_number") + F.col("place")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        "ids",
    )


def write_buckets(chunks: DataFrame, path: str) -> None:
    """Write sequences as Parquet partitioned by length, so a loader can batch by bucket."""
    chunks.write.partitionBy("length").parquet(path)


def _decompose(
    doc_sizes: np.ndarray, bucket_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each chunk.

    Each document yields its full-length chunks, then one chunk per set bit of the remainder.
    """
    counts = doc_sizes[:, None] // bucket_lengths
    counts[:, 1:] %= 2
    lengths = np.repeat(np.tile(bucket_lengths, len(doc_sizes)), counts.ravel())
    return np.repeat(np.arange(len(doc_sizes)), counts.sum(axis=1)), lengths


def _assign_bucket_positions(
    lengths: np.ndarray, bucket_counts: dict[int, int]
) -> np.ndarray:
    """Assign each chunk the next position in its bucket, updating ``bucket_counts`` in place."""
    positions = np.empty(len(lengths), np.int64)
    for length in bucket_counts:
        indices = np.flatnonzero(lengths == length)
        positions[indices] = bucket_counts[length] + np.arange(len(indices))
        bucket_counts[length] += len(indices)
    return positions


def _compute_sequence_offsets(chunks: DataFrame) -> DataFrame:
    """Compute the first sequence id for each bucket and task.

    The unpartitioned window only processes aggregated counts.
    """
    running_total = F.sum("count").over(Window.orderBy(F.desc("length"), "task"))
    counts = chunks.groupBy("length", "task").count()
    return counts.select(
        "length", "task", (running_total - F.col("count")).alias("first_number")
    )
