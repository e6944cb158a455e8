"""Store a tokenised corpus as a directory of plane files, with a manifest recording their order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.llm import files
from tallyhall.llm.arrays import binary_array, find_run_starts, text_slices
from tallyhall.llm.documents import sort_by_document_key
from tallyhall.llm.plane_file import DOCUMENT_DTYPE, Layout, PlaneReader, PlaneWriter
from tallyhall.llm.tokenizing import Encoder, get_encoder, broadcast_tokenizer
from tallyhall.llm.word_table import SLICE_BYTES
from tallyhall.operators.sizes import get_shuffle_parallelism
from tallyhall.shipping import ship_library
from tallyhall.sources.folders import Folder

_MANIFEST_SCHEMA = "task long, part long, file string, n_tokens long"
_IDS_PER_BATCH = 1 << 21


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    block_ids: int = 1 << 16,
    bit_planes: bool = False,
    level: int = 1,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the tokens in ``doc_id`` order.

    ``path`` must be a new directory accessible to all executors. The writer rolls over to a new
    file once it has written at least ``file_ids`` tokens; documents never span files. ``level``
    is the zstandard compression level.

    Null or empty text is stored as ``end_id`` only. Rows with duplicate ``doc_id`` values are all
    stored, with ties broken deterministically by text, and null ids sort last. Other columns are
    ignored. Empty input produces a store with no token files.
    """
    folder = files.require_empty_folder(docs.sparkSession, path)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder(tokenizer)
        id_bytes = (max(encoder.largest_id, end_id).bit_length() + 7) // 8
        encoded_batches = _encode_batches(batches, encoder, end_id)
        for part, first_batch in enumerate(encoded_batches):
            filename = files.new_part_filename("ids", ".planes")
            with files.create(folder, filename) as out:
                writer = PlaneWriter(
                    out, Layout(block_ids, id_bytes, bit_planes), level
                )
                for documents, ids in chain([first_batch], encoded_batches):
                    writer.add(documents, ids)
                    if writer.n_tokens >= file_ids:
                        break
                writer.finish()
            partition_id = TaskContext.get().partitionId()
            entry = {
                "task": partition_id,
                "part": part,
                "file": filename,
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])

    sort_by_document_key(docs).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    The token ids are packed as little-endian uint32.
    """
    ship_library(spark)
    folder = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with files.open_ranges(folder, entry["file"]) as file:
                yield from _documents(PlaneReader(file), entry["start"])

    # The unpartitioned window only processes one small row per file.
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "part"))
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{path}/manifest")
        .select("file", (running_total - F.col("n_tokens")).alias("start"))
        .repartition(get_shuffle_parallelism(spark.range(0)))
        .mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )
    )


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            documents = np.empty(len(offsets) - 1, DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"][row_slice].fill_null(0)
            documents["unnamed"] = batch["doc_id"][row_slice].is_null()
            documents["n_tokens"] = np.diff(offsets)
            yield documents, ids


def _documents(reader: PlaneReader, corpus_offset: int) -> Iterator[pa.RecordBatch]:
    batch_bounds = [
        *find_run_starts(reader.offsets[:-1] // _IDS_PER_BATCH),
        len(reader.documents),
    ]
    for start, stop in zip(batch_bounds, batch_bounds[1:]):
        documents = reader.documents[start:stop]
        offsets = reader.offsets[start : stop + 1]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["unnamed"].copy()
                ),
                "start": corpus_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(
                    reader.read(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
