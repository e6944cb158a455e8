"""Write pages to WARC files with a capture index, and read them back by URL."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm import files, warc_records
from tallyhall.llm.arrays import SLICE_BYTES, struct_array, text_slices
from tallyhall.llm.capture_index import BLOCK_LINES, search_index, write_index
from tallyhall.llm.documents import text_or_empty, left_join_annotations
from tallyhall.llm.urls import url_key
from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import get_shuffle_parallelism
from tallyhall.shipping import ship_library
from tallyhall.sources.folders import Folder
from tallyhall.sources.scratch import materialize

MIN_REVISIT_BYTES = 1000

# Offset bucket size. Records starting in the same bucket of a file are read in order by one task.
_NEIGHBOURHOOD_BYTES = 64 << 10

_LOCATION_TYPE = "struct<filename string, offset long, length long>"
_CAPTURE_SCHEMA = f"url string, page_id long, record_type string, place {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
_WRITTEN_RECORD_SCHEMA = f"key struct<page_id long, url string, record_id string>, refers string, place {_LOCATION_TYPE}"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_PAGE_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())


def write_archive(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = 1 << 30,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and index the records.

    ``path`` must be a new directory accessible to all executors. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    record and the rest as revisit records that refer to it.

    Null HTML becomes an empty payload and a null URL is archived as ``about:blank``. Null ids sort
    lowest, and rows tied for the largest id are all responses. Duplicate rows produce duplicate
    records, extra columns are ignored and empty input produces an empty archive.
    """
    ship_library(pages.sparkSession)
    folder = files.require_empty_folder(pages.sparkSession, path)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    df = pages.select(F.col("page_id").cast("long"), "url", text_or_empty("html"))
    record_id = F.md5(F.to_json(F.struct("page_id", "url", F.xxhash64("html")))).alias(
        "record_id"
    )
    df = df.select(F.struct("page_id", "url", record_id).alias("key"), "html")
    annotated = left_join_annotations(
        df, materialize(_find_revisits(df, min_revisit_bytes))
    )
    write_partition = partial(
        _write_records, folder=folder, date=date, file_bytes=file_bytes
    )
    manifest = materialize(
        annotated.mapInArrow(write_partition, _WRITTEN_RECORD_SCHEMA).select(
            "key.*", "refers", "place"
        )
    )
    write_index(_build_index_entries(manifest), f"{path}/index", block_lines)


def find_captures(
    urls: DataFrame, path: str, *, as_prefixes: bool = False
) -> DataFrame:
    """Look up each ``url``, exactly or as a prefix, and return ``url_key`` and the capture fields.

    URLs with the same key, such as ``http`` and ``https`` variants, match the same captures,
    which are returned once. URLs that were never captured produce no rows.
    """
    keys = urls.select(url_key(F.col("url")).alias("url_key"))
    entries = search_index(keys, f"{path}/index", as_prefixes=as_prefixes)
    return entries.select(
        "url_key", F.inline(F.array(F.from_json("json", _CAPTURE_SCHEMA)))
    )


def read_captures(captures: DataFrame, path: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` by byte range.

    Revisit records resolve to the original response's payload. Every payload is verified against
    its digest.
    """
    ship_library(captures.sparkSession)
    read_partition = partial(
        _read_records, folder=Folder(captures.sparkSession, path).uri
    )
    offset_bucket = F.floor(F.col("place.offset") / _NEIGHBOURHOOD_BYTES)
    return (
        captures.select("url", "place", "original")
        .repartition(get_shuffle_parallelism(captures), "place.filename", offset_bucket)
        .sortWithinPartitions("place")
        .mapInArrow(read_partition, _PAGE_SCHEMA)
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page to write as a revisit, and the key of its ``original``."""
    large_pages = pages.filter(F.octet_length("html") >= min_bytes)
    digests = materialize(
        large_pages.select("key", F.unhex(F.sha2("html", 256)).alias("digest"))
    )
    originals = (
        digests.groupBy("digest")
        .agg(F.max("key").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup(digests, originals, ["digest"], spread_by=["key"], how="inner")
    return (
        duplicates.filter("NOT key.page_id <=> original.page_id")
        .select("key", "original")
        .distinct()
    )


def _build_index_entries(manifest: DataFrame) -> DataFrame:
    """Build index entries. Revisits include their response's location to avoid a second lookup."""
    referenced_ids = manifest.select(F.col("refers").alias("record_id")).distinct()
    responses = manifest.join(referenced_ids, "record_id", "left_semi")
    originals = responses.groupBy(F.col("record_id").alias("refers")).agg(
        F.min("place").alias("original")
    )
    revisits = lookup(
        manifest.dropna(subset="refers"), originals, ["refers"], spread_by=["place"]
    )
    captures = materialize(revisits).unionByName(
        manifest.filter("refers IS NULL"), True
    )
    record_type = F.expr("if(refers IS NULL, 'response', 'revisit')").alias(
        "record_type"
    )
    return captures.select(
        url_key(F.col("url")).alias("url_key"),
        F.to_json(F.struct("url", "page_id", record_type, "place", "original")).alias(
            "json"
        ),
    )


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["html"])
    )
    for first_chunk in chunks:
        filename = files.new_part_filename("records", ".warc.gz")
        with files.create(folder, filename) as out:
            out.write(warc_records.build_info_record(filename.rpartition("/")[2], date))
            for chunk in chain([first_chunk], chunks):
                offsets, lengths = [], []
                for row in chunk.to_pylist():
                    payload = row["html"].encode()
                    record = warc_records.build_page_record(
                        row["key"], payload, date, row["original"]
                    )
                    offsets.append(out.tell())
                    lengths.append(out.write(record))
                locations = struct_array(
                    filename=[filename] * len(chunk), offset=offsets, length=lengths
                )
                _, _, original_ids = chunk["original"].flatten()
                yield pa.record_batch(
                    {"key": chunk["key"], "refers": original_ids, "place": locations}
                )
                if out.tell() >= file_bytes:
                    break


def _read_records(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    open_cached = lru_cache(maxsize=4)(partial(files.open_ranges, folder))

    @lru_cache(maxsize=4)
    def read_record(filename: str, offset: int, length: int) -> warc_records.Record:
        return warc_records.parse_record(open_cached(filename).read_at(length, offset))

    def read_page(url: str | None, place: dict, original: dict | None) -> tuple:
        record = read_record(**place)
        payload = read_record(**original).payload if original else record.payload
        if warc_records.payload_digest(payload) != record.fields["WARC-Payload-Digest"]:
            raise ValueError(
                f"The payload of the record at {place} does not match its digest."
            )
        refers_to = record.number(warc_records.REFERS_TO_PAGE_ID)
        page_id = record.number(warc_records.PAGE_ID)
        record_type = record.fields["WARC-Type"]
        return page_id, url, record_type, refers_to, payload

    for batch in batches:
        pages, buffered_bytes = [], 0
        for row_number, capture in enumerate(batch.to_pylist(), 1):
            pages.append(read_page(**capture))
            buffered_bytes += len(pages[-1][-1])
            if buffered_bytes >= SLICE_BYTES or row_number == len(batch):
                columns = list(map(pa.array, zip(*pages), _PAGE_TYPES))
                yield pa.record_batch(columns, _PAGE_SCHEMA.split()[::2])
                pages, buffered_bytes = [], 0
