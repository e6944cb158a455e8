"""A two-level index from URL keys to record locations in archives.

Index lines (a key followed by JSON) are sorted into shards and compressed in blocks. Each shard has
a sparse block index in a sidecar file, with the first key, last key and byte range of each block.
A lookup binary-searches the shard list, then the block index, and reads only the matching blocks.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhall.llm import files
from tallyhall.operators.sizes import get_shuffle_parallelism
from tallyhall.shipping import ship_library
from tallyhall.sources.folders import Folder

BLOCK_LINES = 256

_SHARD_SCHEMA = "first string, last string, file string"
_BLOCK_READ_SCHEMA = "low string, high string, file string, offset long, length long"


class _KeyRange(NamedTuple):
    """The key range of a shard, or the key range and byte range of a block."""

    first: str
    last: str
    file: str
    offset: int = 0
    length: int = 0


def write_index(entries: DataFrame, path: str, block_lines: int = BLOCK_LINES) -> None:
    """Write an index of ``url_key`` and ``json`` rows. A key may span multiple blocks and shards."""
    ship_library(entries.sparkSession)
    folder = Folder(entries.sparkSession, path).uri

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        blocks = iter(lambda: list(islice(rows, block_lines)), [])
        if not (first_block := next(blocks, None)):
            return
        name = files.new_part_filename("blocks", ".cdxj.gz")
        with files.create(folder, name) as out, files.create(
            folder, f"{name}.idx"
        ) as index_file:
            for block in chain([first_block], blocks):
                lines = "".join(f"{key} {json}\n" for key, json in block)
                offset, length = out.tell(), out.write(
                    gzip.compress(lines.encode(), 6, mtime=0)
                )
                index_file.write(
                    f"{block[0][0]} {block[-1][0]} {offset} {length}\n".encode()
                )
        yield pa.record_batch(
            {"first": [first_block[0][0]], "last": [block[-1][0]], "file": [name]}
        )

    sort_columns = ["url_key", "json"]
    sorted_df = (
        entries.select(sort_columns)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
    )
    sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(f"{path}/shards")


def search_index(keys: DataFrame, path: str, *, as_prefixes: bool = False) -> DataFrame:
    """Return ``url_key`` and ``json`` for entries matching each distinct key, exactly or by prefix."""
    spark = keys.sparkSession
    ship_library(spark)
    folder = Folder(spark, path).uri
    # Safe to collect: there is only one small row per index partition.
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards").collect()
    shards = spark.sparkContext.broadcast(sorted(_KeyRange(*row) for row in shard_rows))

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reads = (
            (low, high, *block[2:])
            for batch in batches
            for low in batch["url_key"].to_pylist()
            for high in [low + ("\U0010ffff" if as_prefixes else "\0")]
            for shard in _find_overlapping_ranges(shards.value, low, high)
            for block in _find_overlapping_ranges(
                _read_block_index(folder, shard.file), low, high
            )
        )
        return _to_record_batches(reads, ["low", "high", "file", "offset", "length"])

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def find_entries(
            low: str, high: str, *location: object
        ) -> Sequence[tuple[str, ...]]:
            block = _block(folder, *location)
            return block[bisect_left(block, (low,)) : bisect_left(block, (high,))]

        reads = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        return _to_record_batches(
            chain.from_iterable(find_entries(*read) for read in reads),
            ["url_key", "json"],
        )

    # Sort the keys so each block index is read once. Then repartition the block reads to avoid
    # skew, since a single key can match a large part of the index.
    return (
        keys.select("url_key")
        .distinct()
        .orderBy("url_key")
        .mapInArrow(find_blocks, _BLOCK_READ_SCHEMA)
        .repartition(get_shuffle_parallelism(keys), "file", "offset")
        .sortWithinPartitions("file", "offset")
        .mapInArrow(read_blocks, "url_key string, json string")
    )


def _find_overlapping_ranges(
    ranges: Sequence[_KeyRange], low: str, high: str
) -> Sequence[_KeyRange]:
    """Return the key ranges that overlap ``[low, high)``. The input must be sorted."""
    start = bisect_left(ranges, low, key=attrgetter("last"))
    return ranges[start : bisect_left(ranges, high, start, key=attrgetter("first"))]


@lru_cache(maxsize=2)
def _read_block_index(folder: str, name: str) -> list[_KeyRange]:
    with files.open_ranges(folder, f"{name}.idx") as file:
        entries = [line.decode().split(" ") for line in file.read().splitlines()]
    return [
        _KeyRange(first, last, name, int(offset), int(length))
        for first, last, offset, length in entries
    ]


@lru_cache(maxsize=1)
def _block(folder: str, name: str, offset: int, length: int) -> list[tuple[str, ...]]:
    with files.open_ranges(folder, name) as file:
        lines = gzip.decompress(file.read_at(length, offset)).splitlines()
    return [tuple(line.decode().split(" ", 1)) for line in lines]


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 4096)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], column_names
        )
