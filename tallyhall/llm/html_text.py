"""Main text extraction for web pages, using wrapper induction over pages from the same host."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.arrays import text_slices
from tallyhall.llm.documents import text_or_empty
from tallyhall.llm.urls import extract_host
from tallyhall.llm.wrappers import extract_articles
from tallyhall.shipping import ship_library

PAGES_PER_BATCH = 32
_MAX_BATCH_CHARS = 8 << 20

# Maximum number of large hosts to broadcast and salt. Any host beyond this limit has less than
# 1 / MAX_SPLIT_HOSTS of all pages and is streamed through a single task one batch at a time.
MAX_SPLIT_HOSTS = 100_000

_RESULT_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


def extract_main_text(
    pages: DataFrame, *, cohort_pages: int = PAGES_PER_BATCH
) -> DataFrame:
    """Parse each row's full ``html`` and return ``page_id``, ``url``, ``text`` and ``n_chars``.

    The text contains the article's blocks in page order, one per line, with whitespace collapsed.
    Each host's pages are hash-partitioned into batches of about ``cohort_pages``, and each batch
    is aligned and extracted in one pass. Every page therefore contributes to wrapper induction
    and is shuffled and parsed once, and large hosts do not cause skew.

    Null or empty HTML produces empty text, and pages without a host are treated as one site. If a
    host has a single page, extraction relies on its markup alone. Duplicate rows are preserved,
    other columns are ignored and empty input produces empty output.
    """
    ship_library(pages.sparkSession)
    site = F.xxhash64(extract_host(F.col("url"))).alias("site")
    site_pages = pages.select(
        F.col("page_id").cast("long"), "url", text_or_empty("html"), site
    )
    large_sites = (
        site_pages.groupBy("site")
        .agg(F.floor(F.count("*") / cohort_pages).alias("parts"))
        .filter("parts > 1")
        .orderBy(F.desc("parts"), "site")
        .limit(MAX_SPLIT_HOSTS)
    )
    salted_pages = (
        site_pages.join(F.broadcast(large_sites), "site", "left")
        .withColumn("draw", F.xxhash64("page_id", "url", "html"))
        .withColumn("part", F.xxhash64("site", F.pmod("draw", "parts")))
        .drop("site", "parts")
    )

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in text_slices(batch["html"])
        )
        records = chain.from_iterable(rows.to_pylist() for rows in slices)
        for _, group in groupby(records, itemgetter("part")):
            for page_batch in _batch_pages(group, cohort_pages):
                texts = extract_articles([page["html"] for page in page_batch])
                results = [
                    {**page, "text": text} for page, text in zip(page_batch, texts)
                ]
                yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)

    return (
        salted_pages.repartition("part")
        .sortWithinPartitions("part", "draw")
        .mapInArrow(extract_partition, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _batch_pages(pages: Iterable[dict], size: int) -> Iterator[list[dict]]:
    """Yield batches of ``size`` to ``2 * size`` pages, or fewer for short input or huge pages."""
    buffer: list[dict] = []
    for page in pages:
        if (
            len(buffer) == 2 * size
            or sum(len(row["html"]) for row in buffer) > _MAX_BATCH_CHARS
        ):
            yield buffer[:size]
            del buffer[:size]
        buffer.append(page)
    yield buffer
