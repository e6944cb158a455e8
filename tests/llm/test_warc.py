"""Tests that WARC archives contain valid records and index lookups return exactly the matches."""

import gzip
import hashlib
import re
import shutil
from pathlib import Path

import pytest

from tallyhall.llm import queries, warc
from tallyhall.llm.urls import url_key
from tallyhall.operators.reshaping import local_table
from tests.llm.corpus import generate_text, read_table_rows, add_conflicting_columns
from tests.support import apply_rule, assert_same_rows, rows_of

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic pages. The last field is the page ID that a revisit record refers to, if any.
CASES = [
    (1, "http://a.example/1", "é" * 500, 3),
    (3, "http://a.example/3", "é" * 500, None),
    (3, "http://a.example/3", "é" * 500, None),
    (None, None, "é" * 500, 3),
    (4, "http://b.example/", "x" * 999, None),
    (5, "https://www.b.example/#top", "x" * 999, None),
    (6, "http://c.example/a b\r\nWARC-Type: é ", "\r\n\r\nWARC/1.1\r\n\r\n", None),
    (7, "", None, None),
    (8, "http://news.a.example/", generate_text(1, 400_000), None),
    *(
        (100 + n, "http://hot.example/", "y" * 2000, 139 if n < 39 else None)
        for n in range(40)
    ),
]


@pytest.fixture(scope="module")
def pages(spark):
    return add_conflicting_columns(
        local_table(spark, [case[:3] for case in CASES], PAGE_SCHEMA).repartition(2)
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "an archive")
    warc.write_archive(pages, path, file_bytes=1000, block_lines=3)
    return path


def find_captured_page_ids(spark, archive, *urls, **options):
    urls_df = local_table(spark, [[url] for url in urls], "url string")
    return sorted(
        row.page_id for row in warc.find_captures(urls_df, archive, **options).collect()
    )


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@www.Example.com:443/A?y=2&x=1#top": "com,example)/a?x=1&y=2",
        "http://m.example.com:8080": "com,example,m:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    assert apply_rule(spark, url_key, expected_keys) == list(expected_keys.values())


def test_archive_round_trip_on_edge_cases(pages, archive):
    expected = [
        (
            page_id,
            url,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )
        for page_id, url, html, refers_to in CASES
    ]
    assert_same_rows(
        warc.read_captures(warc.find_captures(pages, archive), archive), expected
    )


def test_archive_files_contain_valid_warc_records(archive):
    records = []
    for file in Path(archive).glob("records/*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            size = int(fields["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[size : size + 4] == b"\r\n\r\n"
            )
            records.append(fields)
            remaining = remaining[size + 4 :]
    response_ids = [
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    ]
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(response_ids) + len(revisits) == len(CASES)
    assert all(record["WARC-Refers-To"] in response_ids for record in revisits)
    assert all(int(record["Content-Length"]) < 100 for record in revisits)


def test_lookup_by_url_and_prefix(spark, archive):
    missing_urls = ("http://0/", "http://a.example/2", "http://z.zz/")
    assert find_captured_page_ids(
        spark, archive, "B.example", "http://b.example", *missing_urls
    ) == [4, 5]
    assert find_captured_page_ids(spark, archive, "hot.example") == list(
        range(100, 140)
    )
    assert find_captured_page_ids(spark, archive, "a.example/", as_prefixes=True) == [
        1,
        3,
        3,
    ]


def test_lookup_reads_only_matching_index_blocks(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    for index_path in archive_copy.glob("index/blocks/*.idx"):
        with index_path.with_suffix("").open("r+b") as block_file:
            for line in index_path.read_bytes().splitlines():
                first_key, last_key, offset, length = line.split(b" ")
                if not first_key <= b"example,b)/" <= last_key:
                    block_file.seek(int(offset))
                    block_file.write(b"!" * int(length))
    assert find_captured_page_ids(spark, str(archive_copy), "b.example") == [4, 5]


def test_empty_archive_returns_no_captures(pages, tmp_path):
    warc.write_archive(pages.limit(0), str(tmp_path))
    assert not rows_of(
        warc.read_captures(warc.find_captures(pages, str(tmp_path)), str(tmp_path))
    )


def test_archived_pages_on_sample_data(spark, small_dir):
    payloads = {
        i: html.encode()
        for i, html in read_table_rows(small_dir, "pages", "page_id", "html")
    }
    latest_ids = {
        payload: i for i, payload in sorted(payloads.items()) if len(payload) >= 1000
    }
    expected = [
        (i, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if latest_ids.get(payload, i) == i
            else ("revisit", latest_ids[payload])
        )
        for i, payload in payloads.items()
    ]
    assert_same_rows(queries.archived_pages(spark, small_dir), expected)
