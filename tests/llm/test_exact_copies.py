"""Test exact deduplication against a reference implementation that groups by normalized text."""

import re

import pytest

from tallyhall.llm import queries
from tallyhall.llm.documents import keyed_texts
from tallyhall.llm.exact_copies import (
    DUPLICATE_GROUPS_SQL,
    POLYNOMIALS,
    Polynomial,
    drop_duplicates,
    compute_fingerprints,
    mark_duplicates,
    single_spaced,
)
from tests.llm.corpus import documents, get_min_id, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, connect_duckdb, rows_of

LONG_TEXT = generate_text(1, 60_000)
ROWS = [
    *make_edge_case_rows(),
    (100, LONG_TEXT.replace(" ", "\n ")),
    (101, LONG_TEXT[:-1] + "!"),
    (102, "a b"),
    (103, "a" + " " * 70_000 + "b"),
    (104, "a b "),
    (105, "A b"),
    (106, "a b"),
    (None, "a\tb"),
]


def plain(text):
    return re.sub(r"[\t-\r ]+", " ", text or "")


def compute_expected_dedup_rows(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(plain(text), []).append(doc_id)
    doc_groups = [(doc_id, ids_by_text[plain(text)]) for doc_id, text in rows]
    return [
        (doc_id, get_min_id(ids), len(ids), doc_id == get_min_id(ids))
        for doc_id, ids in doc_groups
    ]


def run_exact_dedup(docs, **options):
    return mark_duplicates(docs, **options).select(
        "doc_id", "keep_id", "group_size", "kept"
    )


def test_handles_edge_cases(spark, large_plans):
    assert_same_rows(
        run_exact_dedup(documents(spark, ROWS)), compute_expected_dedup_rows(ROWS)
    )


def test_drop_duplicates_keeps_one_unchanged_row_per_text(spark, monkeypatch):
    monkeypatch.setattr("tallyhall.llm.documents.SIEVE_WORDS", 1)
    docs = documents(spark, [*ROWS, *((200 + n, f"text {n}") for n in range(50))])
    deduplicated_df = drop_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = rows_of(docs.select("doc_id", "text"))
    expected = {
        (*row, "own")
        for row, dedup_row in zip(rows, compute_expected_dedup_rows(rows))
        if dedup_row[-1]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text", "kept"), list(expected))


@pytest.mark.parametrize("chunk_bytes", [7, 10_000])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    content = f"é {generate_text(2, 50)}".encode()
    expected = [
        sum(byte * pow(base, offset, modulus) for offset, byte in enumerate(content))
        % modulus
        for base, modulus in POLYNOMIALS
    ]
    texts = keyed_texts(documents(spark, [(1, content.decode())]))
    fingerprints = compute_fingerprints(texts, single_spaced, chunk_bytes)
    assert rows_of(fingerprints.select("size", "first", "second")) == [
        (len(content), *expected)
    ]


def test_resolves_fingerprint_collisions(spark):
    # With base 1, a polynomial hash is the sum of the bytes, so all these texts collide.
    rows = list(enumerate(["abcd", "abdc", "bacd", "abcd", "abdc", "badc"]))
    byte_sum_polynomials = (Polynomial(1, 101), Polynomial(1, 103))
    result = run_exact_dedup(
        documents(spark, rows), chunk_bytes=2, polynomials=byte_sum_polynomials
    )
    assert_same_rows(result, compute_expected_dedup_rows(rows))


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(run_exact_dedup(documents(spark, [])))


def test_matches_reference_sql_on_sample_data(spark, small_dir):
    expected = connect_duckdb(small_dir).sql(DUPLICATE_GROUPS_SQL)
    result = queries.exact_duplicates(spark, small_dir)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())
