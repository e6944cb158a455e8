"""Exact deduplication using polynomial fingerprints and byte-for-byte verification.

The fingerprint of bytes b0, b1, ... is b0 + b1*r + b2*r^2 + ... modulo a prime, for two primes.
Since H(a + b) = H(a) + r^len(a)*H(b), the chunks of a long text can be hashed by separate tasks,
shifted by their byte offsets and summed. Texts with equal fingerprints are then compared chunk by
chunk, so a hash collision never produces a false duplicate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm import documents
from tallyhall.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    make_text_udf,
    ragged_range,
    struct_array,
)
from tallyhall.operators.joins import lookup
from tallyhall.sources.scratch import materialize

CHUNK_BYTES = 32 << 10


class Polynomial(NamedTuple):
    """Polynomial hash parameters: the base and a prime modulus below 2^31."""

    base: int
    modulus: int


POLYNOMIALS = (
    Polynomial(911_382_323, 2_147_483_647),
    Polynomial(972_663_749, 2_147_483_629),
)

# DuckDB SQL that returns the same groups as `mark_duplicates`, plus each text's digest.
DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM plain
WINDOW copies AS (PARTITION BY text)
"""


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces."""
    return F.regexp_replace(text, r"[\t-\r ](?:[\t-\r ]+|(?<! ))", " ")


def mark_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Add ``keep_id`` (the minimum ``doc_id`` with the same text), ``group_size`` and ``kept``.

    Null text is treated as empty. Every row is returned and counted, including duplicate rows, and
    all rows with their group's minimum id are ``kept``. A null id is the minimum only if the group
    has no other id. Existing columns with these names are replaced, and empty input produces
    empty output. ``options`` are passed to `find_duplicate_groups`.
    """
    annotated = documents.left_join_annotations(
        documents.keyed_rows(docs), find_duplicate_groups(docs, **options)
    )
    keep_id = F.coalesce("leader", "key")["doc_id"]
    return documents.unpack_rows(
        annotated,
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("group_size", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("key.doc_id")),
        },
    )


def drop_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Return exactly one unchanged row per text, from those `mark_duplicates` marks as kept."""
    return documents.deduplicate_groups(docs, find_duplicate_groups(docs, **options))


def find_duplicate_groups(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = single_spaced,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: tuple[Polynomial, Polynomial] = POLYNOMIALS,
) -> DataFrame:
    """Find duplicates after ``normalise``, in `documents.get_duplicate_group_members` format."""
    texts = documents.keyed_texts(docs)
    fingerprints = materialize(
        compute_fingerprints(texts, normalise, chunk_bytes, polynomials)
    )
    members = materialize(
        documents.get_duplicate_group_members(fingerprints, ["size", "first", "second"])
    )
    confirmed = []
    while True:
        chunks = _explode_chunks(
            documents.inner_join_annotations(texts, members), normalise, chunk_bytes
        )
        collisions = materialize(_find_first_differences(chunks))
        if collisions.isEmpty():
            return reduce(DataFrame.unionByName, confirmed, members)
        # Hash collision: split the group on its first differing chunk and recheck the subgroups.
        confirmed.append(
            lookup(members, collisions, ["leader"], spread_by=["key"], how="left_anti")
        )
        diff_chunks = lookup(
            chunks, collisions, ["leader", "place"], spread_by=["key"], how="left_semi"
        )
        diff_chunks = materialize(diff_chunks.distinct())
        members = materialize(
            documents.get_duplicate_group_members(diff_chunks, ["leader", "chunk"])
        )


def compute_fingerprints(
    texts: DataFrame,
    normalise: Callable[[Column], Column],
    chunk_bytes: int,
    polynomials: tuple[Polynomial, Polynomial] = POLYNOMIALS,
) -> DataFrame:
    """Return ``key``, ``copies``, normalised ``size`` and the ``first`` and ``second`` hashes."""

    @F.arrow_udf("size long, first long, second long")
    def shifted_hash(chunks: pa.Array, shifts: pa.Array) -> pa.Array:
        return _shifted_hashes(chunks, shifts.to_pylist(), polynomials)

    is_long = F.octet_length("text") > chunk_bytes
    # The shuffle distributes a long text's chunks across the cluster and collapses duplicate rows.
    chunks = _explode_chunks(texts.filter(is_long), normalise, chunk_bytes)
    chunks = chunks.groupBy("key", "place", "chunk").agg(F.count("*").alias("copies"))
    long_hashes = (
        chunks.withColumn(
            "term", shifted_hash("chunk", F.col("place").cast("long") * chunk_bytes)
        )
        .groupBy("key", "copies")
        .agg(
            F.sum("term.size").alias("size"),
            (F.sum("term.first") % polynomials[0].modulus).alias("first"),
            (F.sum("term.second") % polynomials[1].modulus).alias("second"),
        )
    )
    short_hashes = texts.filter(~is_long).withColumn(
        "term", shifted_hash(normalise(F.col("text")), F.lit(0))
    )
    return short_hashes.select("key", F.lit(1).alias("copies"), "term.*").unionByName(
        long_hashes
    )


def _explode_chunks(
    df: DataFrame, normalise: Callable[[Column], Column], size: int
) -> DataFrame:
    """Explode ``text`` into one row per ``chunk`` of normalised bytes, indexed by ``place``."""
    chunk_udf = make_text_udf(partial(_split_into_chunks, size=size), "array<binary>")
    chunked = df.withColumn("text", chunk_udf(normalise(F.col("text"))))
    return chunked.select("*", F.posexplode("text").alias("place", "chunk")).drop(
        "text"
    )


def _find_first_differences(chunks: DataFrame) -> DataFrame:
    """Return the first differing chunk index (``place``) for each group whose members differ.

    Identical chunks are deduplicated map-side, so even very large groups are cheap to check.
    """
    distinct_chunks = chunks.select("leader", "place", "chunk").distinct()
    mismatches = distinct_chunks.groupBy("leader", "place").count().filter("count > 1")
    return mismatches.groupBy("leader").agg(F.min("place").alias("place"))


def _split_into_chunks(texts: pa.Array, size: int) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    counts = -(-np.diff(offsets) // size)
    starts = np.repeat(offsets[:-1], counts) + size * ragged_range(0, counts)
    return list_array(
        binary_array(data, np.append(starts, len(data))), lengths_to_offsets(counts)
    )


def _shifted_hashes(
    chunks: pa.Array, shifts: list[int], polynomials: tuple[Polynomial, Polynomial]
) -> pa.Array:
    data, offsets = flatten_bytes(chunks)
    sizes = np.diff(offsets)
    hashes = []
    for base, modulus in polynomials:
        powers = _modular_powers(base, modulus, int(sizes.max(initial=0)).bit_length())
        sums = (
            int(powers[: len(chunk)] @ chunk) for chunk in np.split(data, offsets[1:-1])
        )
        terms = [
            total * pow(base, shift, modulus) % modulus
            for total, shift in zip(sums, shifts)
        ]
        hashes.append(np.array(terms, np.int64))
    return struct_array(size=sizes, first=hashes[0], second=hashes[1])


@lru_cache(maxsize=8)
def _modular_powers(base: int, modulus: int, doublings: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(doublings):
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), modulus) % modulus]
        )
    return powers
