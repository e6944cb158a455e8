"""Document table helpers for row keys, duplicate groups and annotation joins.

A document table has an integer ``doc_id`` and a string ``text``. IDs may be null or duplicated, so
rows are identified by a composite ``key`` of the ID and a text hash. Keys sort by ID, nulls last.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.operators.columns import quoted
from tallyhall.operators.joins import lookup

# The Bloom filter has at most this many rows (two longs each), regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def document_key() -> Column:
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias("key")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), text_or_empty())


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests the input columns to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, replacing columns of the same name."""
    retained_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(f"row.{quoted(name)}" for name in retained_columns),
        *(value.alias(name) for name, value in new_columns.items()),
    )


def with_struct_fields(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same name."""
    nested_df = docs.select(F.struct("*").alias("row"), struct_column.alias("result"))
    field_names = nested_df.schema["result"].dataType.names
    return unpack_rows(nested_df, {name: F.col("result")[name] for name in field_names})


def sort_by_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, sorted by key within and across partitions.

    The source partition ID breaks ties, so rows with the same key can be split across partitions.
    """
    keyed_df = keyed_texts(docs).select(
        "key.*", "text", F.spark_partition_id().alias("origin")
    )
    sort_columns = [F.asc_nulls_last("doc_id"), "text_hash", "origin"]
    return (
        keyed_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("doc_id", "text")
    )


def get_duplicate_group_members(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the keys in every group that contains more than one document.

    ``df`` has ``key``, ``copies`` (the number of documents the row represents) and the grouping columns.
    The result has one row per key, with ``copies``, ``group_size`` and the minimum key as ``leader``.
    """
    groups = (
        df.groupBy(*group_by)
        .agg(F.min("key").alias("least"), F.sum("copies").alias("group_size"))
        .filter("group_size > 1")
    )
    members = lookup(
        df.select("key", "copies", *group_by),
        groups,
        group_by,
        spread_by=["key"],
        how="inner",
    )
    return members.groupBy("key", F.col("least").alias("leader"), "group_size").agg(
        F.sum("copies").alias("copies")
    )


def inner_join_annotations(df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Inner-join wide rows to materialized annotations that cover a minority of their keys.

    Only rows that pass a Bloom filter on the annotated keys are shuffled. With billions of
    annotations the filter saturates, and this degrades to a regular join.
    """
    return _join_bloom_filter(df, annotations_df, "left_semi").join(
        annotations_df, "key"
    )


def left_join_annotations(df: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Like `inner_join_annotations`, but keep unmatched rows, most of which avoid the shuffle."""
    joined_df = _join_bloom_filter(df, annotations_df, "left_semi").join(
        annotations_df, "key", "left"
    )
    return joined_df.unionByName(
        _join_bloom_filter(df, annotations_df, "left_anti"), allowMissingColumns=True
    )


def deduplicate_groups(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Keep exactly one document per `get_duplicate_group_members` group, plus all ungrouped documents."""
    keyed_df = keyed_rows(docs)
    joined_df = _join_bloom_filter(keyed_df, members, "left_semi").join(
        members, "key", "left"
    )
    # Deduplicate copies of a leader's row, but preserve duplicates of rows outside any group.
    ungrouped_hash = F.when(F.isnull("leader"), F.xxhash64(F.to_json("row"))).alias(
        "rest"
    )
    deduplicated_df = (
        joined_df.filter("leader IS NULL OR leader = key")
        .groupBy("key", ungrouped_hash)
        .agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"),
            F.count("*").alias("n"),
        )
        .select("row", F.expr("explode(sequence(1, if(rest IS NULL, 1, n)))"))
    )
    return deduplicated_df.select("row.*").union(
        _join_bloom_filter(keyed_df, members, "left_anti").select("row.*")
    )


def _join_bloom_filter(df: DataFrame, annotations_df: DataFrame, how: str) -> DataFrame:
    """Join against a broadcast, fixed-size Bloom filter in which each annotated key sets one bit."""
    word_index = F.pmod(F.shiftright(F.xxhash64("key"), 6), F.lit(SIEVE_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bloom_filter = annotations_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)
