"""Equi-joins that handle skewed join keys.

If the right side is under the broadcast threshold, Spark broadcasts it and avoids a skewed
shuffle. Otherwise hot keys are detected first and salted across many tasks. Salts are
deterministic hashes of row values, so a retried task sends every row to the same partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhall.operators.columns import quoted
from tallyhall.operators.sizes import (
    fits_broadcast,
    has_small_sources,
    get_shuffle_parallelism,
    get_max_source_bytes,
)

# Limit the number of salted keys to bound what is collected and broadcast. Any other key has
# less than 0.1% of the work; it is joined unsalted or split by adaptive query execution (AQE).
MAX_SALTED_KEYS = 1000

# Target number of rows from each side per block when salting a many-to-many key.
BLOCK_ROWS = 500

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SALT_BUCKETS_PER_TASK = 8
_MAX_SALT_BUCKETS = 4096

# A key is hot if it occurs at least _MIN_SAMPLE_OCCURRENCES times in about _SAMPLE_BYTES of input.
_SAMPLE_BYTES = 2 << 20
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SAMPLE_OCCURRENCES = 20


class HotKeys:
    """The most frequent values of one or more join keys, estimated lazily from a single sample.

    The sample only affects partitioning; every row is still joined.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_hashes = list(map(_key_hash_expr, key_sets))

    def salts(self, keys: Sequence[str]) -> Column | None:
        """Return the salt bucket count for each row's key, or None if no key needs salting.

        Counts scale with key frequency. The other side's row is replicated to every bucket, so
        the total across all hot keys is limited to a few buckets per task.
        """
        key_set_index = self._key_hashes.index(_key_hash_expr(keys))
        key_counts = {
            key_hash: count
            for pos, key_hash, count in self._commonest
            if pos == key_set_index
        }
        total = key_counts.pop(None, 0)
        max_buckets = _get_max_salt_buckets(self._rows)
        hashes_by_bucket_count = defaultdict(list)
        for key_hash, count in key_counts.items():
            hashes_by_bucket_count[
                min(1 << (count * max_buckets // total).bit_length(), max_buckets)
            ].append(f"{key_hash}L")
        cases = " ".join(
            f"WHEN {_key_hash_expr(keys)} IN ({', '.join(hashes)}) THEN {num_buckets}"
            for num_buckets, hashes in hashes_by_bucket_count.items()
            if num_buckets > 1
        )
        return F.expr(f"CASE {cases} ELSE 1 END") if cases else None

    @cached_property
    def _commonest(self) -> list[Row]:
        fraction = min(
            1.0,
            max(
                _SAMPLE_BYTES / max(get_max_source_bytes(self._rows), 1),
                _MIN_SAMPLE_FRACTION,
            ),
        )
        hashes = self._rows.selectExpr(
            f"array({', '.join(self._key_hashes)}) AS hashes"
        )
        sample = hashes.sample(fraction, seed=0).select(F.posexplode("hashes"))
        frequent_keys = (
            sample.rollup("pos", "col")
            .count()
            .filter(f"count >= {_MIN_SAMPLE_OCCURRENCES}")
        )
        return frequent_keys.orderBy(F.desc("count")).take(
            MAX_SALTED_KEYS * len(self._key_hashes)
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, salting hot keys if needed.

    ``spread_by`` names the columns hashed into the salt; they should distinguish rows with the
    same key. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Detecting hot keys
    requires a scan of ``rows``, or of ``keys_like``, a DataFrame with the same keys that is
    cheaper to read. Pass a `HotKeys` instance to share that scan between joins.
    """
    if has_small_sources(rows) or fits_broadcast(table):
        return equi_join(rows, table, keys, how, match_nulls)

    if not isinstance(keys_like, HotKeys):
        keys_like = HotKeys(rows if keys_like is None else keys_like, keys)
    if (num_buckets := keys_like.salts(keys)) is None:
        return equi_join(rows, table, keys, how, match_nulls)

    salted = rows.withColumn("_salt", _part(spread_by, num_buckets))
    replicated = table.withColumn("_salt", _explode_salts(num_buckets))
    return equi_join(salted, replicated, [*keys, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def null_safe_semi_join(
    rows: DataFrame, wanted: DataFrame, *, spread_by: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``wanted`` on all columns of ``wanted``, using null-safe equality."""
    keys = wanted.columns
    return lookup(
        rows,
        wanted.distinct(),
        keys,
        spread_by=spread_by,
        how="left_semi",
        match_nulls=True,
    )


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    keys_like: DataFrame | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Left-join two DataFrames that may both have duplicate keys, using null-safe equality.

    A key with n rows on one side and m on the other produces n * m rows. This can overload a
    task whose input is too small for AQE to detect as skewed. Each such key is salted into a
    grid of blocks, so that every pair of rows is joined in exactly one block. The right side
    is read twice, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(right):
        left = _repartition_high_fanout_keys(left, right, keys, spread_by, block_rows)
        return equi_join(left, right, keys, "left", match_nulls=True)

    grids = _compute_salt_grids(
        left if keys_like is None else keys_like, right, keys, block_rows
    )

    def add_grid_dimensions(df: DataFrame) -> DataFrame:
        return equi_join(df, F.broadcast(grids), keys, "left", match_nulls=True).fillna(
            1, ["_rows", "_columns"]
        )

    left_blocks = add_grid_dimensions(left).select(
        "*",
        _part(spread_by, F.col("_rows")).alias("_row"),
        _explode_salts(F.col("_columns")).alias("_column"),
    )
    right_blocks = add_grid_dimensions(right).select(
        *map(quoted, right.columns),
        _explode_salts(F.col("_rows")).alias("_row"),
        _part(right.columns, F.col("_columns")).alias("_column"),
        F.lit(True).alias("_matched"),
    )
    salted_keys = [*keys, "_row", "_column"]
    joined = equi_join(left_blocks, right_blocks, salted_keys, "left", match_nulls=True)
    # A key with multiple grid columns always has matches, so drop its rows from empty blocks.
    return joined.filter("_matched OR _columns = 1").drop(
        "_rows", "_columns", "_row", "_column", "_matched"
    )


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys`` without salting, preserving the left side's key columns and column order."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def _repartition_high_fanout_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    threshold: int,
) -> DataFrame:
    """Repartition left rows with more than ``threshold`` matches in a broadcastable right side."""
    counts = right.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_matches"))
    high_fanout_keys = counts.filter(f"_matches > {threshold}").drop("_matches")
    if not (collected_keys := high_fanout_keys.toArrow()):
        return left
    high_fanout_keys = F.broadcast(
        left.sparkSession.createDataFrame(collected_keys, high_fanout_keys.schema)
    )
    high_fanout_rows = equi_join(
        left, high_fanout_keys, keys, "left_semi", match_nulls=True
    )
    repartitioned = high_fanout_rows.repartition(
        get_shuffle_parallelism(left), *map(quoted, spread_by)
    )
    return repartitioned.union(
        equi_join(left, high_fanout_keys, keys, "left_anti", match_nulls=True)
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Compute the salt grid dimensions for the keys with the largest join output."""
    key_columns = [quoted(key) for key in keys]
    max_buckets = _get_max_salt_buckets(left)
    grids = (
        left.selectExpr(*key_columns, "1 AS _left", "0 AS _right")
        .unionByName(right.selectExpr(*key_columns, "0 AS _left", "1 AS _right"))
        .groupBy(*key_columns)
        .agg(F.sum("_left").alias("_left"), F.sum("_right").alias("_right"))
        .filter(f"greatest(_left, _right) > {block_rows}")
        .orderBy(F.expr("(_left + 1D) * (_right + 1D)").desc())
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            *key_columns,
            f"int(least(_left DIV {block_rows} + 1, {max_buckets})) AS _rows",
            f"int(least(_right DIV {block_rows} + 1, {max_buckets})) AS _columns",
        )
    )
    # Collect once so that both sides see the same keys, even if there is a tie at the limit.
    return left.sparkSession.createDataFrame(grids.toArrow(), grids.schema)


def _get_max_salt_buckets(rows: DataFrame) -> int:
    return min(
        _SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(rows), _MAX_SALT_BUCKETS
    )


def _part(columns: Sequence[str], num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*map(quoted, columns)), num_buckets).cast("int")


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
