"""Pseudo-random splits of exact sizes, without sorting or shuffling the full table.

Each row gets a hash of the seed and its key (``ticket``). The k lowest hashes form a uniform
sample of exactly k rows that does not depend on row order or partitioning. The k-th hash is
found by counting rows per hash prefix and ranking only the prefix that contains rank k. The
split is then a comparison against that constant cutoff.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhall.operators.columns import quoted
from tallyhall.operators.joins import equi_join

TRAIN, TEST = "train", "test"

# Three hex digits give 4,096 prefixes, so only about 1/4,096 of the rows are ranked per cutoff.
_PREFIX_DIGITS = 3


def stratified_split(
    df: DataFrame, keys: Sequence[str], label: str, test_fraction: float, seed: int
) -> Column:
    """Assign rows to ``train`` or ``test``, stratified by ``label``. Keys must be unique."""
    sampler = _StratifiedSampler(df, keys, seed, F.col(quoted(label)))
    test_counts = allocate_test_counts(sampler.sizes, test_fraction)
    cutoff = F.lit("")
    for (stratum, _), cutoff_hash in sampler.tickets_at(test_counts.items()).items():
        cutoff = F.when(
            F.col(quoted(label)).eqNullSafe(stratum), cutoff_hash
        ).otherwise(cutoff)
    return F.when(sampler.ticket <= cutoff, TEST).otherwise(TRAIN)


def assign_grouped_split(
    df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int
) -> Column:
    """Assign each distinct key to ``train`` or ``test``, keeping its rows in the same split."""
    sampler = _StratifiedSampler(
        df.select(*map(quoted, keys)).distinct(), keys, seed, F.lit(0)
    )
    cutoffs = sampler.tickets_at(
        allocate_test_counts(sampler.sizes, test_fraction).items()
    )
    return F.when(sampler.ticket <= max(cutoffs.values(), default=""), TEST).otherwise(
        TRAIN
    )


def assign_fold(
    df: DataFrame, keys: Sequence[str], num_folds: int, seed: int
) -> Column:
    """Assign each row a 1-based fold. Keys must be unique; fold sizes differ by at most one."""
    sampler = _StratifiedSampler(df, keys, seed, F.lit(0), purpose="fold")
    row_count = sum(sampler.sizes.values())
    fold_ends = [
        (0, math.ceil(Fraction(row_count * fold, num_folds)))
        for fold in range(1, num_folds)
    ]
    cutoffs = sampler.tickets_at(fold_ends)
    return sum(
        ((sampler.ticket > cutoffs.get(end, "")).cast("int") for end in fold_ends),
        F.lit(1),
    )


def allocate_test_counts(
    sizes: Mapping[Hashable, int], test_fraction: float
) -> dict[Hashable, int]:
    """Allocate the test row count, rounded up, across strata by the largest remainder method."""
    total = sum(sizes.values())
    test_total = math.ceil(Fraction(str(test_fraction)) * total)
    test_counts = {
        stratum: test_total * size // total for stratum, size in sizes.items()
    }
    by_remainder = sorted(
        sizes, key=lambda s: (-(test_total * sizes[s] % total), s is None, s)
    )
    for stratum in by_remainder[: test_total - sum(test_counts.values())]:
        test_counts[stratum] += 1
    return test_counts


class _StratifiedSampler:
    """Hash-based sampler exposing each row's hash (``ticket``) and the stratum ``sizes``."""

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        seed: int,
        stratum: Column,
        purpose: str = "split",
    ) -> None:
        # Length-prefix each key so that ("ab", "c") and ("a", "bc") do not collide.
        encoded_keys = (
            f"coalesce(length({key}) || ':' || {key}, '')" for key in map(quoted, keys)
        )
        self.ticket = F.expr(
            f"md5(concat_ws('|', '{purpose}', '{seed}', {', '.join(encoded_keys)}))"
        )
        self._tickets = df.select(stratum.alias("stratum"), self.ticket.alias("ticket"))
        self.sizes = dict(self._tickets.groupBy("stratum").count().collect())

    def tickets_at(
        self, ranks: Iterable[tuple[Hashable, int]]
    ) -> dict[tuple[Hashable, int], str]:
        """Return the hash at each (stratum, rank). Ranks are 1-based, so rank 0 is omitted."""
        target_ranks = [
            F.struct(F.lit(stratum), F.lit(rank)) for stratum, rank in set(ranks)
        ]
        if not target_ranks:
            return {}
        hashes = self._tickets.withColumn(
            "prefix", F.substring("ticket", 1, _PREFIX_DIGITS)
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("stratum").orderBy("prefix")
        )
        prefix_counts = (
            hashes.groupBy("stratum", "prefix")
            .count()
            .withColumn("through", cumulative_count)
        )
        # For each target rank, find the prefix that contains it and its position in that prefix.
        target_positions = (
            prefix_counts.select(
                "*", F.inline(F.array(*target_ranks)).alias("wanted_in", "rank")
            )
            .withColumn("place", F.expr("rank - (through - count)"))
            .filter("stratum <=> wanted_in AND place BETWEEN 1 AND count")
        )
        join_keys = ["stratum", "prefix"]
        candidates = equi_join(
            hashes, F.broadcast(target_positions), join_keys, "inner", match_nulls=True
        )
        position = F.row_number().over(
            Window.partitionBy("stratum", "rank").orderBy("ticket")
        )
        matches = candidates.withColumn("own_place", position).filter(
            "own_place = place"
        )
        return {(row.stratum, row.rank): row.ticket for row in matches.collect()}
