"""Size checks for choosing between a simple plan and one optimized for large tables.

The checks read Spark's plan statistics, which come from file sizes, and do not trigger a job.
The limit is ``spark.sql.autoBroadcastJoinThreshold``, the size Spark assumes any task can hold.
Spark treats an unknown size as very large, and a threshold of -1 makes every table large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhall.sources.scratch import materialize

_SPLIT_BYTES = 128 << 20
_MIN_REPARTITION_BYTES = 512 << 10
_MAX_SKETCHING_TASKS = 20_000


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _get_broadcast_threshold(rows)


def get_max_source_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source table in the DataFrame's plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def has_small_sources(rows: DataFrame) -> bool:
    """Return whether every source is within the broadcast threshold, so skew can be ignored."""
    return get_max_source_bytes(rows) <= _get_broadcast_threshold(rows)


def reusable(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame for reuse, unless small sources make recomputing it cheaper."""
    return rows if has_small_sources(rows) else materialize(rows)


def get_shuffle_parallelism(rows: DataFrame) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def ensure_parallelism(
    rows: DataFrame, *partition_by: str, min_bytes: int = _MIN_REPARTITION_BYTES
) -> DataFrame:
    """Repartition a DataFrame across all cores if it has too few input splits to use them.

    Call this before operations that multiply rows or are expensive per row. A large DataFrame
    is returned unchanged, so the shuffle never exceeds one split per core.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    min_splits = num_cores / 2
    if (
        min_bytes <= get_max_source_bytes(rows) < min_splits * _SPLIT_BYTES
        and len(rows.inputFiles()) < min_splits
    ):
        return rows.repartition(
            num_cores, *(name for name in partition_by if name in rows.columns)
        )
    return rows


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count to limit how many sketches a reducer must merge per group."""
    return rows.coalesce(_MAX_SKETCHING_TASKS)


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
