"""Helpers for starting streaming jobs and replaying stored tables as streams."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhall.operators.sizes import get_shuffle_parallelism, get_max_source_bytes
from tallyhall.session import temporary_settings
from tallyhall.sources.stored import StoredTable

_ROCKSDB_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()
_SOURCE_FILE_COLUMN = "_source_file"
_CHUNK_BYTES = 2 << 20
_STATE_PARTITION_BYTES = 32 << 20


class Sink(NamedTuple):
    """Output, checkpoint and trigger settings for a streaming job.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the job processes the
    available data and stops. Restarting with the same ``output_dir`` resumes from the checkpoint.
    ``partitions`` is the number of state partitions, which Spark fixes on the first run; it
    defaults to the number of shuffle partitions.
    """

    output_dir: str
    every: str | None = None
    partitions: int | None = None

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def start(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, int], object],
        output_mode: str = "append",
        state_on_disk: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` per batch. Interrupted batches are replayed.

        Set ``state_on_disk`` to use RocksDB when state grows with the data and may exceed memory.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.path("progress"))
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        settings = dict(_ROCKSDB_STATE_OPTIONS) if state_on_disk else {}
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A streaming query copies the session configuration when it starts.
        with _QUERY_START_LOCK, temporary_settings(stream.sparkSession, settings):
            return writer.start()


class StreamingJob(NamedTuple):
    """A started streaming query. ``read`` returns its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.read()


def replay_as_stream(
    spark: SparkSession, table_path: str, landing_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of micro-batches for a backfill.

    Each new source file is staged once as smaller chunks in ``landing_dir``, and the stream reads
    only the staged files. This allows files to be added to the table between runs.
    """
    source_df = spark.read.parquet(table_path)
    rows = source_df.withColumn(_SOURCE_FILE_COLUMN, source_df["_metadata.file_path"])
    landing_table = StoredTable(spark, landing_dir)
    if landing_table.exists():
        new_files = rows.select(_SOURCE_FILE_COLUMN).subtract(
            landing_table.read().select(_SOURCE_FILE_COLUMN)
        )
        rows = rows.filter(
            rows[_SOURCE_FILE_COLUMN].isin([path for (path,) in new_files.collect()])
        )
    if (row_count := rows.count()) or not landing_table.exists():
        chunks_per_batch = min(
            get_max_source_bytes(source_df) // _CHUNK_BYTES + 1,
            spark.sparkContext.defaultParallelism,
        )
        rows_per_chunk = math.ceil(row_count / (num_batches * chunks_per_batch))
        StoredTable(spark, landing_dir, maxRecordsPerFile=rows_per_chunk).append(rows)

    files_per_batch = math.ceil(
        len(landing_table.batch(landing_table.version).inputFiles()) / num_batches
    )
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_table.content_glob())


def estimate_state_partitions(df: DataFrame) -> int:
    """Estimate the number of partitions needed to hold all of ``df`` in streaming state.

    Uses at least one per core, capped at the shuffle parallelism.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, get_max_source_bytes(df) // _STATE_PARTITION_BYTES),
        get_shuffle_parallelism(df),
    )
