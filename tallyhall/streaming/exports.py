"""Streaming ingestion of CSV exports. The store's file manifest ensures each is loaded once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhall.jobs.csv_intake import ExportStore
from tallyhall.sources.csv_files import CSV_FILES, ArchivedFiles, FolderFiles
from tallyhall.streaming.running import StreamingJob, Sink


def stream_csv_folder(
    spark: SparkSession, landing_dir: str, sink: Sink
) -> StreamingJob:
    """Ingest new CSV files from ``landing_dir``. Move files in only once they are fully written."""
    store = ExportStore(spark, sink.output_dir)
    trigger_stream = spark.readStream.text(landing_dir, pathGlobFilter=CSV_FILES)

    # The stream is only used to detect new files. Reading its rows would miss empty files and
    # prevent splitting large files that contain quoted newlines.
    def write_batch(_batch_df: DataFrame, _batch_id: int) -> None:
        store.load(FolderFiles.find(spark, landing_dir))

    return StreamingJob(sink.start(trigger_stream, write_batch), store.per_file)


def stream_csv_archive(files: DataFrame, sink: Sink) -> StreamingJob:
    """Ingest a stream that has one row per file, with the file's contents in ``csv_text``."""
    store = ExportStore(files.sparkSession, sink.output_dir)
    query = sink.start(
        files, lambda batch_df, _batch_id: store.load(ArchivedFiles(batch_df))
    )
    return StreamingJob(query, store.per_file)
