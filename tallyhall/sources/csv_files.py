"""CSV export sources: files in a folder, or an archive table with one file per row."""

from __future__ import annotations

import re
from functools import cached_property
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhall.operators.joins import lookup
from tallyhall.operators.sizes import get_shuffle_parallelism, get_max_source_bytes
from tallyhall.sources.csv_records import (
    FILE_COLUMNS,
    parse_file_lines,
    parse_whole_files,
)
from tallyhall.sources.layouts import LINKS, PAYMENTS, SESSIONS
from tallyhall.sources.scratch import materialize
from tallyhall.sources.tables import EXPORT_FILES, has_table, read_table

CSV_FILES = "*.{csv,CSV,csv.gz,csv.bz2}"

# Files up to this size are read by a single task without a shuffle; larger files are split.
# Both code paths produce the same records.
MAX_WHOLE_FILE_BYTES = 16 << 20

_CHUNKS_PER_TASK = 16
_TYPICAL_LINE_BYTES = 200

# "file:///a" and "file:/a" are the same path, and Spark reports both forms.
_EMPTY_HOST_REPLACEMENT = (":///", ":/")

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class CsvFiles(Protocol):
    """A set of export files, ordered by ``file_id``."""

    def records(self) -> DataFrame:
        """Parse the files into records; see ``csv_records``."""

    def not_in(self, processed_df: DataFrame) -> CsvFiles:
        """Return the files not yet in ``processed_df``, a table with the ``FILE_COLUMNS``."""


def open_csv_files(spark: SparkSession, location: str) -> CsvFiles:
    """Open the folder's ``export_files`` table if it exists, otherwise its CSV files."""
    if has_table(spark, location, EXPORT_FILES):
        return ArchivedFiles(read_table(spark, location, EXPORT_FILES))
    return FolderFiles.find(spark, location)


class ArchivedFiles:
    """Files stored in a table with the ``FILE_COLUMNS`` and their full contents in ``csv_text``."""

    def __init__(self, archive_df: DataFrame) -> None:
        self._table = archive_df

    def records(self) -> DataFrame:
        return parse_whole_files(self._table)

    def not_in(self, processed_df: DataFrame) -> ArchivedFiles:
        return ArchivedFiles(
            self._table.join(processed_df.select("file_id"), "file_id", "left_anti")
        )


class FolderFiles:
    """Files on a file system, named by their paths and numbered in path order.

    ``paths_df`` lists those paths. If ``kind`` is omitted, it is inferred from each file's name.
    ``location`` is a path that covers all the files; Spark lists it faster than it checks each
    file individually.
    """

    def __init__(
        self,
        paths_df: DataFrame,
        *,
        location: str | None = None,
        kind: str | None = None,
        first_id: int = 1,
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ) -> None:
        self._names = paths_df
        self._location = location
        self._kind = kind
        self._first_id = first_id
        self._whole_file_bytes = whole_file_bytes

    @classmethod
    def find(cls, spark: SparkSession, location: str, **options) -> FolderFiles:
        """Find the CSV files at ``location``, which may be a single file, a folder or a glob."""
        # Readers return no rows for empty files, so take the paths from Spark's file index. They
        # are converted to a DataFrame without leaving the JVM.
        input_files = spark.read.text(
            location, pathGlobFilter=CSV_FILES
        )._jdf.inputFiles()
        paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            input_files
        )
        string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
        jvm_dataset = spark._jsparkSession.createDataset(paths, string_encoder)
        paths_df = DataFrame(jvm_dataset.toDF(), spark).select(
            _normalize_file_name("value")
        )
        return cls(paths_df, location=location, **options)

    def records(self) -> DataFrame:
        listing_df = materialize(self._listing())
        if listing_df.isEmpty():
            return parse_whole_files(listing_df.withColumn("csv_text", F.lit("")))

        size_flags_df = self._read("binaryFile").select(
            "file_name", self._is_large().alias("is_large")
        )
        files_df = materialize(listing_df.join(size_flags_df, "file_name", "left"))
        empty_files_df = files_df.filter("is_large IS NULL").selectExpr(
            *FILE_COLUMNS, "'' AS csv_text"
        )
        large_files_df = files_df.filter("is_large").select(*FILE_COLUMNS)

        small_files_df = self._read("text", wholetext=True).filter(~self._is_large())
        small_files_df = small_files_df.join(listing_df, "file_name").select(
            *FILE_COLUMNS, "value"
        )
        records_df = parse_whole_files(empty_files_df.union(small_files_df))
        if large_files_df.isEmpty():
            return records_df
        return records_df.union(
            parse_file_lines(self._lines_of(large_files_df), large_files_df)
        )

    def not_in(self, processed_df: DataFrame) -> FolderFiles:
        return FolderFiles(
            self._names.join(
                processed_df.select("file_name"), "file_name", "left_anti"
            ),
            kind=self._kind,
            first_id=processed_df.selectExpr("coalesce(max(file_id), 0) + 1").first()[
                0
            ],
            whole_file_bytes=self._whole_file_bytes,
        )

    def _listing(self) -> DataFrame:
        row_number = F.row_number().over(Window.orderBy("file_name")).cast("long")
        kind = (
            F.lit(self._kind) if self._kind else _infer_export_kind(F.col("file_name"))
        )
        return self._names.select(
            (row_number + self._first_id - 1).alias("file_id"),
            "file_name",
            kind.alias("export_kind"),
        )

    def _is_large(self) -> Column:
        """Flag files above the size threshold, and compressed files, which may expand to any size."""
        is_compressed = F.col("_metadata.file_name").rlike(r"\.(gz|bz2)$")
        return (F.col("_metadata.file_size") > self._whole_file_bytes) | is_compressed

    def _lines_of(self, large_files_df: DataFrame) -> DataFrame:
        text_df = self._read("text", lineSep="\n")
        # Hash partitioning only a few splits causes skew, so chunk them by estimated line count.
        num_chunks = _CHUNKS_PER_TASK * get_shuffle_parallelism(text_df)
        lines_per_chunk = max(
            get_max_source_bytes(text_df) // (num_chunks * _TYPICAL_LINE_BYTES), 1
        )
        # A split is always read from its start, so the IDs follow line order on every task attempt.
        lines_df = (
            text_df.filter(self._is_large())
            .selectExpr(
                "*", "_metadata.file_block_start", "monotonically_increasing_id() AS id"
            )
            .selectExpr(
                "file_name",
                f"struct(file_block_start, id DIV {lines_per_chunk} AS piece) AS split",
                "id AS line_no",
                "value AS line",
            )
        )
        file_ids_df = large_files_df.select("file_name", "file_id")
        return lookup(
            lines_df, file_ids_df, ["file_name"], spread_by=["split"], how="inner"
        ).drop("file_name")

    @cached_property
    def _paths(self) -> str | list[str]:
        return self._location or [literal_path(uri) for (uri,) in self._names.collect()]

    def _read(self, file_format: str, **options) -> DataFrame:
        files_df = self._names.sparkSession.read.load(
            self._paths, file_format, **options
        )
        return files_df.select("*", _normalize_file_name("_metadata.file_path"))


def literal_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark reads exactly that file."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))


def _normalize_file_name(path_col: str) -> Column:
    return F.replace(path_col, *map(F.lit, _EMPTY_HOST_REPLACEMENT)).alias("file_name")


def _infer_export_kind(path_col: Column) -> Column:
    """Infer the export kind from a name like ``payments_7.csv``, falling back to its first word."""
    basename = F.substring_index(path_col, "/", -1)
    kind_matches = (
        F.when(F.lower(basename).contains(kind), kind)
        for kind in (SESSIONS, LINKS, PAYMENTS)
    )
    return F.coalesce(*kind_matches, F.regexp_extract(basename, r"\pL+", 0))
