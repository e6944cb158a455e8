"""Versioned Parquet tables with idempotent writes that are safe to retry after an interruption.

Each write goes to a new subfolder, ``<kind>_<version>_<attempt>``, and is committed once Spark
writes its ``_SUCCESS`` marker. Readers ignore uncommitted folders, and a retry of a version
supersedes the earlier attempt. Nothing is overwritten or deleted.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhall.operators.groups import get_latest_per_key
from tallyhall.operators.joins import equi_join, null_safe_semi_join
from tallyhall.operators.reshaping import union_all
from tallyhall.operators.sizes import has_small_sources, get_max_source_bytes
from tallyhall.sources.folders import Folder

SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# A snapshot holds the full table; a digest holds the net changes of all batches since the last
# snapshot. Both include the batch with the same version and sort after it.
BATCH = "batch"
DIGEST = "digest"
SNAPSHOT = "snapshot"

_BUCKET_PREFIX = "bucket_of_"
_BUCKET_BYTES = 1 << 30
_MIN_BUCKETS = 8
_MAX_BUCKETS = 1 << 15

# Size limits for broadcasting lookup keys and for pushing them down to the snapshot scan.
_BROADCAST_KEY_BYTES = 64 << 20
_LISTED_KEY_BYTES = 32 << 10

_METADATA_COLUMNS = ("_removed", "_touched", "_version")
_WRITE_NAME_PATTERN = re.compile(rf"({BATCH}|{DIGEST}|{SNAPSHOT})_(-?\d+)_(\d+)")


class VersionedWrite(NamedTuple):
    version: int
    kind: str
    attempt: int

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.version}_{self.attempt}"


class VersionedFolder:
    """Tracks the versioned writes in a folder and which of them make up its current state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        return next((write.version for write in self._finished()), None)

    def exists(self) -> bool:
        return self.version is not None

    def has_reached(self, version: int) -> bool:
        """Return whether this version or a later one is committed, so a replay can be skipped."""
        current_version = self.version
        return current_version is not None and current_version >= version

    def newest_path(self) -> str:
        """Return the path of the latest committed write."""
        return self._path(self._live()[0])

    def content_glob(self) -> str:
        """Return a glob that matches exactly the subfolders of the current state."""
        return (
            f"{self.folder.path}/{{{','.join(write.name for write in self._live())}}}"
        )

    def obsolete_paths(self) -> list[str]:
        """Return the subfolders superseded by a snapshot or digest, which the owner can delete."""
        live_writes = self._live()
        cutoff_write = next(
            (write for write in live_writes if write.kind != BATCH), live_writes[-1]
        )
        older_writes = (
            write for write in self._writes() if write.version < cutoff_write.version
        )
        return [self._path(write) for write in older_writes if write not in live_writes]

    def _writes(self) -> list[VersionedWrite]:
        matches = filter(None, map(_WRITE_NAME_PATTERN.fullmatch, self.folder.names()))
        return sorted(
            (VersionedWrite(int(m[2]), m[1], int(m[3])) for m in matches), reverse=True
        )

    def _finished(self) -> Iterator[VersionedWrite]:
        """Yield the latest committed attempt of each write, newest first."""
        previous = None
        for write in self._writes():
            if write[:2] != previous and self.folder.has(
                f"{write.name}/{SUCCESS_MARKER}"
            ):
                previous = write[:2]
                yield write

    def _live(self) -> list[VersionedWrite]:
        """Return the latest snapshot and later writes not covered by a digest, newest first."""
        live_writes = []
        for write in self._finished():
            if write.kind == SNAPSHOT:
                return [*live_writes, write]
            if not live_writes or live_writes[-1].kind != DIGEST:
                live_writes.append(write)
        if not live_writes:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder.path}")
        return live_writes

    def _begin(self, kind: str, version: int | None) -> VersionedWrite:
        if version is None:
            current_version = self.version
            version = 0 if current_version is None else current_version + 1
        attempts = [
            write.attempt for write in self._writes() if write[:2] == (version, kind)
        ]
        return VersionedWrite(version, kind, max(attempts, default=0) + 1)

    def _finish(self, write: VersionedWrite) -> None:
        """Commit a write that spans multiple Spark outputs by creating its success marker."""
        self.folder.touch(f"{write.name}/{SUCCESS_MARKER}")

    def _path(self, write: VersionedWrite) -> str:
        return f"{self.folder.path}/{write.name}"


class StoredTable(VersionedFolder):
    """A table that supports full replacement and batch appends. A batch may add columns."""

    def __init__(self, spark: SparkSession, path: str, **write_options: object) -> None:
        super().__init__(spark, path)
        self._write_options = {_SUCCESS_MARKER_OPTION: True, **write_options}
        self._schemas: dict[VersionedWrite, StructType] = {}

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and read them back."""
        return self._scan([self._write(rows, SNAPSHOT, version)])

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append a batch and read it back. Replaying a version does not create duplicates."""
        return self._scan([self._write(rows, BATCH, version)])

    def read(self) -> DataFrame:
        return self._scan(self._live())

    def schema(self) -> StructType:
        """Return the schema of the latest write without listing the files of earlier ones."""
        return self._scan([next(self._finished())]).schema

    def compact(self, after_batches: int = 32) -> None:
        """Write a new snapshot once at least ``after_batches`` batches follow the last one."""
        if sum(write.kind == BATCH for write in self._live()) >= after_batches:
            self.replace(self.read(), self.version)

    def batch(self, version: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(
            [next(w for w in self._finished() if w[:2] == (version, BATCH))]
        )

    def batch_versions(self, after: int) -> list[int]:
        """Return the committed batch versions greater than ``after``, oldest first."""
        return sorted(
            w.version for w in self._finished() if w.kind == BATCH and w.version > after
        )

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> VersionedWrite:
        write = self._begin(kind, version)
        rows.write.options(**self._write_options).parquet(self._path(write))
        self._schemas = {write: rows.schema}
        return write

    def _scan(self, writes: Sequence[VersionedWrite]) -> DataFrame:
        """Read ``writes``, which must be ordered newest first, using the newest one's schema."""
        paths = [self._path(write) for write in writes]
        schema = (
            self._schemas.get(writes[0]) or self.spark.read.parquet(paths[0]).schema
        )
        self._schemas[writes[0]] = schema
        return self.spark.read.schema(schema).parquet(*paths)


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts by key.

    An upsert writes only the changed keys, and reads apply those changes to the latest
    snapshot. ``compact`` merges the changes once enough have accumulated.

    Snapshots are partitioned by a hash bucket of the first key, so key lookups scan only the
    matching buckets. Each bucket is sorted by ``sorted_by`` (default: the first key), so
    selective reads on that column can skip row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self._sorted_by = sorted_by

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        num_buckets = min(
            max(get_max_source_bytes(rows) // _BUCKET_BYTES, _MIN_BUCKETS), _MAX_BUCKETS
        )
        bucket_col = f"{_BUCKET_PREFIX}{num_buckets}"
        bucketed = (
            rows.withColumn(bucket_col, self._bucket(bucket_col))
            .hint("rebalance", bucket_col)
            .sortWithinPartitions(bucket_col, self._sorted_by or self.keys[0])
        )
        write = self._begin(SNAPSHOT, version)
        # Write an empty file to preserve the schema even if the snapshot has no rows.
        rows.limit(0).write.parquet(f"{self._path(write)}/{bucket_col}=0")
        writer = bucketed.write.options(**self._write_options).partitionBy(bucket_col)
        writer.parquet(self._path(write), mode="append")
        self._schemas = {write: bucketed.schema}
        return self._scan([write]).drop(bucket_col)

    def upsert(
        self, rows: DataFrame, version: int, cleared: DataFrame | None = None
    ) -> None:
        """Replace the stored rows of each key in ``rows``, and delete those of ``cleared`` keys."""
        changes = rows.withColumn("_removed", F.lit(False))
        if cleared is not None:
            tombstones = cleared.selectExpr(*self.keys, "true AS _removed")
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version_col = F.expr(f"{version}L").alias(
            "_version", metadata={"keys": self.keys}
        )
        self._write(changes.select("*", version_col), BATCH, version)

    def merge(
        self, rows: DataFrame, version: int, *, newest_by: Sequence[str], track: str
    ) -> None:
        """Upsert the latest row per key, unless the stored row is at least as recent.

        The old and new values of the ``track`` column are recorded for ``touched``.
        """
        incoming = get_latest_per_key(rows, self.keys, newest_by)
        existing = (
            self.read(among=rows.select(*self.keys)) if self.exists() else rows.limit(0)
        )
        ordering_sql = f"struct({', '.join(newest_by)})"
        existing_versions = existing.selectExpr(
            *self.keys, f"{ordering_sql} AS _held", f"{track} AS _old"
        )
        updates = equi_join(
            incoming, existing_versions, self.keys, "left", match_nulls=True
        ).filter(f"_held IS NULL OR {ordering_sql} > _held")
        touched_sql = (
            f"if(_held IS NULL, array({track}), array({track}, _old)) AS _touched"
        )
        self.upsert(updates.selectExpr("* EXCEPT (_held, _old)", touched_sql), version)

    def compact(self, after_batches: int = 32) -> None:
        """Compact the changes once at least ``after_batches`` batches follow the last compaction.

        Changes are merged into one digest without reading or rewriting the snapshot. The snapshot
        is rewritten only when rereading the changes for another ``after_batches`` batches would
        cost at least as much, so a large table with few changes is rarely rewritten.
        """
        live_writes = self._live()
        if sum(write.kind == BATCH for write in live_writes) < after_batches:
            return
        *newer_writes, base_write = live_writes
        if newer_writes and base_write.kind == SNAPSHOT:
            changes = self._scan(newer_writes)
            if get_max_source_bytes(changes) * after_batches < get_max_source_bytes(
                self._scan([base_write])
            ):
                self._write(self._newest(changes), DIGEST, self.version)
                return
        self.replace(self.read(), self.version)

    def touched(self, version: int, track: str) -> DataFrame:
        """Return the distinct old and new ``track`` values of the rows changed by a merge."""
        return (
            self.batch(version).selectExpr(f"explode(_touched) AS {track}").distinct()
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a null-safe semi join with ``among``."""
        live_writes = self._live()
        snapshot = (
            self._scan([live_writes.pop()])
            if live_writes[-1].kind == SNAPSHOT
            else None
        )
        if snapshot is not None:
            snapshot = self._part_of(snapshot, among)
        if not live_writes:
            return snapshot

        changes = self._scan(live_writes)
        is_key_filter = among is not None and set(among.columns) <= set(self.keys)
        if is_key_filter:
            changes = null_safe_semi_join(changes, among, spread_by=self.keys)
        latest_changes = self._newest(changes) if len(live_writes) > 1 else changes
        changed = latest_changes.filter("NOT _removed").drop(*_METADATA_COLUMNS)
        if among is not None and not is_key_filter:
            changed = null_safe_semi_join(changed, among, spread_by=self.keys)
        if snapshot is None:
            return changed
        unchanged = equi_join(
            snapshot,
            changes.select(*self.keys),
            self.keys,
            "left_anti",
            match_nulls=True,
        )
        return changed.unionByName(unchanged, allowMissingColumns=True)

    def _newest(self, changes: DataFrame) -> DataFrame:
        """Return each key's rows and tombstone from the latest batch that changed it."""
        key_window = Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
        return (
            changes.withColumn("_age", F.rank().over(key_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _part_of(self, snapshot: DataFrame, among: DataFrame | None) -> DataFrame:
        """Filter a snapshot by ``among``, shuffling it only for very large key sets."""
        bucket_cols = [
            name for name in snapshot.columns if name.startswith(_BUCKET_PREFIX)
        ]
        if among is None:
            return snapshot.drop(*bucket_cols)
        if has_small_sources(snapshot):
            return null_safe_semi_join(
                snapshot.drop(*bucket_cols), among, spread_by=self.keys
            )

        lookup_keys = among.distinct()
        can_prune_buckets = bucket_cols and self.keys[0] in among.columns
        row_bytes = F.octet_length(F.to_json(F.struct("*")))
        key_bytes = lookup_keys.groupBy(
            self._bucket(*bucket_cols) if can_prune_buckets else F.lit("all")
        )
        key_bytes = dict(key_bytes.agg(F.sum(row_bytes)).collect())
        if can_prune_buckets:
            snapshot = snapshot.filter(F.col(*bucket_cols).isin(list(key_bytes)))
        if sum(key_bytes.values()) > _BROADCAST_KEY_BYTES:
            return null_safe_semi_join(
                snapshot.drop(*bucket_cols), among, spread_by=self.keys
            )

        sort_col = self._sorted_by or self.keys[0]
        if sort_col in among.columns and sum(key_bytes.values()) <= _LISTED_KEY_BYTES:
            values = [
                value for (value,) in lookup_keys.select(sort_col).dropna().collect()
            ]
            snapshot = snapshot.filter(
                F.col(sort_col).isin(values) | F.isnull(sort_col)
            )
        matched = equi_join(
            snapshot, F.broadcast(lookup_keys), among.columns, "left_semi", True
        )
        return matched.drop(*bucket_cols)

    def _bucket(self, name: str) -> Column:
        """Build the hash bucket expression, taking the bucket count from the suffix of ``name``."""
        num_buckets = int(name.removeprefix(_BUCKET_PREFIX))
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), F.lit(num_buckets)
        ).cast("int")


class PartitionedTable(StoredTable):
    """A table partitioned by a column of path-safe strings, with per-partition replacement."""

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path)
        self.column = column

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        # Rebalance so that a small partition is written as one file and a large one is split.
        rebalanced = rows.hint("rebalance", self.column)
        path = self._path(self._begin(SNAPSHOT, version))
        rebalanced.write.options(**self._write_options).partitionBy(
            self.column
        ).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def replace_partition(self, value: str, rows: DataFrame) -> None:
        """Replace a single partition with ``rows``, which may be empty."""
        write = self._begin(BATCH, None)
        rows.drop(self.column).write.parquet(
            f"{self._path(write)}/{self.column}={value}"
        )
        self._finish(write)

    def partitions(self) -> dict[str, VersionedWrite]:
        """Map each partition value to the write that holds its current data."""
        prefix = f"{self.column}="
        return {
            name.removeprefix(prefix): write
            for write in reversed(self._live())
            for name in Folder(self.spark, self._path(write)).names()
            if name.startswith(prefix)
        }

    def read(self) -> DataFrame:
        paths_by_base: dict[str, list[str]] = {}
        for value, write in self.partitions().items():
            base_path = self._path(write)
            paths_by_base.setdefault(base_path, []).append(
                f"{base_path}/{self.column}={value}"
            )
        if not paths_by_base:
            raise FileNotFoundError(f"No rows have been stored in {self.folder.path}")
        return union_all(
            self._scan_partitions(*entry) for entry in paths_by_base.items()
        )

    def _scan_partitions(self, base_path: str, paths: Sequence[str]) -> DataFrame:
        # Use an explicit schema: partition type inference would read "007" as a number.
        schema = self.spark.read.parquet(paths[0]).schema.add(self.column, "string")
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )


def store(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Replace the table ``name`` under ``output_dir`` with ``rows`` and read them back."""
    return StoredTable(rows.sparkSession, f"{output_dir}/{name}").replace(rows)


def read_stored_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a stored table's current rows, detecting whether it is plain, keyed or partitioned."""
    path = f"{output_dir}/{name}"
    table = StoredTable(spark, path)
    for entry in Folder(spark, table.newest_path()).names():
        if entry.startswith(_BUCKET_PREFIX):
            return KeyedTable(spark, path, keys=[]).read()
        if "=" in entry:
            return PartitionedTable(spark, path, entry.partition("=")[0]).read()
    for field in table.schema():
        if field.name == "_version" and "keys" in field.metadata:
            return KeyedTable(spark, path, field.metadata["keys"]).read()
    return table.read()
