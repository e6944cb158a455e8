"""Binary file I/O for tasks, using a folder shared by all executors.

Each task attempt writes to a unique filename. A file is only valid once it is listed in a table
committed by Spark, so failed or retried attempts cannot corrupt the result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tallyhall.sources.folders import Folder


def require_empty_folder(spark: SparkSession, path: str) -> str:
    """Return the folder's full URI, raising ``FileExistsError`` if it is not empty."""
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty; choose a new folder.")
    return folder.uri


def new_part_filename(subfolder: str, suffix: str) -> str:
    return f"{subfolder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


@contextmanager
def create(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a file for writing with a temporary ``.open`` suffix, and rename it on success."""
    fs, path = FileSystem.from_uri(f"{folder_uri}/{name}")
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(
        f"{path}.open", compression=None, buffer_size=1 << 20
    ) as out:
        yield out
    fs.move(f"{path}.open", path)


def open_ranges(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at(length, offset)``."""
    fs, path = FileSystem.from_uri(f"{folder_uri}/{name}")
    return fs.open_input_file(path)
