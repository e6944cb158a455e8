"""Distribute the library to executors so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhall.sources.folders import Folder
from tallyhall.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "tallyhall-sources.zip"
_SHIP_LOCK = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source files to the executors, once per application.

    This is a no-op if the library was imported from an archive, as with ``--py-files``.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId not in _shipped_app_ids and _PACKAGE_DIR.is_dir():
            folder = Folder(spark, new_scratch_path(spark, "library"))
            folder.write(_ARCHIVE_NAME, _zip_sources())
            sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")
            _shipped_app_ids.add(sc.applicationId)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
