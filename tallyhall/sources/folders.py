"""List folders and create marker files through the session's Hadoop FileSystem."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object-store folder. Deletion is deliberately not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way across the cluster."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._as_path(f"{self.path}/{name}"))

    def touch(self, name: str) -> None:
        """Create an empty file and any missing parent folders."""
        self._files.createNewFile(self._as_path(f"{self.path}/{name}"))

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, creating any missing parent folders. Fails if the file exists."""
        stream = self._files.create(self._as_path(f"{self.path}/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
