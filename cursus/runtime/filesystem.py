"""Metadata operations on any file system accessible to the Spark session."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.getFileStatus(self._path(path)).isDirectory()

    def children(self, folder: str) -> list[str]:
        """Return the sorted names of the entries directly under ``folder``."""
        statuses = self._files.listStatus(self._path(folder))
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        return self._files.rename(self._path(source), self._path(target))

    def remove(self, folder: str) -> None:
        """Delete recursively. Use only on intermediate folders named and written by this run."""
        self._files.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Like :meth:`remove`, but defer deletion until the application exits."""
        self._files.deleteOnExit(self._path(folder))
