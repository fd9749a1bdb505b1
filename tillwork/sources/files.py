"""File operations needed for publishing, on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        # PySpark has no file system API, so use Hadoop's FileSystem with the session's configuration.
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.getFileStatus(self._path).isFile()

    def fingerprint(self) -> str:
        """Return a fingerprint of the URI, modification time, file count and size, for change detection."""
        summary = self._files.getContentSummary(self._path)
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return (
            f"{self.uri} {modified_at} {summary.getFileCount()} {summary.getLength()}"
        )

    def holds(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory called ``name``."""
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by renaming a temporary file. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def make_temporary(self) -> str:
        """Create an empty subdirectory that is deleted when the Spark application exits."""
        temp_dir = self._child(f"tillwork-staged-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
