"""Hadoop file system operations that Spark's readers and writers do not provide."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy(self)
        child._text, child._path = f"{self}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def url(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def absolute(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._fs.makeQualified(self._path).toUri().getPath()

    def modified_micros(self) -> int:
        """Return the modification time in microseconds since the Unix epoch."""
        return 1000 * self._fs.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def last(self, pattern: str) -> str | None:
        """Return the last entry name matching the glob, if any, without fetching the rest from the JVM."""
        entries = self._fs.globStatus(self._path.suffix(f"/{pattern}"))
        return entries[-1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._fs.rename(temp_path, self._path):
            return True
        self._fs.delete(temp_path, False)
        return False


class TemporaryFolder:
    """A new, uniquely named folder that is deleted by ``discard`` or on application exit."""

    def __init__(self, parent: SharedPath, label: str):
        self.path = parent / f"ladderlake-{label}-{uuid4().hex}"
        self._fs, self._own = self.path._fs, self.path._path
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def discard(self) -> None:
        self._fs.delete(self._own, True)
        self._fs.cancelDeleteOnExit(self._own)
