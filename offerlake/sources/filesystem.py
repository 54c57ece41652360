"""Hadoop file system operations that Spark's readers and writers don't expose. None of them deletes data."""

from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def is_reachable(cls, spark: SparkSession, path: str) -> bool:
        """Return whether the file system is reachable and ``path`` exists."""
        try:
            return cls(spark, path).exists()
        except (Py4JJavaError, PySparkException):
            return False

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def absolute(self) -> str:
        """Return the absolute path, without scheme or authority."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the sorted matches."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or []
        )

    def has_matches(self) -> bool:
        """Return whether this path has any matches when expanded as a glob."""
        return bool(self._system.globStatus(self._path))

    def resolved(self) -> tuple[str, str, str]:
        """Return the scheme, authority and path after resolving any mount table. The path must exist."""
        uri = self._system.resolvePath(self._system.makeQualified(self._path)).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must be on the same file system and must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Can't move {self.absolute()} to {target.absolute()}")

    def usage(self) -> tuple[int, int]:
        """Return the number of files at or under this path and their total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create(self, content: bytes = b"") -> None:
        """Write a small file; fail if it exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def content(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())
