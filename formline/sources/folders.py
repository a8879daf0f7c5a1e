"""Minimal file system helpers for tables on any Hadoop-compatible storage."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Name prefixes of the entries in a Spark output directory, excluding partition directories.
_SPARK_OUTPUT_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    "_staging",
    ".spark-staging",
)


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._store = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._store.exists(self._handle)

    def is_file(self) -> bool:
        return self._store.isFile(self._handle)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching the glob `pattern`, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            status.getPath().getName()
            for status in self._store.listStatus(self._handle, glob_filter)
        )

    def address(self) -> str:
        """Return the fully qualified path, as it appears in Spark's file listings."""
        return self._store.makeQualified(self._handle).toString()

    def touch(self) -> None:
        """Create an empty marker file."""
        self._store.create(self._handle).close()

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._store.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, text: str) -> bool:
        """Write a small file atomically. If it already exists, leave it unchanged and return False.

        Safe for concurrent writers only on file systems where rename never overwrites a file, such as HDFS.
        """
        temp_dir = OwnedFolder(
            Location(self.spark, self._handle.getParent().toString())
        )
        temp_file = temp_dir / "draft"
        with closing(self._store.create(temp_file._handle)) as stream:
            stream.write(text.encode())
        is_published = not self.exists() and self._store.rename(
            temp_file._handle, self._handle
        )
        temp_dir.discard()
        return is_published


class OwnedFolder(Location):
    """A new, uniquely named directory. Only these can be deleted, and only by the run that created them."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")
        self._store.mkdirs(self._handle)

    def discard(self, marker: str | None = None) -> None:
        """Delete the directory, removing `marker` first so a partially deleted directory never looks complete."""
        if marker:
            self._store.delete((self / marker)._handle, False)
        self._store.delete(self._handle, True)
        self._store.cancelDeleteOnExit(self._handle)

    def discard_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._store.deleteOnExit(self._handle)


def overwrite_writer(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Return a writer that overwrites previous Spark output at `path`. Raise if the path contains anything else."""
    allowed_prefixes = (
        (*_SPARK_OUTPUT_PREFIXES, f"{partition_by}=")
        if partition_by
        else _SPARK_OUTPUT_PREFIXES
    )
    unexpected = [
        name
        for name in Location(df.sparkSession, path).names()
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not an earlier result: it holds {unexpected[0]}"
        )
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer
