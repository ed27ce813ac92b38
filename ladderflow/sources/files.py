"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# SQL expression for a row's source file path, URL-decoded to match the paths used in this module.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


class SharedPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def entries(self, before: float = math.inf) -> list[str]:
        """List the paths in the folder, optionally only those last modified before the given time.

        Returns an empty list if the folder doesn't exist.
        """
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return [
            status.getPath().toString()
            for status in statuses
            if status.getModificationTime() < before
        ]

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft(self) -> "SharedPath":
        """Return a unique staging path in the same folder, with a name that Spark readers skip."""
        return SharedPath(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )

    def publish_as(self, target: "SharedPath") -> None:
        """Rename this path to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(str(target))

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. Raise if it already exists."""
        staging_path = self.draft()
        stream = self._system.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.publish_as(self)


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder named ``prefix`` plus a random suffix, and delete it on exit."""
    temp_dir = SharedPath(spark, f"{prefix}-{uuid.uuid4().hex}")
    temp_dir._system.mkdirs(temp_dir._path)
    try:
        yield str(temp_dir)
    finally:
        temp_dir._system.delete(temp_dir._path, True)
