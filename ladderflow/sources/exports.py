"""Exports for external tools, published to fixed paths that hold exactly one copy of the data."""

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ladderflow.session import write_and_count
from ladderflow.sources.files import SharedPath

_TITLE_MARKER = "_title"
_SUPERSEDED = "_superseded"


class Export:
    """Named output folders at a location owned by the job that first wrote its ``title`` marker.

    New data is written to hidden staging paths and published only after all writes complete, so a
    failed job leaves the previous output intact. Replaced folders are moved to ``_superseded``,
    which Spark and Hadoop readers skip, for a retention policy to clean up.
    """

    def __init__(self, spark: SparkSession, location: str, title: str):
        self._spark = spark
        self._location = location
        self._drafts = {}
        marker_file = SharedPath(spark, f"{location}/{_TITLE_MARKER}")
        if not marker_file.exists() and not SharedPath(spark, location).entries():
            marker_file.create_text(title)
        if not marker_file.exists() or marker_file.read_text() != title:
            raise FileExistsError(
                f"{location} holds something else; the {title} needs a location of its own"
            )

    def path(self, name: str) -> str:
        """Return the published path of the named folder."""
        return f"{self._location}/{name}"

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> int:
        """Write rows to a hidden staging path for the named folder and return the row count."""
        staging_path = self._drafts[name] = SharedPath(
            self._spark, self.path(name)
        ).draft()
        return write_and_count(
            rows, lambda df: df.write.save(str(staging_path), file_format, **options)
        )

    def written(self, name: str) -> DataFrame:
        """Read the staged, unpublished Parquet data for the named folder."""
        return self._spark.read.parquet(f"{self._drafts[name]}/part-*")

    def publish(self) -> None:
        """Move all staged folders to their published paths, archiving the folders they replace."""
        archive_dir = f"{self._location}/{_SUPERSEDED}/{uuid.uuid4().hex}"
        while self._drafts:
            name, staging_path = self._drafts.popitem()
            target_path = SharedPath(self._spark, self.path(name))
            if target_path.exists():
                target_path.publish_as(SharedPath(self._spark, f"{archive_dir}/{name}"))
            staging_path.publish_as(target_path)


def is_export(spark: SparkSession, location: str) -> bool:
    """Return whether the location contains an :class:`Export`."""
    return SharedPath(spark, f"{location}/{_TITLE_MARKER}").exists()


def list_export_folders(
    spark: SparkSession, location: str, superseded: bool = False
) -> list[str]:
    """List an export's current folders, or its archived folders if ``superseded`` is set."""
    entries = SharedPath(
        spark, f"{location}/{_SUPERSEDED}" if superseded else location
    ).entries()
    return sorted(
        path for path in entries if not path.rpartition("/")[2].startswith("_")
    )
