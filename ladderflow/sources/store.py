"""A table store with atomic multi-table commits.

Plain Parquet folders can't be updated in place or safely replaced during a read. Instead, a job
writes new folders and then commits a small JSON manifest that lists the current folders of every
table. Readers use the latest commit, a job that fails before committing has no visible effect,
and nothing is ever overwritten or deleted.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ladderflow.schema import Schema, to_ddl
from ladderflow.session import write_and_count, create_small_dataframe
from ladderflow.sources.files import FILE_PATH, SharedPath

# Maps each of a table's folder paths to its row count.
Folders = dict[str, int]


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first, so this writer's changes were not applied."""


@dataclass(frozen=True)
class Snapshot:
    """The state of the store at one commit.

    ``tables`` lists each table's folders, ``appended`` lists the folders appended by this commit,
    and ``state`` holds arbitrary metadata persisted by the writing job.
    """

    version: int = 0
    tables: dict[str, Folders] = field(default_factory=dict)
    appended: dict[str, Folders] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)

    def folders(self, *tables: str) -> Folders:
        """Return the combined folders of the given tables."""
        return {
            path: row_count
            for table in tables
            for path, row_count in self.tables.get(table, {}).items()
        }

    def row_count(self, *tables: str) -> int:
        """Return the total row count of the given tables."""
        return sum(self.folders(*tables).values())

    def additions(self) -> "Snapshot":
        """Return a snapshot containing only the rows appended by this commit."""
        return Snapshot(self.version, self.appended, self.appended, self.state)

    def without(self, table: str) -> "Snapshot":
        """Return a copy of this snapshot in which the given table is empty."""
        return Snapshot(
            self.version, self.tables | {table: {}}, self.appended, self.state
        )

    def with_paths(self, transform: Callable[[str], str]) -> "Snapshot":
        """Return a copy of this snapshot with ``transform`` applied to every folder path."""

        def map_paths(tables: dict[str, Folders]) -> dict[str, Folders]:
            return {
                name: {
                    transform(path): row_count for path, row_count in folders.items()
                }
                for name, folders in tables.items()
            }

        return Snapshot(
            self.version, map_paths(self.tables), map_paths(self.appended), self.state
        )


class TableStore:
    """Named tables at one location, with one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(SharedPath(spark, location))

    def latest_version(self) -> int:
        """Return the latest commit version. Versions are contiguous, so binary search avoids a full listing."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda v: not self._commit_file(v + 1).exists(),
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at ``version`` (default: latest). Version 0 is the empty state before any commit."""
        version = self.latest_version() if version is None else version
        if not version:
            return Snapshot()
        stored_snapshot = Snapshot(**json.loads(self._commit_file(version).read_text()))
        return stored_snapshot.with_paths(
            lambda path: path if ":" in path else f"{self.location}/{path}"
        )

    def read(self, folders: Folders, schema: Schema | None = None) -> DataFrame:
        """Read the given Parquet folders. At least one folder is required if no ``schema`` is given."""
        if schema is None:
            return self.spark.read.parquet(*folders)
        if non_empty_paths := [
            path for path, row_count in folders.items() if row_count
        ]:
            return self.spark.read.schema(to_ddl(schema)).parquet(*non_empty_paths)
        return create_small_dataframe(self.spark, [], schema)

    def current(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.read(self.snapshot().folders(table), schema)

    def folders_holding(
        self, folders: Folders, schema: Schema, keys: DataFrame
    ) -> Folders:
        """Return the folders that contain a row matching ``keys``, joining on all columns of ``keys``."""
        if not any(folders.values()):
            return {}
        keys_with_file_df = self.read(folders, schema).selectExpr(
            *keys.columns, f"{FILE_PATH} AS file"
        )
        matched_files_df = (
            keys_with_file_df.join(keys, keys.columns, "left_semi")
            .select("file")
            .distinct()
        )
        segments_expr = "array_remove(split(file, '/'), '')"
        prefixes_expr = f"transform({segments_expr}, (_, depth) -> array_join(slice({segments_expr}, 1, depth + 1), '/'))"
        prefixes_df = matched_files_df.selectExpr(f"explode({prefixes_expr}) AS place")
        path_by_prefix = {
            "/".join(filter(None, path.split("/"))): path for path in folders
        }
        matched_rows = (
            prefixes_df.filter(col("place").isin(list(path_by_prefix)))
            .distinct()
            .collect()
        )
        return {
            path_by_prefix[row.place]: folders[path_by_prefix[row.place]]
            for row in matched_rows
        }

    def new_folder(self, table: str) -> str:
        """Return a unique path for a new data folder of the table."""
        return f"{self.location}/{table}/{uuid.uuid4().hex}"

    def write(
        self, table: str, rows: DataFrame, file_format: str = "parquet", **options: Any
    ) -> Folders:
        """Write rows to a new folder, which is not visible to readers until it is committed."""
        path = self.new_folder(table)
        return {
            path: write_and_count(
                rows, lambda df: df.write.save(path, file_format, **options)
            )
        }

    def commit(
        self,
        base_snapshot: Snapshot,
        *,
        append: Mapping[str, Folders] | None = None,
        replace: Mapping[str, Folders] | None = None,
        state: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Apply ``replace``, then ``append``, and update ``state`` in a single atomic commit."""
        tables = {**base_snapshot.tables, **(replace or {})}
        for table, new_folders in (append or {}).items():
            tables[table] = tables.get(table, {}) | new_folders
        snapshot = Snapshot(
            base_snapshot.version + 1,
            tables,
            dict(append or {}),
            {**base_snapshot.state, **(state or {})},
        )
        # Use relative paths for folders inside the store so that it can be moved or copied.
        relative_snapshot = snapshot.with_paths(
            lambda path: path.removeprefix(f"{self.location}/")
        )
        try:
            self._commit_file(snapshot.version).create_text(
                json.dumps(asdict(relative_snapshot), indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.location} changed after version {base_snapshot.version}"
            ) from error
        return snapshot

    def superseded_folders(self) -> list[str]:
        """List unreferenced folders left by earlier commits and failed jobs, for a retention policy to expire.

        Folders newer than the latest commit are excluded because they may belong to a running job.
        """
        latest_snapshot = self.snapshot()
        if not latest_snapshot.version:
            return []
        committed_at = self._commit_file(latest_snapshot.version).modified_at()
        table_folders = (
            SharedPath(self.spark, f"{self.location}/{table}")
            for table in latest_snapshot.tables
        )
        candidate_paths = {
            path
            for folder in table_folders
            for path in folder.entries(before=committed_at)
        }
        return sorted(
            candidate_paths - set(latest_snapshot.folders(*latest_snapshot.tables))
        )

    def _commit_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.location}/_commits/{version:010d}.json")
