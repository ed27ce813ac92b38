"""Upsert tables that store the results of streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, row_number

from ladderflow.schema import Schema
from ladderflow.sources.store import Snapshot, TableStore

# Tombstone column: a row with this set to true deletes its key from the result.
WITHDRAWN = "is_withdrawn"

_CHANGES = "changes"
_MAX_FOLDERS = 16


class LiveTable(TableStore):
    """A keyed merge-on-read table. Upserts append the changed rows, and reads return the latest row per key."""

    def create_if_absent(self, layout: Schema, keys: Sequence[str]) -> None:
        """Create an empty table if it doesn't exist."""
        base = self.snapshot()
        if not base.version:
            self.commit(base, state={"layout": layout, "keys": list(keys)})

    def upsert(self, changes_df: DataFrame) -> None:
        """Upsert rows by key. This is idempotent because values are overwritten, not accumulated."""
        base = self.snapshot()
        versioned_df = changes_df.withColumn(
            "_version", lit(base.version + 1).cast("bigint")
        )
        snapshot = self.commit(
            base, append={_CHANGES: self.write(_CHANGES, versioned_df)}
        )
        if len(snapshot.folders(_CHANGES)) > _MAX_FOLDERS:
            self.commit(
                snapshot,
                replace={_CHANGES: self.write(_CHANGES, self._newest(snapshot))},
            )

    def rows(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        return self._newest(self.snapshot()).drop("_version", WITHDRAWN)

    def _newest(self, snapshot: Snapshot) -> DataFrame:
        schema = snapshot.state["layout"]
        folders = snapshot.folders(_CHANGES)
        df = self.read(folders, schema | {"_version": "bigint"})
        if len(folders) > 1:
            dedup_window = Window.partitionBy(*snapshot.state["keys"]).orderBy(
                desc("_version")
            )
            df = (
                df.withColumn("_age", row_number().over(dedup_window))
                .filter("_age = 1")
                .drop("_age")
            )
        return df.filter(f"NOT {WITHDRAWN}") if WITHDRAWN in schema else df
