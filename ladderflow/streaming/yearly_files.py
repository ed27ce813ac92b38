"""Incrementally ingest yearly files into the clean dataset and retrain the random forest on it."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length
from pyspark.sql.streaming import StreamingQuery

from ladderflow.jobs.compaction import compact_if_needed
from ladderflow.models.forest import fit_forest
from ladderflow.models.registry import ModelRegistry
from ladderflow.operators.cleaning import deduplicate_observations
from ladderflow.operators.harmonize import HEADER_MAP, CsvFiles, HeaderMap
from ladderflow.operators.lookup import NARROW_ROW_BYTES, fits_broadcast
from ladderflow.schema import (
    TABLE_SCHEMAS,
    LINES,
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
    YEARLY_FILE_NAMES,
    to_ddl,
)
from ladderflow.session import caching, run_concurrently, create_small_dataframe
from ladderflow.sources.csv_files import add_line_numbers, stream_lines
from ladderflow.sources.files import SharedPath, literal_glob
from ladderflow.sources.store import Folders, Snapshot, TableStore
from ladderflow.sources.tables import is_parquet, stream_file_names
from ladderflow.streaming.queries import running, start_query

_POLL_SECONDS = 1

_OBSERVATIONS = "observations"
_REJECTED_FILES = "refused_files"
_REJECTED_FILES_SCHEMA = {"file_path": "string", "missing_columns": "string"}
_MERGED_PARTS = "merged_parts"
_MERGED_PARTS_SCHEMA = {"path": "string"}


class GrowingDataset(TableStore):
    """Table store for the cleaned, deduplicated observations of all merged files, plus the rejected files."""

    def observations(self) -> DataFrame:
        """Return the clean dataset."""
        return self.current(_OBSERVATIONS, OBSERVATION_SCHEMA)

    def refused_files(self) -> DataFrame:
        """Return the rejected files and the required columns they are missing."""
        return self.current(_REJECTED_FILES, _REJECTED_FILES_SCHEMA)

    def merge(self, files: CsvFiles, part_files: Sequence[tuple[str]] = ()) -> None:
        """Append the files' observations that aren't already stored. Merging the same files again is idempotent."""
        base = self.snapshot()
        newly_rejected_df = files.refused().join(
            self.refused_files(), "file_path", "left_anti"
        )
        write_tasks = {
            _OBSERVATIONS: partial(
                self._write_unseen, base, deduplicate_observations(files.harmonized())
            ),
            _REJECTED_FILES: partial(self.write, _REJECTED_FILES, newly_rejected_df),
            _MERGED_PARTS: partial(
                self.write,
                _MERGED_PARTS,
                create_small_dataframe(self.spark, part_files, _MERGED_PARTS_SCHEMA),
            ),
        }
        self.commit(
            base,
            append=dict(
                zip(write_tasks, run_concurrently(self.spark, *write_tasks.values()))
            ),
        )
        compact_if_needed(
            self,
            {
                _OBSERVATIONS: OBSERVATION_COLUMNS,
                _REJECTED_FILES: ["file_path"],
                _MERGED_PARTS: ["path"],
            },
        )

    def merge_deliveries(
        self, input_dir: str, paths_df: DataFrame, header_map: HeaderMap = HEADER_MAP
    ) -> None:
        """Merge every delivery in ``input_dir`` that contains a Parquet file listed in the ``path`` column.

        A delivery is a folder with part files at any depth, and one yearly file's lines may span any of
        them. The first part file seen therefore loads the whole delivery, and the rest are skipped later.
        """
        input_dir, merged_df = str(SharedPath(self.spark, input_dir)), self.current(
            _MERGED_PARTS, _MERGED_PARTS_SCHEMA
        )
        new_paths = paths_df.join(merged_df, "path", "left_anti").collect()
        if delivery_dirs := {
            _get_delivery_folder(path, input_dir) for (path,) in new_paths
        }:
            listing_df = self.spark.read.load(
                list(map(literal_glob, delivery_dirs)),
                "binaryFile",
                recursiveFileLookup=True,
            )
            part_files = listing_df.select("path").subtract(merged_df).collect()
            lines_df = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[LINES])).parquet(
                *(literal_glob(part.path) for part in part_files)
            )
            self.merge(CsvFiles.yearly(lines_df, header_map), part_files)

    def _write_unseen(self, base: Snapshot, incoming_df: DataFrame) -> Folders:
        existing_df = self.read(base.folders(_OBSERVATIONS), OBSERVATION_SCHEMA)
        with caching() as cache:
            if not fits_broadcast(base.row_count(_OBSERVATIONS)):
                (size_bytes,) = (
                    cache(incoming_df)
                    .agg(F.sum(octet_length("country") + NARROW_ROW_BYTES))
                    .first()
                )
                # Prefilter the large dataset with a broadcast semi join on a small batch to avoid shuffling it.
                if fits_broadcast(size_bytes or 0, row_bytes=1):
                    existing_df = existing_df.join(
                        broadcast(incoming_df), list(OBSERVATION_COLUMNS), "left_semi"
                    )
            return self.write(
                _OBSERVATIONS,
                incoming_df.join(existing_df, list(OBSERVATION_COLUMNS), "left_anti"),
            )


def start_yearly_files_stream(
    input_dir: str,
    dataset: GrowingDataset,
    every: str | None = None,
    header_map: HeaderMap = HEADER_MAP,
) -> StreamingQuery:
    """Start merging new files from ``input_dir`` into the dataset, reading each file once.

    Files must appear atomically, for example by being moved into the directory. A directory named
    ``*.parquet`` instead receives tables of lines as atomically added subfolders, each with complete files.
    """
    spark = dataset.spark
    checkpoint_location = f"{dataset.location}/_progress"
    if is_parquet(input_dir):
        paths_df = stream_file_names(spark, input_dir)
        return start_query(
            paths_df,
            lambda batch_df, _: dataset.merge_deliveries(
                input_dir, batch_df, header_map
            ),
            checkpoint_location,
            every,
        )

    def merge_batch(lines_df: DataFrame, _batch_id: int) -> None:
        dataset.merge(CsvFiles.yearly(add_line_numbers(lines_df), header_map))

    return start_query(
        stream_lines(spark, input_dir, YEARLY_FILE_NAMES),
        merge_batch,
        checkpoint_location,
        every,
    )


def retrain_on_new_files(
    input_dir: str,
    dataset: GrowingDataset,
    registry: ModelRegistry,
    every: str | None = None,
) -> None:
    """Ingest new files, and train and save a new forest whenever ingestion catches up and the dataset has grown.

    Training runs on the caller's thread, so ingestion continues in the background. Without ``every``,
    this returns after catching up once. A consumer that scores with ``LatestModel(registry)`` picks
    up the new model in its next micro-batch.
    """
    with running(start_yearly_files_stream(input_dir, dataset, every)) as query:
        is_terminated = False
        while not is_terminated:
            is_terminated = query.awaitTermination(_POLL_SECONDS)
            query.processAllAvailable()
            snapshot = dataset.snapshot()
            if (row_count := snapshot.row_count(_OBSERVATIONS)) > registry.train_rows():
                observations_df = dataset.read(
                    snapshot.folders(_OBSERVATIONS), OBSERVATION_SCHEMA
                )
                registry.save(fit_forest(observations_df, row_count), row_count)


def _get_delivery_folder(part_path: str, input_dir: str) -> str:
    """Return the top-level subfolder of ``input_dir`` containing a part file, or ``input_dir`` if there is none."""
    subfolder, _, remainder = part_path[len(input_dir) + 1 :].partition("/")
    return f"{input_dir}/{subfolder}" if remainder else input_dir
