"""Store token ids in raw binary shards with constant-time lookup by ``doc_id``.

A store is a directory containing three types of file:

``shard-*.ids``
    Raw little-endian token ids, concatenated in ascending ``doc_id`` order.
``index-*.mph``
    A minimal perfect hash table for one hash partition: its pilots, followed by one ``SLOT_DTYPE``
    record per key. Each slot stores its key's fingerprint so that unknown keys can be rejected.
``manifest.json``
    The token id dtype and the list of files. It is written last and references only the output of
    successful tasks. Each attempt writes to a unique file name, so task failures and retries are safe.

Tasks write through PyArrow, so the directory must be on a filesystem supported by both PyArrow and Spark.
"""

import json
import uuid
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
    slice_batches,
)
from ladderflow.llm.corpus import (
    DOCUMENT_BYTES,
    estimate_partitions,
    select_unique_texts,
    workspace,
)
from ladderflow.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    compute_buckets,
    find_pilots,
    compute_slots,
)
from ladderflow.llm.tokens import (
    ENCODE_BYTES,
    END_ID,
    default_tokenizer_file,
    encoder_for,
)
from ladderflow.operators.ranges import RANGE_ID_COLUMN, compute_range_partitioning
from ladderflow.session import compute_num_partitions
from ladderflow.sources.files import SharedPath
from ladderflow.tasks import Batches, map_batches

SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<i4"), ("n_tokens", "<i4"), ("offset", "<i8")]
)

_MANIFEST_FILE = "manifest.json"
_ADDRESS_SCHEMA = "shard int, n_tokens int, offset bigint"
_TOKENS_PER_READ = 2**20


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store.

    ``shard_starts[i]`` is the global token offset of shard ``i``. Empty index partitions have no file.
    """

    location: str
    id_type: str
    shard_files: list[str | None]
    shard_starts: list[int]
    index_files: list[str | None]
    index_keys: list[int]

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open a fully written store. Does not require a Spark session."""
        with _open_input_file(location, _MANIFEST_FILE) as manifest:
            return cls(location, **json.load(manifest))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes three reads: pilot, slot and payload."""
        fingerprint = _compute_fingerprints(np.array([doc_id]))
        partition_id = int(
            _assign_index_partitions(fingerprint, len(self.index_files))[0]
        )
        if not (num_keys := self.index_keys[partition_id]):
            return None
        with _open_input_file(
            self.location, self.index_files[partition_id]
        ) as index_file:
            pilot = _read_array(
                index_file, PILOT_DTYPE, compute_buckets(fingerprint, num_keys)[0], 1
            )
            (slot,) = _read_array(
                index_file,
                SLOT_DTYPE,
                compute_slots(fingerprint, pilot, num_keys)[0],
                1,
                skip=_pilot_bytes(num_keys),
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open_input_file(
            self.location, self.shard_files[slot["shard"]]
        ) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), slot["offset"], slot["n_tokens"]
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return one row for each distinct ``doc_id`` in ``keys`` that exists in the store.

        ``start`` is the document's global token offset, ``n_tokens`` is its token count, and ``ids`` holds
        its token ids as little-endian unsigned 32-bit integers. Only keys and addresses are shuffled.
        """
        num_partitions = len(self.index_files)
        distinct_keys = keys.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        partitioned_keys = map_batches(
            distinct_keys,
            _add_index_partition,
            "doc_id bigint, part int",
            parts=num_partitions,
        ).repartitionById(num_partitions, "part")
        addresses = map_batches(
            partitioned_keys,
            _lookup_addresses,
            f"doc_id bigint, {_ADDRESS_SCHEMA}",
            store=self,
        )
        addresses_by_shard = addresses.repartitionById(
            len(self.shard_files), "shard"
        ).sortWithinPartitions("offset")
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(addresses_by_shard, _read_documents, schema, store=self)


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | None = None,
    *,
    end_id: int = END_ID,
    shard_bytes: int = 2**25,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the token ids and their index to a new ``location``.

    Each shard covers about ``shard_bytes`` of text, and documents are never split across shards. Null
    or empty texts are stored as just ``end_id``. Rows with a null id and extra columns are ignored,
    rows are deduplicated by id, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    output_path = SharedPath(spark, location)
    if output_path.exists():
        raise FileExistsError(location)
    location = str(output_path)

    with workspace(spark) as materialize:
        texts, doc_count = select_unique_texts(docs)
        num_shards, total_bytes = estimate_partitions(texts, shard_bytes)
        ranges = compute_range_partitioning(
            texts, ["doc_id"], num_shards, total=total_bytes, weight=DOCUMENT_BYTES
        )
        num_partitions = compute_num_partitions(spark, doc_count)
        write_results = map_batches(
            ranges.arrange(texts),
            _write_shard,
            f"doc_id bigint, part int, {_ADDRESS_SCHEMA}, file string",
            location=location,
            tokenizer_file=tokenizer_file,
            end_id=end_id,
            parts=num_partitions,
        )
        entries, _ = materialize(write_results)
        shard_stats = entries.groupBy("shard", "file").agg(F.sum("n_tokens"))
        shard_files, shard_token_counts = _collect_files_and_sizes(
            shard_stats, len(ranges.sizes)
        )
        partitioned_entries = entries.drop("file").repartitionById(
            num_partitions, "part"
        )
        index_stats = map_batches(
            partitioned_entries,
            _write_index,
            "part int, file string, keys bigint",
            location=location,
        )
        index_files, index_keys = _collect_files_and_sizes(index_stats, num_partitions)

    shard_starts = list(accumulate(shard_token_counts[:-1], initial=0))
    id_type = encoder_for(tokenizer_file).id_type.str
    store = TokenStore(
        location, id_type, shard_files, shard_starts, index_files, index_keys
    )
    manifest = {
        name: value for name, value in asdict(store).items() if name != "location"
    }
    SharedPath(spark, f"{location}/{_MANIFEST_FILE}").create_text(json.dumps(manifest))
    return store


def _collect_files_and_sizes(
    file_stats: DataFrame, num_partitions: int
) -> tuple[list[str | None], list[int]]:
    """Collect (partition id, file, size) rows, at most one per partition, into lists indexed by partition id."""
    files = [None] * num_partitions
    sizes = [0] * num_partitions
    for partition_id, file_name, size in file_stats.collect():
        files[partition_id], sizes[partition_id] = file_name, size
    return files, sizes


def _write_shard(
    batches: Batches, location: str, tokenizer_file: str, end_id: int, parts: int
) -> Batches:
    shard_id, batches = _peek_partition_value(batches, RANGE_ID_COLUMN)
    if shard_id is None:
        return
    file_name = f"shard-{shard_id:05d}-{uuid.uuid4().hex}.ids"
    tokens_written = 0
    with _open_output_stream(location, file_name) as output:
        for batch in slice_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder_for(tokenizer_file).encode(batch["text"], end_id)
            output.write(ids)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": _assign_index_partitions(
                        _compute_fingerprints(batch["doc_id"].to_numpy()), parts
                    ),
                    "shard": batch[RANGE_ID_COLUMN],
                    "n_tokens": np.diff(offsets).astype(np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "file": pa.repeat(file_name, batch.num_rows),
                }
            )
            tokens_written += len(ids)


def _write_index(batches: Batches, location: str) -> Batches:
    partition_id, batches = _peek_partition_value(batches, "part")
    if partition_id is None:
        return
    entries = pa.Table.from_batches(batches)
    fingerprints = _compute_fingerprints(entries["doc_id"].to_numpy())
    num_keys = entries.num_rows
    pilots = find_pilots(fingerprints)
    slot_indices = compute_slots(
        fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
    )
    slots = np.zeros(num_keys, SLOT_DTYPE)
    for field in SLOT_DTYPE.names:
        slots[field][slot_indices] = (
            fingerprints if field == "fingerprint" else entries[field].to_numpy()
        )
    file_name = f"index-{partition_id:05d}-{uuid.uuid4().hex}.mph"
    with _open_output_stream(location, file_name) as output:
        output.write(pilots.tobytes() + slots.tobytes())
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "file": [file_name],
            "keys": [num_keys],
        }
    )


def _add_index_partition(batches: Batches, parts: int) -> Batches:
    for batch in batches:
        yield batch.append_column(
            "part",
            pa.array(
                _assign_index_partitions(
                    _compute_fingerprints(batch["doc_id"].to_numpy()), parts
                )
            ),
        )


def _lookup_addresses(batches: Batches, store: TokenStore) -> Batches:
    partition_id, batches = _peek_partition_value(batches, "part")
    if partition_id is None or not (num_keys := store.index_keys[partition_id]):
        return
    with _open_input_file(
        store.location, store.index_files[partition_id]
    ) as index_file:
        pilots = _read_array(index_file, PILOT_DTYPE, 0, bucket_count(num_keys))
        slots = _read_array(
            index_file, SLOT_DTYPE, 0, num_keys, skip=_pilot_bytes(num_keys)
        )
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        fingerprints = _compute_fingerprints(doc_ids)
        candidate_slots = slots[
            compute_slots(
                fingerprints, pilots[compute_buckets(fingerprints, num_keys)], num_keys
            )
        ]
        is_match = candidate_slots["fingerprint"] == fingerprints
        yield pa.record_batch(
            {
                "doc_id": doc_ids[is_match],
                **{
                    name: candidate_slots[name][is_match]
                    for name in SLOT_DTYPE.names[1:]
                },
            }
        )


def _read_documents(batches: Batches, store: TokenStore) -> Batches:
    shard_id, batches = _peek_partition_value(batches, "shard")
    if shard_id is None:
        return
    with _open_input_file(store.location, store.shard_files[shard_id]) as shard_file:
        for batch in batches:
            starts, lengths = batch["offset"].to_numpy(), batch[
                "n_tokens"
            ].to_numpy().astype(np.int64)
            tokens_skipped = starts - lengths_to_offsets(lengths)[:-1]
            # Coalesce documents that are contiguous in the file into a single read.
            for start_row, end_row in pairwise(
                run_offsets(tokens_skipped, starts // _TOKENS_PER_READ)
            ):
                offsets = lengths_to_offsets(lengths[start_row:end_row])
                ids = _read_array(
                    shard_file, np.dtype(store.id_type), starts[start_row], offsets[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][start_row:end_row],
                        "start": store.shard_starts[shard_id]
                        + starts[start_row:end_row],
                        "n_tokens": lengths[start_row:end_row],
                        "ids": binary_array(ids.astype("<u4"), offsets),
                    }
                )


def _peek_partition_value(batches: Batches, column: str) -> tuple[int | None, Batches]:
    """Return the partition's constant value of ``column`` (None if it is empty) and all of its batches."""
    for first_batch in batches:
        return first_batch[column][0].as_py(), chain([first_batch], batches)
    return None, batches


def _compute_fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids to collision-free fingerprints, so lookups never return false positives."""
    return mix64(doc_ids)


def _assign_index_partitions(fingerprints: np.ndarray, parts: int) -> np.ndarray:
    return (fingerprints % np.uint64(parts)).astype(np.int32)


def _pilot_bytes(keys: int) -> int:
    return bucket_count(keys) * PILOT_DTYPE.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize),
        dtype,
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location)


def _open_input_file(location: str, file_name: str) -> pa.NativeFile:
    filesystem, directory = _resolve_filesystem(location)
    return filesystem.open_input_file(f"{directory}/{file_name}")


def _open_output_stream(location: str, file_name: str) -> pa.NativeFile:
    filesystem, directory = _resolve_filesystem(location)
    filesystem.create_dir(directory)
    return filesystem.open_output_stream(f"{directory}/{file_name}", compression=None)
