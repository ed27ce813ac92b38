"""Sequence packing that groups similar documents by sorting them along a space-filling curve."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
    slice_batches,
    concat_ranges,
)
from ladderflow.llm.corpus import select_unique_texts
from ladderflow.llm.hilbert import hilbert_index
from ladderflow.llm.tokens import (
    ENCODE_BYTES,
    END_ID,
    default_tokenizer_file,
    encoder_for,
)
from ladderflow.operators.ranges import compute_range_partitioning
from ladderflow.session import materialize
from ladderflow.tasks import Batches, map_batches

HASHED_FEATURES = 1024
CURVE_DIMENSIONS = 6
CURVE_BITS = 10

_SEGMENT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("doc_id", "start", "length", "doc_tokens", "offset")]
)
_SEGMENT_SQL_TYPE = (
    "struct<" + ", ".join(f"`{name}`: bigint" for name in _SEGMENT_DTYPE.names) + ">"
)

# Each range partition ends with a padded sequence, so a minimum size limits the padding overhead.
_MIN_SEQUENCES_PER_RANGE = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    sequence_length: int = 1024,
    end_id: int = END_ID,
    tokens_per_range: int = 2**23,
) -> DataFrame:
    """Concatenate documents in Hilbert curve order and split them into fixed-length sequences.

    Each document's tokens are hashed into a count vector and projected to a few dimensions, so
    documents with similar vocabulary get nearby Hilbert keys. Documents are sorted into range partitions
    balanced by token count. Ties are broken by ``doc_id``, which also spreads large groups of duplicates
    across partitions. Only the last sequence of each partition is padded, using ``end_id``.

    Returns one row per sequence: ``sequence_id`` (consecutive from 0), ``n_tokens`` excluding padding,
    ``input_ids`` as little-endian unsigned 32-bit integers, and the document segments in ``pieces``. A
    segment holds ``length`` tokens from position ``start`` of a document with ``doc_tokens`` tokens, and
    begins at ``offset`` in the sequence. Every document ends with ``end_id``; a null or empty text has
    only that token, and a long text spans multiple sequences. Rows with a null ID are dropped, extra
    columns are ignored, documents are deduplicated by ID, and empty input produces no sequences.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    texts_df, _ = select_unique_texts(docs)
    schema = "doc_id bigint, curve bigint, n_tokens bigint, ids binary"
    encoded_df = materialize(
        map_batches(
            texts_df, _encode, schema, tokenizer_file=tokenizer_file, end_id=end_id
        )
    )

    total_tokens = encoded_df.agg(F.sum("n_tokens")).first()[0] or 0
    target_parallelism = min(
        spark.sparkContext.defaultParallelism,
        total_tokens // (_MIN_SEQUENCES_PER_RANGE * sequence_length),
    )
    num_partitions = max(target_parallelism, math.ceil(total_tokens / tokens_per_range))
    partitioning = compute_range_partitioning(
        encoded_df,
        ["curve", "doc_id"],
        num_partitions,
        total=total_tokens,
        weight="n_tokens",
    )
    first_sequence_sql = partitioning.start(
        [
            math.ceil(token_count / sequence_length)
            for token_count in partitioning.weights
        ]
    )
    return map_batches(
        partitioning.arrange(encoded_df).selectExpr(
            "doc_id", "n_tokens", "ids", f"{first_sequence_sql} AS first_sequence"
        ),
        _pack_range,
        f"sequence_id bigint, n_tokens bigint, input_ids binary, pieces array<{_SEGMENT_SQL_TYPE}>",
        id_type=encoder_for(tokenizer_file).id_type,
        length=sequence_length,
        pad_id=end_id,
    )


def compute_hilbert_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token IDs and per-document offsets."""
    lengths = np.diff(offsets)
    feature_by_token = (
        mix64(np.arange(int(token_ids.max()) + 1)) % HASHED_FEATURES
    ).astype(np.int64)
    flat_indices = feature_by_token[token_ids]
    flat_indices += np.repeat(np.arange(len(lengths)) * HASHED_FEATURES, lengths)
    counts = np.bincount(
        flat_indices, minlength=len(lengths) * HASHED_FEATURES
    ).reshape(-1, HASHED_FEATURES)
    unit_vectors = np.sqrt(counts / lengths[:, None])
    signs = (
        mix64(np.arange(1, HASHED_FEATURES * CURVE_DIMENSIONS + 1)) >> 63
    ) * 2.0 - 1
    # A random-sign projection of a unit vector has variance 1; the logistic function makes it roughly uniform.
    coordinates = 1 / (
        1 + np.exp(-1.7 * unit_vectors @ signs.reshape(HASHED_FEATURES, -1))
    )
    return hilbert_index(
        (coordinates * (2**CURVE_BITS - 1)).astype(np.int64), CURVE_BITS
    )


def _encode(batches: Batches, tokenizer_file: str, end_id: int) -> Batches:
    for batch in slice_batches(batches, ENCODE_BYTES):
        token_ids, offsets = encoder_for(tokenizer_file).encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "curve": compute_hilbert_keys(token_ids, offsets),
                "n_tokens": np.diff(offsets),
                "ids": binary_array(token_ids, offsets),
            }
        )


def _pack_range(
    batches: Batches, id_type: np.dtype, length: int, pad_id: int
) -> Batches:
    """Pack one sorted range partition into sequences, carrying any incomplete sequence over to the next batch."""
    pending_segments = np.zeros(0, _SEGMENT_DTYPE)
    pending_ids = np.zeros(0, "<u4")
    next_sequence_id = None
    for batch in batches:
        if next_sequence_id is None:
            next_sequence_id = batch["first_sequence"][0].as_py()
        doc_spans = np.zeros(batch.num_rows, _SEGMENT_DTYPE)
        doc_spans["doc_id"] = batch["doc_id"].to_numpy()
        doc_spans["length"] = doc_spans["doc_tokens"] = batch["n_tokens"].to_numpy()
        segments, sequence_indices = _split_at_sequence_boundaries(
            np.concatenate([pending_segments, doc_spans]), length
        )
        token_ids = np.concatenate(
            [pending_ids, get_bytes_and_offsets(batch["ids"])[0].view(id_type)]
        )

        num_complete = len(token_ids) // length
        is_complete = sequence_indices < num_complete
        if num_complete:
            yield _build_sequence_batch(
                next_sequence_id + sequence_indices[is_complete],
                segments[is_complete],
                token_ids[: num_complete * length],
                length,
            )
        pending_segments = segments[~is_complete]
        pending_ids = token_ids[num_complete * length :]
        next_sequence_id = next_sequence_id + num_complete
    if len(pending_ids):
        padded_ids = np.pad(
            pending_ids, (0, length - len(pending_ids)), constant_values=pad_id
        )
        yield _build_sequence_batch(
            np.full(len(pending_segments), next_sequence_id),
            pending_segments,
            padded_ids,
            length,
        )


def _split_at_sequence_boundaries(
    spans: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split consecutive document spans at sequence boundaries; return the segments and their sequence indices."""
    offsets = lengths_to_offsets(spans["length"])
    first_sequence = offsets[:-1] // length
    segment_counts = (offsets[1:] - 1) // length - first_sequence + 1
    segments = np.repeat(spans, segment_counts)
    sequence_indices = concat_ranges(first_sequence, segment_counts)
    span_starts = np.repeat(offsets[:-1], segment_counts)
    span_ends = np.repeat(offsets[1:], segment_counts)
    segment_starts = np.maximum(span_starts, sequence_indices * length)
    segments["start"] += segment_starts - span_starts
    segments["length"] = (
        np.minimum(span_ends, (sequence_indices + 1) * length) - segment_starts
    )
    segments["offset"] = segment_starts - sequence_indices * length
    return segments, sequence_indices


def _build_sequence_batch(
    sequence_ids: np.ndarray, segments: np.ndarray, token_ids: np.ndarray, length: int
) -> pa.RecordBatch:
    offsets = run_offsets(sequence_ids)
    structs = pa.StructArray.from_arrays(
        [pa.array(segments[name]) for name in _SEGMENT_DTYPE.names],
        _SEGMENT_DTYPE.names,
    )
    return pa.record_batch(
        {
            "sequence_id": sequence_ids[offsets[:-1]],
            "n_tokens": np.add.reduceat(segments["length"], offsets[:-1]),
            "input_ids": binary_array(token_ids, np.arange(len(offsets)) * length),
            "pieces": list_array(structs, offsets),
        }
    )
