"""NumPy and Arrow helpers for vectorized processing of variable-length rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small enough for a task's temporary arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
SLICE_ROWS = 2048


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    _, offsets, data = (large_array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given element offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            row_count = int(min(max(rows_within_limit, 1), SLICE_ROWS))
            yield batch.slice(start, row_count)
            start += row_count


def padded(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Prepend ``before`` and append ``after`` to each text."""
    return pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")
