"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from ladderflow.llm.arrays import (
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    padded,
    concat_ranges,
)

# Words are delimited by ASCII whitespace, expressed as both a regex and a per-byte lookup table.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_WHITE_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))

# Lookup table that excludes punctuation from words. Non-ASCII bytes are treated as letters.
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words starting at index ``first[i]``. ``hashes`` holds a 64-bit hash per word.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = NOT_WHITE_SPACE):
        data, text_offsets = get_bytes_and_offsets(padded(texts, after=" " * 8))
        is_word_byte = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        word_offsets = np.searchsorted(starts, text_offsets)
        self.first = word_offsets[:-1]
        self.counts = np.diff(word_offsets)
        self.hashes = _hash_bytes(data, starts, ends - starts)

        self._powers = np.cumprod(np.full(len(starts), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(
            self.hashes
            * np.cumprod(np.full(len(starts), _INVERSE_HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )

    def of_text(self, index: int) -> np.ndarray:
        """Return the word hashes of the text at ``index``."""
        return self.hashes[self.first[index] : self.first[index] + self.counts[index]]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every ``length``-word n-gram within a single text."""
        ngram_counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(ngram_counts)), ngram_counts), concat_ranges(
            self.first, ngram_counts
        )

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of each n-gram, in constant time per n-gram."""
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._powers[starts]
        )


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte chunks. At least seven bytes must follow the last range."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * _HASH_BASE
        )

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_chunks(
        np.repeat(starts[long_indices], tail_counts) + tail_offsets,
        np.repeat(lengths[long_indices], tail_counts) - tail_offsets,
    )
    hashes[long_indices] = mix64(
        hashes[long_indices]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes
