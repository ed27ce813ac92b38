"""Encode batches of text to token ids using a ``tokenizers`` vocabulary file.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex. It never merges across those
boundaries, or between two bytes that are not adjacent in any token. Texts can therefore be split
into fragments at these positions, with each distinct fragment encoded once and the ids reassembled.
The result is identical to encoding the full text, but several times faster.
"""

import json
import os
import string
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ladderflow.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from ladderflow.tasks import kept_between_tasks

END_ID = 0

# Larger batches contain more duplicate fragments, which are encoded only once.
ENCODE_BYTES = 2**20
REMEMBERED_FRAGMENTS = 400_000
_LONGEST_REMEMBERED = 64

_BEFORE_PAIR, _WITHIN_PAIR = 1, 2
_WHITE_SPACE = [chr(code).encode() for code in range(0x3001) if chr(code).isspace()]
_WHITE_SPACE_STARTS = bytes(character[0] for character in _WHITE_SPACE)
_WHITE_SPACE_ENDS = bytes(character[-1] for character in _WHITE_SPACE)
# Multi-letter contractions that the pre-tokenizer regex matches as a single unit.
_CONTRACTIONS = ("'ll", "'re", "'ve")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@kept_between_tasks
def encoder_for(tokenizer_file: str) -> "Encoder":
    """Return this process's cached encoder for ``tokenizer_file``, which must exist at that path on every node."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(Tokenizer.from_file(tokenizer_file))


class Encoder:
    """Encodes texts without truncation or adding special tokens. ``id_type`` is the narrowest dtype that fits an id."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.id_type = np.dtype("<u2" if len(self._token_bytes) <= 2**16 else "<u4")

        config = json.loads(tokenizer.to_str())
        self._by_fragments = _is_plain_byte_level_bpe(config)
        self._cut_rules = (
            _cut_rules(vocabulary, config["added_tokens"])
            if self._by_fragments
            else None
        )
        self._known: dict[bytes, bytes] = {}
        if self._by_fragments:
            # Disable the library's word cache: it duplicates our fragment cache and outlives its tokenizer.
            tokenizer.model._resize_cache(0)

    def encode(
        self, texts: pa.Array, end_id: int = END_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        ids, offsets = (
            self._encode_fragments(texts)
            if self._by_fragments
            else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(np.array(list(map(len, ids))))

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(texts)
        split_offsets = self._sure_splits(data, text_offsets)
        fragments = binary_array(data, split_offsets).dictionary_encode()
        encoded = self._ids_of(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        id_bytes, offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(fragments.indices)
        )
        return (
            id_bytes.view(self.id_type),
            offsets[np.searchsorted(split_offsets, text_offsets)]
            // self.id_type.itemsize,
        )

    def _sure_splits(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets that are guaranteed token boundaries, regardless of context."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        split_flags = self._cut_rules.take(
            np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=1)
        )
        split_flags[is_boundary[1:-1]] = 0
        is_boundary[:-2] |= split_flags & _BEFORE_PAIR > 0
        is_boundary[1:-1] |= split_flags & _WITHIN_PAIR > 0
        return np.flatnonzero(is_boundary)

    def _ids_of(self, fragments: list[bytes]) -> list[bytes]:
        """Return each fragment's token ids as bytes, calling the tokenizer only for cache misses."""
        if len(self._known) > REMEMBERED_FRAGMENTS:
            # Frequent fragments tend to be cached early, so evict the newest entries first.
            for _ in range(len(self._known) - REMEMBERED_FRAGMENTS):
                self._known.popitem()
        fragment_ids = list(map(self._known.get, fragments))
        cache_misses = [index for index, ids in enumerate(fragment_ids) if ids is None]
        for start in range(0, len(cache_misses), 1024):
            batch_indices = cache_misses[start : start + 1024]
            for index, ids in zip(
                batch_indices,
                self._encode_each([fragments[index] for index in batch_indices]),
            ):
                fragment_ids[index] = ids
                if len(fragments[index]) <= _LONGEST_REMEMBERED:
                    self._known[fragments[index]] = ids
        return fragment_ids

    def _encode_each(self, fragments: list[bytes]) -> list[bytes]:
        """Encode fragments in one call, then split the ids by fragment using each token's byte length."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(map(bytes.decode, fragments))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, self.id_type)
        fragment_offsets = lengths_to_offsets(np.array(list(map(len, fragments))))
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), fragment_offsets
        )
        return binary_array(ids, offsets).to_numpy(zero_copy_only=False).tolist()


def _cut_rules(vocabulary: Iterable[str], added_tokens: list[dict]) -> np.ndarray:
    """Build a lookup table of flags marking whether text can be split before or within each byte pair."""

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values))

    # The vocabulary represents printable bytes as themselves and maps the rest to code points from U+0100.
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = (byte for byte in range(256) if byte not in printable)
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(code): byte for code, byte in enumerate(non_printable, 256)
    }
    mergeable = np.zeros((256, 256), bool)
    for first, second in {
        pair for token in (*vocabulary, *_CONTRACTIONS) for pair in pairwise(token)
    }:
        mergeable[char_to_byte[first], char_to_byte[second]] = True

    # Added tokens are extracted before pre-tokenization, so the regex treats their start as the end of the text.
    is_word_start = ~byte_mask(
        _WHITE_SPACE_STARTS
        + b"".join(token["content"].encode()[:1] for token in added_tokens)
    )
    can_split_before = is_word_start & ~byte_mask(b"'" + bytes(range(0x80, 0xC0)))
    can_split_after = ~byte_mask(b"'" + _WHITE_SPACE_ENDS)
    whitespace_before_word = np.outer(
        byte_mask(string.whitespace.encode()), is_word_start
    )
    can_split_within = np.outer(can_split_after, can_split_before) & ~mergeable
    # The last whitespace character before a word starts a fragment, but only a space stays attached to the word.
    can_split_within |= whitespace_before_word & ~byte_mask(b" ")[:, None]
    return (
        (_BEFORE_PAIR * whitespace_before_word + _WITHIN_PAIR * can_split_within)
        .astype(np.uint8)
        .ravel()
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is standard byte-level BPE whose added tokens are plain ASCII words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            not (token["lstrip"] or token["rstrip"] or token["single_word"])
            and all("!" <= character <= "~" for character in token["content"])
            for token in config["added_tokens"]
        )
    )
