"""Detect and redact credentials in text using regex patterns and Shannon entropy."""

import heapq
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length, make_valid_utf8

from ladderflow.llm.corpus import select_unique_texts, deduplicate_by_key
from ladderflow.tasks import Batches, map_batches, distribute_library

Span = tuple[int, int]


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. Capture ``group`` is the value and needs at least ``min_length`` characters."""

    pattern: str
    group: int
    min_length: int


class CharacterClass(NamedTuple):
    """An alphabet for encoded keys, with the window size and entropy threshold (bits per character) to flag them."""

    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", 0, 18),
    "hex": SecretPattern(r"[0-9a-f]{16,}", 0, 16),
}
ENTROPY_KIND = "entropy"

# About 95% of random windows meet these thresholds, and a longer key spans many windows.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 24, 3.15),
    CharacterClass("A-Z0-9", 20, 3.5),
    CharacterClass("A-Za-z0-9+/_-", 24, 4.0),
)

# Known false positives: candidates matching these patterns may have high entropy but are not secrets.
ALLOW_LIST = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",  # UUIDs
    r"^([A-Z]?[a-z]{2,}+[0-9]{0,4}+|[/_+-][a-z]?[0-9]{1,4}+|[/_+-])++$",  # words, identifiers and paths
    r"^[A-Z_-]+$",  # uppercase words
    r"^[0-9_/+-]+$",  # numbers
    r"(?i)abcdefgh|01234567",  # sequential letters or digits
    r"(?i)example|placeholder|changeme",
)

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_SECRET_KINDS = (*SECRET_PATTERNS, ENTROPY_KIND)
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """Return each document's secrets as ``spans`` of ``kind``, ``start`` and exclusive ``end``, in code points.

    ``SECRET_PATTERNS`` matches are always reported in full, so an assignment span starts at its
    keyword, such as ``token``. Long runs of key characters are also scanned with a sliding window, once
    per character class, and high-entropy spans are reported unless the run matches an ``allow_list``
    pattern. Spans of different kinds may overlap. They are sorted by start, then by kind, in
    ``SECRET_PATTERNS`` order with entropy last. Null, empty or clean texts get an empty list, and long
    texts are scanned in full. Rows with a null id and extra columns are ignored, rows are deduplicated
    by id, and empty input returns no rows.
    """
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, `end`: bigint>>"
    )
    return map_batches(
        select_unique_texts(docs)[0],
        _scan_batches,
        schema,
        allow_list=tuple(allow_list),
    )


def redact_secrets(
    docs: DataFrame,
    allow_list: Sequence[str] = ALLOW_LIST,
    *,
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each detected secret with ``mask``, preserving all columns. Null texts stay null.

    For assignments, only the value is masked, leaving the keyword, operator and quotes intact.
    ``length_column`` names a character count column to recompute for redacted rows.
    """

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(
            texts, _find_spans_by_row(texts, allow_list, values_only=True)
        )
        return pa.array(
            [
                _redact_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in texts_with_spans
            ],
            texts.type,
        )

    distribute_library(docs.sparkSession)
    redacted_text = redact_or_null(make_valid_utf8("text"))
    updated_columns = {"text": coalesce(redacted_text, "text")}
    if length_column:
        updated_columns[length_column] = coalesce(length(redacted_text), length_column)
    return deduplicate_by_key(docs)[0].withColumns(updated_columns)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of a string, in constant time per step.

    Entropy is log2(n) - sum(c * log2(c)) / n over the character counts c, and each step updates only two counts.
    """
    entropy_terms = [count * math.log2(max(count, 1)) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for end, incoming_char in enumerate(text, 1):
        counts[incoming_char] += 1
        total += (
            entropy_terms[counts[incoming_char]]
            - entropy_terms[counts[incoming_char] - 1]
        )
        if end >= window:
            yield (entropy_terms[window] - total) / window
            outgoing_char = text[end - window]
            total -= (
                entropy_terms[counts[outgoing_char]]
                - entropy_terms[counts[outgoing_char] - 1]
            )
            counts[outgoing_char] -= 1


def _scan_batches(batches: Batches, allow_list: Sequence[str]) -> Batches:
    for batch in batches:
        spans = pa.array(_find_spans_by_row(batch["text"], allow_list), _SPANS_TYPE)
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _find_spans_by_row(
    texts: pa.Array, allow_list: Sequence[str], *, values_only: bool = False
) -> list[list[tuple[str, int, int]]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, rule in SECRET_PATTERNS.items():
        for row, match in _iter_matches(texts, rule.pattern):
            if len(match[rule.group]) >= rule.min_length:
                spans_by_row[row].append(
                    (kind, *match.span(rule.group if values_only else 0))
                )
    allow_patterns = [re.compile(pattern) for pattern in allow_list]
    for row, match in _iter_matches(texts, _CANDIDATE_PATTERN):
        if not any(pattern.search(match[0]) for pattern in allow_patterns):
            entropy_spans = _merge_spans(
                heapq.merge(
                    *(
                        _find_high_entropy_spans(match[0], *char_class)
                        for char_class in CHARACTER_CLASSES
                    )
                )
            )
            spans_by_row[row] += [
                (ENTROPY_KIND, match.start() + start, match.start() + end)
                for start, end in entropy_spans
            ]
    return [
        sorted(spans, key=lambda span: (span[1], _SECRET_KINDS.index(span[0])))
        for spans in spans_by_row
    ]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` for all leftmost, non-overlapping matches.

    Few texts match, so rows are prefiltered with Arrow's regex engine.
    """
    regex = re.compile(pattern, re.ASCII)
    has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


def _find_high_entropy_spans(
    candidate: str, alphabet: str, window: int, min_entropy: float
) -> Iterator[Span]:
    """Yield the high-entropy windows for one character class, in order.

    Spans are extended over adjacent parts of the run that are shorter than a window and so cannot be scored.
    """
    for run in re.finditer(f"[{alphabet}]{{{window},}}", candidate):
        span_end = run.start()
        for start, entropy in enumerate(window_entropies(run[0], window), run.start()):
            if entropy >= min_entropy:
                span_start = (
                    min(span_end, start) if start - span_end < window else start
                )
                span_end = (
                    run.end() if run.end() - start < 2 * window else start + window
                )
                yield span_start, span_end


def _merge_spans(sorted_spans: Iterable[Span]) -> list[Span]:
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _redact_spans(text: str, spans: Iterable[tuple[str, int, int]], mask: str) -> str:
    segments, position = [], 0
    for start, end in _merge_spans((start, end) for _, start, end in spans):
        segments.append(text[position:start])
        position = end
    return mask.join([*segments, text[position:]])
