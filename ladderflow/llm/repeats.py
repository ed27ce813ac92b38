"""Exact substring deduplication across documents, using seed-and-extend matching.

Winnowing (Schleimer et al., 2003) selects the word n-gram with the minimum hash in each window as
its anchor. Identical windows select identical anchors, so every repeated passage contains one, yet
only about one word in eighteen starts an anchor. The context of an anchor occurrence is the union
of the windows that select it.

Each occurrence is joined only to the anchor's first occurrence in the corpus, avoiding an all-pairs
join, and the match is extended word by word in both directions. Windows left uncovered may still
be duplicated among later occurrences, so a second pass matches them on the hash of the full window.
"""

import re
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, struct

from ladderflow.functions.literals import sql_string
from ladderflow.llm.arrays import list_array, run_offsets, slice_batches
from ladderflow.llm.corpus import ID_ROW_BYTES, select_unique_texts, workspace
from ladderflow.llm.words import WORD_PATTERN, TokenizedTexts
from ladderflow.operators.frames import (
    add_pushdown_barrier,
    with_derived_columns,
    aliased_columns,
)
from ladderflow.operators.lookup import join_lookup, join_salted
from ladderflow.session import materialize_with_count
from ladderflow.tasks import Batches, map_batches

_OCCURRENCE_SCHEMA = "anchor bigint, doc_id bigint, leads boolean, before int, length int, starts array<int>"
_ROWS_PER_SALT_BUCKET = 1024


def find_repeats(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Return maximal repeated passages as ``doc_id``, zero-based ``start_word`` and exclusive ``end_word``.

    A word is repeated if it falls in a window of ``min_words`` words that also occurs in a document
    with a smaller id. Words are split on ASCII whitespace and compared without normalization. Repeats
    within a single document are ignored. Null or empty texts and those shorter than ``min_words`` have
    no repeats, and long texts are searched in full. Rows with a null id and extra columns are ignored,
    rows are deduplicated by id, and empty input returns no rows.
    """
    return _find_repeats(select_unique_texts(docs)[0], min_words, anchor_words)[0]


def remove_repeats(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove the passages found by :func:`find_repeats` from each document's ``text``.

    ``n_words`` is the original word count and ``n_removed`` is the number of words removed. Each passage
    is removed with its trailing whitespace, and other formatting is preserved. Null texts become empty.
    """
    texts, _ = select_unique_texts(docs)
    repeats, repeat_count = _find_repeats(texts, min_words, anchor_words)
    spans_by_doc = repeats.groupBy("doc_id").agg(
        expr("sort_array(collect_list(array(start_word, end_word))) AS cuts")
    )
    texts_with_spans = join_lookup(
        texts,
        spans_by_doc,
        ["doc_id"],
        lookup_rows=repeat_count,
        row_bytes=2 * ID_ROW_BYTES,
        spread_by="doc_id",
        how="left",
    )
    return map_batches(
        texts_with_spans,
        _remove_spans,
        "doc_id bigint, text string, n_words bigint, n_removed bigint",
    )


def _find_repeats(
    texts: DataFrame, window: int, anchor_words: int
) -> tuple[DataFrame, int]:
    with workspace(texts.sparkSession) as materialize:
        winnowed = map_batches(
            texts,
            _winnow,
            _OCCURRENCE_SCHEMA,
            window=window,
            anchor_words=min(anchor_words, window),
        )
        occurrences, _ = materialize(winnowed)
        contexts, _ = materialize(
            _with_context_words(_find_shared_anchors(occurrences), texts)
        )
        matches, _ = materialize(_extend_matches(contexts, window))

        valid_matches = matches.filter(
            f"doc_id > source AND match_end - match_start >= {window}"
        )
        extended_matches = valid_matches.select(
            "doc_id", "starts", "match_start", "match_end"
        )
        all_matches = extended_matches.unionByName(
            _match_unresolved_windows(matches, window)
        )
        spans = all_matches.selectExpr("*", "explode(starts) AS start").selectExpr(
            "doc_id",
            "start + match_start AS start_word",
            "start + match_end AS end_word",
        )
        return materialize_with_count(_merge_spans(spans))


def _winnow(batches: Batches, window: int, anchor_words: int) -> Batches:
    """Select anchors by winnowing and emit one row per distinct context in each document.

    A context has ``length`` words, of which ``before`` precede the anchor, and occurs at each word
    offset in ``starts``. ``leads`` flags one representative context per anchor and document.
    """
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        window_text_indices, window_starts = words.runs(window)
        if not len(window_starts):
            continue
        ngram_hashes = words.run_hashes(
            np.arange(len(words.hashes) - anchor_words + 1), anchor_words
        )
        window_anchors = _sliding_argmin(ngram_hashes, window - anchor_words + 1)[
            window_starts
        ]
        context_offsets = run_offsets(window_anchors)
        text_indices, starts, anchor_starts = (
            values[context_offsets[:-1]]
            for values in (window_text_indices, window_starts, window_anchors)
        )
        lengths = window_starts[context_offsets[1:] - 1] + window - starts
        anchor_hashes = ngram_hashes[anchor_starts].view(np.int64)
        context_hashes = words.run_hashes(starts, lengths)

        order = np.lexsort((context_hashes, anchor_hashes, text_indices))
        group_offsets = run_offsets(text_indices[order], context_hashes[order])
        unique_rows = order[group_offsets[:-1]]
        is_representative = np.zeros(len(unique_rows) + 1, bool)
        is_representative[
            run_offsets(text_indices[unique_rows], anchor_hashes[unique_rows])
        ] = True
        yield pa.record_batch(
            {
                "anchor": anchor_hashes[unique_rows],
                "doc_id": batch["doc_id"].take(text_indices[unique_rows]),
                "leads": is_representative[:-1],
                "before": (anchor_starts - starts)[unique_rows].astype(np.int32),
                "length": lengths[unique_rows].astype(np.int32),
                "starts": list_array(
                    (starts - words.first[text_indices])[order].astype(np.int32),
                    group_offsets,
                ),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of ``width`` hashes, comparing the upper 32 bits. Ties go to the leftmost."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32).astype(np.int64)


def _find_shared_anchors(occurrences: DataFrame) -> DataFrame:
    """Return occurrences of anchors found in multiple documents, with the smallest ``doc_id`` as ``source``."""
    aggregations = aliased_columns(
        {"source": "min(doc_id)", "last": "max(doc_id)", "crowded": "count(*) > 2"}
    )
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(*aggregations)
        .filter("source < last")
        .drop("last")
    )
    return join_salted(
        occurrences,
        shared_anchors,
        ["anchor"],
        spread_by="doc_id",
        rows_per_piece=_ROWS_PER_SALT_BUCKET,
    )


def _with_context_words(seeds: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each context's words as ``head`` (before the anchor) and ``tail`` (from the anchor onward)."""
    seed_columns = [name for name in seeds.columns if name != "doc_id"]
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        collect_list(struct(*seed_columns)).alias("seeds")
    )
    tokenized = texts.join(seeds_by_doc.hint("shuffle_hash"), "doc_id").selectExpr(
        "doc_id",
        "seeds",
        f"regexp_extract_all(text, {sql_string(WORD_PATTERN)}, 0) AS words",
    )
    head_sql = "array_join(slice(words, seed.starts[0] + 1, seed.before), ' ')"
    tail_sql = "array_join(slice(words, seed.starts[0] + seed.before + 1, seed.length - seed.before), ' ')"
    contexts_sql = f"inline_outer(transform(seeds, seed -> struct(seed AS seed, {head_sql} AS head, {tail_sql} AS tail)))"
    return (
        add_pushdown_barrier(tokenized, ["words"])
        .selectExpr("doc_id", contexts_sql)
        .select("doc_id", "seed.*", "head", "tail")
    )


def _extend_matches(contexts: DataFrame, window: int) -> DataFrame:
    """Match each later context against the anchor's first context, listing unresolved windows in ``open``."""
    is_first = "doc_id = source AND leads"
    first_contexts = contexts.filter(is_first).selectExpr(
        "anchor", "head AS first_head", "tail AS first_tail"
    )
    later_contexts = contexts.filter(f"NOT ({is_first})")
    joined = join_salted(
        later_contexts,
        first_contexts,
        ["anchor"],
        spread_by="doc_id",
        rows_per_piece=_ROWS_PER_SALT_BUCKET,
    )

    def common_prefix_length_sql(left: str, right: str) -> str:
        return f"int(array_position(zip_with({left}, {right}, (x, y) -> x <=> y), false)) - 1"

    backward_length = common_prefix_length_sql(
        "reverse(split(head, ' '))", "reverse(split(first_head, ' '))"
    )
    forward_length = common_prefix_length_sql(
        "split(tail, ' ')", "split(first_tail, ' ')"
    )
    match_bounds = {
        "match_start": f"if(head = first_head, 0, before - ({backward_length}))",
        "match_end": f"if(tail = first_tail, length, before + {forward_length})",
    }
    matched = add_pushdown_barrier(
        with_derived_columns(joined, match_bounds), list(match_bounds)
    )
    # If an anchor occurs only twice, an uncovered window has no other occurrence to match.
    has_unresolved = "crowded AND match_end - match_start < length"
    words_sql = f"if({has_unresolved}, split(concat_ws(' ', nullif(head, ''), tail), ' '), NULL)"
    positions_sql = f"filter(sequence(0, length - {window}), at -> at < match_start OR at + {window} > match_end)"
    windows_sql = f"transform({positions_sql}, at -> struct(at AS place, xxhash64(slice(words, at + 1, {window})) AS digest))"
    return add_pushdown_barrier(
        with_derived_columns(matched, {"words": words_sql}), ["words"]
    ).selectExpr(
        "doc_id",
        "source",
        "anchor",
        "starts",
        *match_bounds,
        f"if({has_unresolved}, {windows_sql}, NULL) AS open",
    )


def _match_unresolved_windows(matches: DataFrame, window: int) -> DataFrame:
    windows = matches.selectExpr("doc_id", "anchor", "starts", "inline(open)")
    aggregations = aliased_columns({"earliest": "min(doc_id)", "last": "max(doc_id)"})
    shared_windows = (
        windows.groupBy("anchor", "digest").agg(*aggregations).filter("earliest < last")
    )
    joined = join_salted(
        windows,
        shared_windows,
        ["anchor", "digest"],
        spread_by="doc_id",
        rows_per_piece=_ROWS_PER_SALT_BUCKET,
    )
    return joined.filter("doc_id > earliest").selectExpr(
        "doc_id", "starts", "place AS match_start", f"place + {window} AS match_end"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window_spec = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    previous_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("start_word") > previous_max_end)
    numbered = flagged.withColumn("passage", count_if("after_gap").over(window_spec))
    bounds = aliased_columns(
        {"start_word": "min(start_word)", "end_word": "max(end_word)"}
    )
    return numbered.groupBy("doc_id", "passage").agg(*bounds).drop("passage")


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        texts, spans_by_row = (
            batch["text"].cast(pa.binary()).to_pylist(),
            batch["cuts"].to_pylist(),
        )
        cleaned_texts = [
            _remove_word_ranges(text, spans) if spans else text
            for text, spans in zip(texts, spans_by_row)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": [len(text.split()) for text in texts],
                "n_removed": [
                    sum(end - start for start, end in spans or ())
                    for spans in spans_by_row
                ],
            }
        )


def _remove_word_ranges(text: bytes, spans: list[list[int]]) -> bytes:
    words = islice(re.finditer(WORD_PATTERN.encode(), text), spans[-1][1] + 1)
    word_starts = [*map(re.Match.start, words), len(text)]
    boundaries = [
        0,
        *(word_starts[word_index] for span in spans for word_index in span),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
