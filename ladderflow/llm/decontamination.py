"""Detect benchmark items in training documents, including edited copies.

Rare word n-grams seed a match between a passage and an item, and a word-level local alignment
(Smith and Waterman, 1981) scores it. Case and punctuation are ignored.

An n-gram may skip one word before its last, in the item, the document or both, so a seed tolerates
a deletion, an insertion or a substitution. Clauses reordered by paraphrasing are aligned
iteratively, each against the words not yet aligned (Waterman and Eggert, 1987).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    median,
    octet_length,
    size,
    struct,
)

from ladderflow.llm.arrays import mix64, slice_batches
from ladderflow.llm.corpus import (
    ID_ROW_BYTES,
    select_unique_texts,
    exclude_documents,
    workspace,
)
from ladderflow.llm.words import LETTERS_AND_DIGITS, TokenizedTexts
from ladderflow.operators.frames import aliased_columns
from ladderflow.operators.lookup import join_lookup
from ladderflow.session import Materializer, materialize
from ladderflow.tasks import Batches, map_batches

MATCH, MISMATCH, GAP, MOVE = 2, -1, -1, -3

# A reordered clause must score at least as much as this many verbatim words; shorter ones occur by chance.
MIN_CLAUSE_WORDS = 4

# An n-gram is rare if its document frequency is at most this fraction or this count, whichever is larger.
RARE_SEED_DOC_FRACTION = 1e-4
MIN_RARE_DOC_THRESHOLD = 10
# An item that has leaked into many documents has no rare n-grams, so this many common ones also seed a match.
MIN_COMMON_SEED_HITS = 3
# N-grams in more items than this are boilerplate, unless most of the item's n-grams are equally common.
MAX_ITEMS_PER_SEED = 8

# How far, in words, insertions and deletions may shift the seeds of one match relative to each other.
_ALIGNMENT_BAND = 32
_BITMAP_FILTER_BITS = 2**27
# Sentinels that mask the hashes of already aligned words. They differ so that masked words never match.
_TAKEN_IN_ITEM = 2**62
_TAKEN_IN_PASSAGE = 2**62 + 1
_NGRAM_SCHEMA = "id bigint, gram bigint, place int"
# Spaces and punctuation of the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Alignment(NamedTuple):
    """The score of the best local alignment and its word range in the passage."""

    score: int
    start: int
    end: int


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    seed_words: int = 3,
    min_similarity: float = 0.5,
    min_matched_words: int = 13,
) -> DataFrame:
    """Find the best match between each document and each benchmark item (``item_id``, ``text``) it contains.

    Returns ``doc_id``, ``item_id``, the alignment ``score``, its ``similarity`` as a fraction of a
    verbatim copy's score, and its ``start_word`` and exclusive ``end_word`` in the document. Ties go
    to the earliest match. A match is reported if it reaches ``min_similarity`` or scores as much as
    ``min_matched_words`` verbatim words. It must contain ``seed_words`` consecutive words, allowing
    one edit before the last, so null, empty and shorter texts never match. Long texts are not
    truncated. In both inputs, rows with a null id and extra columns are ignored, and rows are
    deduplicated by id. If either input is empty, the result is empty.
    """
    with workspace(docs.sparkSession) as materializer:
        texts, doc_count = select_unique_texts(docs)
        item_texts, item_count = materializer(select_unique_texts(items, "item_id")[0])
        seeds, seed_count = materializer(
            _build_seeds(item_texts, seed_words, materializer)
        )
        ngrams = map_batches(
            texts,
            _extract_ngrams,
            _NGRAM_SCHEMA,
            length=seed_words,
            sieve=_build_bitmap_filter(seeds, seed_count),
        )
        hits, _ = materializer(ngrams.selectExpr("id AS doc_id", "gram", "place"))

        passages = _find_candidate_passages(
            hits,
            seeds,
            seed_count,
            max(MIN_RARE_DOC_THRESHOLD, RARE_SEED_DOC_FRACTION * doc_count),
        )
        item_bytes = ID_ROW_BYTES + (
            item_texts.agg(F.max(octet_length("text"))).first()[0] or 0
        )
        with_items = join_lookup(
            passages,
            item_texts,
            ["item_id"],
            lookup_rows=item_count,
            row_bytes=item_bytes,
            spread_by="doc_id",
        )
        candidates = with_items.groupBy("doc_id").agg(
            collect_list(struct("item_id", "text", "diagonals")).alias("items"),
            expr(
                f"sum(octet_length(text) + 8 * cardinality(diagonals) + {2 * ID_ROW_BYTES}) AS bytes"
            ),
        )
        candidates, _ = materializer(candidates)
        candidate_bytes = candidates.agg(F.sum("bytes")).first()[0] or 0
        candidate_docs = join_lookup(
            texts,
            candidates,
            ["doc_id"],
            lookup_rows=candidate_bytes,
            row_bytes=1,
            spread_by="doc_id",
        )

        schema = "doc_id bigint, item_id bigint, score bigint, similarity double, start_word bigint, end_word bigint"
        meets_threshold = (
            f"similarity >= {min_similarity} OR score >= {MATCH * min_matched_words}"
        )
        return materialize(
            map_batches(candidate_docs, _align_candidates, schema).filter(
                meets_threshold
            )
        )


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Remove the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, items, **options))


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Compute the Smith-Waterman alignment with a linear gap penalty, one matrix row at a time.

    Each cell packs its score into the high bits and its start position into the low bits, so no traceback is needed.
    Gaps along a row reduce to a running maximum once each cell is offset by its cumulative gap penalty.
    """
    score_scale = 2**32
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * score_scale)
    row, best = initial_row.copy(), initial_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, MISMATCH * score_scale
        )
        row = np.maximum(row + GAP * score_scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    end = int(np.argmax(best // score_scale))
    return Alignment(*divmod(int(best[end]), score_scale), end)


def align_clauses(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment and extend it with the item's other clauses found nearby, in any order.

    Each additional clause incurs the ``MOVE`` penalty, and no word of the item or the passage is matched twice.
    """
    combined = clause = align(item, passage)
    offset = max(combined.start - len(item), 0)
    item, window = item.copy(), passage[offset : combined.end + len(item)].copy()
    start = combined.start - offset
    end = combined.end - offset
    while clause.score >= MATCH * MIN_CLAUSE_WORDS and combined.score < MATCH * len(
        item
    ):
        item_match = align(window[start:end], item)
        item[item_match.start : item_match.end], window[start:end] = (
            _TAKEN_IN_ITEM,
            _TAKEN_IN_PASSAGE,
        )
        _, start, end = clause = align(item, window)
        if clause.score >= MATCH * MIN_CLAUSE_WORDS:
            span = min(combined.start, offset + start), max(combined.end, offset + end)
            combined = Alignment(combined.score + clause.score + MOVE, *span)
    return combined


def _build_seeds(
    item_texts: DataFrame, seed_words: int, materializer: Materializer
) -> DataFrame:
    """Return the items' n-grams, excluding boilerplate. ``needs`` is the number of common seed hits an item requires."""
    ngrams, count = materializer(
        map_batches(item_texts, _extract_ngrams, _NGRAM_SCHEMA, length=seed_words)
    )
    item_counts = ngrams.groupBy("gram").agg(count_distinct("id").alias("items"))
    with_counts = join_lookup(
        ngrams,
        item_counts,
        ["gram"],
        lookup_rows=count,
        row_bytes=ID_ROW_BYTES,
        spread_by="id",
    )
    item_window = Window.partitionBy("id")
    with_limit = with_counts.withColumn(
        "limit", greatest(median("items").over(item_window), lit(MAX_ITEMS_PER_SEED))
    )
    required_hits = least(
        size(collect_set("gram").over(item_window)), lit(MIN_COMMON_SEED_HITS)
    )
    seeds = with_limit.filter(col("items") <= col("limit")).withColumn(
        "needs", required_hits
    )
    return seeds.selectExpr("gram", "id AS item_id", "place AS item_place", "needs")


def _build_bitmap_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    """Build a bitmap filter of at most 16 MiB that passes every seed. The join drops its few false positives."""
    num_bits = min(_BITMAP_FILTER_BITS, 2 ** (1024 * seed_count + 64).bit_length())
    cells = seeds.groupBy(expr(f"shiftright(gram & {num_bits - 1}, 6) AS cell")).agg(
        expr("bit_or(shiftleft(1L, int(gram & 63))) AS flags")
    )
    cells = cells.toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["flags"].to_numpy()
    return bitmap


def _find_candidate_passages(
    hits: DataFrame, seeds: DataFrame, seed_count: int, rare_doc_threshold: float
) -> DataFrame:
    """Return candidate document-item pairs with ``diagonals``, the item start offsets implied by their seed hits."""
    frequencies = hits.groupBy("gram").agg(
        (count_distinct("doc_id") <= rare_doc_threshold).alias("rare")
    )
    seeds_with_rarity = seeds.join(frequencies, "gram")
    seed_hits = join_lookup(
        hits,
        seeds_with_rarity,
        ["gram"],
        lookup_rows=seed_count,
        row_bytes=ID_ROW_BYTES,
        spread_by="doc_id",
    )
    # Assign each seed to two bands so that seeds on nearby diagonals always share one.
    banded = seed_hits.withColumn(
        "diagonal", col("place") - col("item_place")
    ).withColumn(
        "band",
        expr(
            f"explode(array(floor(diagonal / {_ALIGNMENT_BAND}), floor(diagonal / {_ALIGNMENT_BAND}) + 1))"
        ),
    )
    aggregations = {
        "convincing": "any(rare) OR count(DISTINCT gram) >= min(needs)",
        "diagonal": "min(diagonal)",
    }
    bands = (
        banded.groupBy("doc_id", "item_id", "band")
        .agg(*aliased_columns(aggregations))
        .filter("convincing")
    )
    return bands.groupBy("doc_id", "item_id").agg(
        expr("sort_array(collect_set(diagonal)) AS diagonals")
    )


def _tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        LETTERS_AND_DIGITS,
    )


def _extract_ngrams(
    batches: Batches, length: int, sieve: np.ndarray | None = None
) -> Batches:
    """Yield hashed word n-grams, optionally filtered by the ``sieve`` bitmap. The first column must be the text id."""
    for batch in slice_batches(batches):
        words = _tokenize_normalized(batch["text"])
        for skip in (0, 1):
            text_indices, starts = words.runs(length + skip)
            last_words = words.hashes[starts + length - 1 + skip]
            ngrams = mix64(words.run_hashes(starts, length - 1) + last_words).view(
                np.int64
            )
            if sieve is not None:
                passed = np.flatnonzero(
                    sieve[ngrams >> 6 & len(sieve) - 1] >> (ngrams & 63) & 1
                )
                text_indices = text_indices[passed]
                starts = starts[passed]
                ngrams = ngrams[passed]
            positions = (starts - words.first[text_indices]).astype(np.int32)
            yield pa.record_batch(
                {"id": batch[0].take(text_indices), "gram": ngrams, "place": positions}
            )


def _align_candidates(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        items, doc_indices = batch["items"].flatten(), pc.list_parent_indices(
            batch["items"]
        )
        doc_words, item_words = _tokenize_normalized(
            batch["text"]
        ), _tokenize_normalized(items.field("text"))
        alignments = [
            _find_best_alignment(
                item_words.of_text(item_index), doc_words.of_text(doc_index), diagonals
            )
            for item_index, (doc_index, diagonals) in enumerate(
                zip(doc_indices.to_pylist(), items.field("diagonals").to_pylist())
            )
        ]
        scores, starts, ends = np.array(alignments, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "item_id": items.field("item_id"),
                "score": scores,
                "similarity": scores / (MATCH * item_words.counts),
                "start_word": starts,
                "end_word": ends,
            }
        )


def _find_best_alignment(
    item: np.ndarray, document: np.ndarray, diagonals: list[int]
) -> Alignment:
    """Return the item's best alignment among the passages around the sorted diagonals, merging overlapping passages."""
    margin = 2 * _ALIGNMENT_BAND + len(item)
    passages = []
    for diagonal in diagonals:
        start, end = max(diagonal - margin, 0), diagonal + len(item) + margin
        if passages and start <= passages[-1][1]:
            start = passages.pop()[0]
        passages.append((start, end))
    alignments = [
        (align_clauses(item, document[start:end]), start) for start, end in passages
    ]
    best, offset = max(alignments, key=lambda pair: pair[0].score)
    return Alignment(best.score, offset + best.start, offset + best.end)
