import itertools

import numpy as np

from ladderflow.llm import plans
from ladderflow.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    MOVE,
    align,
    align_clauses,
    find_contamination,
    remove_contaminated,
)
from ladderflow.operators import lookup
from tests.comparing import collect_rows
from tests.llm.building import documents, generate_text, words


def make_items_df(spark, texts):
    return documents(spark, enumerate(texts)).withColumnRenamed("doc_id", "item_id")


def compute_reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in itertools.product(range(len(item)), range(len(passage))):
        match_score = MATCH if item[i] == passage[j] else MISMATCH
        scores[i + 1, j + 1] = max(
            0,
            scores[i, j] + match_score,
            scores[i, j + 1] + GAP,
            scores[i + 1, j] + GAP,
        )
    return scores.max()


def test_alignment_matches_smith_waterman_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item = rng.integers(0, 5, rng.integers(1, 14))
        passage = rng.integers(0, 5, rng.integers(0, 30))
        score, start, end = align(item, passage)
        assert (
            score
            == compute_reference_score(item, passage)
            == compute_reference_score(item, passage[start:end])
        )


def test_detects_verbatim_and_edited_copies_without_false_positives(spark, monkeypatch):
    item = words(1000, 40)
    copies = [
        item,
        [f"“{word.upper()}”," for word in item],
        ["other" if i % 5 == 4 else word for i, word in enumerate(item)],
        item[:10] + ["an", "inserted", "remark"] + item[10:25] + item[29:],
        item[20:34],
    ]
    clean_passages = [item[:7], item[::-1], []]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 300)} {' '.join(passage)} {generate_text(-doc_id, 9)}",
        )
        for doc_id, passage in enumerate(copies + clean_passages)
    ]
    docs_df = documents(spark, rows)
    items_df = make_items_df(spark, [generate_text(2000, 30), " ".join(item)])

    matches = sorted(collect_rows(find_contamination(docs_df, items_df)))
    assert [row[:3] for row in matches] == [
        (0, 1, 80),
        (1, 1, 80),
        (2, 1, 57),
        (3, 1, 65),
        (4, 1, 28),
    ]
    assert matches[0][3:] == (1.0, 300, 340)

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    assert sorted(collect_rows(remove_contaminated(docs_df, items_df))) == sorted(
        collect_rows(docs_df.filter("doc_id > 4"))
    )


def test_sums_reordered_clause_scores_without_double_counting():
    item, filler = np.arange(18), np.arange(100, 140)
    first, second, third = np.split(item, 3)

    def align_with_filler(*parts):
        return align_clauses(item, np.concatenate([filler, *parts, filler]))

    assert align_with_filler(item) == (18 * MATCH, 40, 58)
    assert align_with_filler(third, second, first) == (18 * MATCH + 2 * MOVE, 40, 58)
    assert align_with_filler(first, first, first) == (6 * MATCH, 40, 46)
    assert align_with_filler(third, filler, first) == (6 * MATCH, 40, 46)
    assert align_with_filler(third, first[:3]) == (6 * MATCH, 40, 46)
    assert align_clauses(np.tile(first, 3), first) == (6 * MATCH, 0, 6)


def test_detects_copies_with_reordered_clauses_or_no_shared_trigrams(spark):
    item = words(1000, 32)
    copies = [
        item[22:] + item[11:22] + item[:11],
        ["other" if i % 3 == 2 else word for i, word in enumerate(item)],
        [f"{word} other" if i % 2 else word for i, word in enumerate(item)],
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 100)} {' '.join(copy)} {generate_text(50 + doc_id, 9)}",
        )
        for doc_id, copy in enumerate(copies)
    ]
    matches_df = find_contamination(
        documents(spark, rows), make_items_df(spark, [" ".join(item)])
    )
    assert sorted(
        collect_rows(matches_df, "doc_id", "score", "start_word", "end_word")
    ) == [
        (0, 32 * MATCH + 2 * MOVE, 100, 132),
        (1, 22 * MATCH + 10 * MISMATCH, 100, 132),
        (2, 32 * MATCH + 15 * GAP, 100, 147),
    ]


def test_detects_frequent_item_with_no_rare_ngrams(spark):
    item = generate_text(1000, 20)
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 20)} {item if doc_id % 4 else ''}")
            for doc_id in range(200)
        ],
    )
    matches_df = find_contamination(docs_df, make_items_df(spark, [item]))
    assert sorted(row.doc_id for row in matches_df.collect()) == [
        doc_id for doc_id in range(200) if doc_id % 4
    ]


def test_shared_template_text_does_not_seed_matches(spark):
    template = generate_text(999, 15)
    items_df = make_items_df(
        spark, [f"{template} {generate_text(1000 + i, 30)}" for i in range(20)]
    )
    docs_df = documents(
        spark,
        [
            (1, f"{template} {generate_text(1, 50)}"),
            (2, f"{template} {generate_text(1007, 30)}"),
        ],
    )
    assert collect_rows(
        find_contamination(docs_df, items_df), "doc_id", "item_id", "similarity"
    ) == [(2, 7, 1.0)]


def test_handles_edge_case_rows(spark, odd_corpus):
    matches = sorted(collect_rows(plans.benchmark_contamination(spark, odd_corpus)))
    assert matches == [(doc_id, 1, 40, 1.0, 0, 20) for doc_id in (-(2**63), 2**63 - 1)]


def test_empty_benchmark_removes_no_documents(spark):
    assert (
        remove_contaminated(
            documents(spark, [(1, generate_text(1, 50))]), make_items_df(spark, [])
        ).count()
        == 1
    )
