import hashlib
import random

import pytest

from ladderflow.llm import plans
from ladderflow.llm.repeats import find_repeats, remove_repeats
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    deduplicate_texts_by_id,
    words,
)


def remove_repeats_brute_force(texts, window):
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        doc_words = split_words(texts[doc_id])
        ngrams = [
            " ".join(doc_words[start : start + window])
            for start in range(len(doc_words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        retained_words[doc_id] = [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]
        seen_ngrams.update(ngrams)
    return retained_words


def assert_matches_brute_force(spark, texts, window=50, **options):
    result_rows = remove_repeats(
        documents(spark, texts.items()), min_words=window, **options
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result_rows
    } == remove_repeats_brute_force(texts, window)
    assert all(
        row.n_words == len(split_words(texts[row.doc_id])) for row in result_rows
    )
    assert all(
        row.n_words - row.n_removed == len(split_words(row.text)) for row in result_rows
    )


@pytest.mark.parametrize(("window", "anchor_words"), [(9, 3), (8, 8)])
def test_small_vocabulary_with_many_partial_matches(spark, window, anchor_words):
    rng = random.Random(window)
    texts = {
        doc_id: " ".join(rng.choices("abc", k=rng.randint(0, 120)))
        for doc_id in rng.sample(range(999), 90)
    }
    assert_matches_brute_force(spark, texts, window, anchor_words=anchor_words)


def test_overlapping_excerpts_match_brute_force(spark):
    rng = random.Random(0)
    source_words = words(0, 500)

    def sample_excerpt():
        start = rng.randrange(len(source_words))
        return " ".join(source_words[start : start + rng.choice([20, 49, 50, 51, 90])])

    texts = {
        doc_id: "\n".join(
            [sample_excerpt(), generate_text(doc_id + 1, doc_id % 4), sample_excerpt()]
        )
        for doc_id in range(60)
    }
    assert_matches_brute_force(spark, texts)


def test_frequent_passage_is_kept_only_in_first_document(spark):
    rows = [
        (doc_id, f"own{doc_id} {generate_text(0, 60)} end{doc_id}")
        for doc_id in range(2500)
    ]
    assert sorted(collect_rows(find_repeats(documents(spark, rows)))) == [
        (doc_id, 1, 61) for doc_id in range(1, 2500)
    ]


def test_preserves_whitespace_in_retained_text(spark):
    passage = words(0, 50)
    rows = [
        (1, " ".join(passage)),
        (2, "  Title\n\n" + "\t".join(passage) + "\nLast  line.\n"),
    ]
    assert (
        remove_repeats(documents(spark, rows)).filter("doc_id = 2").first().text
        == "  Title\n\nLast  line.\n"
    )


def test_edge_case_rows_match_brute_force(spark, odd_corpus):
    texts = deduplicate_texts_by_id(EDGE_CASE_ROWS)
    expected = []
    for doc_id, retained_words in remove_repeats_brute_force(texts, 50).items():
        word_count = len(split_words(texts[doc_id]))
        expected.append(
            (
                doc_id,
                word_count,
                word_count - len(retained_words),
                hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
            )
        )
    assert (
        sorted(collect_rows(plans.deduplicated_passages(spark, odd_corpus))) == expected
    )
