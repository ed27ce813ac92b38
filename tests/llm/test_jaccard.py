import itertools
import random

import numpy as np
import pytest

from ladderflow.llm import jaccard, plans
from ladderflow.llm.jaccard import (
    cluster_near_duplicates,
    overlap_if_enough,
    find_similar_pairs,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    deduplicate_texts_by_id,
    words,
)


def get_shingles(text, shingle_words=5):
    tokens = split_words(text.encode().lower().decode())
    return frozenset(
        tuple(tokens[i : i + shingle_words])
        for i in range(max(len(tokens) - shingle_words, 0) + bool(tokens))
    )


def find_similar_pairs_brute_force(shingles, min_percent):
    pairs = itertools.combinations(
        sorted(doc_id for doc_id in shingles if shingles[doc_id]), 2
    )
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]


def find_clusters_brute_force(texts, shingle_words=5, min_percent=80):
    shingles = {
        doc_id: get_shingles(text, shingle_words) for doc_id, text in texts.items()
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in find_similar_pairs_brute_force(shingles, min_percent):
        low, high = sorted([labels[a], labels[b]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in sorted(shingles)
    ]


def generate_near_duplicates(seed, count=220):
    """Generate texts by applying small edits to earlier ones, so similarities fall on both sides of the threshold."""
    rng = random.Random(seed)
    texts = [words((seed + 1) * size, size) for size in (3, 9, 24, 40, 60, 150)]
    while len(texts) < count:
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.choice([0, len(edited), rng.randint(0, len(edited))])
            edited[position : position + rng.randint(0, 2)] = rng.choices(
                ["a", "B", "c"], k=rng.randint(0, 2)
            )
        texts.append(edited)
    return dict(zip(rng.sample(range(-500, 500), count), map(" ".join, texts)))


@pytest.mark.parametrize(("seed", "length", "percent"), [(0, 5, 80), (1, 2, 93)])
def test_clusters_match_brute_force(spark, seed, length, percent):
    texts = generate_near_duplicates(seed)
    options = {"shingle_words": length, "min_percent": percent, "block_bytes": 20_000}
    clusters_df = cluster_near_duplicates(documents(spark, texts.items()), **options)
    assert sorted(collect_rows(clusters_df)) == find_clusters_brute_force(
        texts, length, percent
    )


def test_task_count_is_capped_with_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_MAX_COUNTING_TASKS", 3)
    texts = generate_near_duplicates(3)
    docs_df = documents(spark, texts.items())
    assert (
        jaccard._build_sorted_shingle_sets(
            docs_df, 5, 80, block_bytes=2000
        ).rdd.getNumPartitions()
        <= 8
    )
    assert sorted(
        collect_rows(cluster_near_duplicates(docs_df, block_bytes=2000))
    ) == find_clusters_brute_force(texts)


def test_pairs_and_members_match_brute_force(spark):
    texts = generate_near_duplicates(2)
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingles
                if shingles[other_id] == shingles[doc_id]
            )
            if shingles[doc_id]
            else doc_id
        )
        for doc_id in shingles
    }
    expected_pairs = find_similar_pairs_brute_force(
        {doc_id: shingles[doc_id] for doc_id in canonical_ids.values()}, 80
    )

    members_df, pairs_df = find_similar_pairs(
        documents(spark, texts.items()), block_bytes=20_000
    )
    assert dict(collect_rows(members_df)) == canonical_ids
    assert_same_rows(
        pairs_df.collect(),
        [
            (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
            for a, b in expected_pairs
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    base_words = words(0, 14)
    texts = {
        1: " ".join(base_words),
        2: " ".join(base_words[:12]),
        3: " ".join(base_words[3:]),
    }
    clusters_df = cluster_near_duplicates(documents(spark, texts.items()))
    assert sorted(collect_rows(clusters_df)) == [(1, 10, 1), (2, 8, 1), (3, 7, 3)]


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate pairs whose shingle sets are fetched and compared."""
    recorded_pairs = []
    original_verify = jaccard._PrefixJoin.verified
    monkeypatch.setattr(
        jaccard._PrefixJoin,
        "verified",
        lambda join, pairs: recorded_pairs.extend(collect_rows(pairs))
        or original_verify(join, pairs),
    )
    return recorded_pairs


def test_verification_is_linear_for_large_near_duplicate_cluster(spark, verified):
    rows = [
        (doc_id, " ".join([*words(0, 100), f"own{doc_id % 1500}"]))
        for doc_id in range(2000)
    ]
    assert {
        row.component_id
        for row in cluster_near_duplicates(documents(spark, rows)).collect()
    } == {0}
    assert len(verified) == len(set(verified)) < 1500


def test_verification_is_linear_when_likeliest_center_has_no_matches(spark, verified):
    base_words = words(0, 100)
    frequent_words = words(1, 60)
    rows = [
        (
            doc_id,
            " ".join([*(frequent_words if doc_id % 3 else base_words), f"own{doc_id}"]),
        )
        for doc_id in range(1, 1501)
    ]
    rows += [(doc_id, " ".join(base_words + frequent_words)) for doc_id in (-1, -2)]
    assert {
        row.component_id
        for row in cluster_near_duplicates(documents(spark, rows)).collect()
    } == {-2, 1, 3}
    assert len(verified) == len(set(verified)) < 2 * len(rows)


def test_verifies_few_pairs_in_large_group_just_below_threshold(spark, verified):
    base_words = words(0, 100)
    rng = random.Random(0)
    texts = {}
    for doc_id in range(300):
        edits = {
            i: f"variant{rng.randrange(5)}" for i in rng.sample(range(5, 95, 5), 3)
        }
        texts[doc_id] = " ".join(
            edits.get(i, word) for i, word in enumerate(base_words)
        )
    assert sorted(
        collect_rows(cluster_near_duplicates(documents(spark, texts.items())))
    ) == find_clusters_brute_force(texts)
    assert len(verified) < 5 * len(texts)


def test_suffix_filter_rejects_only_pairs_below_min_overlap():
    rng, num_filtered = np.random.default_rng(0), 0
    for _ in range(2000):
        left, right = (np.flatnonzero(rng.random(120) < rng.random()) for _ in range(2))
        true_overlap = len(np.intersect1d(left, right))
        min_overlap = int(rng.integers(1, 90))
        overlap = overlap_if_enough(left, right, min_overlap)
        assert overlap == true_overlap or overlap == 0 and true_overlap < min_overlap
        num_filtered += (
            overlap != true_overlap and min(len(left), len(right)) >= min_overlap
        )
    assert num_filtered > 20


def test_handles_edge_case_rows(spark, odd_corpus):
    assert sorted(
        collect_rows(plans.near_duplicates(spark, odd_corpus))
    ) == find_clusters_brute_force(deduplicate_texts_by_id(EDGE_CASE_ROWS))
