import math

import numpy as np
import pytest

from ladderflow.llm.kd_tree import MAX_SCORE, NO_SCORE, KdTree
from ladderflow.llm.vector_search import quantize, top_inner_products
from tests.comparing import collect_rows
from tests.llm.building import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(("dimensions", "size"), [(3, 3), (20, 6 * 10**8)])
def test_sharded_search_matches_brute_force_with_ties_and_large_values(
    spark, dimensions, size
):
    points = np.random.default_rng(0).integers(-size, size, (600, dimensions))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -300))
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    options = {"vectors_per_shard": 100, "queries_per_block": 8, "leaf_size": 4}
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 7, **options
    )
    assert sorted(collect_rows(result_df)) == list(
        find_top_k_brute_force(vectors, range(-300, 300, 20), 7)
    )


def test_bounding_boxes_and_score_threshold_prune_low_dimensional_search():
    rng = np.random.default_rng(0)
    tree = KdTree.build(np.arange(20_000), rng.integers(-1000, 1000, (20_000, 3)), 16)
    query_ids = np.full(20, -1)
    queries = rng.integers(-1000, 1000, (20, 3))
    scores, _, product_count = tree.search(
        query_ids, queries, np.full(20, NO_SCORE), 10
    )
    assert (scores == -np.sort(-queries @ tree.points.T.astype(int))[:, :10]).all()
    assert product_count < 20 * 20_000 / 10
    assert tree.search(query_ids, queries, scores[:, -1], 10)[2] < 0.75 * product_count


def test_quantize_and_search_handle_edge_case_vectors(spark):
    valid_rows = [
        (0, [0.5, -0.0001]),
        (1, [1.0]),
        (2, []),
        (3, [0.0, -2.0, 7.0]),
        (3, [0.0, -2.0, 7.0]),
        (1, [2.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
        (8, [3e38]),
        (None, [1.0]),
        (3, None),
    ]
    embeddings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    quantized_df = quantize(with_conflicting_columns(embeddings_df))
    vectors = {0: [512, -1], 1: [1024], 2: [], 3: [0, -2048, 7168]}
    assert sorted(collect_rows(quantized_df)) == list(vectors.items())
    assert sorted(collect_rows(top_inner_products(quantized_df, quantized_df))) == list(
        find_top_k_brute_force(vectors, vectors, 10)
    )
    assert top_inner_products(quantized_df, quantized_df.limit(0)).isEmpty()


def test_scores_saturate_on_int64_overflow_and_are_otherwise_exact(spark):
    vectors_df = spark.createDataFrame(
        [(0, [2**61 + 1]), (1, [-(2**61)]), (2, [3]), (3, [2**40])], VECTOR_SCHEMA
    )
    result_df = top_inner_products(
        vectors_df, vectors_df.filter("vec_id = 0"), leaf_size=2
    ).orderBy("rank")
    assert collect_rows(result_df, "vec_id", "score") == [
        (3, MAX_SCORE),
        (2, 3 * 2**61 + 3),
        (1, -MAX_SCORE),
    ]
