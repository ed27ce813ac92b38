"""Exact top-k search by inner product, with one KD-tree per shard of the vectors."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from ladderflow.functions.literals import sql_double
from ladderflow.llm.arrays import concat_ranges
from ladderflow.llm.corpus import deduplicate_by_key, workspace
from ladderflow.llm.kd_tree import NO_SCORE, KdTree
from ladderflow.session import materialize, compute_num_partitions
from ladderflow.tasks import Batches, map_batches, distribute_library


def quantize(embeddings: DataFrame, scale: float = 1024) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and an integer ``vector``.

    Drops rows with a null id or vector, and vectors with a component that is null, non-finite or
    exceeds 62 bits after scaling. Duplicate ids are resolved by keeping the smallest vector.
    Other columns are ignored.
    """
    deduplicated, _ = deduplicate_by_key(
        embeddings.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    scaled = f"{sql_double(scale)} * double(x)"
    is_valid = f"forall(embedding, x -> abs({scaled}) < {sql_double(2**62)})"
    vector = f"transform(embedding, x -> floor({scaled}))"
    return deduplicated.filter(is_valid).selectExpr(
        "bigint(vec_id) AS vec_id", f"{vector} AS vector"
    )


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    vectors_per_shard: int = 32_768,
    queries_per_block: int = 2048,
    leaf_size: int = 64,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from :func:`quantize`. A query never matches the vector with its own id,
    ties are broken by the smaller id, and shorter vectors are zero-padded. Scores that overflow
    64 bits saturate. The result is empty if either input is empty.

    Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors
    are distributed evenly. Each block first searches one shard. A query's k-th score there is then
    used as a lower bound to prune bounding boxes and candidates in all other shards. Pruning is
    effective for low-dimensional or clustered data; otherwise the search approaches a blocked scan.
    """
    spark = vectors.sparkSession
    with workspace(spark) as persist:
        vector_count = vectors.count()
        num_shards = max(
            compute_num_partitions(spark, vector_count, min_rows_per_task=2048),
            math.ceil(vector_count / vectors_per_shard),
        )
        trees, _ = persist(_build_trees(vectors, num_shards, leaf_size))
        queries, query_count = persist(
            queries.selectExpr("vec_id AS query_id", "vector")
        )
        num_blocks = max(1, math.ceil(query_count / queries_per_block))

        def search_shards(query_df: DataFrame, shard_ids_sql: str) -> DataFrame:
            blocks = query_df.groupBy(
                pmod(xxhash64("query_id"), num_blocks).alias("block")
            ).agg(collect_list(struct("query_id", "vector", "floor")).alias("queries"))
            block_tree_pairs = blocks.selectExpr(
                f"explode({shard_ids_sql}) AS shard", "queries"
            ).join(trees.hint("merge"), "shard")
            return map_batches(
                block_tree_pairs,
                _search_trees,
                "query_id bigint, vec_id bigint, score bigint",
                k=k,
            )

        initial_shard = f"block % {num_shards}"
        initial_matches, _ = persist(
            search_shards(
                queries.withColumn("floor", lit(NO_SCORE)), f"array({initial_shard})"
            )
        )
        lower_bounds = initial_matches.groupBy("query_id").agg(
            expr(f"if(count(*) = {k}, min(score), NULL) AS floor")
        )
        bounded_queries = queries.join(lower_bounds, "query_id", "left").withColumn(
            "floor", coalesce("floor", lit(NO_SCORE))
        )
        remaining_matches = search_shards(
            bounded_queries,
            f"array_remove(sequence(0L, {num_shards - 1}L), {initial_shard})",
        )

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = initial_matches.union(remaining_matches).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return materialize(ranked.filter(col("rank") <= k))


def _build_trees(vectors: DataFrame, num_shards: int, leaf_size: int) -> DataFrame:
    def build_tree(shard: pa.Table) -> pa.Table:
        shard_vectors = shard["vector"].combine_chunks()
        num_dims = max(1, pc.max(pc.list_value_length(shard_vectors)).as_py())
        tree = KdTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard_vectors, num_dims), leaf_size
        )
        return pa.table({"shard": shard["shard"][:1], "tree": [tree.to_bytes()]})

    distribute_library(vectors.sparkSession)
    sharded = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), num_shards)
    ).repartition(num_shards, "shard")
    return sharded.groupBy("shard").applyInArrow(
        build_tree, "shard bigint, tree binary"
    )


def _search_trees(batches: Batches, k: int) -> Batches:
    for batch in batches:
        for serialized_tree, block in zip(batch["tree"], batch["queries"]):
            tree = KdTree.from_bytes(serialized_tree.as_py())
            query_ids, vectors, lower_bounds = block.values.flatten()
            query_ids = query_ids.to_numpy()
            scores, ids, _ = tree.search(
                query_ids,
                _to_matrix(vectors, tree.points.shape[1]),
                lower_bounds.to_numpy(),
                k,
            )
            hits = np.nonzero(scores > NO_SCORE)
            yield pa.record_batch(
                {
                    "query_id": query_ids[hits[0]],
                    "vec_id": ids[hits],
                    "score": scores[hits],
                }
            )


def _to_matrix(vectors: pa.Array, num_dims: int) -> np.ndarray:
    """Stack the vectors as matrix rows, truncated or zero-padded to ``num_dims``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(0, lengths)
    matrix = np.zeros((len(lengths), num_dims), np.int64)
    in_bounds = columns < num_dims
    matrix[rows[in_bounds], columns[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix
