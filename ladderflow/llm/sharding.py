"""Write shards clustered by a Hilbert curve over several metadata columns, enabling file skipping on any of them."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, struct

from ladderflow.functions.literals import sql_name
from ladderflow.llm.corpus import (
    DOCUMENT_BYTES,
    estimate_partitions,
    deduplicate_by_key,
)
from ladderflow.llm.hilbert import hilbert_index
from ladderflow.operators.frames import with_derived_columns
from ladderflow.operators.numbering import number_partitioned_rows
from ladderflow.operators.ranges import compute_range_partitioning
from ladderflow.session import caching, run_concurrently
from ladderflow.tasks import distribute_library


def write_shards(
    docs: DataFrame,
    location: str,
    dimensions: Sequence[str],
    *,
    shards: int = 8,
    bits: int = 8,
    file_bytes: int = 2**25,
) -> DataFrame:
    """Write documents to a new ``location`` as Parquet partitioned by ``shard``, and return the written data.

    Each dimension is quantized by rank into up to ``2 ** bits`` cells, nulls first. Rows are sorted
    by the Hilbert index of their cell, then by ``doc_id``, and split into ``shards`` ranges whose row
    counts differ by at most one, so heavily skewed values or texts are split like any others. Each
    file covers a contiguous range of the curve and holds about ``file_bytes`` of text.

    All columns are preserved, including null, empty and long texts. ``shard`` and ``slot`` (the
    consecutive row number within the shard) are added, replacing any columns with those names. Rows
    with a null id are ignored, rows are deduplicated by id, and empty input writes no data files.
    """
    spark = docs.sparkSession
    unique_docs, count = deduplicate_by_key(docs)
    data_columns = [
        sql_name(name) for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    hilbert_key = _build_hilbert_index(unique_docs, dimensions, bits, count)
    doc_bytes = expr(DOCUMENT_BYTES)
    row_struct = struct(*data_columns)
    keyed = unique_docs.select(
        hilbert_key.alias("curve"),
        "doc_id",
        doc_bytes.alias("bytes"),
        row_struct.alias("row"),
    )

    num_files, total_bytes = estimate_partitions(unique_docs, file_bytes)
    with caching() as cache:
        ranges = compute_range_partitioning(
            cache(keyed.drop("row")),
            ["curve", "doc_id"],
            num_files,
            total=total_bytes,
            weight="bytes",
        )
    sharded_docs = with_derived_columns(
        number_partitioned_rows(ranges.arrange(keyed), ranges, "place", first=0),
        {"shard": f"int(place * {shards} div {max(count, 1)})"},
        {"slot": f"place - (bigint(shard) * {count} + {shards - 1}) div {shards}"},
    ).select("row.*", "slot", "shard")
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(location)
    return spark.read.schema(sharded_docs.schema).parquet(location)


def get_file_bounds(sharded_docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return the row count and per-dimension ``min`` and ``max`` of each written shard file."""
    bounds = [
        struct(
            F.min(sql_name(name)).alias("min"), F.max(sql_name(name)).alias("max")
        ).alias(name)
        for name in dimensions
    ]
    return sharded_docs.groupBy(
        "shard", sharded_docs.metadataColumn("_metadata").file_path.alias("file")
    ).agg(F.count("*").alias("rows"), struct(*bounds).alias("bounds"))


def _build_hilbert_index(
    docs: DataFrame, dimensions: Sequence[str], bits: int, count: int
) -> Column:
    @arrow_udf("bigint")
    def hilbert_index_udf(*cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.column_stack([axis.to_numpy() for axis in cells]), bits)
        )

    distribute_library(docs.sparkSession)
    quantize_jobs = [
        partial(_quantize_dimension, docs, name, 2**bits, count) for name in dimensions
    ]
    return hilbert_index_udf(*run_concurrently(docs.sparkSession, *quantize_jobs))


def _quantize_dimension(
    docs: DataFrame, dimension: str, cells: int, count: int
) -> Column:
    """Return each row's cell index along one dimension, using approximately equal-frequency bins.

    Indices are scaled so that low-cardinality dimensions still span the whole axis.
    """
    weight_column = f"rows with {dimension}"
    value_counts = docs.groupBy(sql_name(dimension)).agg(
        F.count("*").alias(weight_column)
    )
    ranges = compute_range_partitioning(
        value_counts, [dimension], cells, total=count, weight=sql_name(weight_column)
    )
    return expr(f"bigint({ranges.number}) * {cells} div {len(ranges.sizes)}")
