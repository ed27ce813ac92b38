"""Ready-to-run plans that apply the corpus operators to a directory of Parquet tables.

Like the library's other plans, each is a function of ``(spark, data_dir)``. For operators with
large output, the plan returns sizes and checksums that can be used to validate that output.
"""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.literals import sql_string
from ladderflow.llm.decontamination import find_contamination
from ladderflow.llm.jaccard import cluster_near_duplicates
from ladderflow.llm.language import (
    identify_languages,
    extract_page_signals,
    train_language_model,
)
from ladderflow.llm.licenses import find_licenses
from ladderflow.llm.packing import pack_documents
from ladderflow.llm.repeats import remove_repeats
from ladderflow.llm.secrets import ENTROPY_KIND, SECRET_PATTERNS, find_secrets
from ladderflow.llm.sharding import write_shards
from ladderflow.llm.token_store import TokenStore, write_token_store
from ladderflow.llm.vector_search import quantize, top_inner_products
from ladderflow.operators.frames import union_by_name
from ladderflow.session import new_scratch_path
from ladderflow.sources.tables import repartition_if_small, get_table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory: ``documents``, ``benchmark``, ``pages`` or ``embeddings``."""
    path = get_table_path(data_dir, table)
    return repartition_if_small(spark.read.parquet(path), path)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read them back through its index, and checksum their token IDs."""
    docs = read_corpus_table(spark, data_dir)
    store_path = new_scratch_path(spark, "tokens")
    write_token_store(docs, store_path)
    return (
        TokenStore.open(store_path)
        .fetch(docs)
        .selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing an exact or fuzzy match of a benchmark item, with the item and its alignment."""
    return find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return find_licenses(read_corpus_table(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    whitespace_pattern = sql_string(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
    normalized_text_sql = f"trim(regexp_replace(text, {whitespace_pattern}, ' '))"
    deduplicated_df = remove_repeats(read_corpus_table(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2({normalized_text_sql}, 256) AS kept_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per pattern, a hash of those spans, and all spans including entropy hits."""

    def serialize_spans(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pattern_spans_sql = f"filter(spans, span -> span.kind != '{ENTROPY_KIND}')"
    return find_secrets(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(cardinality(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({serialize_spans(pattern_spans_sql)}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every 100th embedding, excluding self-matches."""
    vectors_df = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors_df, vectors_df.filter("vec_id % 100 = 0"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and web page (``page_id``); the other ID is null.

    The text model is trained on a sample of the labeled documents. Pages use their declared language
    and host as additional evidence, and documents use their source.
    """
    docs = read_corpus_table(spark, data_dir)
    pages = extract_page_signals(read_corpus_table(spark, data_dir, "pages"))
    model = train_language_model(docs)
    page_languages_df = identify_languages(
        pages, model, key="page_id", declared="declared", host="host"
    )
    return union_by_name(
        [identify_languages(docs, model, host="source"), page_languages_df]
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shards balanced by row count, ordered by language, source and length, and list their contents."""
    docs = read_corpus_table(spark, data_dir)
    return write_shards(
        docs, new_scratch_path(spark, "shards"), ["lang", "source", "n_chars"]
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences, and checksum each segment as stored in its sequence."""
    checksum_sql = (
        "crc32(substring(input_ids, int(4 * piece.offset + 1), int(4 * piece.length)))"
    )
    segments_sql = f"inline_outer(transform(pieces, piece -> struct(piece AS piece, {checksum_sql} AS ids_crc32)))"
    segments_df = pack_documents(read_corpus_table(spark, data_dir)).selectExpr(
        "sequence_id", segments_sql
    )
    return segments_df.select(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))
