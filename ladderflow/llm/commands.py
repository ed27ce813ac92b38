"""CLI commands for the corpus operators. Table arguments are paths to Parquet files or folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ladderflow.llm.corpus import exclude_documents
from ladderflow.llm.decontamination import find_contamination, remove_contaminated
from ladderflow.llm.jaccard import cluster_near_duplicates
from ladderflow.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from ladderflow.llm.licenses import builtin_catalog, find_licenses, read_catalog
from ladderflow.llm.packing import pack_documents
from ladderflow.llm.repeats import find_repeats, remove_repeats
from ladderflow.llm.secrets import ALLOW_LIST, find_secrets, redact_secrets
from ladderflow.llm.sharding import get_file_bounds, write_shards
from ladderflow.llm.token_store import TokenStore, write_token_store
from ladderflow.llm.vector_search import quantize, top_inner_products
from ladderflow.operators.frames import union_by_name
from ladderflow.sources.files import SharedPath
from ladderflow.sources.tables import repartition_if_small


def languages(
    spark: SparkSession,
    documents: str,
    *,
    labelled: str | None = None,
    declared_column: str | None = None,
    host_column: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Identify each document's language, or filter documents by language.

    The text model is trained on the ``lang`` column of the labelled table, which defaults to the documents.
    """
    docs_df = _read_table(spark, documents)
    model = train_language_model(_read_table(spark, labelled or documents))
    hint_columns = {"declared": declared_column, "host": host_column}
    return (
        filter_by_language(docs_df, model, keep, **hint_columns)
        if keep
        else identify_languages(docs_df, model, **hint_columns)
    )


def near_duplicates(
    spark: SparkSession,
    documents: str,
    *,
    shingle_words: int = 5,
    min_percent: int = 80,
    remove: bool = False,
) -> DataFrame:
    """Cluster near-duplicate documents, or deduplicate them by keeping the first of each cluster."""
    docs_df = _read_table(spark, documents)
    clusters_df = cluster_near_duplicates(
        docs_df, shingle_words=shingle_words, min_percent=min_percent
    )
    return (
        exclude_documents(docs_df, clusters_df.filter("doc_id != component_id"))
        if remove
        else clusters_df
    )


def repeats(
    spark: SparkSession, documents: str, *, min_words: int = 50, remove: bool = False
) -> DataFrame:
    """List passages that also appear in an earlier document, or remove them from the text."""
    return (remove_repeats if remove else find_repeats)(
        _read_table(spark, documents), min_words=min_words
    )


def contamination(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    *,
    min_similarity: float = 0.5,
    remove: bool = False,
) -> DataFrame:
    """List matches of benchmark items in the documents, or remove the contaminated documents."""
    operator = remove_contaminated if remove else find_contamination
    return operator(
        _read_table(spark, documents),
        _read_table(spark, benchmark),
        min_similarity=min_similarity,
    )


def secrets(
    spark: SparkSession,
    documents: str,
    *,
    allow: Sequence[str] = (),
    redact: bool = False,
) -> DataFrame:
    """List or redact credentials. Strings that match an allowlist pattern are exempt from the entropy check."""
    return (redact_secrets if redact else find_secrets)(
        _read_table(spark, documents), (*ALLOW_LIST, *allow)
    )


def licenses(
    spark: SparkSession, documents: str, *, catalogs: Sequence[str] = ()
) -> DataFrame:
    """Detect each document's licenses. Catalogs are folders of additional licenses, one per file."""
    catalog_df = union_by_name(
        [builtin_catalog(spark), *(read_catalog(spark, folder) for folder in catalogs)]
    )
    return find_licenses(_read_table(spark, documents), catalog_df)


def store_tokens(
    spark: SparkSession, documents: str, store: str, *, tokenizer: str | None = None
) -> None:
    """Write the documents' token ids and their index to a new folder."""
    write_token_store(_read_table(spark, documents), store, tokenizer)


def fetch_tokens(spark: SparkSession, store: str, keys: str) -> DataFrame:
    """Fetch documents from a token store by the ``doc_id`` values in the keys table."""
    return TokenStore.open(str(SharedPath(spark, store))).fetch(
        _read_table(spark, keys)
    )


def pack(
    spark: SparkSession,
    documents: str,
    *,
    tokenizer: str | None = None,
    sequence_length: int = 1024,
) -> DataFrame:
    """Pack similar documents together into training sequences."""
    return pack_documents(
        _read_table(spark, documents), tokenizer, sequence_length=sequence_length
    )


def shard(
    spark: SparkSession,
    documents: str,
    output: str,
    dimensions: Sequence[str],
    *,
    shards: int = 8,
) -> DataFrame:
    """Write evenly sized shards clustered on multiple columns, and list each file's bounds."""
    return get_file_bounds(
        write_shards(_read_table(spark, documents), output, dimensions, shards=shards),
        dimensions,
    )


def search(
    spark: SparkSession, embeddings: str, queries: str, *, k: int = 10
) -> DataFrame:
    """Find the top-k embeddings by inner product for each query. Both tables need ``vec_id`` and ``embedding``."""
    return top_inner_products(
        quantize(_read_table(spark, embeddings)),
        quantize(_read_table(spark, queries)),
        k,
    )


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(path), path)
