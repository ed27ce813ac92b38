"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the corpus tables. Its output is materialized as Parquet and read back as the next stage's input, so
losing an executor never recomputes more than one stage.

All stages except the last preserve the input columns. Rows with a null ``doc_id`` are dropped, rows
are deduplicated by ``doc_id``, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.llm.corpus import exclude_documents
from ladderflow.llm.decontamination import remove_contaminated
from ladderflow.llm.jaccard import cluster_near_duplicates
from ladderflow.llm.language import filter_by_language, train_language_model
from ladderflow.llm.packing import pack_documents
from ladderflow.llm.plans import read_corpus_table
from ladderflow.llm.secrets import redact_secrets
from ladderflow.session import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in ``lang``, including null and empty texts.

    ``lang`` is both the training label and the declared language; ``source`` is used as the host.
    """
    return filter_by_language(
        docs, train_language_model(docs), declared="lang", host="source"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Texts without words are never duplicates."""
    return exclude_documents(
        docs, cluster_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. Documents without secrets, including null texts, are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 1024-token sequence, with its document spans. A null text becomes one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
