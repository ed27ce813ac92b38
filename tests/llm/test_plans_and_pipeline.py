import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from ladderflow.llm import plans, plans_sql
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_document_table,
    generate_text,
    deduplicate_texts_by_id,
    write_corpus,
)


@pytest.mark.parametrize(
    "name", ["deduplicated_passages", "nearest_embeddings", "near_duplicates"]
)
def test_plans_match_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.execute(getattr(plans_sql, name.upper())).fetchall()
    assert_same_rows(getattr(plans, name)(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize(
    "plan",
    [
        plans.stored_token_ids,
        plans.benchmark_contamination,
        plans.document_licenses,
        plans.deduplicated_passages,
        plans.secret_spans,
        plans.nearest_embeddings,
        plans.corpus_languages,
        plans.hilbert_shards,
        plans.packed_pieces,
        plans.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_corpus, plan):
    assert plan(spark, empty_corpus).collect() == []


def test_packed_sequences_reflect_all_filters_and_redactions(spark, encode, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 80, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 8)
    ]
    benchmark_text = generate_text(500, 25)
    dirty_rows = [
        (100, "1234 5678 ???"),
        (101, clean_rows[1][1].upper()),
        (102, f"{clean_rows[4][1]} more"),
        (103, f"{generate_text(103, 60)} {benchmark_text} {generate_text(203, 60)}"),
        # This password is fake.
        (104, f"{generate_text(104, 60)} password=made.up-for_a+test"),
    ]
    benchmark = pa.table({"item_id": [1], "text": [benchmark_text]})
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_table(clean_rows + dirty_rows),
        benchmark=benchmark,
    )

    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, corpus_dir).orderBy("sequence_id").collect():
        for piece in row.pieces:
            token_ids = np.frombuffer(row.input_ids, "<u4")[piece.offset :][
                : piece.length
            ]
            tokens_by_doc.setdefault(piece.doc_id, []).extend(token_ids.tolist())
    expected_texts = deduplicate_texts_by_id(clean_rows) | {
        104: f"{generate_text(104, 60)} password=<SECRET>"
    }
    assert tokens_by_doc == {
        doc_id: encode(text) for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", {1, 2, 3, 4, 5}),
        ("near_duplicates", {5, 11, 2**63 - 1}),
        ("decontamination", {-(2**63), 2**63 - 1}),
        ("secret_scan", set()),
    ],
)
def test_stages_preserve_schema_and_text_of_edge_case_rows(
    spark, odd_corpus, name, dropped
):
    docs_df = plans.read_corpus_table(spark, odd_corpus)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, "clash")
        for doc_id, text in deduplicate_texts_by_id(EDGE_CASE_ROWS).items()
        if doc_id not in dropped
    ]
    assert (
        sorted(collect_rows(result_df, "doc_id", "coalesce(text, '')", "size"))
        == expected
    )
