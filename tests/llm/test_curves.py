"""Tests for sharding and sequence packing, which both order rows along a Hilbert curve."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ladderflow.llm import plans
from ladderflow.llm.hilbert import hilbert_index
from ladderflow.llm.packing import pack_documents
from ladderflow.llm.sharding import get_file_bounds, write_shards
from ladderflow.session import session_setting
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    deduplicate_texts_by_id,
)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (6, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1)) == {1}


def assert_shards_balanced_and_contiguous(rows, num_shards=8):
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots_by_shard)) == len(rows)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    docs_df = spark.range(8003).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "pmod(hash(id), 1000) AS x",
        "lpad(pmod(hash(-id), 1000), 3, '0') AS y",
    )
    sharded_df = write_shards(
        docs_df, str(tmp_path / "shards"), ["x", "y"], file_bytes=2500
    )
    assert_shards_balanced_and_contiguous(sharded_df.collect())
    assert sharded_df.select(*docs_df.columns).exceptAll(docs_df).isEmpty()

    file_bounds = [
        row.bounds for row in get_file_bounds(sharded_df, ["x", "y"]).collect()
    ]
    for column, value in (("x", 310), ("y", "690")):
        assert (
            sum(
                bounds[column]["min"] <= value <= bounds[column]["max"]
                for bounds in file_bounds
            )
            < len(file_bounds) / 3
        )


def test_skewed_source_and_text_are_sharded_evenly(spark, tmp_path):
    rows = [(doc_id, "same", "en", "hot") for doc_id in range(1, 999, 2)]
    rows += [
        (doc_id, generate_text(doc_id, doc_id % 30), "de", f"s{doc_id}")
        for doc_id in range(0, 999, 2)
    ]
    sharded_df = write_shards(
        documents(spark, rows),
        str(tmp_path / "s"),
        ["lang", "source", "n_chars"],
        file_bytes=2000,
    )
    assert_shards_balanced_and_contiguous(sharded_df.collect())
    assert (
        max(row.rows for row in get_file_bounds(sharded_df, ["lang"]).collect()) <= 150
    )


def test_sharding_handles_edge_case_rows(spark, odd_corpus):
    rows = plans.hilbert_shards(spark, odd_corpus).collect()
    assert_shards_balanced_and_contiguous(rows)
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in deduplicate_texts_by_id(EDGE_CASE_ROWS).items()
    ]


def test_packing_includes_each_token_once_and_pads_only_range_ends(spark, encode):
    texts = {
        doc_id: "a copy" if doc_id % 3 == 0 else generate_text(doc_id, doc_id % 70)
        for doc_id in range(400)
    }
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        sequences = pack_documents(
            documents(spark, texts.items()), sequence_length=64, tokens_per_range=5000
        ).collect()

    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    assert (
        1
        < sum(row.n_tokens < 64 for row in sequences)
        <= 1 + 64 * len(sequences) // 5000
    )
    tokens_by_doc = defaultdict(list)
    for row in sequences:
        token_ids = np.frombuffer(row.input_ids, "<u4").tolist()
        offsets = list(
            itertools.accumulate((piece.length for piece in row.pieces), initial=0)
        )
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == offsets
        assert token_ids[row.n_tokens :] == [0] * (64 - row.n_tokens)
        for piece in row.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                token_ids[piece.offset : piece.offset + piece.length], piece.start
            )
    assert {doc_id: sorted(tokens) for doc_id, tokens in tokens_by_doc.items()} == {
        doc_id: list(enumerate(encode(text))) for doc_id, text in texts.items()
    }


def test_packing_groups_documents_with_similar_vocabulary(spark):
    langs = random.Random(0).choices(list(SYLLABLES), k=300)
    packed_df = pack_documents(
        documents(
            spark,
            [
                (doc_id, generate_text(doc_id, 200, lang))
                for doc_id, lang in enumerate(langs)
            ],
        )
    )
    pieces = [
        piece
        for row in packed_df.orderBy("sequence_id").collect()
        for piece in row.pieces
    ]
    ordered_langs = [langs[piece.doc_id] for piece in pieces if piece.start == 0]
    assert sum(
        left == right for left, right in itertools.pairwise(ordered_langs)
    ) > 0.8 * len(langs)


def test_packing_handles_edge_case_rows(spark, encode, odd_corpus):
    tokens_by_doc = {
        doc_id: encode(text)
        for doc_id, text in deduplicate_texts_by_id(EDGE_CASE_ROWS).items()
    }
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, offset in sorted(
        collect_rows(plans.packed_pieces(spark, odd_corpus))
    ):
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        ) and offset + length <= 1024
        assert checksum == zlib.crc32(
            np.array(tokens_by_doc[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
