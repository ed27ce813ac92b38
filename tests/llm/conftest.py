import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ladderflow.llm.tokens import default_tokenizer_file
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_document_table,
    generate_text,
    write_corpus,
)

_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    table = make_document_table(EDGE_CASE_ROWS)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("clash", table.num_rows))
    items = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, generate_text(3, 20, "de")),
    ]
    benchmark = pa.table(list(map(list, zip(*items))), schema=_ITEM_SCHEMA)
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents=table, benchmark=benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("empty_corpus"),
        documents=make_document_table([]),
        benchmark=_ITEM_SCHEMA.empty_table(),
        pages=pa.schema(
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
        ).empty_table(),
        embeddings=pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    )


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that tokenizes a whole text with ``tokenizers`` and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
