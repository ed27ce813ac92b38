"""End-to-end tests for the corpus CLI commands, from Parquet input to saved results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ladderflow.cli import main
from ladderflow.llm import commands
from tests.llm.building import make_document_table, generate_text, write_corpus

# The password and the license are fake.
ROWS = [
    (1, generate_text(1, 80), "en"),
    (2, generate_text(1, 80), "en"),
    (3, f"{generate_text(3, 80, 'de')} password=made.up-for_a+test", "de"),
    (4, f"{generate_text(4, 80, 'fr')}\nUse it freely.", "fr"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a command and returns the saved rows. ``@`` expands to the data directory."""
    data_dir = tmp_path_factory.mktemp("corpus_commands")
    write_corpus(
        data_dir,
        docs=make_document_table(ROWS),
        items=pa.table({"item_id": [1], "text": [generate_text(4, 20, "fr")]}),
        vectors=pa.table(
            {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [0.9, 0.1], [0.0, 1.0]]}
        ),
    )
    (data_dir / "catalog").mkdir()
    (data_dir / "catalog" / "Free-1.0.txt").write_text("Use it\nfreely")

    def run_command(command_line):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        main(
            [
                "--save",
                str(output_path),
                *command_line.replace("@", f"{data_dir}/").split(),
            ],
            spark,
            commands,
        )
        return pq.read_table(output_path).to_pylist() if output_path.exists() else None

    return run_command


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("languages @docs.parquet --host-column source --keep de fr", "doc_id", [3, 4]),
        ("near-duplicates @docs.parquet --remove", "doc_id", [1, 3, 4]),
        ("repeats @docs.parquet --min-words 60", "doc_id", [2]),
        ("contamination @docs.parquet @items.parquet --remove", "doc_id", [1, 2, 3]),
        (
            "licenses @docs.parquet --catalogs @catalog",
            "licenses",
            [[], [], [], ["Free-1.0"]],
        ),
        ("shard @docs.parquet @shards lang n_chars --shards 2", "rows", [2, 2]),
        ("search @vectors.parquet @vectors.parquet --k 1", "vec_id", [1, 2, 2]),
    ],
)
def test_command_saves_result(run, line, column, expected):
    assert sorted(row[column] for row in run(line)) == expected


def test_redacts_secrets(run):
    assert [
        row["doc_id"]
        for row in run("secrets @docs.parquet --redact")
        if "<SECRET>" in row["text"]
    ] == [3]


def test_stores_fetches_and_packs_tokens(run, encode):
    expected = {doc_id: encode(text) for doc_id, text, _ in ROWS}
    run("store-tokens @docs.parquet @store")
    fetched = run("fetch-tokens @store @docs.parquet")
    assert {
        row["doc_id"]: np.frombuffer(row["ids"], "<u4").tolist() for row in fetched
    } == expected
    sequences = run("pack @docs.parquet --sequence-length 64")
    assert sum(row["n_tokens"] for row in sequences) == sum(map(len, expected.values()))
    assert {len(row["input_ids"]) for row in sequences} == {4 * 64}
