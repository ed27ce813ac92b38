"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
_piece _pieces _range anchor block component_id confidence curve declared digest host id ids item_id language license
n_tokens n_words place rank row score shard size slot spans start vector
""".split()

SYLLABLES = {
    "de": "sch ung ber ein keit ü lich tz au ver".split(),
    "en": "th ing er the wh ly and ea sh of".split(),
    "fr": "eau ou ç é ment oi ier aux è que".split(),
}


def words(seed, count, lang="en"):
    """Generate ``count`` random words from the syllables of a synthetic language."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(seed, count, lang="en"):
    return " ".join(words(seed, count, lang))


def split_words(text):
    """Split the text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def make_document_table(rows):
    """Build an Arrow table from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *(None, None, "en", "web")[len(row) :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows], DOCUMENT_SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_document_table(rows)).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir, **tables):
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def deduplicate_texts_by_id(rows):
    """Deduplicate as the operators do: keep the minimum text per non-null ID, or an empty string if all are null."""
    doc_ids = sorted({row[0] for row in rows} - {None})
    return {
        doc_id: min(
            (row[1] for row in rows if row[0] == doc_id and row[1] is not None),
            default="",
        )
        for doc_id in doc_ids
    }


EDGE_CASE_ROWS = [
    (-(2**63), generate_text(1, 70)),
    (2**63 - 1, generate_text(1, 70)),
    (None, generate_text(2, 60)),
    (1, None, None, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(3, 80, "de"), "de"),
    (6, generate_text(3, 80, "de"), "de"),
    (7, generate_text(4, 55, "fr"), "fr", None),
    (7, generate_text(5, 55, "fr"), "fr"),
    (7, None),
    (8, generate_text(6, 120_000)),
    (9, "x" * 3000 + " 漢字 😀   \x00 it's\r\n\r\n<|endoftext|>  end. "),
    (10, "again " * 400),
    (11, "again " * 300, None),
]
