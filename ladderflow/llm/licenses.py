"""License detection by matching digests of normalized text, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, list numbering,
copyright lines and equivalent spellings are ignored. Any other difference prevents a match.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, inline, lit, octet_length

from ladderflow.functions.literals import sql_string
from ladderflow.llm.corpus import ID_ROW_BYTES, select_unique_texts
from ladderflow.llm.license_texts import DIGESTS, iter_license_texts
from ladderflow.operators.frames import add_pushdown_barrier
from ladderflow.operators.lookup import join_lookup
from ladderflow.session import materialize_with_count
from ladderflow.sources.files import FILE_PATH

# Equivalent spellings, applied after lowercasing and removing spaces and punctuation.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Line prefixes stripped before matching: optional comment markers followed by either a copyright
# statement (up to "all rights reserved" or the end of the line) or a list item number.
_COPYRIGHT = r"(?:copyright\W*?(?:©|\(c\)|\d{4}|[<\[{]y)|©|\(c\) *\d{4})[^\n]*?(?=all rights reserved|\n|\z)"
_LIST_NUMBER = r"(?:\d{1,2}|[a-z])[.)](?= +\D)"
_IGNORED_LINE_PREFIX = rf"\n[^\n\p{{L}}\p{{N}}]*?(?:{_COPYRIGHT}|{_LIST_NUMBER})"
_IGNORED_CHARACTERS = r"[^\n\p{L}\p{N}]+"
_FILE_STEM = r"/([^/]+?)(\.txt)?$"


def builtin_catalog(spark: SparkSession) -> DataFrame:
    """Return the built-in catalog: ``text`` for short licenses, headers and notices, ``digest`` for long licenses."""
    entries = [
        {"license": license_id, "text": text}
        for license_id, text in iter_license_texts()
    ]
    entries += [
        {"license": license_id, "digest": digest} for license_id, digest in DIGESTS
    ]
    schema = "array<struct<license: string, text: string, digest: string>>"
    return spark.range(1).select(inline(from_json(lit(json.dumps(entries)), schema)))


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalog from a directory with one file per license, named by its ID with an optional ``.txt``."""
    license_id_sql = f"regexp_extract({FILE_PATH}, {sql_string(_FILE_STEM)}, 1)"
    return spark.read.text(directory, wholetext=True).selectExpr(
        f"{license_id_sql} AS license", "value AS text"
    )


def catalog_digests(catalog: DataFrame) -> DataFrame:
    """Return distinct ``(license, digest)`` pairs for a catalog whose rows have a ``text``, a ``digest`` or both."""
    text_sql, digest_sql = (
        name if name in catalog.columns else "string(NULL)"
        for name in ("text", "digest")
    )
    normalized_sql = f"nullif(replace({_normalize_lines(text_sql)}, '\\n'), '')"
    normalized_df = catalog.selectExpr(
        "license", f"{normalized_sql} AS wording", f"lower({digest_sql}) AS given"
    )
    return (
        normalized_df.selectExpr(
            "license", f"explode(array({_digest('wording')}, given)) AS digest"
        )
        .dropna()
        .distinct()
    )


def find_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each ``doc_id`` with the ``license`` matching its full text and all ``licenses`` it contains.

    The full text, each paragraph and each line are matched against :func:`catalog_digests`, so a
    license mentioned in only part of a line is not detected. ``licenses`` is sorted, and ``license``
    is the smallest ID if several share the same text. Null, empty or unmatched texts get null and an
    empty array. Catalog rows without an ID or content are ignored, as are documents with a null ID
    and extra columns. Documents are deduplicated by ID, and empty input produces empty output.
    """
    texts_df, _ = select_unique_texts(docs)
    catalog = builtin_catalog(docs.sparkSession) if catalog is None else catalog
    digests_df, digest_count = materialize_with_count(catalog_digests(catalog))
    row_bytes = 2 * ID_ROW_BYTES + (
        digests_df.agg(F.max(octet_length("license"))).first()[0] or 0
    )

    segments_df = _split_text_segments(texts_df).selectExpr(
        "doc_id", "place = 0 AS entire", f"{_digest('wording')} AS digest"
    )
    matches_df = join_lookup(
        add_pushdown_barrier(segments_df, ["digest"]),
        digests_df,
        ["digest"],
        lookup_rows=digest_count,
        row_bytes=row_bytes,
        spread_by="doc_id",
    )
    licenses_df = matches_df.groupBy("doc_id").agg(
        expr("min(license) FILTER (WHERE entire) AS license"),
        expr("sort_array(collect_set(license)) AS licenses"),
    )
    all_docs_df = texts_df.select("doc_id").join(licenses_df, "doc_id", "left")
    return all_docs_df.selectExpr(
        "doc_id", "license", "coalesce(licenses, array()) AS licenses"
    )


def _split_text_segments(texts_df: DataFrame) -> DataFrame:
    """Explode texts into normalized segments (``wording``): the full text at ``place`` 0, then paragraphs and lines."""
    normalized_df = texts_df.selectExpr(
        "doc_id", f"btrim({_normalize_lines('text')}, '\\n') AS lines"
    )

    def split_on(separator: str) -> str:
        return (
            f"if(contains(lines, '{separator}'), split(lines, '{separator}'), array())"
        )

    segments_sql = f"posexplode_outer(concat(array(lines), {split_on(r'\n\n')}, {split_on(r'\n')})) AS (place, unit)"
    exploded_df = add_pushdown_barrier(normalized_df, ["lines"]).selectExpr(
        "doc_id", segments_sql
    )
    return exploded_df.selectExpr("doc_id", "place", "replace(unit, '\\n') AS wording")


def _normalize_lines(text_sql: str) -> str:
    """Build SQL that lowercases text, strips ignored line prefixes and keeps only letters, digits and newlines."""
    lowercase_sql = f"concat('\\n', replace(lower({text_sql}), '&', 'and'))"
    stripped_sql = (
        f"regexp_replace({lowercase_sql}, {sql_string(_IGNORED_LINE_PREFIX)}, '\\n')"
    )
    # Most removed characters are spaces, and a literal replace is much cheaper than a regex.
    return f"regexp_replace(replace({stripped_sql}, ' '), {sql_string(_IGNORED_CHARACTERS)}, '')"


def _digest(text_sql: str) -> str:
    for variant, canonical in SPELLING_VARIANTS.items():
        text_sql = f"replace({text_sql}, '{variant}', '{canonical}')"
    return f"sha2({text_sql}, 256)"
