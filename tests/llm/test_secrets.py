"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from ladderflow.llm import plans
from ladderflow.llm.secrets import (
    ALLOW_LIST,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_ROWS,
    make_document_table,
    documents,
    generate_text,
    deduplicate_texts_by_id,
    write_corpus,
)

FAKE_SECRET_KEY = "q7Zp2LwX9vRb4TnK8sYd3HfJ6gMc1AeU"


def scan_secrets_brute_force(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = Counter(kind for kind, _, _ in spans)
    return (
        counts["assign"],
        counts["access"],
        counts["hex"],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def test_incremental_entropy_matches_brute_force():
    text = "".join(random.Random(0).choices("aaaabbcdefgh", k=300))
    distributions = [
        [count / 20 for count in Counter(text[start : start + 20]).values()]
        for start in range(281)
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(
        [-sum(p * math.log2(p) for p in probs) for probs in distributions]
    )


def test_pattern_detection_matches_brute_force(spark, tmp_path):
    fragments = [
        *"=: '\"😀é\n",
        "PassWord",
        "api_key=",
        "toKen=",
        "secret = ",
        "AKIA",
        "QZ7QZ7Q",
        "0a1b2c3d",
        "beef",
    ]
    rng = random.Random(0)
    texts = {
        doc_id: "".join(rng.choices(fragments, [1] * 12 + [3, 5, 5, 3], k=100))
        for doc_id in range(300)
    }
    result_rows = plans.secret_spans(
        spark, write_corpus(tmp_path, documents=make_document_table(texts.items()))
    ).collect()
    assert {row.doc_id: row[1:5] for row in result_rows} == {
        doc_id: scan_secrets_brute_force(text) for doc_id, text in texts.items()
    }
    assert all(sum(row[column] for row in result_rows) > 30 for column in (1, 2, 3))


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark):
    docs_df = documents(spark, [(1, '😀 Token = "0a0a0a0a0a0a0a0a" token=tooshort')])
    assert collect_rows(find_secrets(docs_df), "inline(spans)") == [
        ("assign", 2, 27),
        ("hex", 11, 27),
    ]
    assert (
        redact_secrets(docs_df).first().text == '😀 Token = "<SECRET>" token=tooshort'
    )


def test_detects_full_span_of_random_keys_for_each_alphabet(spark):
    rng = random.Random(0)
    alphabets = [
        string.digits + letters
        for letters in ("ABCDEF", string.ascii_uppercase, string.ascii_letters + "+/")
    ]
    rows = [
        (doc_id, f"é😀 {''.join(rng.choices(alphabets[doc_id % 3], k=40))}, then prose")
        for doc_id in range(300)
    ]
    result_rows = find_secrets(documents(spark, rows)).collect()
    assert (
        sum(("entropy", 3, 43) in map(tuple, row.spans) for row in result_rows) >= 294
    )


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    non_secrets = [
        "3f2b8c1e-9d47-4a6b-b0e5-71c2d9f8a364",
        "QuickBrownFoxJumpsOverLazyDogFactory",
        "/usr/share/quickly/jumping-fox_v2/blaze",
        string.ascii_letters,
        "a1" * 40 + "Z",
    ]
    docs_df = documents(
        spark,
        [
            (0, " ".join(non_secrets[:4])),
            (1, f"{FAKE_SECRET_KEY} token={FAKE_SECRET_KEY}"),
            (2, non_secrets[4].upper()),
        ],
    )
    assert [
        len(row.spans) for row in find_secrets(docs_df).orderBy("doc_id").collect()
    ] == [0, 3, 0]
    assert len(find_secrets(docs_df, []).filter("doc_id = 0").first().spans) >= 3
    allow_listed_row = (
        find_secrets(docs_df, [*ALLOW_LIST, f"^{FAKE_SECRET_KEY}$"])
        .filter("doc_id = 1")
        .first()
    )
    assert list(map(tuple, allow_listed_row.spans)) == [("assign", 33, 71)]


def test_sliding_window_detects_key_inside_low_entropy_string(spark):
    (span,) = (
        find_secrets(documents(spark, [(1, "zq" * 200 + FAKE_SECRET_KEY + "zq" * 200)]))
        .first()
        .spans
    )
    assert 380 < span.start <= 400 and 432 <= span.end < 452


def test_very_long_key_is_reported_as_single_span(spark):
    blob = "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=300_000)
    )
    assert collect_rows(
        find_secrets(documents(spark, [(1, blob)])), "inline(spans)"
    ) == [("entropy", 0, len(blob))]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, f"é password=0a1b2c3d4e5f6a7b8c, {FAKE_SECRET_KEY}."),
        (2, generate_text(0, 50)),
        (3, None),
        (4, ""),
    ]
    redacted_df = redact_secrets(documents(spark, rows), length_column="n_chars")
    expected_rows = [(1, "é password=<SECRET>, <SECRET>."), *rows[1:]]
    assert sorted(collect_rows(redacted_df)) == sorted(
        collect_rows(documents(spark, expected_rows))
    )


def test_edge_case_rows_contain_no_secrets(spark, odd_corpus):
    empty_result = (*scan_secrets_brute_force(""), "")
    assert sorted(collect_rows(plans.secret_spans(spark, odd_corpus))) == [
        (doc_id, *empty_result) for doc_id in deduplicate_texts_by_id(EDGE_CASE_ROWS)
    ]
