import numpy as np
import pytest

from ladderflow.llm import plans
from ladderflow.llm.language import (
    LanguageModel,
    identify_languages,
    filter_by_language,
    extract_page_signals,
    train_language_model,
)
from ladderflow.operators import lookup
from tests.comparing import collect_rows
from tests.llm.building import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [(100 + doc_id, "ok " * 50, lang) for doc_id, _, lang in rows]
    trained_model = train_language_model(documents(spark, rows))
    # Give trigrams shared by all languages the same weight in each, so that the text "ok" is a tie.
    min_weights = trained_model.weights.min(axis=0)
    return LanguageModel(
        trained_model.languages,
        np.where(min_weights > 0, min_weights, trained_model.weights),
    )


def test_held_out_accuracy_on_full_and_truncated_texts(spark, sample_dir):
    docs_df = plans.read_corpus_table(spark, sample_dir)
    trained_model = train_language_model(
        docs_df.filter("doc_id % 2 = 0"), rows_per_language=40
    )
    held_out_df = docs_df.filter("doc_id % 2 = 1")
    for text_expr, min_accuracy in (("text", 0.99), ("left(text, 40)", 0.95)):
        predictions_df = identify_languages(
            held_out_df.selectExpr("doc_id", f"{text_expr} AS text"), trained_model
        ).join(held_out_df, "doc_id")
        assert (
            predictions_df.selectExpr("avg(int(language <=> lang))").first()[0]
            >= min_accuracy
        )


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_metadata_breaks_ties_but_does_not_override_unambiguous_text(
    spark, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    hosts = {
        "en": "a.large.example",
        "de": "b.large.example",
        "fr": "www.petit.example",
    }
    langs = [*hosts, "en", "en"] * 40
    background_rows = [
        (100 + i, generate_text(i, 30, lang), None, hosts[lang])
        for i, lang in enumerate(langs)
    ]
    cases = [
        ("ok", "fr-CA", None, "fr"),
        ("ok", None, "new.fr", "fr"),
        ("ok", None, "B.Large.Example.", "de"),
        ("ok", None, "new.petit.example", "fr"),
        ("ok", None, "unknown.test", "en"),
        (generate_text(0, 30, "de"), "fr", "www.petit.example", "de"),
        ("ok", "xx", None, None),
        ("Совсем другой язык", "en", "a.large.example", None),
    ]
    docs_df = documents(
        spark,
        background_rows + [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)],
    )
    predictions = (
        identify_languages(docs_df, model, declared="lang", host="source")
        .orderBy("doc_id")
        .take(len(cases))
    )
    assert [row.language for row in predictions] == [case[3] for case in cases]
    assert [predictions[doc_id].confidence for doc_id in (0, 6, 7)] == pytest.approx(
        [20 / 22, 1 / 3, 0]
    )


def test_unseen_host_uses_own_domain_prior_over_unrelated_hosts_with_same_suffix(
    spark, model
):
    # These hosts are fictitious.
    lang_host_pairs = [("de", "www.gross.co.zz")] * 60 + [
        ("fr", "www.petit.co.zz")
    ] * 30
    lang_host_pairs += [("en", "192.0.2.1")] * 90 + [("fr", "10.1.7.7")] * 30
    rows = [
        (100 + i, generate_text(i, 30, lang), None, host)
        for i, (lang, host) in enumerate(lang_host_pairs)
    ]
    rows += [
        (0, "ok", None, "new.petit.co.zz"),
        (1, "ok", None, "new.org.zz"),
        (2, "ok", None, "10.2.7.7"),
    ]
    predictions = (
        identify_languages(documents(spark, rows), model, host="source")
        .orderBy("doc_id")
        .take(3)
    )
    assert [row.language for row in predictions] == ["fr", "de", "en"]


def test_extracts_visible_text_declared_language_and_host_from_pages(spark):
    rows = [
        (
            1,
            "//me@M.site.example:80/a?b",
            "<HTML id=x LANG='de-AT'><script>a='</p>'</script><p>seen&amp;<!-- no -->",
        ),
        (
            2,
            "site.example/path",
            '<meta content="fr" http-equiv="Content-Language"><nav>menu</nav>seen<style>open',
        ),
        (2, "site.example/path", None),
        (3, None, None),
        (None, "", ""),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert sorted(
        collect_rows(
            extract_page_signals(pages_df), "page_id", "trim(text)", "declared", "host"
        )
    ) == [
        (1, "seen", "de", "M.site.example"),
        (2, "seen", "fr", "site.example"),
        (3, None, None, None),
    ]


def test_sample_predictions_match_document_labels_and_url_paths(spark, sample_dir):
    predictions_df = plans.corpus_languages(spark, sample_dir)
    for table, join_key, label_expr in (
        ("documents", "doc_id", "lang"),
        ("pages", "page_id", "split(url, '/')[3]"),
    ):
        joined_df = plans.read_corpus_table(spark, sample_dir, table).join(
            predictions_df, join_key, "left"
        )
        assert (
            joined_df.selectExpr(f"avg(int(language <=> {label_expr}))").first()[0]
            >= 0.99
        )


def test_handles_edge_case_rows(spark, model, odd_corpus):
    docs_df = plans.read_corpus_table(spark, odd_corpus)
    languages = dict(
        collect_rows(
            identify_languages(docs_df, model, declared="lang", host="source"),
            "doc_id",
            "language",
        )
    )
    assert len(languages) == 13
    assert [languages[doc_id] for doc_id in (1, 2, 3, 6, 7, 8, 9)] == [
        None,
        None,
        None,
        "de",
        "fr",
        "en",
        None,
    ]
    filtered_df = filter_by_language(
        docs_df, model, ["de", "fr"], declared="lang", host="source"
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id in languages if languages[doc_id] in ("de", "fr")
    }
    assert filter_by_language(
        docs_df, train_language_model(docs_df.filter("lang IS NULL"))
    ).isEmpty()
