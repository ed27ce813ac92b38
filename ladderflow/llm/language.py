"""Language identification that combines text evidence with source metadata in a Bayesian model.

    posterior  ~  P(text | language) * P(declared | language) * P(suffix | language) * P(language | host)

Text evidence dominates for long texts. Short texts depend more on the declared language, the TLD and the host prior.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    desc,
    expr,
    lit,
    lower,
    pmod,
    regexp_extract,
    right,
    xxhash64,
)

from ladderflow.functions.literals import sql_literal, sql_double, sql_string
from ladderflow.llm.arrays import (
    get_bytes_and_offsets,
    list_array,
    padded,
    slice_batches,
)
from ladderflow.llm.corpus import deduplicate_by_key, exclude_documents, workspace
from ladderflow.operators.frames import add_pushdown_barrier, with_derived_columns
from ladderflow.operators.lookup import NARROW_ROW_BYTES, join_lookup
from ladderflow.session import materialize
from ladderflow.tasks import Batches, map_batches

# Country-code TLDs that have one clearly dominant language.
LANGUAGE_TLDS = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

_FEATURE_BITS = 16
_SMOOTHING = 0.1
_SAMPLE_OVERDRAW_FACTOR = 2
# Each byte appears in three overlapping trigrams, so they are not independent evidence.
_TEXT_WEIGHT = 1 / 3
_LETTER_BYTE_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalpha() else 0 for byte in range(256)
)

_INVISIBLE_HTML_PATTERN = r"(?is)<!--.*?(-->|\z)|<(script|style|nav|footer)\b.*?(</\2\s*>|\z)|<[^<>]*>|&#?\w{1,32};"
_LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]+)""",
)
# Common second-level public suffixes, such as "co.uk" or "com.br".
_SECOND_LEVEL_SUFFIX_PATTERN = (
    r"\.(ac|co|com|edu|go|gob|gouv|gov|ne|net|or|org)\.[a-z]{2}$"
)
_NUMERIC_HOST_PATTERN = r"^[0-9.]+$"
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes classifier over hashed byte trigrams.

    ``weights[i, f]`` is the log-likelihood ratio of feature ``f`` in ``languages[i]`` versus random text.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Score each full text, returning one log-likelihood ratio per language (0 if it has no letters)."""
        features, offsets = _extract_trigram_features(texts)
        sums = [
            np.add.reduceat(weights[features], offsets[:-1]) for weights in self.weights
        ]
        return np.reshape(sums, (len(self.languages), len(texts))).T * _TEXT_WEIGHT


def train_language_model(
    labeled_df: DataFrame, *, rows_per_language: int = 2000, max_languages: int = 128
) -> LanguageModel:
    """Train the text model on rows with ``doc_id``, ``text`` and the label column ``lang``.

    The model covers the ``max_languages`` most frequent labels, each trained on a deterministic sample
    of at most ``rows_per_language`` untruncated texts. Rows with a null in any of the three columns are
    ignored. If no rows remain, the model rejects every input.
    """
    rows = labeled_df.select("doc_id", "text", lower("lang").alias("lang")).dropna(
        subset=["doc_id", "lang"]
    )
    row_counts = dict(
        rows.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    languages = tuple(sorted(row_counts))
    counts = np.zeros((len(languages), 2**_FEATURE_BITS))
    if languages:
        sample_rates = sql_literal(
            [
                _SAMPLE_OVERDRAW_FACTOR * rows_per_language / row_counts[lang]
                for lang in languages
            ],
            "array<double>",
        )
        label_sql = (
            f"int(array_position({sql_literal(languages, 'array<string>')}, lang)) - 1"
        )
        candidates_df = with_derived_columns(
            rows.dropna(),
            {
                "label": label_sql,
                "draw": f"xxhash64(doc_id) / {sql_double(2**64)} + 0.5",
            },
        )
        # Keep one row per hash bucket to cap the sample size without shuffling a whole language to one partition.
        bucket = pmod(xxhash64("doc_id"), rows_per_language)
        by_bucket = candidates_df.filter(f"draw < get({sample_rates}, label)").groupBy(
            "label", bucket
        )
        sample_df = by_bucket.agg(
            expr("make_valid_utf8(min(struct(draw, text)).text) AS text")
        ).select("label", "text")
        partial_counts_df = map_batches(
            sample_df, _count_trigrams, "cell bigint, count bigint"
        )
        totals = (
            partial_counts_df.groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    # Feature 0 is the trigram with no letters, which carries no signal.
    counts[:, 0] = 0
    counts += _SMOOTHING
    weights = np.log(counts / counts.mean(axis=1, keepdims=True))
    weights[:, 0] = 0
    return LanguageModel(languages, weights)


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, visible ``text``, ``declared`` language and ``host`` from pages with ``url`` and ``html``.

    Scripts, styles, comments, navigation and footers are stripped from the text. Missing values are null.
    """
    declared = ", ".join(
        f"nullif(regexp_extract(html, {sql_string(pattern)}, 1), '')"
        for pattern in _LANGUAGE_DECLARATION_PATTERNS
    )
    return deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )[0].selectExpr(
        "page_id",
        f"regexp_replace(html, {sql_string(_INVISIBLE_HTML_PATTERN)}, ' ') AS text",
        f"coalesce({declared}) AS declared",
        f"nullif(regexp_extract(url, {sql_string(_HOST_PATTERN)}, 1), '') AS host",
    )


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    *,
    key: str = "doc_id",
    declared: str | None = None,
    host: str | None = None,
    declared_odds: float = 20,
    suffix_odds: float = 5,
    prior_strength: float = 10,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each ``key`` with its ``language``, posterior ``confidence`` and text-only ``text_language``.

    ``declared`` and ``host`` are optional column names. A declaration such as ``de-AT`` multiplies the
    odds of its language by ``declared_odds``, and a country-code TLD by ``suffix_odds``. The host prior
    sums the text posteriors of the host's other rows, smoothed with ``prior_strength`` pseudo-counts from
    the domain prior. The domain prior backs off to the TLD, and the TLD to the whole table, in the same way.
    The domain is the name registered under the TLD or a suffix such as ``co.uk``; an IP address is its own domain.

    Null or unknown declarations and hosts contribute no evidence, and ties resolve to the first language
    in the model. A row is rejected (null ``language``) if its confidence is below ``min_confidence``, or
    if its text is null, has no letters or scores no better than random text in every language; the last
    three cases have confidence 0. Texts are not truncated. Rows with a null key are dropped, extra
    columns are ignored, rows are deduplicated by key, and empty input produces empty output.
    """
    if not model.languages:
        keys_df = rows.select(col(key).cast("bigint")).dropna().distinct()
        return keys_df.selectExpr(
            "*",
            "string(NULL) AS language",
            "0D AS confidence",
            "string(NULL) AS text_language",
        )
    languages_sql = sql_literal(model.languages, "array<string>")
    language_by_tld = {
        tld: language
        for language, tlds in LANGUAGE_TLDS.items()
        for tld in tlds.split()
    }
    normalized_df = rows.select(
        col(key).cast("bigint").alias("id"),
        "text",
        regexp_extract(lower(declared or lit("")), r"[a-z]{2,8}", 0).alias("declared"),
        # DNS names have at most 253 characters. Keep the rightmost ones, which determine the domain and TLD.
        right(
            btrim(lower(coalesce(host or lit(""), lit(""))), lit(". ")), lit(253)
        ).alias("host"),
    )
    normalized_df = deduplicate_by_key(normalized_df, "id")[0].withColumn(
        "text", expr("coalesce(make_valid_utf8(text), '')")
    )

    with workspace(rows.sparkSession) as materialize_temp:
        schema = "id bigint, declared string, host string, evidence array<double>, vote array<double>"
        scored_df, _ = materialize_temp(
            map_batches(normalized_df, _score_texts, schema, model=model)
        )
        hosts_df, host_count = materialize_temp(
            _sum_votes(scored_df.filter("host != ''"), "host", len(model.languages))
        )
        priors_df = _compute_host_priors(
            hosts_df, host_count, len(model.languages), prior_strength
        )
        with_priors_df = _left_join_lookup(
            scored_df,
            priors_df,
            "host",
            host_count,
            len(model.languages),
            spread_by="id",
        )

        tld_language_sql = f"try_element_at({sql_literal(language_by_tld, 'map<string, string>')}, substring_index(host, '.', -1))"
        log_terms = (
            "evidence[i]",
            f"if(name = declared, {sql_double(math.log(declared_odds))}, 0)",
            f"if(name = {tld_language_sql}, {sql_double(math.log(suffix_odds))}, 0)",
            f"coalesce(ln(greatest(host_votes[i] - vote[i], 0) + {prior_strength} * domain_prior[i]), 0)",
        )
        log_scores_sql = (
            f"transform({languages_sql}, (name, i) -> {' + '.join(log_terms)})"
        )
        log_scores_df = add_pushdown_barrier(
            with_derived_columns(with_priors_df, {"logs": log_scores_sql}), ["logs"]
        )
        posterior_sql = "1 / aggregate(logs, 0D, (total, log) -> total + exp(log - array_max(logs)))"
        confidence_df = log_scores_df.withColumn(
            "confidence", expr(f"if(array_max(evidence) > 0, {posterior_sql}, 0)")
        )

        def argmax_language(scores_col: str) -> str:
            return f"element_at({languages_sql}, int(array_position({scores_col}, array_max({scores_col}))))"

        return materialize(
            confidence_df.select(
                col("id").alias(key),
                expr(
                    f"if(confidence > 0 AND confidence >= {min_confidence}, {argmax_language('logs')}, NULL) AS language"
                ),
                "confidence",
                expr(
                    f"if(confidence > 0, {argmax_language('evidence')}, NULL) AS text_language"
                ),
            )
        )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Keep documents that :func:`identify_languages` assigns to ``languages`` (default: any), with all columns."""
    predictions_df = identify_languages(docs, model, **options)
    is_accepted = col("language").isin(
        list(model.languages if languages is None else languages)
    )
    return exclude_documents(
        docs, predictions_df.filter(~coalesce(is_accepted, lit(False)))
    )


def _compute_host_priors(
    hosts_df: DataFrame, host_count: int, num_languages: int, prior_strength: float
) -> DataFrame:
    """Return each host's votes and its leave-one-out prior, smoothed over the domain, TLD and global levels."""
    is_numeric, has_second_level_suffix = (
        f"host RLIKE {sql_string(pattern)}"
        for pattern in (_NUMERIC_HOST_PATTERN, _SECOND_LEVEL_SUFFIX_PATTERN)
    )
    hierarchy_columns = {
        "domain": f"if({is_numeric}, host, substring_index(host, '.', if({has_second_level_suffix}, -3, -2)))",
        "suffix": f"if({is_numeric}, '', substring_index(host, '.', -1))",
    }
    hosts_df = with_derived_columns(hosts_df, hierarchy_columns)
    global_votes = hosts_df.agg(
        *(
            coalesce(F.sum(col("vote")[index]), lit(0.0))
            for index in range(num_languages)
        )
    ).first()
    levels_df = hosts_df.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        votes_df = _sum_votes(hosts_df, level, num_languages).withColumnRenamed(
            "vote", f"{level}_votes"
        )
        levels_df = _left_join_lookup(
            levels_df, votes_df, level, host_count, num_languages, spread_by="host"
        )

    uniform_prior_sql = f"array_repeat(1D / {num_languages}, {num_languages})"
    levels_df = with_derived_columns(
        levels_df,
        {
            "all_votes": sql_literal(global_votes, "array<double>"),
            "prior": uniform_prior_sql,
        },
    )
    for parent, child in (("all", "suffix"), ("suffix", "domain"), ("domain", "host")):
        sibling_votes_sql = f"greatest({parent}_votes[i] - {child}_votes[i], 0)"
        mass_sql = f"transform(prior, (share, i) -> {sibling_votes_sql} + {prior_strength} * share)"
        levels_df = add_pushdown_barrier(
            with_derived_columns(levels_df, {"mass": mass_sql}), ["mass"]
        )
        levels_df = with_derived_columns(
            levels_df,
            {
                "prior": "transform(mass, own -> own / aggregate(mass, 0D, (sum, m) -> sum + m))"
            },
        )
    return levels_df.selectExpr("host", "host_votes", "prior AS domain_prior")


def _sum_votes(rows: DataFrame, group_key: str, num_languages: int) -> DataFrame:
    return rows.groupBy(group_key).agg(
        array(*(F.sum(col("vote")[index]) for index in range(num_languages))).alias(
            "vote"
        )
    )


def _left_join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    lookup_rows: int,
    num_languages: int,
    spread_by: str,
) -> DataFrame:
    row_bytes = 3 * NARROW_ROW_BYTES + 16 * num_languages
    return join_lookup(
        rows,
        lookup_df,
        [join_key],
        lookup_rows=lookup_rows,
        row_bytes=row_bytes,
        spread_by=spread_by,
        how="left",
    )


def _extract_trigram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature of each byte trigram of the lowercased letters, and the offset of each text."""
    data, offsets = get_bytes_and_offsets(
        padded(pc.utf8_lower(texts), before="  ", after="  ")
    )
    letters = data.tobytes().translate(_LETTER_BYTE_TABLE) + bytes(3)
    trigrams = np.ndarray(len(data), "<u4", letters, strides=1) & 0xFFFFFF
    trigrams *= 0x9E3779B1
    return (trigrams >> 32 - _FEATURE_BITS).astype(np.intp), offsets


def _count_trigrams(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        features, offsets = _extract_trigram_features(batch["text"])
        labels = np.repeat(batch["label"].to_numpy().astype(np.int64), np.diff(offsets))
        flat_indices, counts = np.unique(
            labels << _FEATURE_BITS | features, return_counts=True
        )
        yield pa.record_batch({"cell": flat_indices, "count": counts})


def _score_texts(batches: Batches, model: LanguageModel) -> Batches:
    """Compute each text's log-likelihood ratios (``evidence``) and text-only posterior (``vote``) for host priors."""
    for batch in slice_batches(batches):
        evidence = model.evidence(batch["text"])
        max_evidence = evidence.max(axis=1, keepdims=True)
        odds = np.exp(evidence - max_evidence)
        votes = odds / odds.sum(axis=1, keepdims=True) * (max_evidence > 0)
        offsets = np.arange(batch.num_rows + 1) * len(model.languages)
        scores = {
            "evidence": list_array(evidence.ravel(), offsets),
            "vote": list_array(votes.ravel(), offsets),
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("id", "declared", "host")} | scores
        )
