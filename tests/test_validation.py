"""Tests for message validation and scoring. The messages are synthetic, and many are deliberately corrupted."""

import json
import math
import random
from decimal import Decimal

import pytest

from ladderflow.models.linear import LinearModel
from ladderflow.operators.scoring import rescore_facts, score_payloads
from ladderflow.operators.validation import FieldSpec, validate
from ladderflow.reports.traffic import detect_payload_schema_drift
from ladderflow.schema import (
    FACTS,
    FEATURES,
    MESSAGES,
    NUMERIC_COLUMNS,
    OBSERVATION_COLUMNS,
    SCORE_COLUMNS,
    TARGET,
)
from tests.awkward import VALIDATION_CASES
from tests.building import MODEL, make_event_json, make_fact_row, make_table_df, message
from tests.comparing import collect_rows


def messages(spark, payloads):
    return make_table_df(
        spark,
        MESSAGES,
        [message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def validate_with_reference_parser(payload):
    """Return the expected error code, error field and parsed values, using Python's JSON parser."""
    try:
        event = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return "malformed", None, None
    if not isinstance(event, dict):
        return "not_object", None, None
    field_types = {"country": str, "year": int} | dict.fromkeys(
        NUMERIC_COLUMNS, int | float
    )
    if missing_fields := [name for name in field_types if name not in event]:
        return "missing", ",".join(missing_fields), None
    checks = [
        (
            "type",
            field_types,
            lambda name: not isinstance(event[name], field_types[name]),
        ),
        ("range", ["year"], lambda name: event[name] not in range(2015, 2020)),
        ("negative", NUMERIC_COLUMNS, lambda name: event[name] < 0),
        (
            "range",
            NUMERIC_COLUMNS,
            lambda name: math.isinf(event[name]) or name == TARGET and event[name] > 10,
        ),
    ]
    violations = (
        (code, name, None)
        for code, names, is_invalid in checks
        for name in names
        if is_invalid(name)
    )
    return next(
        violations, (None, None, tuple(event[name] for name in OBSERVATION_COLUMNS))
    )


def mutate_payload(rng, text=make_event_json()):
    tokens = [
        *'{}[]":,.-+eE09 \n\\',
        "null",
        "true",
        "e999",
        '"year"',
        ', "gdp": 2',
        "\\u00e9",
        "NaN",
        "",
    ]
    for _ in range(rng.choice([1, 1, 1, 2, 3])):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(tokens)
            + text[position + rng.choice([0, 1, 3]) :]
        )
    return text.encode()


def test_assigns_expected_status_error_code_and_field(spark):
    payloads, expected = zip(*VALIDATION_CASES)
    scored_df = score_payloads(messages(spark, payloads), MODEL).orderBy("kafka_offset")
    assert collect_rows(
        scored_df, "processing_status", "error_code", "error_field"
    ) == list(expected)


def test_error_message_includes_code_and_field(spark):
    scored_df = score_payloads(
        messages(spark, [payload for payload, _ in VALIDATION_CASES]), MODEL
    )
    for status, code, field, error_message in collect_rows(
        scored_df, "processing_status", "error_code", "error_field", "error_message"
    ):
        assert (
            error_message is None
            if status == "VALID"
            else error_message.startswith(f"{code}: {field or 'the message'} ")
        )


def test_validation_matches_reference_parser_on_fuzzed_payloads(spark):
    rng = random.Random(11)
    payloads = [mutate_payload(rng) for _ in range(20_000)]
    validated_df = validate(messages(spark, payloads)).orderBy("kafka_offset")
    valid_values_expr = (
        f"if(error_code IS NULL, struct({', '.join(OBSERVATION_COLUMNS)}), NULL)"
    )
    results = collect_rows(validated_df, "error_code", "error_field", valid_values_expr)
    assert {code for code, *_ in results} >= {
        None,
        "malformed",
        "missing",
        "type",
        "range",
        "negative",
    }
    assert [
        payload
        for payload, result in zip(payloads, results)
        if result != validate_with_reference_parser(payload)
    ] == []


def test_rewriting_oversized_payloads_preserves_validation_results(spark):
    rng = random.Random(12)
    nested_json = '[{"a": [1, "]", {}], "b": {"c": [[], [true]]}}, "\\"[", [null]]'
    # Pad with trailing whitespace to trigger the code path for payloads that may exceed the parser's limits.
    payloads = [
        mutate_payload(rng, make_event_json(extra=nested_json, more=nested_json))
        + b" " * 50_000
        for _ in range(1500)
    ]
    validated_df = validate(messages(spark, payloads)).orderBy("kafka_offset")
    valid_values_expr = (
        f"if(error_code IS NULL, struct({', '.join(OBSERVATION_COLUMNS)}), NULL)"
    )
    results = collect_rows(validated_df, "error_code", "error_field", valid_values_expr)
    assert [
        payload.strip()
        for payload, result in zip(payloads, results)
        if result != validate_with_reference_parser(payload)
    ] == []


def test_adversarial_payloads_do_not_fail_jobs(spark):
    tokens = [
        "[" * 990 + "]" * 990,
        '{"a":' * 990 + "1" + "}" * 990,
        "[" * 100_000,
        '{"\\ud800": 1, "\\ud801": 2, "a": 3}',
        '[{"a": 1, "A": 0.5}, {"a": "x"}, 1e40, ' + "9" * 38 + ", 0." + "1" * 38 + "]",
        "{" + ", ".join(f'"key {number}": 0' for number in range(50_000)) + "}",
        "1" + ', "gdp": 1' * 50_000 + ', "gdp": null',
        "1e99999999999999999999",
        "9" * 5000,
        '"' + "\\n" * 200_000 + '"',
    ]
    adversarial_df = messages(
        spark, [make_event_json(gdp=token) for token in tokens] + tokens
    )
    statuses = collect_rows(score_payloads(adversarial_df, MODEL), "processing_status")
    assert len(statuses) == 2 * len(tokens) and ("VALID",) not in statuses
    assert (
        detect_payload_schema_drift(adversarial_df).filter("field_name = 'gdp'").count()
        == 5
    )


@pytest.mark.parametrize("extra", [{}, {"note": "null"}])
def test_only_unpaired_surrogates_are_replaced(spark, extra):
    event = make_event_json(country=r'"\ud83c\udf0d \\ud800 \udf0d\ud83c"', **extra)
    assert collect_rows(
        validate(messages(spark, [event])), "error_code", "country"
    ) == [(None, "\U0001f30d \\ud800 \ufffd\ufffd")]


def test_validates_json_exceeding_spark_parser_limits(spark):
    deeply_nested_json = '[{"a": "]", "b": ' * 30_000 + "1" + "}, 2]" * 30_000
    cases = {
        make_event_json(extra="[" * 1001 + "]" * 1001): None,
        make_event_json(extra=deeply_nested_json): None,
        make_event_json(gdp="0." + "9" * 1100): None,
        make_event_json(**{"k" * 50_001: "1"}): None,
        make_event_json(extra=deeply_nested_json.replace("1}", "1,}")): "malformed",
        make_event_json(extra=deeply_nested_json[:-1]): "malformed",
        make_event_json(extra=deeply_nested_json, more="NaN"): "malformed",
        make_event_json(extra=deeply_nested_json) + "{}": "malformed",
        make_event_json(gdp=deeply_nested_json): "type",
        make_event_json(gdp="9" * 1100): "range",
        make_event_json(year="2017." + "0" * 1100): "type",
        deeply_nested_json: "not_object",
    }
    validated_rows = validate(messages(spark, cases)).orderBy("kafka_offset").collect()
    assert [row.error_code for row in validated_rows] == list(cases.values())
    assert {(row.country, row.year, row.gdp) for row in validated_rows[:4]} == {
        ("Arvel", 2017, 1.0)
    }


def test_fields_and_ranges_are_configurable(spark):
    fields = [
        FieldSpec("it's.odd", "string"),
        FieldSpec("wave", "integer", (1, 3)),
        FieldSpec("share", "number", (0.5, 1)),
    ]
    events = [
        {"it's.odd": "a", "wave": wave, "share": share}
        for wave, share in [(3, 1), (4, 1), (1, 0.2), (1, -1)]
    ]
    validated_df = validate(
        messages(spark, [*map(json.dumps, events), '{"wave": 1, "x": 1}']),
        fields=fields,
    )
    assert collect_rows(
        validated_df.orderBy("kafka_offset"), "error_code", "error_field"
    ) == [
        (None, None),
        ("range", "wave"),
        ("range", "share"),
        ("negative", "share"),
        ("missing", "it's.odd,share"),
    ]


@pytest.mark.parametrize(
    ("actual", "predicted", "stored"),
    [
        ("5.0004", 4.7496, ("5.000", "4.750", "0.251")),
        ("0.5005", 0.0, ("0.501", "0.000", "0.501")),
        ("1", -0.0004, ("1.000", "0.000", "1.000")),
        ("1", 10.0004, ("1.000", "10.000", "9.000")),
        ("1", -0.0005, None),
        ("1", math.nan, None),
    ],
)
def test_scores_are_rounded_half_up_after_computing_error(
    spark, actual, predicted, stored
):
    constant_model = LinearModel(predicted, dict.fromkeys(FEATURES, 0.0))
    scored_df = score_payloads(
        messages(spark, [make_event_json(**{TARGET: actual})]), constant_model
    )
    assert collect_rows(scored_df, *SCORE_COLUMNS) == [
        tuple(map(Decimal, stored)) if stored else (None, None, None)
    ]


def test_coefficients_are_matched_to_features_by_name(spark):
    reordered_model = LinearModel(
        MODEL.intercept, dict(reversed(MODEL.coefficients.items()))
    )
    assert collect_rows(
        score_payloads(messages(spark, [make_event_json()]), reordered_model),
        "predicted_score",
    ) == [(Decimal("5.25"),)]


def test_rescoring_keeps_original_scores_when_prediction_is_out_of_range(spark):
    facts_df = make_table_df(
        spark,
        FACTS,
        [
            make_fact_row(1, 1, scores=("6", "1", "5")),
            make_fact_row(2, 2, scores=("6", "1", "5"), gdp=50),
        ],
    )
    rescored_df = rescore_facts(facts_df, MODEL).orderBy("prediction_id")
    assert collect_rows(rescored_df, *SCORE_COLUMNS, "is_rescored") == [
        (6, 5.25, 0.75, True),
        (6, 1, 5, False),
    ]
