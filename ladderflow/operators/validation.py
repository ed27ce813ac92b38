"""Validate events for JSON syntax, required fields, types and ranges.

Invalid events get an error status instead of raising an exception, so no message can fail a job.
"""

import sys
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from ladderflow.functions.json_text import decode_utf8_strict
from ladderflow.functions.literals import sql_literal, sql_double, sql_name, sql_string
from ladderflow.operators.frames import (
    add_pushdown_barrier,
    with_derived_columns,
    aliased_columns,
)
from ladderflow.operators.payloads import extract_payload_fields
from ladderflow.schema import (
    FEATURES,
    FIRST_YEAR,
    INVALID_SCHEMA,
    INVALID_VALUES,
    LAST_YEAR,
    MAX_SCORE,
    TARGET,
    VALID,
)

VALIDATION_RESULT_COLUMNS = (
    "processing_status",
    "error_code",
    "error_field",
    "error_message",
)

# SQL for a Kafka message's value as a string; null if the value is missing or isn't valid UTF-8.
MESSAGE_TEXT = decode_utf8_strict("message_value")


@dataclass(frozen=True)
class FieldSpec:
    """A required field: a ``string``, an ``integer`` or a non-negative finite ``number``.

    ``bounds``, if given, are the inclusive minimum and maximum.
    """

    name: str
    kind: str
    bounds: tuple[float, float] | None = None


EVENT_FIELDS = (
    FieldSpec("country", "string"),
    FieldSpec("year", "integer", (FIRST_YEAR, LAST_YEAR)),
    *(FieldSpec(feature, "number") for feature in FEATURES),
    FieldSpec(TARGET, "number", (0, MAX_SCORE)),
)


@dataclass(frozen=True)
class _ValidationRule:
    status: str
    code: str
    field: str | None
    reason: str
    broken: str


def get_field_types(fields: Sequence[FieldSpec] = EVENT_FIELDS) -> dict[str, str]:
    """Return a mapping from field name to JSON type."""
    return {field.name: field.kind for field in fields}


def validate(
    df: DataFrame,
    json_sql: str = MESSAGE_TEXT,
    fields: Sequence[FieldSpec] = EVENT_FIELDS,
) -> DataFrame:
    """Validate the JSON in the expression ``json_sql``, adding each field's value and the validation result.

    The first violated rule determines the result. ``error_field`` names that rule's field, or all
    missing fields, and ``error_message`` is ``<error_code>: <reason>``.
    """
    rules = _build_rules(fields)
    when_clauses = " ".join(
        f"WHEN {rule.broken} THEN {index}" for index, rule in enumerate(rules)
    )
    missing_fields_sql = ", ".join(
        f"if({rule.broken}, {sql_string(rule.field)}, NULL)"
        for rule in rules
        if rule.code == "missing"
    )
    validated_df = with_derived_columns(
        extract_payload_fields(df, json_sql, get_field_types(fields)),
        {"rule": f"{_build_rule_lookup_sql(rules)}[CASE {when_clauses} END]"},
        {
            "offender": f"if(rule.code = 'missing', concat_ws(',', {missing_fields_sql}), rule.field)"
        },
    )
    return add_pushdown_barrier(
        validated_df, ["payload", "rule", "offender"]
    ).selectExpr(
        *map(sql_name, df.columns),
        "payload.*",
        f"coalesce(rule.status, '{VALID}') AS processing_status",
        "rule.code AS error_code",
        "offender AS error_field",
        "rule.code || ': ' || coalesce(offender, 'the message') || ' ' || rule.reason AS error_message",
    )


def count_rule_violations(
    df: DataFrame,
    json_sql: str = MESSAGE_TEXT,
    fields: Sequence[FieldSpec] = EVENT_FIELDS,
) -> DataFrame:
    """Count violations per rule and field, including those masked by a higher-precedence rule.

    ``sole_violations`` counts the events that would be valid if only that violation were fixed.
    """
    rules = _build_rules(fields)
    violated_rules_sql = ", ".join(
        f"if({rule.broken}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    violations_df = extract_payload_fields(
        df, json_sql, get_field_types(fields)
    ).selectExpr(f"array_compact(array({violated_rules_sql})) AS broken")
    return (
        add_pushdown_barrier(violations_df, ["broken"])
        .selectExpr("size(broken) = 1 AS is_sole", "explode(broken) AS rule_no")
        .groupBy("rule_no")
        .agg(
            *aliased_columns(
                {"violations": "count(*)", "sole_violations": "count_if(is_sole)"}
            )
        )
        .selectExpr(
            f"{_build_rule_lookup_sql(rules)}[rule_no] AS rule",
            "violations",
            "sole_violations",
        )
        .selectExpr(
            "rule.code AS error_code",
            "coalesce(rule.field, 'message') AS error_field",
            "violations",
            "sole_violations",
        )
    )


def extract_error_code(error_message: str) -> str:
    """Return SQL that extracts the error code prefix from a stored error message."""
    return f"substring_index({error_message}, ':', 1)"


def _build_rules(fields: Sequence[FieldSpec]) -> list[_ValidationRule]:
    """Build all validation rules in order of precedence. A field violates at most one of them."""
    syntax_rules = [
        _ValidationRule(
            INVALID_SCHEMA,
            "malformed",
            None,
            "is not one JSON value in UTF-8",
            "NOT is_json",
        ),
        _ValidationRule(
            INVALID_SCHEMA,
            "not_object",
            None,
            "is not a JSON object",
            "is_json AND NOT is_object",
        ),
    ]
    presence_rules = []
    type_rules = []
    integer_range_rules = []
    sign_rules = []
    number_range_rules = []
    for field in fields:
        name = field.name
        value_sql = f"payload.{sql_name(field.name)}"
        is_present = f"present.{sql_name(field.name)}"
        is_missing = f"{value_sql} IS NULL AND is_object AND NOT {is_present}"
        has_wrong_type = f"{value_sql} IS NULL AND {is_present}"
        presence_rules.append(
            _ValidationRule(
                INVALID_SCHEMA, "missing", name, "must be present", is_missing
            )
        )
        type_rules.append(
            _ValidationRule(
                INVALID_SCHEMA,
                "type",
                name,
                f"must be a JSON {field.kind}",
                has_wrong_type,
            )
        )

        low, high = field.bounds or (0, sys.float_info.max)
        range_reason = (
            f"must be between {low} and {high}" if field.bounds else "must fit a double"
        )
        if field.kind == "number":
            is_out_of_range = f"{value_sql} >= 0 AND {value_sql} NOT BETWEEN {sql_double(low)} AND {sql_double(high)}"
            sign_rules.append(
                _ValidationRule(
                    INVALID_VALUES,
                    "negative",
                    name,
                    "must not be negative",
                    f"{value_sql} < 0",
                )
            )
            number_range_rules.append(
                _ValidationRule(
                    INVALID_VALUES, "range", name, range_reason, is_out_of_range
                )
            )
        elif field.bounds:
            is_out_of_range = f"{value_sql} NOT BETWEEN {low} AND {high}"
            integer_range_rules.append(
                _ValidationRule(
                    INVALID_VALUES, "range", name, range_reason, is_out_of_range
                )
            )
    return (
        syntax_rules
        + presence_rules
        + type_rules
        + integer_range_rules
        + sign_rules
        + number_range_rules
    )


def _build_rule_lookup_sql(rules: Sequence[_ValidationRule]) -> str:
    """Build a SQL array literal of rule metadata, indexed by rule number."""
    data_type = (
        "array<struct<status: string, code: string, field: string, reason: string>>"
    )
    return sql_literal([asdict(rule) for rule in rules], data_type)
