"""Score events with a model and conform the results to the fact table schema."""

from pyspark.sql import DataFrame

from ladderflow.functions.literals import sql_name
from ladderflow.functions.measures import absolute_error, has_status
from ladderflow.models.base import PREDICTION, Model
from ladderflow.operators.frames import add_pushdown_barrier, with_derived_columns
from ladderflow.operators.validation import (
    MESSAGE_TEXT,
    VALIDATION_RESULT_COLUMNS,
    validate,
)
from ladderflow.schema import (
    FEATURE_TYPE,
    FEATURES,
    MAX_COUNTRY_LENGTH,
    MAX_SCORE,
    PREDICTION_ERROR,
    SCORE_TYPE,
    TARGET,
    VALID,
)

# The smallest feature value that rounds to 10000 and therefore overflows its decimal type.
_FEATURE_OVERFLOW_THRESHOLD = "9999.9999995D"


def score_payloads(
    df: DataFrame, model: Model, json_sql: str = MESSAGE_TEXT
) -> DataFrame:
    """Validate and score the JSON in ``json_sql``, adding the validation result and the fact columns.

    A valid event that violates a fact table constraint becomes a PREDICTION_ERROR; values are never
    clamped. The fact columns are null unless the final status is VALID. Runs in one pass without
    a shuffle, on a batch or streaming DataFrame.
    """
    violation_conditions = {
        "country": f"length(country) > {MAX_COUNTRY_LENGTH}",
        **{
            feature: f"{feature} >= {_FEATURE_OVERFLOW_THRESHOLD}"
            for feature in FEATURES
        },
        "predicted_score": f"NOT {_is_in_score_range('predicted_score')}",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{name}'"
        for name, condition in violation_conditions.items()
    )
    checked_df = with_derived_columns(
        model.predict(validate(df, json_sql)),
        {"predicted_score": _round_to_score_type(PREDICTION)},
        {"misfit": f"if({has_status(VALID)}, CASE {when_clauses} END, NULL)"},
    )

    error_exprs = {
        "processing_status": f"'{PREDICTION_ERROR}'",
        "error_code": "'constraint'",
        "error_field": "misfit",
        "error_message": "'constraint: ' || misfit || ' does not fit the fact table'",
    }
    fact_exprs = {
        "country": "country",
        "source_year": "int(year)",
        **{feature: f"try_cast({feature} AS {FEATURE_TYPE})" for feature in FEATURES},
        "actual_score": _round_to_score_type(TARGET),
        "predicted_score": "predicted_score",
        "prediction_error": _round_to_score_type(absolute_error(TARGET, PREDICTION)),
    }
    is_accepted = f"{has_status(VALID)} AND misfit IS NULL"
    return add_pushdown_barrier(
        checked_df, [PREDICTION, "predicted_score", "misfit"]
    ).selectExpr(
        *map(sql_name, df.columns),
        *(
            f"if(misfit IS NULL, {name}, {error_exprs[name]}) AS {name}"
            for name in VALIDATION_RESULT_COLUMNS
        ),
        *(
            f"if({is_accepted}, {expr}, NULL) AS {name}"
            for name, expr in fact_exprs.items()
        ),
    )


def get_valid_messages(messages: DataFrame, model: Model) -> DataFrame:
    """Return the messages whose final status is VALID, with their scores."""
    return (
        score_payloads(messages, model)
        .filter(has_status(VALID))
        .drop(*VALIDATION_RESULT_COLUMNS)
    )


def rescore_facts(facts: DataFrame, model: Model) -> DataFrame:
    """Recompute each fact's prediction and error with the model, and add ``is_rescored``.

    A fact whose new prediction is outside the score range keeps its old values.
    """
    error_sql = _round_to_score_type(absolute_error("double(actual_score)", PREDICTION))
    rescored_df = with_derived_columns(
        model.predict(facts),
        {"new_score": _round_to_score_type(PREDICTION)},
        {"is_rescored": _is_in_score_range("new_score")},
        {
            "predicted_score": "if(is_rescored, new_score, predicted_score)",
            "prediction_error": f"if(is_rescored, {error_sql}, prediction_error)",
        },
    )
    return rescored_df.drop(PREDICTION, "new_score")


def _round_to_score_type(value_sql: str) -> str:
    """Return SQL that rounds a double to the stored precision, half away from zero, or null on overflow."""
    return f"try_cast({value_sql} AS {SCORE_TYPE})"


def _is_in_score_range(score_sql: str) -> str:
    return f"(({score_sql} BETWEEN 0 AND {MAX_SCORE}) IS TRUE)"
