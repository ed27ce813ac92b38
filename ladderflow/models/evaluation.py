"""Model evaluation on held-out data."""

from itertools import batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct

from ladderflow.functions.measures import absolute_error, regression_metrics
from ladderflow.models.base import PREDICTION, Model
from ladderflow.models.forest import MllibModel
from ladderflow.models.linear import (
    EMPTY_FACTOR,
    TERMS,
    LinearModel,
    factors_by,
    fit_from_factor,
    merge_factors,
    factor_row_count,
)
from ladderflow.models.registry import ModelRegistry, iter_linear_models
from ladderflow.operators.frames import (
    with_derived_columns,
    aliased_columns,
    union_by_name,
)
from ladderflow.schema import FEATURES, TARGET
from ladderflow.session import materialize, create_small_dataframe

_MODELS_PER_PASS = 16
_WEIGHTS_SCHEMA = {
    "term": "string",
    "term_no": "int",
    "weight": "double",
    "train_rows": "bigint",
}
_IMPORTANCES_SCHEMA = {
    "feature_name": "string",
    "importance": "double",
    "importance_rank": "int",
    "train_rows": "bigint",
}
_COMPARISON_SCHEMA = {
    "model_id": "bigint",
    "row_count": "bigint",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
}


class Metrics(NamedTuple):
    """Mean absolute error, root mean squared error and R-squared; None where undefined."""

    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


def evaluate(model: Model | None, observations: DataFrame) -> Metrics:
    """Compute the model's metrics on the observations in a single aggregation."""
    if model is None:
        return Metrics()
    metrics = regression_metrics(TARGET, f"{PREDICTION} - {TARGET}")
    return Metrics(
        **model.predict(observations).agg(*aliased_columns(metrics)).first().asDict()
    )


def score_holdout(model: Model | None, test_df: DataFrame) -> DataFrame:
    """Return each test row with its unrounded prediction and error; both are null if there is no model."""
    scored = (
        model.predict(test_df)
        if model
        else with_derived_columns(test_df, {PREDICTION: "double(NULL)"})
    )
    return scored.selectExpr(
        "ordinal",
        "country",
        "year",
        TARGET,
        f"{PREDICTION} AS predicted_score",
        f"{absolute_error(TARGET, PREDICTION)} AS prediction_error",
    )


def load_model_weights(registry: ModelRegistry) -> DataFrame:
    """Return one row per term of the current linear model; weights are null if the registry is empty."""
    weights = registry.load().weights if registry.latest_version() else {}
    train_rows = registry.train_rows()
    rows = [
        (term, term_no, weights.get(term), train_rows)
        for term_no, term in enumerate(TERMS)
    ]
    return create_small_dataframe(registry.spark, rows, _WEIGHTS_SCHEMA)


def rank_feature_importances(
    spark: SparkSession, forest: MllibModel | None, train_rows: int
) -> DataFrame:
    """Rank the forest's features by importance, breaking ties by name."""
    importances = (
        forest.feature_importances() if forest else dict.fromkeys(FEATURES, 0.0)
    )
    ranking = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = [
        (feature, importances[feature], rank, train_rows)
        for rank, feature in enumerate(ranking, 1)
    ]
    return create_small_dataframe(spark, rows, _IMPORTANCES_SCHEMA)


def backtest(observations: DataFrame) -> DataFrame:
    """Evaluate each year after the first with a linear model fitted on all earlier years.

    One pass computes the R factors for all fits, and a second pass scores all years.
    """
    observations = materialize(observations)
    factors = factors_by(observations, TARGET, "year")
    prediction_sql = "double(NULL)"
    train_rows_sql = "bigint(NULL)"
    cumulative_factor = EMPTY_FACTOR
    for last_train_year, year in pairwise(sorted(factors)):
        cumulative_factor = merge_factors(cumulative_factor, factors[last_train_year])
        prediction_sql = f"if(year = {year}, {fit_from_factor(cumulative_factor).formula()}, {prediction_sql})"
        train_rows_sql = f"if(year = {year}, {factor_row_count(cumulative_factor)}L, {train_rows_sql})"
    return (
        with_derived_columns(
            observations,
            {
                "test_year": "year",
                "train_rows": train_rows_sql,
                "error": f"{prediction_sql} - {TARGET}",
            },
        )
        .filter("train_rows IS NOT NULL")
        .groupBy("test_year", "train_rows")
        .agg(
            *aliased_columns(
                {"test_rows": "count(*)", **regression_metrics(TARGET, "error")}
            )
        )
    )


def compare_linear_models(observations: DataFrame, models: DataFrame) -> DataFrame:
    """Compute metrics for every model in a table of linear models, flagging the current and the best.

    Each pass scores a batch of models as separate columns, which avoids cross joining rows with
    models. Ties for the best model are broken in favour of the newer one.
    """
    batch_results = [
        _evaluate_model_batch(observations, dict(batch))
        for batch in batched(iter_linear_models(models), _MODELS_PER_PASS)
    ]
    empty_df = create_small_dataframe(observations.sparkSession, [], _COMPARISON_SCHEMA)
    results = materialize(
        union_by_name([empty_df, *batch_results]).filter("row_count > 0")
    )
    current_id = results.selectExpr("max(model_id)").scalar()
    best_id = results.selectExpr("min_by(model_id, struct(rmse, -model_id))").scalar()
    return results.withColumns(
        {
            "is_current": col("model_id") == current_id,
            "is_best": col("model_id") == best_id,
        }
    )


def _evaluate_model_batch(
    observations: DataFrame, models: dict[int, LinearModel]
) -> DataFrame:
    error_exprs = {
        f"error_{index}": f"{model.formula()} - {TARGET}"
        for index, model in enumerate(models.values())
    }
    metric_structs = [
        struct(
            *aliased_columns(
                {
                    "model_id": f"{model_id}L",
                    "row_count": "count(*)",
                    **regression_metrics(TARGET, error_col),
                }
            )
        )
        for model_id, error_col in zip(models, error_exprs)
    ]
    return (
        with_derived_columns(observations, error_exprs)
        .agg(array(*metric_structs).alias("models"))
        .selectExpr("inline(models)")
    )
