"""Production monitoring reports for the served model and the consumer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lag

from ladderflow.functions.literals import sql_literal
from ladderflow.functions.measures import (
    AVERAGES,
    MEDIUM_ERROR_THRESHOLD,
    PREDICTION_COUNT,
    regression_metrics,
)
from ladderflow.functions.numbers import deviation, safe_divide, score_sum
from ladderflow.functions.times import truncate_to_hour
from ladderflow.operators.frames import with_derived_columns, aliased_columns
from ladderflow.schema import FACTS, FEATURES
from ladderflow.sources.warehouse import Warehouse

_PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2000


def compute_serving_metrics(facts: DataFrame) -> DataFrame:
    """Compute the bias and regression metrics of the served predictions, per year and overall (null year)."""
    error_expr = "predicted_score - actual_score"
    metrics = (
        PREDICTION_COUNT
        | {"bias": safe_divide(score_sum(error_expr))}
        | regression_metrics("actual", "error")
    )
    metric_inputs = with_derived_columns(
        facts, {"actual": "double(actual_score)", "error": f"double({error_expr})"}
    )
    return metric_inputs.rollup("source_year").agg(*aliased_columns(metrics))


def summarize_by_model_version(warehouse: Warehouse) -> DataFrame:
    """Return the prediction count, id range and averages per model version. The version is null if unknown."""
    snapshot = warehouse.existing()
    model_changes = sql_literal(
        snapshot.state["model_changes"],
        "array<struct<version: bigint, after_id: bigint>>",
    )
    version_expr = f"try_element_at(filter({model_changes}, change -> change.after_id < prediction_id), -1).version"
    id_range = {
        "first_prediction_id": "min(prediction_id)",
        "last_prediction_id": "max(prediction_id)",
    }
    by_version = warehouse.table(FACTS, snapshot).groupBy(
        *aliased_columns({"model_version": version_expr})
    )
    return by_version.agg(*aliased_columns(PREDICTION_COUNT | id_range | AVERAGES))


def compare_model_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the prediction count, time range and error metrics per ``model_version``.

    ``versions`` maps prediction ids to model versions; unmatched facts are grouped under null.
    ``error_change`` is the change in mean error from the previous version, so negative is an improvement.
    """
    aggregates = {
        **PREDICTION_COUNT,
        "high_error_predictions": f"count_if(prediction_error > {MEDIUM_ERROR_THRESHOLD})",
        "first_prediction_at": "min(prediction_timestamp)",
        "last_prediction_at": "max(prediction_timestamp)",
        **AVERAGES,
    }
    deduplicated_versions = versions.groupBy("prediction_id").agg(
        F.max("model_version").alias("model_version")
    )
    version_stats = (
        facts.join(deduplicated_versions, "prediction_id", "left")
        .groupBy("model_version")
        .agg(*aliased_columns(aggregates))
    )
    version_window = Window.partitionBy(isnull("model_version")).orderBy(
        "model_version"
    )
    previous_error = lag("avg_prediction_error").over(version_window)
    return version_stats.withColumn(
        "error_change", col("avg_prediction_error") - previous_error
    )


def compute_feature_drift(facts: DataFrame, training_data: DataFrame) -> DataFrame:
    """Compute each feature's hourly shift from its training mean, in training standard deviations."""
    stats_structs = ", ".join(
        f"struct('{name}' AS feature_name, avg({name}) AS train_mean, {deviation(name, 'pop')} AS train_stddev)"
        for name in FEATURES
    )
    training_stats = training_data.selectExpr(f"inline(array({stats_structs}))")
    serving_stats = (
        facts.groupBy(
            *aliased_columns(
                {"prediction_hour": truncate_to_hour("prediction_timestamp")}
            )
        )
        .agg(
            *aliased_columns(
                PREDICTION_COUNT | {name: f"avg(double({name}))" for name in FEATURES}
            )
        )
        .unpivot(
            ["prediction_hour", "total_predictions"],
            list(FEATURES),
            "feature_name",
            "served_mean",
        )
    )
    return serving_stats.join(broadcast(training_stats), "feature_name").selectExpr(
        "prediction_hour",
        "feature_name",
        "total_predictions",
        "served_mean",
        "train_mean",
        "train_stddev",
        f"{safe_divide('served_mean - train_mean', 'train_stddev')} AS mean_shift",
    )


def compute_error_quantiles(detail: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the max prediction error, per country and overall (null country)."""
    aggregates = (
        PREDICTION_COUNT
        | _build_quantile_aggregates("prediction_error", "error")
        | {"max_prediction_error": "max(prediction_error)"}
    )
    return detail.rollup("country_name").agg(*aliased_columns(aggregates))


def compute_processing_delay(raw: DataFrame) -> DataFrame:
    """Compute percentiles and the max of the ingestion-to-final-status latency in microseconds, per hour and status."""
    delays = raw.filter("processed_at IS NOT NULL").selectExpr(
        f"{truncate_to_hour('received_at')} AS received_hour",
        "processing_status",
        "bigint(cast(cast(processed_at - received_at AS INTERVAL SECOND) AS decimal(20,6)) * 1000000) AS delay",
    )
    aggregates = {
        "total_events": "count(*)",
        **_build_quantile_aggregates("delay", "delay_us"),
        "max_delay_us": "max(delay)",
    }
    return delays.groupBy("received_hour", "processing_status").agg(
        *aliased_columns(aggregates)
    )


def _build_quantile_aggregates(column: str, suffix: str) -> dict[str, str]:
    """Build percentile aggregates that share one mergeable sketch per group."""
    fractions = ", ".join(str(percentile / 100) for percentile in _PERCENTILES)
    quantiles_expr = (
        f"percentile_approx({column}, array({fractions}), {_QUANTILE_ACCURACY})"
    )
    return {
        f"p{percentile}_{suffix}": f"{quantiles_expr}[{index}]"
        for index, percentile in enumerate(_PERCENTILES)
    }
