"""Dashboard report job: a read-only warehouse client that depends only on its location and view names."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from ladderflow.functions.measures import AVERAGES, PREDICTION_COUNT
from ladderflow.operators.frames import union_by_name
from ladderflow.reports.kpis import get_top_countries, count_by_error_band
from ladderflow.schema import SCORE_COLUMNS
from ladderflow.session import (
    run_concurrently,
    create_isolated_session,
    temporary_tables,
)
from ladderflow.sources.exports import Export
from ladderflow.sources.warehouse import Warehouse

_VALUE_TYPE = "decimal(23,4)"


def write_dashboard_report(
    spark: SparkSession, warehouse_path: str, output_path: str
) -> DataFrame:
    """Write each visual's ``label`` and ``value`` pairs to ``<output_path>/<visual>`` and return their union.

    All visuals read the same snapshot, and the prediction detail join is computed only once.
    """
    client_session = create_isolated_session(spark)
    Warehouse(client_session, warehouse_path).open_views()
    export = Export(client_session, output_path, "dashboard report")
    with temporary_tables(client_session) as materialize:
        detail_columns = ("prediction_id", "country_name", "error_band", *SCORE_COLUMNS)
        visuals = _build_visuals(
            client_session,
            materialize(
                client_session.table("pbi_predictions_detail").select(*detail_columns)
            )[0],
        )
        run_concurrently(
            client_session,
            *(partial(export.write, name, df) for name, df in visuals.items()),
        )
    export.publish()
    reader = spark.read.schema(f"label string, value {_VALUE_TYPE}")
    return union_by_name(
        reader.parquet(export.path(name)).select(lit(name).alias("visual"), "*")
        for name in visuals
    )


def _build_visuals(spark: SparkSession, detail_df: DataFrame) -> dict[str, DataFrame]:
    def select_label_value(df: DataFrame, label: str, value: str) -> DataFrame:
        return df.selectExpr(
            f"string({label}) AS label", f"cast({value} AS {_VALUE_TYPE}) AS value"
        )

    card_entries = ", ".join(
        f"'{name}', cast({name} AS {_VALUE_TYPE})"
        for name in PREDICTION_COUNT | AVERAGES
    )
    minute_label = "substring_index(string(prediction_minute), ':', 2)"
    top_errors_df = detail_df.orderBy(desc("prediction_error"), "prediction_id").limit(
        12
    )
    return {
        "cards": select_label_value(
            spark.table("pbi_kpi_summary").selectExpr(f"explode(map({card_entries}))"),
            "key",
            "value",
        ),
        "error_trend": select_label_value(
            spark.table("pbi_prediction_trend"), minute_label, "avg_prediction_error"
        ),
        "event_quality": select_label_value(
            spark.table("pbi_event_quality"), "processing_status", "total_events"
        ),
        "top_countries": select_label_value(
            get_top_countries(detail_df), "country_name", "total_predictions"
        ),
        "error_by_year": select_label_value(
            spark.table("pbi_year_summary"), "source_year", "avg_prediction_error"
        ),
        "error_bands": select_label_value(
            count_by_error_band(detail_df), "error_band", "total_predictions"
        ),
        "top_errors": select_label_value(
            top_errors_df, "prediction_id", "prediction_error"
        ),
        "latest": select_label_value(
            detail_df.orderBy(desc("prediction_id")).limit(15),
            "prediction_id",
            "prediction_error",
        ),
        "scatter_actual": select_label_value(
            detail_df, "prediction_id", "actual_score"
        ),
        "scatter_predicted": select_label_value(
            detail_df, "prediction_id", "predicted_score"
        ),
    }
