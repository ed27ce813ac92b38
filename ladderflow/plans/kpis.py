"""Plans for the dashboard's KPIs, views and measures."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.functions.measures import HIGH_ERROR_BAND, MEDIUM_ERROR_BAND
from ladderflow.plans.inputs import detail, load_facts, raw_events, load_star_schema
from ladderflow.reports import kpis, measures, monitoring, views
from ladderflow.schema import VALID


def kpi_average_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean error across all predictions."""
    return kpis.compute_average_error(load_facts(spark, data_dir))


def kpi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction count, mean scores and mean error per country, ordered by count descending."""
    return kpis.summarize_volume_by_country(detail(spark, data_dir))


def kpi_predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual score of every prediction, newest first."""
    return kpis.get_predicted_vs_actual(detail(spark, data_dir))


def kpi_prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction count, mean scores and mean error per minute."""
    return views.compute_prediction_trend(load_facts(spark, data_dir)).orderBy(
        "prediction_minute"
    )


def kpi_processing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per processing status, with each status's share of the total."""
    return kpis.processing_status(raw_events(spark, data_dir))


def kpi_error_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max error per source year."""
    return kpis.error_by_year(load_facts(spark, data_dir))


def kpi_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest errors."""
    return kpis.top_errors(load_star_schema(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPI cards: prediction count, mean scores, and mean, min and max error."""
    return views.kpi_summary(load_facts(spark, data_dir))


def raw_event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw event with its processing outcome, Kafka position, timestamps and payload."""
    return views.build_raw_event_view(raw_events(spark, data_dir))


def prediction_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to its country, date, and raw event status and payload."""
    return views.joined_predictions(load_star_schema(spark, data_dir))


def predictions_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its dimensions, absolute error and error band."""
    return detail(spark, data_dir)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction count, mean scores, and mean, min and max error per country."""
    return views.summarize_by_country(detail(spark, data_dir))


def year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction count, mean scores and mean error per source year."""
    return views.summarize_by_year(load_facts(spark, data_dir)).orderBy("source_year")


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven model quality and event quality measures, with no filters applied."""
    return measures.compute_dashboard_measures(load_star_schema(spark, data_dir))


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures per country for valid events from 2016 to 2018 with a medium or high error."""
    slicers = measures.Slicers(
        source_year=[2016, 2017, 2018],
        error_band=[MEDIUM_ERROR_BAND, HIGH_ERROR_BAND],
        processing_status=[VALID],
    )
    return measures.compute_prediction_measures(
        detail(spark, data_dir), slicers, by=["country_name"]
    )


def measures_for_all_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of prediction measures over year, country, error band and status."""
    return measures.compute_measures_cube(detail(spark, data_dir))


def error_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per error band."""
    return kpis.count_by_error_band(detail(spark, data_dir))


def top_countries_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by prediction count."""
    return kpis.get_top_countries(detail(spark, data_dir))


def top_countries_by_volume_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty countries by prediction count, with their mean error."""
    return kpis.get_top_countries_with_error(detail(spark, data_dir))


def top_errors_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three predictions with the largest errors for each country."""
    return kpis.get_top_errors_per_country(detail(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen most recently loaded predictions, with their raw event ID and status."""
    return kpis.get_latest_predictions(load_star_schema(spark, data_dir))


def score_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall min and max across actual and predicted scores."""
    return kpis.compute_score_extent(detail(spark, data_dir))


def score_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin predicted vs. actual scores into a grid and count predictions per cell and error band."""
    return kpis.compute_score_density(detail(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the prediction error, per country and overall."""
    return monitoring.compute_error_quantiles(detail(spark, data_dir))
