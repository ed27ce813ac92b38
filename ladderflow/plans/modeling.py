"""Plans for model training, selection and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from ladderflow.jobs import train
from ladderflow.models import evaluation
from ladderflow.models.registry import ModelRegistry
from ladderflow.operators.cleaning import clean_curated, deduplicate_observations
from ladderflow.plans.inputs import (
    load_facts,
    load_harmonized_lines,
    load_ordered_split,
)
from ladderflow.reports import monitoring
from ladderflow.schema import CURATED, LINEAR_MODELS, LINES, MODEL_VERSIONS
from ladderflow.session import new_scratch_path
from ladderflow.sources.tables import read_table, get_table_path


def ordered_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the first 70 percent of cleaned observations, in source order, as train and the rest as test."""
    return load_ordered_split(spark, data_dir).labelled()


def train_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the linear model offline, save the dataset, model and metrics, and return the metrics."""
    outputs = train.TrainingOutputs.under(new_scratch_path(spark, "training"))
    return train.train_model(spark, get_table_path(data_dir, LINES), outputs, "linear")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the random forest offline, save the dataset, model and metrics, and return the metrics."""
    outputs = train.TrainingOutputs.under(new_scratch_path(spark, "training"))
    return train.train_model(
        spark, get_table_path(data_dir, LINES), outputs, "random_forest"
    )


def linear_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's intercept and coefficients after saving and reloading it."""
    split = load_ordered_split(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "model"))
    if model := train.train_linear(split):
        registry.save(model, split.train_count)
    return evaluation.load_model_weights(registry)


def forest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, then return each test row with its prediction and error."""
    split = load_ordered_split(spark, data_dir)
    registry = ModelRegistry(spark, new_scratch_path(spark, "model"))
    if forest := train.train_forest(split):
        forest = registry.load(registry.save(forest, split.train_count))
    return evaluation.score_holdout(forest, split.test)


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six features by random forest feature importance."""
    split = load_ordered_split(spark, data_dir)
    return evaluation.rank_feature_importances(
        spark, train.train_forest(split), split.train_count
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model and three random forests on the validation set and save the best model."""
    return train.select_model(
        spark, get_table_path(data_dir, LINES), new_scratch_path(spark, "model")
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model, returning each year's metrics when trained on all earlier years."""
    return evaluation.backtest(
        deduplicate_observations(load_harmonized_lines(spark, data_dir))
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved linear model on the curated observations and flag the best one."""
    observations_df = clean_curated(read_table(spark, data_dir, CURATED))
    return evaluation.compare_linear_models(
        observations_df, read_table(spark, data_dir, LINEAR_MODELS)
    )


def robust_refit_on_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a linear model on all facts, using robust regression to limit the influence of outlier scores."""
    return train.refit_robust_model(
        load_facts(spark, data_dir), new_scratch_path(spark, "model")
    )


def served_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the evaluation metrics used in training on the stored predictions, per year and overall."""
    return monitoring.compute_serving_metrics(load_facts(spark, data_dir))


def served_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prediction counts and errors per model version, for evaluating a model rollout."""
    return monitoring.compare_model_versions(
        load_facts(spark, data_dir), read_table(spark, data_dir, MODEL_VERSIONS)
    )


def feature_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly drift of served features from the training set."""
    return monitoring.compute_feature_drift(
        load_facts(spark, data_dir), load_ordered_split(spark, data_dir).train
    )
