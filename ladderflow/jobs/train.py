"""Offline training jobs that produce a model for the consumer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ladderflow.jobs.prepare import open_yearly_files, write_dataset
from ladderflow.models.evaluation import evaluate
from ladderflow.models.forest import DEFAULT_DEPTH, MllibModel, fit_forest
from ladderflow.models.linear import LinearModel, fit_linear
from ladderflow.models.registry import ModelRegistry
from ladderflow.models.robust import fit_huber
from ladderflow.models.splitting import (
    TRAIN_FRACTION,
    OrderedSplit,
    split_harmonized,
    split_in_source_order,
)
from ladderflow.operators.harmonize import HEADER_MAP, HeaderMap
from ladderflow.schema import FEATURES, YEARLY_FILE_NAMES
from ladderflow.session import run_concurrently, create_small_dataframe
from ladderflow.sources.csv_files import read_csv, read_lines, write_csv

# A trainer fits a model on a split's training set, or returns None if that set is empty.
Trainer = Callable[[OrderedSplit], LinearModel | MllibModel | None]

_METRICS_SCHEMA = {
    "model_type": "string",
    "mae": "double",
    "rmse": "double",
    "r2": "double",
    "row_count": "bigint",
    "features": "string",
}
_SELECTION_SCHEMA = {
    "candidate": "string",
    "fit_rows": "bigint",
    "validation_rows": "bigint",
    "validation_rmse": "double",
    "is_chosen": "boolean",
    "test_rmse": "double",
}
_ROBUST_FIT_SCHEMA = {
    "row_count": "bigint",
    "mean_loss": "double",
    "intercept": "double",
    **{f"coef_{feature}": "double" for feature in FEATURES},
    "iterations": "int",
}


def train_linear(split: OrderedSplit) -> LinearModel | None:
    """Fit a least-squares linear model on the training set."""
    return fit_linear(split.train)


def train_forest(split: OrderedSplit, depth: int = DEFAULT_DEPTH) -> MllibModel | None:
    """Fit a random forest on the training set."""
    return fit_forest(split.train, split.train_count, depth)


TRAINERS: dict[str, Trainer] = {"random_forest": train_forest, "linear": train_linear}


@dataclass(frozen=True)
class TrainingOutputs:
    """Output paths for a training run's clean dataset, model and metrics."""

    dataset: str
    model: str
    metrics: str

    @classmethod
    def under(cls, folder: str) -> "TrainingOutputs":
        """Build the three output paths under a common folder."""
        return cls(f"{folder}/dataset", f"{folder}/model", f"{folder}/metrics")


def train_model(
    spark: SparkSession,
    source: str,
    outputs: TrainingOutputs,
    model_type: str = "random_forest",
    train_fraction: float = TRAIN_FRACTION,
    header_map: HeaderMap = HEADER_MAP,
) -> DataFrame:
    """Clean the yearly files, train a model with one of the ``TRAINERS`` and return its test metrics.

    If the training set is empty, no model is saved and the metrics are null.
    """
    trainer = TRAINERS[model_type]
    files = open_yearly_files(spark, source, header_map)
    split = split_harmonized(files.harmonized(), train_fraction)
    model, _ = run_concurrently(
        spark,
        partial(trainer, split),
        partial(write_dataset, split.rows, files, outputs.dataset),
    )
    if model:
        ModelRegistry(spark, outputs.model).save(model, split.train_count)
    metrics_row = (
        model_type,
        *evaluate(model, split.test),
        split.row_count,
        ",".join(FEATURES),
    )
    write_csv(
        create_small_dataframe(spark, [metrics_row], _METRICS_SCHEMA),
        outputs.metrics,
        "training report",
    )
    return read_csv(spark, outputs.metrics, _METRICS_SCHEMA)


def select_model(
    spark: SparkSession,
    source: str,
    model_location: str,
    depths: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Compare a linear model with forests of several depths and save the best; return each candidate's metrics.

    Selection uses a validation set held out from the end of the training set, so the test set stays
    unseen. The best model, with ties going to the simplest, is then refitted on the full training set.
    """
    split = split_in_source_order(read_lines(spark, source, names=YEARLY_FILE_NAMES))
    validation_split = split.split_training_rows()
    if not validation_split.train_count:
        return create_small_dataframe(spark, [], _SELECTION_SCHEMA)

    def compute_validation_rmse(trainer: Trainer) -> float:
        return evaluate(trainer(validation_split), validation_split.test).rmse

    trainers = {"linear": train_linear} | {
        f"forest_{depth}": partial(train_forest, depth=depth) for depth in depths
    }
    validation_errors = dict(
        zip(
            trainers,
            run_concurrently(
                spark,
                *(
                    partial(compute_validation_rmse, trainer)
                    for trainer in trainers.values()
                ),
            ),
        )
    )
    best_name = min(validation_errors, key=validation_errors.get)

    best_model = trainers[best_name](split)
    ModelRegistry(spark, model_location).save(best_model, split.train_count)
    test_errors = {best_name: evaluate(best_model, split.test).rmse}
    split_sizes = (
        validation_split.train_count,
        validation_split.row_count - validation_split.train_count,
    )
    rows = [
        (name, *split_sizes, rmse, name == best_name, test_errors.get(name))
        for name, rmse in validation_errors.items()
    ]
    return create_small_dataframe(spark, rows, _SELECTION_SCHEMA)


def refit_robust_model(facts_df: DataFrame, model_location: str) -> DataFrame:
    """Fit a linear model on all facts with Huber loss and save it; return its loss and weights."""
    spark = facts_df.sparkSession
    fit = fit_huber(facts_df, "actual_score")
    if fit is None:
        empty_result = dict.fromkeys(_ROBUST_FIT_SCHEMA) | {
            "row_count": 0,
            "iterations": 1,
        }
        return create_small_dataframe(
            spark, [list(empty_result.values())], _ROBUST_FIT_SCHEMA
        )
    ModelRegistry(spark, model_location).save(fit.model, fit.row_count)
    return create_small_dataframe(
        spark,
        [(fit.row_count, fit.mean_loss, *fit.model.weights.values(), fit.passes)],
        _ROBUST_FIT_SCHEMA,
    )
