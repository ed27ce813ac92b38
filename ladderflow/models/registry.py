"""Saving models as numbered versions, and loading them for scoring."""

from collections.abc import Iterator
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import desc

from ladderflow.models.forest import MllibModel
from ladderflow.models.linear import LinearModel
from ladderflow.schema import FEATURES, LINEAR_MODELS
from ladderflow.sources.store import TableStore
from ladderflow.sources.tables import is_parquet, read_parquet


class NoModelError(LookupError):
    """Raised when no model is available for scoring."""


class ModelRegistry(TableStore):
    """Versioned model storage at one location. A version becomes current only after it is fully written."""

    def save(
        self, model: LinearModel | MllibModel, train_rows: int, **metadata: Any
    ) -> int:
        """Save the model as the current version and return its number. ``metadata`` is committed with it as state."""
        base_snapshot = self.snapshot()
        if isinstance(model, LinearModel):
            weights = {"intercept": model.intercept, "coefficients": model.coefficients}
            folders = {}
        else:
            path = self.new_folder("pipeline")
            model.pipeline.save(path)
            weights, folders = None, {path: 1}
        state = {"linear": weights, "train_rows": train_rows, **metadata}
        return self.commit(
            base_snapshot, replace={"pipeline": folders}, state=state
        ).version

    def load(self, version: int | None = None) -> LinearModel | MllibModel:
        """Load the given model version, defaulting to the current one."""
        snapshot = self.snapshot(version)
        if not snapshot.version:
            raise NoModelError(f"no model has been saved at {self.location}")
        if snapshot.state["linear"]:
            return LinearModel(**snapshot.state["linear"], version=snapshot.version)
        (path,) = snapshot.folders("pipeline")
        return MllibModel(PipelineModel.load(path), snapshot.version)

    def train_rows(self, version: int | None = None) -> int:
        """Return a version's training row count, or 0 if no model has been saved."""
        return self.snapshot(version).state.get("train_rows", 0)


class LatestModel:
    """Scores with a registry's current version, so a running consumer picks up new models between batches."""

    def __init__(self, registry: ModelRegistry):
        self._registry = registry
        self.version = registry.latest_version()
        self._model = registry.load(self.version)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` column, first reloading the model if a newer version has been saved."""
        latest_version = self._registry.latest_version()
        if latest_version != self.version:
            self._model, self.version = (
                self._registry.load(latest_version),
                latest_version,
            )
        return self._model.predict(rows)


def load_model(spark: SparkSession, location: str) -> LinearModel | MllibModel:
    """Load a registry's current model, or the model with the highest id in a table of linear models."""
    if not is_parquet(location):
        return ModelRegistry(spark, location).load()
    latest_row = (
        read_parquet(spark, location, LINEAR_MODELS).orderBy(desc("model_id")).first()
    )
    if latest_row is None:
        raise NoModelError(f"{location} holds no model")
    return _linear_model_from_row(latest_row)


def iter_linear_models(models_df: DataFrame) -> Iterator[tuple[int, LinearModel]]:
    """Iterate over the ``(model_id, model)`` pairs in a table of linear models."""
    return (
        (row.model_id, _linear_model_from_row(row))
        for row in models_df.toLocalIterator()
    )


def _linear_model_from_row(row: Row) -> LinearModel:
    return LinearModel(
        row.intercept,
        {feature: row[f"coef_{feature}"] for feature in FEATURES},
        row.model_id,
    )
