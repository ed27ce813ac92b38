"""The model interface used by the scoring jobs."""

from typing import Protocol

from pyspark.sql import DataFrame

PREDICTION = "prediction"


class Model(Protocol):
    """Protocol for models that predict a score from the feature columns."""

    @property
    def version(self) -> int | None:
        """The model's version number, or None if it has not been saved."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a double ``prediction`` column. Must not raise on null features."""
