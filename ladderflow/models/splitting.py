"""Train/test splitting in source order, so that models are tested on later data."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ladderflow.operators.cleaning import get_first_occurrences
from ladderflow.operators.harmonize import HEADER_MAP, HeaderMap, harmonize
from ladderflow.operators.numbering import number_rows
from ladderflow.schema import OBSERVATION_COLUMNS
from ladderflow.session import caching, materialize_with_count

TRAIN_FRACTION = 0.7


@dataclass(frozen=True)
class OrderedSplit:
    """Observations with an ``ordinal`` from 1 to ``row_count``; the first ``fraction`` is the training set."""

    rows: DataFrame
    row_count: int
    fraction: float = TRAIN_FRACTION

    @property
    def train_count(self) -> int:
        """The number of training rows."""
        return math.floor(self.row_count * self.fraction)

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.rows.filter(f"ordinal <= {self.train_count}")

    @property
    def test(self) -> DataFrame:
        """The test rows, which follow the training rows."""
        return self.rows.filter(f"ordinal > {self.train_count}")

    def split_training_rows(self) -> "OrderedSplit":
        """Split the training rows by the same fraction to get a validation set for model selection."""
        return OrderedSplit(self.train, self.train_count, self.fraction)

    def labelled(self) -> DataFrame:
        """Return all rows with their ``split_name`` and the file and line of their first occurrence."""
        split_name = f"if(ordinal <= {self.train_count}, 'train', 'test') AS split_name"
        return self.rows.selectExpr(
            "ordinal", split_name, "file_path", "line_no", *OBSERVATION_COLUMNS
        )


def split_in_source_order(
    lines: DataFrame,
    fraction: float = TRAIN_FRACTION,
    header_map: HeaderMap = HEADER_MAP,
) -> OrderedSplit:
    """Clean the yearly files and split the observations, ordered by year, file and line."""
    return split_harmonized(harmonize(lines, header_map), fraction)


def split_harmonized(
    harmonized: DataFrame, fraction: float = TRAIN_FRACTION
) -> OrderedSplit:
    """Like :func:`split_in_source_order`, but for rows that already have the canonical columns."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the training fraction must be between 0 and 1, not {fraction}"
        )
    with caching() as cache:
        observations = cache(get_first_occurrences(harmonized))
        numbered = number_rows(
            observations, ["year", "file_path", "line_no"], "ordinal"
        )
        return OrderedSplit(*materialize_with_count(numbered), fraction)
