"""Least squares regression using tall-and-skinny QR decomposition (TSQR).

Each task reduces its rows to the 8 x 8 triangular R factor of their QR decomposition, which can
replace them in any least-squares problem. Factors are merged by stacking and decomposing them
again, so one pass covers all years of a backtest and a stream can update its fit incrementally.
Values are never squared, so an extreme outlier causes neither overflow nor loss of precision for
the other rows.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, xxhash64

from ladderflow.functions.literals import sql_double, sql_name
from ladderflow.models.base import PREDICTION
from ladderflow.schema import FEATURES, TARGET
from ladderflow.tasks import Batches, map_batches

TERMS = ("intercept", *FEATURES)

# The R factor of an empty dataset. Its columns are the terms followed by the target.
EMPTY_FACTOR = np.zeros((len(TERMS) + 1, len(TERMS) + 1))

# Factors are scaled down so that column norms stay finite even for the largest doubles.
FACTOR_SCALE = 2.0**-32

# Singular values below this fraction of the largest are treated as rounding error from the decomposition.
_NOISE_TOLERANCE = 64 * np.finfo(float).eps
_NUM_MERGE_TASKS = 64
_FACTOR_COLUMNS = ("part", *TERMS, "target")


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, matched to columns by name."""

    intercept: float
    coefficients: dict[str, float]
    version: int | None = field(default=None, compare=False)

    @classmethod
    def from_weights(cls, weights: np.ndarray) -> "LinearModel":
        """Create a model from weights given in ``TERMS`` order."""
        intercept, *coefficients = map(float, weights)
        return cls(intercept, dict(zip(FEATURES, coefficients, strict=True)))

    @property
    def weights(self) -> dict[str, float]:
        """The intercept and coefficients, keyed by term."""
        return {"intercept": self.intercept, **self.coefficients}

    def formula(self) -> str:
        """Return the prediction as a double-precision Spark SQL expression."""
        products = (
            f"{sql_double(weight)} * double({name})"
            for name, weight in self.coefficients.items()
        )
        return f"({' + '.join([sql_double(self.intercept), *products])})"

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return rows.withColumn(PREDICTION, F.expr(self.formula()))


def factors_by(
    rows: DataFrame, target: str, part: str = "0", weight: str = "1D"
) -> dict[int, np.ndarray]:
    """Compute an R factor per group, grouping by the low-cardinality integer SQL expression ``part``.

    ``weight`` scales each row's squared error. At most ``_NUM_MERGE_TASKS`` factors per group are
    collected to the driver, regardless of the number of input partitions.
    """
    scale = f"{sql_double(FACTOR_SCALE)} * sqrt({weight})"
    scaled_exprs = (
        f"{scale} * double({expr})"
        for expr in ("1", *map(sql_name, (*FEATURES, target)))
    )
    schema = ", ".join(f"{name} double" for name in _FACTOR_COLUMNS)
    factors = map_batches(
        rows.selectExpr(f"double({part})", *scaled_exprs)
        .toDF(*_FACTOR_COLUMNS)
        .dropna(),
        _reduce_to_factors,
        schema,
    )
    merged = map_batches(
        factors.repartition(pmod(xxhash64(*_FACTOR_COLUMNS), _NUM_MERGE_TASKS)),
        _reduce_to_factors,
        schema,
    )
    return _merge_factors_by_part(
        {}, np.array(merged.collect()).reshape(-1, len(_FACTOR_COLUMNS))
    )


def merge_factors(*rows_or_factors: np.ndarray) -> np.ndarray:
    """Merge row matrices and R factors into a single R factor."""
    return np.linalg.qr(np.vstack([EMPTY_FACTOR, *rows_or_factors]), mode="r")


def factor_row_count(factor: np.ndarray) -> int:
    """Return the row count of an unweighted factor, which is the squared norm of its intercept column."""
    return round((factor[0, 0] / FACTOR_SCALE) ** 2)


def solve(design_matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the least-squares solution of ``design_matrix @ weights = target``.

    With constant or collinear terms, returns the minimum-norm solution of the scaled problem rather than failing.
    """
    column_scales = np.abs(design_matrix).max(axis=0)
    column_scales[column_scales == 0] = 1
    return (
        np.linalg.lstsq(design_matrix / column_scales, target, rcond=_NOISE_TOLERANCE)[
            0
        ]
        / column_scales
    )


def fit_from_factor(factor: np.ndarray) -> LinearModel | None:
    """Fit a least-squares model from an R factor; return None if the factor is empty."""
    return (
        LinearModel.from_weights(solve(factor[:, :-1], factor[:, -1]))
        if factor[0, 0]
        else None
    )


def fit_linear(rows: DataFrame, target: str = TARGET) -> LinearModel | None:
    """Regress ``target`` on the features with an intercept and no regularization; return None for empty input."""
    return fit_from_factor(merge_factors(*factors_by(rows, target).values()))


def _reduce_to_factors(batches: Batches) -> Batches:
    factors = {}
    for batch in batches:
        factors = _merge_factors_by_part(factors, np.column_stack(batch.columns))
    for part, factor in factors.items():
        yield pa.record_batch(
            [np.full(len(factor), float(part)), *factor.T], _FACTOR_COLUMNS
        )


def _merge_factors_by_part(
    factors: dict[int, np.ndarray], rows: np.ndarray
) -> dict[int, np.ndarray]:
    parts = map(int, np.unique(rows[:, 0]))
    return factors | {
        part: merge_factors(
            factors.get(part, EMPTY_FACTOR), rows[rows[:, 0] == part, 1:]
        )
        for part in parts
    }
