"""Random forest training, and scoring with any fitted MLlib regressor."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from ladderflow.functions.literals import sql_double
from ladderflow.models.base import PREDICTION
from ladderflow.schema import FEATURES, OBSERVATION_COLUMNS, TARGET

NUM_TREES = 120
SEED = 42
DEFAULT_DEPTH = 7

# Smaller leaves overfit, and training time and model size grow with the number of nodes.
_MIN_LEAF_ROWS = 10

# Each row is processed for every tree at every level, so even small partitions justify a task.
_MIN_ROWS_PER_TASK = 400
_MAX_ROWS_PER_TASK = 100_000
_TASKS_FOR_SMALL_DATA = 8

# Memory budget for the node histograms a task builds in one pass. With MLlib's default of 256 MB,
# nearly every node visit in a deep tree is a CPU cache miss. This does not affect the fitted trees.
_HISTOGRAM_MB_PER_PASS = 32


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib pipeline that maps the ``features`` vector column to ``prediction``."""

    pipeline: PipelineModel
    version: int | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return self.pipeline.transform(assemble_features(rows)).drop("features")

    def feature_importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction from a tree model's splits."""
        importances = self.pipeline.stages[0].featureImportances.toArray()
        return dict(zip(FEATURES, map(float, importances), strict=True))


def assemble_features(df: DataFrame) -> DataFrame:
    """Assemble the six unscaled features into the ``features`` vector column.

    Rejected events have null features. These are filled with zeros so that a whole batch can be
    scored in one pass; the predictions for those events are discarded.
    """
    features_sql = ", ".join(f"coalesce(double({feature}), 0D)" for feature in FEATURES)
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def fit_forest(
    observations: DataFrame, row_count: int, depth: int = DEFAULT_DEPTH
) -> MllibModel | None:
    """Fit a forest on bootstrap samples, considering all features at each split; return None for empty input.

    MLlib samples per partition, so partitioning and sort order depend only on the row values and
    row count. This makes the forest reproducible on any cluster and for any storage layout. The
    target is mean-centred, so a tree with an empty bootstrap sample predicts the mean.
    """
    if not row_count:
        return None
    mean, min_target, max_target = observations.agg(
        avg(TARGET), F.min(TARGET), F.max(TARGET)
    ).first()
    # Round the mean to remove floating-point differences caused by summation order across tasks.
    baseline = min(max(float(f"{mean:.6g}"), min_target), max_target)
    regressor = RandomForestRegressor(
        labelCol="deviation",
        predictionCol="predicted_deviation",
        numTrees=NUM_TREES,
        seed=SEED,
        maxDepth=depth,
        featureSubsetStrategy="all",
        minInstancesPerNode=_MIN_LEAF_ROWS,
        maxMemoryInMB=_HISTOGRAM_MB_PER_PASS,
    )
    num_partitions = max(
        min(_TASKS_FOR_SMALL_DATA, row_count // _MIN_ROWS_PER_TASK),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
    )
    partitioned = observations.repartition(
        num_partitions, *OBSERVATION_COLUMNS
    ).sortWithinPartitions(*OBSERVATION_COLUMNS)
    forest = regressor.fit(
        assemble_features(partitioned).withColumn("deviation", col(TARGET) - baseline)
    )
    prediction_sql = f"predicted_deviation + {sql_double(baseline)} AS {PREDICTION}"
    add_baseline = SQLTransformer(
        statement=f"SELECT * EXCEPT (predicted_deviation), {prediction_sql} FROM __THIS__"
    )
    return MllibModel(PipelineModel([forest, add_baseline]))
