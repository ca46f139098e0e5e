"""Sales models: feature frame, forest, predictions and metrics.

The linear model is fitted from sums (:mod:`meteomart.operators.linear`); the forest is trained on the
executors with MLlib.  Only model parameters and a few summary statistics reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteomart.operators.linear import FEATURES, LABEL, LAG, NO_LAG, LinearModel
from meteomart.operators.positions import with_global_position

_LAG_IMPUTED = "sales_7days_ago_imputed"
_LAG_DOUBLE = "sales_7days_ago_value"

# Forest settings.
FOREST_TREES = 100
FOREST_SEED = 42
FOREST_DEPTH = 8
# Rows that one training task may get.
FOREST_TASK_ROWS = 250_000

LINEAR = "linear"
FOREST = "forest"


# -------------------------------------------------------------- feature frame

def training_frame(processed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Processed rows with a date: series, date, the seven features and the label, and the columns in ``keep``."""
    return processed.where(F.col("date").isNotNull()).select(
        "location", "store", "date", *FEATURES, LABEL, *keep)


# -------------------------------------------------------------------- models

def _prepared(frame: DataFrame) -> DataFrame:
    return frame.withColumn(_LAG_DOUBLE, F.col(LAG).cast("double"))


def _stages(estimator) -> list:
    imputer = Imputer(strategy="mean", inputCols=[_LAG_DOUBLE], outputCols=[_LAG_IMPUTED])
    inputs = [_LAG_IMPUTED if f == LAG else f for f in FEATURES]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    return [imputer, assembler, estimator]


def _spread(frame: DataFrame, task_rows: int) -> DataFrame:
    """``frame`` in tasks of about ``task_rows`` rows at most; a frame of fewer rows stays as it is.

    Like rows then lie side by side, so that they meet the same tree nodes one after the other.
    """
    rows, lags = frame.agg(F.count(F.lit(1)), F.count(LAG)).first()
    if not lags:
        raise ValueError(NO_LAG)
    if rows <= task_rows:
        return frame
    # Every core gets as many tasks as the others.
    cores = frame.sparkSession.sparkContext.defaultParallelism
    tasks = math.ceil(rows / task_rows / cores) * cores
    return frame.repartition(tasks).sortWithinPartitions(LAG, *[f for f in FEATURES if f != LAG], LABEL)


def fit_forest(frame: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED,
               max_depth: int = FOREST_DEPTH, task_rows: int = FOREST_TASK_ROWS) -> PipelineModel:
    """Random regression forest; every tree may split on every feature.

    Training keeps a count per tree with every row, which takes many times the row's size in a file.  So rows are
    dealt over tasks by their number, not by file size, and the tree nodes they have reached aren't kept as well.
    The dealt rows are kept while the lag's mean, the features' ranges and their bins are sought one after another.
    """
    dealt = _spread(frame, task_rows).persist()
    forest = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=trees,
                                   seed=seed, maxDepth=max_depth,
                                   featureSubsetStrategy="all",
                                   maxMemoryInMB=1024)
    try:
        return Pipeline(stages=_stages(forest)).fit(_prepared(dealt))
    finally:
        dealt.unpersist()


def predict(model: LinearModel | PipelineModel, frame: DataFrame) -> DataFrame:
    """``frame`` with a ``prediction`` column; internal columns are dropped."""
    if isinstance(model, LinearModel):
        return frame.withColumn("prediction", model.prediction())
    return (model.transform(_prepared(frame))
            .drop("features", _LAG_DOUBLE, _LAG_IMPUTED))


def forest_trees(model: PipelineModel) -> int:
    return int(model.stages[-1].getNumTrees)


# -------------------------------------------------------------------- metrics

def regression_metrics(predictions: DataFrame, keys: Sequence[str] = (),
                       label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Row count, mean squared error and R² in one aggregate pass.

    R² = 1 - SSE / SST about the rows' own mean, i.e. 1 - MSE / var_pop; it is
    NULL when the labels are constant.
    """
    y = F.col(label).cast("double")
    mse = F.avg((y - F.col(prediction)) ** 2)
    return predictions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        mse.alias("mean_squared_error"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias("r2_score"))


def full_regression_metrics(predictions: DataFrame, label: str = LABEL,
                            prediction: str = "prediction") -> DataFrame:
    """:func:`regression_metrics` with absolute errors and explained variance, in one row.

    The median is exact: the absolute errors are sorted over all tasks, and the
    one or two middle ones are picked by position.
    """
    y = F.col(label).cast("double")
    ranked = with_global_position(predictions.select(y.alias("y"), (y - F.col(prediction)).alias("e")),
                                  [F.abs("e")], total_col="n")
    middle = F.col("pos").isin(F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1)
    error, squared = F.abs("e"), F.avg(F.col("e") ** 2)

    def explained(left: Column) -> Column:
        return F.lit(1.0) - F.try_divide(left, F.var_pop("y"))

    return ranked.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(error).alias("mean_absolute_error"),
        squared.alias("mean_squared_error"), F.avg(F.when(middle, error)).alias("median_absolute_error"),
        explained(squared).alias("r2_score"), explained(F.var_pop("e")).alias("explained_variance"))
