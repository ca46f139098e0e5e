"""Training job: build features once, split, fit and store the linear model,
fit the forest, and report both models' test metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteomart.operators import models as M
from meteomart.operators.cleaning import outlier_filter
from meteomart.operators.features import add_features_in_blocks
from meteomart.operators.linear import LinearModel, moments_by, require_model
from meteomart.operators.report import model_metrics
from meteomart.operators.split import TEST, TRAIN, split_each_series, train_test_split
from meteomart.session import run_folder
from meteomart.sources.tables import VersionedTable

# Name under which the linear model is stored and found again.
MODEL_NAME = "sales_prediction_model"


def store_model(model: LinearModel, models_dir: str, name: str = MODEL_NAME) -> str:
    """Write ``model`` under ``name``, replacing an earlier model of that name in one step.

    The stored table has one row per term, with the lag's imputation value on every row.
    """
    spark = SparkSession.active()
    path = f"{models_dir}/{name}"
    rows = [(term, value, model.imputation) for term, value in model.terms()]
    VersionedTable(spark, path).replace(
        spark.createDataFrame(rows, "term string, coefficient double, imputation double").coalesce(1))
    return path


def load_model(models_dir: str, name: str = MODEL_NAME) -> LinearModel:
    """The model stored under ``name``; it predicts exactly what the stored one did."""
    rows = VersionedTable(SparkSession.active(), f"{models_dir}/{name}").read().collect()
    terms = {r["term"]: r["coefficient"] for r in rows}
    return LinearModel(terms["intercept"], tuple(terms[f] for f in M.FEATURES), rows[0]["imputation"])


def split_frame(history: DataFrame, within_series: bool = False) -> DataFrame:
    """The training frame with its ``split``, from raw history rows.

    The split is made on the cleaned rows, and the windows carry it along, so the feature rows themselves
    are never stored or sorted for it.  ``within_series`` splits every series by itself.
    """
    cleaned = outlier_filter(history)
    split = split_each_series(cleaned) if within_series else train_test_split(cleaned)
    return M.training_frame(add_features_in_blocks(split, keep=["split"]), keep=["split"])


def stored_frame(spark: SparkSession, frame: DataFrame, folder: str | None = None) -> DataFrame:
    """``frame`` written once as a table in the shared folder, for training that reads it many times."""
    path = f"{folder or run_folder(spark, 'training')}/training_frame"
    frame.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@dataclass
class TrainingResult:
    linear: LinearModel
    forest: PipelineModel
    metrics: DataFrame
    model_path: str


def train_models(frame: DataFrame, models_dir: str) -> TrainingResult:
    """Train on the rows whose ``split`` is 'train', store the linear model, and score both on the 'test' rows.

    The forest reads ``frame`` for every level of its trees, so it should be a stored table.
    """
    sides = moments_by(frame, "split")
    linear = require_model(sides[TRAIN].fit() if TRAIN in sides else None)
    path = store_model(linear, models_dir)
    forest = M.fit_forest(frame.where(F.col("split") == TRAIN))
    metrics = model_metrics(frame, sides, linear, forest).select(
        "model", F.lit(sides[TRAIN].rows).cast("bigint").alias("train_rows"), F.col("rows").alias("test_rows"),
        "mean_squared_error", "r2_score")
    return TrainingResult(linear=linear, forest=forest, metrics=metrics, model_path=path)


def run_training(spark: SparkSession, frame: DataFrame, models_dir: str) -> TrainingResult:
    """:func:`train_models` on a copy of ``frame`` that is stored first."""
    return train_models(stored_frame(spark, frame, models_dir), models_dir)
