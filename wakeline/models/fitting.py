"""Shared helpers for fitting, evaluating and persisting models.

Functions that take a `model_folder` reuse the model saved there. They only train and save a new
model if none exists.
"""

import json
import logging
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.sources import files

logger = logging.getLogger(__name__)


def fit(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> PipelineModel:
    """Assemble the named numeric columns into a feature vector and fit the estimator on it."""
    features_col = f"{estimator.getPredictionCol()}_features"
    assembler = VectorAssembler(inputCols=list(features), outputCol=features_col)
    return Pipeline(stages=[assembler, estimator.setFeaturesCol(features_col)]).fit(
        examples
    )


def formula_model(**outputs: str) -> PipelineModel:
    """Build a model that adds one column per keyword argument, computed by its SQL expression."""
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in outputs.items())
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    )


def fit_least_squares(
    examples: DataFrame,
    features: Sequence[str],
    weight: Column | float = 1.0,
    **labels: str,
) -> PipelineModel:
    """Fit a weighted least squares model. `labels` maps each output column to its label column.

    A single aggregation yields the normal equations for all outputs, and the model is plain SQL, so
    both fitting and scoring stay within Spark codegen. With no training examples it predicts zero.
    """
    terms = ["1D", *features]
    sum_exprs = [
        f"array({', '.join(f'sum(_weight * {a} * {b})' for b in [*terms, *labels.values()])})"
        for a in terms
    ]
    weighted = examples.withColumn("_weight", F.lit(weight))
    moments = np.nan_to_num(
        np.array(weighted.selectExpr(*sum_exprs).first(), dtype=float)
    )
    coefficients = np.linalg.lstsq(
        moments[:, : len(terms)], moments[:, len(terms) :], rcond=1e-10
    )[0]
    formulas = [
        " + ".join(map("{!r}D * {}".format, column, terms))
        for column in coefficients.T.tolist()
    ]
    return formula_model(**dict(zip(labels, formulas, strict=True)))


def robust_weight(residual: Column, scale: float) -> Column:
    """Return the Cauchy weight, which limits the influence of outliers without excluding them."""
    return 1 / (1 + F.pow(residual / scale, 2))


def resolve_version_folder(spark: SparkSession, folder: str, new: bool) -> str:
    """Return the path in `folder` of the next model version if `new`, otherwise of the latest saved version."""
    versions = sorted(
        int(name) for name in files.list_names(spark, folder) if name.isdecimal()
    )
    if new:
        return f"{folder}/{max(versions, default=0) + 1}"
    for version in reversed(versions):
        if is_saved(spark, f"{folder}/{version}"):
            return f"{folder}/{version}"
    raise FileNotFoundError(f"The folder {folder} holds no saved model")


def is_saved(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a fully saved model."""
    return files.exists(spark, f"{folder}/model")


def load_or_fit_model(
    spark: SparkSession, folder: str, fit_model: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model from `folder`, or fit one and save it there atomically if none exists."""
    if is_saved(spark, folder):
        return PipelineModel.load(f"{folder}/model")
    model = fit_model()
    model.save(f"{folder}/unfinished")
    files.move(spark, f"{folder}/unfinished", f"{folder}/model")
    return model


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null `value` to the range [low, high]."""
    return F.greatest(F.least(value, F.lit(high)), F.lit(low))


def median(value: Column | str) -> Column:
    """Return an approximate median aggregate. Its relative rank error of 1/10,000 is sufficient for reporting."""
    return F.percentile_approx(value, 0.5, 10_000)


def report_quality(
    held_out: DataFrame, metric_exprs: Mapping[str, Column], folder: str
) -> dict:
    """Aggregate held-out predictions and log the figures. A model's first ones stay in `folder/quality.json`."""
    metrics = (
        held_out.agg(*[expr.alias(name) for name, expr in metric_exprs.items()])
        .first()
        .asDict()
    )
    logger.info("held-out quality of the model in %s: %s", folder, metrics)
    if not files.exists(held_out.sparkSession, report_path := f"{folder}/quality.json"):
        files.create_text(held_out.sparkSession, report_path, json.dumps(metrics))
    return metrics
