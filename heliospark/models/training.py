"""Fitting, saving and evaluating models with a time-based train/test split.

Examples are DataFrames with a numeric `label`, an array of `inputs`, and an `is_training` flag.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliospark.operators.frames import distinct_values
from heliospark.storage import files
from heliospark.storage.scratch import materialize

log = logging.getLogger(__name__)

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2023, 7, 1)

# A small ridge penalty keeps the fit solvable with constant or collinear features.
_L2_REG_PARAM = 1e-3

ErrorMeasure = Callable[[Column], Column]


@dataclass(frozen=True)
class Forecast:
    """The scored test set, its metrics, and the directory holding the saved model and metrics."""

    rows: DataFrame
    metrics: dict[str, float | None]
    folder: str


def input_array(*inputs: Column) -> Column:
    """Combine numeric and boolean columns into an `inputs` array of doubles."""
    return F.array(*(value.cast("double") for value in inputs)).alias("inputs")


def mean_absolute_error(error: Column) -> Column:
    """Compute the MAE, which weights all errors equally."""
    return F.avg(F.abs(error))


def root_mean_squared_error(error: Column) -> Column:
    """Compute the RMSE, which weights large errors more heavily."""
    return F.sqrt(F.avg(error * error))


def train_classifier(examples: DataFrame, model_dir: str) -> Forecast:
    """Fit a logistic regression and add a `probability` column to the test set.

    The probability is null unless the training set contains both classes.
    """
    train_df, test_df = _train_test_split(examples)
    folder = _new_run_folder(model_dir)
    auc = None
    if _has_both_classes(train_df):
        model = _fit_and_reload(
            LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4), train_df, folder
        )
        scored = model.transform(test_df)
        scored = scored.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
        if _has_both_classes(test_df):
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol="probability", numBins=0
            )
            auc = evaluator.evaluate(scored)
    else:
        scored = test_df.withColumn("probability", F.lit(None).cast("double"))
    return _report_metrics(scored, {"area_under_roc": auc}, folder)


def train_regressor(
    examples: DataFrame,
    model_dir: str,
    *,
    measure: ErrorMeasure,
    baseline: Column | None = None,
) -> Forecast:
    """Fit a linear regression and add a `prediction` column to the test set.

    Predictions are clipped to the range of the training labels, or null if there are no labels.

    Args:
        baseline: The naive prediction to compare the model with. Defaults to the training mean.
    """
    train_df, test_df = _train_test_split(examples)
    folder = _new_run_folder(model_dir)
    min_label, max_label, mean_label = train_df.agg(
        F.min("label"), F.max("label"), F.avg("label")
    ).first()
    if mean_label is None:
        scored = test_df.withColumn("prediction", F.lit(None).cast("double"))
    else:
        estimator = LinearRegression(regParam=_L2_REG_PARAM, solver="normal")
        scored = _fit_and_reload(estimator, train_df, folder).transform(test_df)
        clipped = F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
        scored = scored.withColumn("prediction", clipped)
    baseline_prediction = F.lit(mean_label) if baseline is None else baseline
    errors = scored.agg(
        measure(F.col("prediction") - F.col("label")).alias(measure.__name__),
        measure(baseline_prediction - F.col("label")).alias(
            f"baseline_{measure.__name__}"
        ),
    )
    return _report_metrics(scored, errors.first().asDict(), folder)


def _train_test_split(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples).withColumn(
        "features", array_to_vector(F.col("inputs"))
    )
    return examples.filter("is_training"), examples.filter(~F.col("is_training"))


def _has_both_classes(examples: DataFrame) -> bool:
    return len(distinct_values(examples, "label")) == 2


def _new_run_folder(model_dir: str) -> str:
    return f"{model_dir}/run-{uuid.uuid4().hex}"


def _fit_and_reload(estimator: Estimator, train_df: DataFrame, folder: str) -> Model:
    """Fit, save and reload a model, so that the reported metrics describe the saved copy."""
    model = estimator.fit(train_df)
    model.write().save(f"{folder}/model")
    return type(model).load(f"{folder}/model")


def _report_metrics(
    scored: DataFrame, metrics: Mapping[str, float | None], folder: str
) -> Forecast:
    files.write_text(scored.sparkSession, f"{folder}/metrics.json", json.dumps(metrics))
    log.info("held-out metrics of %s: %s", folder, metrics)
    return Forecast(scored, dict(metrics), folder)
