"""Gradient descent on labelled points: fitting, persistence, scoring, loss curves and tuning."""

from itertools import product

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.numbers import is_finite
from tallyplane.ml.linear import (
    GradientDescentModel,
    GradientDescentRegression,
    LinearModel,
    register_predictor,
)
from tallyplane.operators.descent import descend, iter_descent_steps, mean_gradient
from tallyplane.operators.features import filter_valid_points
from tallyplane.operators.regression import summarize
from tallyplane.operators.validation import (
    CrossValidation,
    Learner,
    assign_folds_by_key,
)
from tallyplane.plans.staging import new_scratch_path
from tallyplane.sources.tables import read_table, create_local_dataframe

WIDTH = 3
COEFFICIENTS_SCHEMA = "w1 double, w2 double, w3 double, bias double"


def gd_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit by gradient descent with default parameters and return the row count and coefficients."""
    model = GradientDescentRegression(numFeatures=WIDTH).fit(
        _read_training_points(spark, data_dir)
    )
    row = (model.getNumRows(), *model.getCoefficients())
    return create_local_dataframe(spark, [row], f"n bigint, {COEFFICIENTS_SCHEMA}")


def gd_estimator_reload_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload an estimator in a pipeline, then return its parameters and fitted coefficients."""
    path = new_scratch_path(spark, "estimator")
    Pipeline(stages=[_build_fast_gd_estimator()]).write().overwrite().save(path)
    loaded_pipeline = Pipeline.load(path)
    estimator = loaded_pipeline.getStages()[0]
    model = loaded_pipeline.fit(_read_training_points(spark, data_dir)).stages[0]
    row = (estimator.getMaxIter(), estimator.getStepSize(), *model.getCoefficients())
    return create_local_dataframe(
        spark, [row], f"max_iter int, step_size double, {COEFFICIENTS_SCHEMA}"
    )


def gd_model_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a fitted model, then score every point with it."""
    points = _read_training_points(spark, data_dir)
    path = new_scratch_path(spark, "model")
    _build_fast_gd_estimator().fit(points).write().overwrite().save(path)
    return (
        GradientDescentModel.load(path)
        .transform(points)
        .select("point_id", "prediction")
    )


def sql_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a fitted model as a SQL function and score every point with it."""
    points = _read_training_points(spark, data_dir)
    model = GradientDescentRegression(numFeatures=WIDTH).fit(points)
    function_name = register_predictor(spark, model, arrays_only=True)
    query = f"SELECT point_id, {function_name}(features) AS prediction FROM {{points}}"
    return spark.sql(query, points=points)


def gd_mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient of the squared error with all coefficients set to 0.5."""
    return mean_gradient(_read_valid_points(spark, data_dir), [0.5] * (WIDTH + 1))


def given_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and maximum absolute error of a model with fixed coefficients."""
    scored = LinearModel(weights=[1.5, 0.3, -0.7], bias=1.0).transform(
        _read_training_points(spark, data_dir)
    )
    error = F.when(
        is_finite(F.col("label")), F.abs(F.col("label") - F.col("prediction"))
    )
    return scored.select(error.alias("error")).agg(
        F.count("error").alias("n"),
        F.count_if(F.col("error").isNull()).alias("skipped"),
        F.avg("error").alias("mae"),
        F.max("error").alias("max_error"),
    )


def gd_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and training MSE at initialisation and after each of 100 iterations."""
    summary = summarize(_read_valid_points(spark, data_dir), WIDTH)
    steps = iter_descent_steps(
        summary.gradient, np.zeros(WIDTH + 1), step_size=1.0, max_iter=100
    )
    rows = [
        (step_no, *coefs, summary.mean_squared_error(coefs)) for step_no, coefs in steps
    ]
    return create_local_dataframe(
        spark, rows, f"step_no int, {COEFFICIENTS_SCHEMA}, mse double"
    )


def gd_settings_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search step size and iteration count by cross-validated MAE, flagging the best pair."""
    param_grid = list(product((0.01, 0.1, 0.5, 1.0), (10, 100)))
    validation = CrossValidation(
        assign_folds_by_key(_read_valid_points(spark, data_dir), "point_id"), WIDTH
    )
    errors = validation.errors([_build_gd_learner(*params) for params in param_grid])
    mean_maes = dict(errors.groupBy("learner").agg(F.avg("mae")).collect())
    best_index = min(range(len(param_grid)), key=mean_maes.get)
    rows = [
        (*params, mean_maes[index], index == best_index)
        for index, params in enumerate(param_grid)
    ]
    return create_local_dataframe(
        spark, rows, "step_size double, max_iter int, mean_mae double, best boolean"
    )


def _build_gd_learner(step_size: float, max_iter: int) -> Learner:
    initial_coefs = np.zeros(WIDTH + 1)
    return lambda summary: descend(
        summary.gradient, initial_coefs, step_size, max_iter
    ).coefficients


def _build_fast_gd_estimator() -> GradientDescentRegression:
    """Build an estimator with a large step size.

    Features in [0, 1) allow a step size of 1.0, so 100 iterations are enough.
    """
    return GradientDescentRegression(numFeatures=WIDTH).setMaxIter(100).setStepSize(1.0)


def _read_training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_points")


def _read_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_points(_read_training_points(spark, data_dir), WIDTH)
