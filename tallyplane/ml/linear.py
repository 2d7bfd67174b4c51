"""Linear regression pipeline stages, trained by gradient descent or least squares.

Features may be numeric arrays or ML vectors. Rows with missing, non-finite or wrong-length
input are excluded from training and get a null prediction.
"""

from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasFitIntercept,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasStepSize,
    HasTol,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyplane.functions.text import quoted
from tallyplane.functions.vectors import as_doubles, linear_sql
from tallyplane.kernels.ml_vectors import linear_scores
from tallyplane.ml.stages import SavedStage, param
from tallyplane.operators.descent import descend, build_squared_loss
from tallyplane.operators.features import (
    require_numeric,
    filter_valid_points,
    infer_vector_width,
)
from tallyplane.operators.regression import predict, summarize


class _ColumnParams(SavedStage, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    def setFeaturesCol(self, value: str) -> Self:
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str) -> Self:
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)

    def transformSchema(self, schema: StructType) -> StructType:
        """Validate the features column and return the output schema."""
        as_doubles(schema, self.getFeaturesCol())
        prediction = StructField(self.getPredictionCol(), DoubleType())
        fields = {field.name: field for field in [*schema, prediction]}
        return StructType(list(fields.values()))

    def _points(self, dataset: DataFrame, width: int) -> DataFrame:
        return filter_valid_points(
            dataset, width, self.getFeaturesCol(), self.getLabelCol()
        )


class LinearModel(_ColumnParams, Model):
    """Predicts ``features . weights + bias``. Can also be built from existing coefficients."""

    weights = param("weights", "one weight per feature", TypeConverters.toListFloat)
    bias = param(
        "bias", "the constant added to every prediction", TypeConverters.toFloat
    )
    numRows = param(
        "numRows", "the number of rows that were fitted", TypeConverters.toInt
    )

    def defaults(self) -> dict[str, Any]:
        return {**super().defaults(), "bias": 0.0, "numRows": 0}

    def getWeights(self) -> list[float]:
        return self.getOrDefault(self.weights)

    def getBias(self) -> float:
        return self.getOrDefault(self.bias)

    def getNumRows(self) -> int:
        return self.getOrDefault(self.numRows)

    def getCoefficients(self) -> list[float]:
        """Return the weights followed by the bias."""
        return [*self.getWeights(), self.getBias()]

    def setCoefficients(self, coefficients: np.ndarray) -> Self:
        return self._set(weights=coefficients[:-1], bias=float(coefficients[-1]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = dataset.withColumn(
            "_vector", as_doubles(dataset.schema, self.getFeaturesCol())
        )
        prediction = predict(self.getCoefficients(), "_vector")
        return vectors.withColumn(self.getPredictionCol(), prediction).drop("_vector")


def register_predictor(
    spark: SparkSession,
    model: LinearModel,
    name: str | None = None,
    arrays_only: bool = False,
) -> str:
    """Register a model as the SQL function ``name(features)``, by default ``<uid>_transform``.

    The UDF accepts dense or sparse ML vectors and numeric arrays. With ``arrays_only`` it is a SQL
    UDF instead, which Spark inlines and compiles but which cannot declare a vector parameter.
    Returns the registered name.
    """
    name = name or f"{model.uid}_transform"
    if arrays_only:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {quoted(name)}")
        spark.sql(
            f"CREATE TEMPORARY FUNCTION {quoted(name)}(features ARRAY<DOUBLE>) "
            f"RETURNS DOUBLE RETURN {linear_sql('features', model.getWeights(), model.getBias())}"
        )
    else:
        coefficients = np.array(model.getCoefficients())
        predict_udf = F.arrow_udf(
            lambda vectors: linear_scores(vectors, coefficients), "double"
        )
        spark.udf.register(name, predict_udf)
    return name


class _BaseRegression(_ColumnParams, Estimator):
    numFeatures = param(
        "numFeatures",
        "the length of a usable vector; if unset, an extra pass finds the commonest",
        TypeConverters.toInt,
    )

    def _checked_width(self, dataset: DataFrame) -> int:
        self.transformSchema(dataset.schema)
        require_numeric(dataset.schema, self.getLabelCol())
        if self.isDefined(self.numFeatures):
            return self.getOrDefault(self.numFeatures)
        return infer_vector_width(dataset, self.getFeaturesCol())


class LeastSquaresRegression(_BaseRegression, HasFitIntercept):
    """Exact, unregularised least squares. Fits no intercept unless ``fitIntercept`` is true."""

    def defaults(self) -> dict[str, Any]:
        return {**super().defaults(), "fitIntercept": False}

    def _fit(self, dataset: DataFrame) -> LinearModel:
        width = self._checked_width(dataset)
        summary = summarize(self._points(dataset, width), width)
        model = self._copyValues(LinearModel(numRows=summary.n))
        return model.setCoefficients(summary.least_squares(self.getFitIntercept()))


class _GradientDescentParams(_ColumnParams, HasMaxIter, HasStepSize, HasTol):
    def defaults(self) -> dict[str, Any]:
        return {**super().defaults(), "maxIter": 1000, "stepSize": 0.1, "tol": 0.0}

    def setMaxIter(self, value: int) -> Self:
        return self._set(maxIter=value)

    def setStepSize(self, value: float) -> Self:
        return self._set(stepSize=value)


class GradientDescentModel(LinearModel, _GradientDescentParams):
    """A linear model that stores its optimiser params and step count so training can resume."""

    stepsDone = param("stepsDone", "the steps taken so far", TypeConverters.toInt)

    def defaults(self) -> dict[str, Any]:
        return {**super().defaults(), "stepsDone": 0}

    def getStepsDone(self) -> int:
        return self.getOrDefault(self.stepsDone)

    def resume(
        self, dataset: DataFrame, stop_after: int | None = None
    ) -> "GradientDescentModel":
        """Return a copy trained up to ``maxIter`` total steps, or ``stop_after`` if lower."""
        if self.getMaxIter() < 0 or not self.getStepSize() > 0:
            raise ValueError(
                "maxIter must not be negative, and stepSize must be positive"
            )
        max_steps = (
            self.getMaxIter()
            if stop_after is None
            else min(stop_after, self.getMaxIter())
        )
        initial_coefs = np.array(self.getCoefficients())
        width = len(self.getWeights())
        loss = build_squared_loss(self._points(dataset, width), width)
        steps_done = self.getStepsDone()
        final_step = descend(
            loss.gradient,
            initial_coefs,
            self.getStepSize(),
            max_steps - steps_done,
            self.getTol(),
        )
        model = self.copy().setParams(
            stepsDone=steps_done + final_step.number, numRows=loss.n
        )
        return model.setCoefficients(final_step.coefficients)


class GradientDescentRegression(_BaseRegression, _GradientDescentParams):
    """Full-batch gradient descent with a bias: ``maxIter`` steps of ``stepSize``, no scaling."""

    seed = param(
        "seed",
        "if set, start from uniform values instead of zeros",
        TypeConverters.toInt,
    )
    stopAfter = param(
        "stopAfter", "if set, pause after this many steps", TypeConverters.toInt
    )

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        initial_coefs = np.zeros(self._checked_width(dataset) + 1)
        if self.isDefined(self.seed):
            initial_coefs = np.random.default_rng(self.getOrDefault(self.seed)).random(
                len(initial_coefs)
            )
        stop_after = (
            self.getOrDefault(self.stopAfter)
            if self.isDefined(self.stopAfter)
            else None
        )
        initial_model = self._copyValues(GradientDescentModel()).setCoefficients(
            initial_coefs
        )
        return initial_model.resume(dataset, stop_after)
