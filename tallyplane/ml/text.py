"""Predict a numeric label from text using ridge regression on full-vocabulary TF-IDF vectors."""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.numbers import is_finite
from tallyplane.functions.text import NON_EMPTY_TOKENIZER, quoted
from tallyplane.ml.stages import SavedStage, param
from tallyplane.operators.descent import fit_ridge
from tallyplane.operators.features import require_numeric
from tallyplane.operators.ranking import number_rows
from tallyplane.operators.text_vectors import Vocabulary
from tallyplane.operators.tfidf import fit_vocabulary


class _TextRegressionParams(SavedStage, HasInputCol, HasLabelCol, HasPredictionCol):
    bounds = param(
        "bounds", "if set, the range of the predictions", TypeConverters.toListFloat
    )


class TextRegressionModel(_TextRegressionParams, Model):
    """A fitted model that persists its bias with a ``table`` of each term's IDF and weight.

    Null texts also get a prediction.
    """

    bias = param(
        "bias", "the prediction for a text without known terms", TypeConverters.toFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getPredictionCol()
        scored = Vocabulary(self.table, NON_EMPTY_TOKENIZER).dots(
            dataset, self.getInputCol(), output_col
        )
        prediction = F.col(quoted(output_col)) + self.getOrDefault(self.bias)
        if self.isDefined(self.bounds):
            lower_bound, upper_bound = map(F.lit, self.getOrDefault(self.bounds))
            prediction = F.least(F.greatest(prediction, lower_bound), upper_bound)
        return scored.withColumn(output_col, prediction)


class TextRegression(_TextRegressionParams, Estimator):
    """Fits a vocabulary and term weights on the rows with a finite label.

    No terms are dropped. The solver broadcasts its weights, so if the vocabulary exceeds
    ``maxWeights``, half are dedicated to the most frequent terms and rarer terms share the rest.
    """

    maxWeights = param(
        "maxWeights", "the most distinct weights to learn", TypeConverters.toInt
    )
    penalty = param(
        "penalty", "the factor on the summed squared weights", TypeConverters.toFloat
    )

    def defaults(self) -> dict[str, Any]:
        return {"maxWeights": 2**22, "penalty": 1.0}

    def _fit(self, dataset: DataFrame) -> TextRegressionModel:
        require_numeric(dataset.schema, self.getLabelCol())
        label = F.col(quoted(self.getLabelCol())).cast("double")
        docs = dataset.filter(is_finite(label)).select(
            F.col(quoted(self.getInputCol())).alias("text"), label.alias("label")
        )
        frequencies = fit_vocabulary(docs, "text", None, NON_EMPTY_TOKENIZER)
        ranked = number_rows(frequencies, [F.desc("doc_freq"), "term"])
        terms = ranked.frame.withColumnRenamed("pos", "index")
        num_weights = min(ranked.rows, self.getOrDefault(self.maxWeights))

        def to_weight_index(index: Column) -> Column:
            num_dedicated = num_weights // 2
            return F.when(index < num_dedicated, index).otherwise(
                num_dedicated + (index - num_dedicated) % (num_weights - num_dedicated)
            )

        points = Vocabulary(terms, NON_EMPTY_TOKENIZER).vectors(docs, "text")
        if ranked.rows > num_weights:
            remapped_features = F.col("features").withField(
                "indices", F.transform("features.indices", to_weight_index)
            )
            points = points.withColumn("features", remapped_features)
        coefficients = fit_ridge(points, num_weights, self.getOrDefault(self.penalty))

        weight_udf = F.arrow_udf(
            lambda indices: pa.array(coefficients[np.asarray(indices)]), "double"
        )
        model = TextRegressionModel(bias=float(coefficients[-1]))
        model.table = terms.withColumn(
            "weight", weight_udf(to_weight_index(F.col("index")))
        )
        return self._copyValues(model)
