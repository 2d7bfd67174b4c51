"""A linear model over a few numeric features and categorical features of any cardinality.

Each level has its own effect, regularized towards zero. Effects are stored as DataFrames, fitted by
aggregation and applied with joins, so the model size scales with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.operators.joins import Lookup
from tallyplane.operators.regression import predict, summarize
from tallyplane.workspace import checkpoint, measure


@dataclass(frozen=True)
class EffectsModel:
    """Numeric ``coefficients`` plus a lookup of each level's ``_effect`` per categorical column."""

    coefficients: np.ndarray
    effects: dict[str, Lookup]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Levels not seen during training contribute zero."""
        scored_df = df.withColumn("prediction", predict(self.coefficients))
        for category, effects in self.effects.items():
            prediction = F.col("prediction") + F.coalesce("_effect", F.lit(0.0))
            joined_df = effects.join(scored_df, [category], "left")
            scored_df = joined_df.withColumn("prediction", prediction).drop("_effect")
        return scored_df


def fit_effects(
    points: DataFrame,
    width: int,
    categories: Sequence[str],
    penalty: float = 1.0,
    n_iter: int = 2,
) -> EffectsModel:
    """Approximate ridge regression on ``features`` and all category levels by backfitting.

    Points are aggregated to one row per combination of levels, with null treated as a level. Each
    iteration refits every category in turn to its partial residuals, then refits the numeric
    coefficients. List parent categories before those nested in them.
    """
    summary = summarize(points, width)
    if not summary.n:
        return EffectsModel(np.zeros(width + 1), {})
    coefficients = summary.least_squares(intercept=True, ridge=penalty)
    effects = {}

    features = [F.col("features")[index] for index in range(width)]
    effect_columns = {
        category: f"_share_{index}" for index, category in enumerate(categories)
    }
    group_stats = checkpoint(
        points.groupBy(*categories).agg(
            F.count("*").alias("_n"),
            F.array(*map(F.avg, features)).alias("features"),
            F.avg("label").alias("label"),
            *(
                F.lit(0.0).alias(effect_column)
                for effect_column in effect_columns.values()
            ),
        )
    )
    total_effect = sum(map(F.col, effect_columns.values()), F.lit(0.0))
    centred = [
        *(x - mean for x, mean in zip(features, summary.mean[:-1], strict=True)),
        F.lit(1),
    ]
    products = F.array(
        *(F.sum(F.col("_n") * total_effect * factor) for factor in centred)
    )

    for _ in range(n_iter):
        for category, effect_column in effect_columns.items():
            partial_residual = (
                F.col("label")
                - predict(coefficients)
                - total_effect
                + F.col(effect_column)
            )
            level_effects = group_stats.groupBy(category).agg(
                (F.sum(F.col("_n") * partial_residual) / (F.sum("_n") + penalty)).alias(
                    "_effect"
                ),
                F.count("*").alias("_cells"),
            )
            effects[category] = Lookup.of(level_effects, "_cells").select(
                category, "_effect"
            )
            joined_df = effects[category].join(group_stats, [category])
            group_stats = joined_df.withColumn(effect_column, F.col("_effect")).drop(
                "_effect"
            )
        materialized = measure(group_stats, products=products)
        residual_summary = summary.less(np.array(materialized.totals["products"]))
        group_stats = materialized.frame
        coefficients = residual_summary.least_squares(intercept=True, ridge=penalty)
    return EffectsModel(coefficients, effects)
