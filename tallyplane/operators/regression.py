"""Linear regression on valid labelled points (see :mod:`tallyplane.operators.features`).

Fitting aggregates the points into sufficient statistics, a :class:`Summary` whose size depends
only on the number of features (``width``). Coefficients are arrays ``[weights..., bias]``.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.vectors import double_sql, linear_sql
from tallyplane.kernels import sums
from tallyplane.kernels.summary import FitError, Summary

MAX_SUMMARY_WIDTH = 2048
_STRIPE_SCHEMA = "group long, top long, n long, mean binary, scatter binary"


def summarize(points: DataFrame, width: int) -> Summary:
    """Compute the sufficient statistics of all points."""
    return summarize_groups(points, width, F.lit(0), 1)[0]


def summarize_groups(
    points: DataFrame, width: int, group_id: Column, n_groups: int
) -> list[Summary]:
    """Compute one summary per ``group_id``, which ranges from 0 to ``n_groups - 1``.

    Each partial aggregate is centred on its own mean, so an outlier affects only its own group,
    regardless of partitioning. This normally takes one pass. If a mean is large enough relative to
    the standard deviation to lose precision, a second pass runs over the centred values.
    """
    if width > MAX_SUMMARY_WIDTH:
        raise FitError(
            f"over {MAX_SUMMARY_WIDTH} features are too many to fit in closed form"
        )
    grouped_points = points.select(
        "features", "label", group_id.cast("int").alias("group")
    )
    summaries = _collect_summaries(grouped_points, width, n_groups)
    if not any(summary.is_far_from_origin for summary in summaries):
        return summaries
    offset = np.median([summary.mean for summary in summaries if summary.n], axis=0)
    *feature_offsets, label_offset = map(double_sql, offset)
    centred_points = grouped_points.selectExpr(
        f"zip_with(features, array({', '.join(feature_offsets)}), (x, mean) -> x - mean) AS features",
        f"label - {label_offset} AS label",
        "group",
    )
    centred_summaries = _collect_summaries(centred_points, width, n_groups)
    return [
        replace(summary, mean=summary.mean + offset) for summary in centred_summaries
    ]


def fit_ols(points: DataFrame, width: int, intercept: bool = False) -> np.ndarray:
    """Return the least-squares coefficients, or raise :class:`FitError` if they are not unique."""
    return summarize(points, width).least_squares(intercept)


def predict(coefficients: Sequence[float], features_col: str = "features") -> Column:
    """Return the prediction column, null unless a row has the right number of finite features."""
    return F.expr(linear_sql(features_col, coefficients[:-1], coefficients[-1]))


def mean_absolute_error(prediction: Column, label_col: str = "label") -> Column:
    """Return an aggregate expression for the mean absolute error, aliased as ``mae``."""
    return F.avg(F.abs(F.col(label_col) - prediction)).alias("mae")


def fit_ols_per_group(
    points: DataFrame, width: int, by: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Fit an OLS model with an intercept for each group, returning ``n`` and ``coefficients``.

    Coefficients are null if the group has fewer than ``min_rows`` rows or no unique solution.
    Points are pre-aggregated into covariances before the shuffle, so large groups cause no skew.
    """

    def fit_group(n: int, mean: list[float], cov: list[float]) -> np.ndarray | None:
        summary = Summary.from_covariances(n, mean, cov)
        try:
            return summary.least_squares(intercept=True) if n >= min_rows else None
        except FitError:
            return None

    @F.arrow_udf("array<double>")
    def fit_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [fit_group(**stats) for stats in batch.to_pylist()], pa.list_(pa.float64())
        )

    summaries = points.groupBy(*by).agg(_covariance_aggregate(width).alias("figures"))
    return summaries.select(
        *by, "figures.n", fit_batch("figures").alias("coefficients")
    )


def _collect_summaries(
    grouped_points: DataFrame, width: int, n_groups: int
) -> list[Summary]:
    stripes = grouped_points.mapInArrow(sums.summary_stripes, _STRIPE_SCHEMA).groupBy(
        "group", "top"
    )
    summaries = sums.from_stripes(
        stripes.applyInArrow(sums.merge_stripe, _STRIPE_SCHEMA).toArrow()
    )
    return [
        summaries.get(group_id) or Summary.of(np.empty((0, width + 1)))
        for group_id in range(n_groups)
    ]


def _covariance_aggregate(width: int) -> Column:
    """Build the aggregate struct of arguments for :meth:`Summary.from_covariances`."""
    columns = [*(f"features[{index}]" for index in range(width)), "label"]
    means = ", ".join(f"avg({column})" for column in columns)
    pairs = combinations_with_replacement(columns, 2)
    covariances = ", ".join(f"covar_pop({a}, {b})" for a, b in pairs)
    return F.expr(
        f"struct(count(*) AS n, array({means}) AS mean, array({covariances}) AS cov)"
    )
