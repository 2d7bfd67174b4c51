"""Linear models trained incrementally, in a single pass over a stream of valid points."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.kernels.summary import FitError, Summary
from tallyplane.operators.descent import descend
from tallyplane.operators.regression import summarize
from tallyplane.sources.tables import create_local_dataframe
from tallyplane.streaming.sinks import update_result

_LEAST_SQUARES_STATE_SCHEMA = "n bigint, coefficients array<double>, mean array<double>, scatter array<array<double>>"
_GRADIENT_DESCENT_STATE_SCHEMA = """batches bigint, n bigint, coefficients array<double>, mse_before double,
    mse_after double"""


def running_least_squares(
    points: DataFrame, width: int, folder: str
) -> DataStreamWriter:
    """Maintain ``n`` and the exact least-squares ``coefficients`` of all points, null if not unique.

    The state holds the sufficient statistics and the model; its size depends only on ``width``.
    """

    def refit(
        state_df: DataFrame | None, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        summary = summarize(batch_df, width)
        if state_df is not None:
            n, _, mean, scatter = state_df.first()
            summary = Summary(n, np.array(mean), np.array(scatter)).merge(summary)
        try:
            coefficients = summary.least_squares(intercept=True)
        except FitError:
            coefficients = None
        state = (summary.n, coefficients, summary.mean, summary.scatter.tolist())
        return create_local_dataframe(
            batch_df.sparkSession, [state], _LEAST_SQUARES_STATE_SCHEMA
        )

    return update_result(points, folder, refit)


def online_gradient_descent(
    points: DataFrame, width: int, folder: str, step_size: float = 0.1, steps: int = 100
) -> DataStreamWriter:
    """Update the saved ``coefficients`` with ``steps`` gradient steps on each micro-batch.

    Recent batches have the most weight, so the model adapts to drift. The state also holds the
    cumulative counts ``batches`` and ``n``, and the latest batch's MSE before and after training.
    ``mse_before`` is measured on unseen points, so it is a running out-of-sample error.
    """

    def train_on_batch(
        state_df: DataFrame | None, batch_df: DataFrame, batch_id: int
    ) -> DataFrame:
        n, initial_weights = 0, np.zeros(width + 1)
        if state_df is not None:
            state = state_df.first()
            n = state["n"]
            initial_weights = np.array(state["coefficients"])
        summary = summarize(batch_df, width)
        weights, errors = initial_weights, [None, None]
        if summary.n:
            weights = descend(
                summary.gradient, initial_weights, step_size, steps
            ).coefficients
            errors = [
                summary.mean_squared_error(initial_weights),
                summary.mean_squared_error(weights),
            ]
        row = (batch_id + 1, n + summary.n, weights, *errors)
        return create_local_dataframe(
            batch_df.sparkSession, [row], _GRADIENT_DESCENT_STATE_SCHEMA
        )

    return update_result(points, folder, train_on_batch)
