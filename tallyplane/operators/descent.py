"""Full-batch gradient descent on the squared error of a linear model with an intercept."""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyplane.kernels.summary import FitError
from tallyplane.kernels.sums import dense_gradient, sparse_gradient, sparse_totals
from tallyplane.operators.array_sums import sum_over_batches
from tallyplane.operators.regression import MAX_SUMMARY_WIDTH, predict, summarize
from tallyplane.workspace import measure

Gradient = Callable[[np.ndarray], np.ndarray]


class Loss(NamedTuple):
    """The number of training points and a function mapping coefficients to the mean gradient."""

    n: int
    gradient: Gradient


class Step(NamedTuple):
    number: int
    coefficients: np.ndarray


def build_squared_loss(points: DataFrame, width: int) -> Loss:
    """Build the squared-error loss for dense or sparse training points.

    Dense points of moderate width are aggregated once into summary statistics that give the exact
    gradient at every step. Other inputs are checkpointed and scanned once per step.
    """
    is_sparse = isinstance(points.schema["features"].dataType, StructType)
    if not is_sparse and width <= MAX_SUMMARY_WIDTH:
        summary = summarize(points, width)
        return Loss(summary.n, summary.gradient)

    materialized = measure(
        points.select("features", "label"), last_task=F.max(F.spark_partition_id())
    )
    batch_gradient = sparse_gradient if is_sparse else dense_gradient

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        if not materialized.rows:
            raise FitError("there are no usable rows to fit")
        batch_sum = partial(batch_gradient, coefficients=coefficients)
        tasks = materialized.totals["last_task"] + 1
        return (
            sum_over_batches(materialized.frame, batch_sum, (width + 1,), tasks)
            / materialized.rows
        )

    return Loss(materialized.rows, compute_gradient)


def iter_descent_steps(
    gradient_fn: Gradient,
    start: np.ndarray,
    step_size: float,
    max_iter: int,
    tol: float = 0.0,
) -> Iterator[Step]:
    """Yield the initial coefficients as step 0, then the updated coefficients after each step.

    Stops early once every gradient component is below ``tol`` in absolute value. Raises
    :class:`FitError` if any coefficient becomes NaN or infinite.
    """
    coefficients = start
    yield Step(0, coefficients)
    for iteration in range(1, max_iter + 1):
        with np.errstate(over="ignore", invalid="ignore"):
            gradient = gradient_fn(coefficients)
            coefficients = coefficients - step_size * gradient
        if (np.abs(gradient) < tol).all():
            return
        if not np.isfinite(coefficients).all():
            raise FitError(
                f"a weight is not finite after step {iteration}; lower the step size"
            )
        yield Step(iteration, coefficients)


def descend(
    gradient_fn: Gradient,
    start: np.ndarray,
    step_size: float,
    max_iter: int,
    tol: float = 0.0,
) -> Step:
    """Run :func:`iter_descent_steps` and return the final step."""
    return deque(
        iter_descent_steps(gradient_fn, start, step_size, max_iter, tol), maxlen=1
    )[0]


def fit_gradient_descent(
    points: DataFrame, width: int, max_iter: int = 1000, step_size: float = 0.1
) -> np.ndarray:
    """Return the coefficients after exactly ``max_iter`` steps, starting from zero."""
    gradient_fn = build_squared_loss(points, width).gradient
    return descend(gradient_fn, np.zeros(width + 1), step_size, max_iter).coefficients


def fit_ridge(
    points: DataFrame, width: int, penalty: float, max_iter: int = 50, tol: float = 0.01
) -> np.ndarray:
    """Fit least squares with an intercept and the L2 term ``penalty * |weights|^2`` on sparse data.

    Solves the centred normal equations by conjugate gradient, with one scan per iteration and no
    explicit matrix. Diagonal (Jacobi) preconditioning lets rare features converge like common ones.
    Stops when the preconditioned gradient norm falls to ``tol`` times its initial value. Returns
    zeros for empty input.
    """
    materialized = measure(
        points.select("features", "label"), last_task=F.max(F.spark_partition_id())
    )
    if not materialized.rows:
        return np.zeros(width + 1)
    sum_batches = partial(sum_over_batches, tasks=materialized.totals["last_task"] + 1)
    totals = sum_batches(
        materialized.frame, partial(sparse_totals, width=width), (3, width + 1)
    )
    (sums, squares, products), mean_label = (
        totals[:, :-1],
        totals[2, -1] / materialized.rows,
    )
    means = sums / materialized.rows
    zero_label_df = materialized.frame.withColumn("label", F.lit(0.0))
    hessian_diag = np.maximum(squares - sums * means + penalty, np.finfo(float).eps)

    weights = np.zeros(width)
    residual = products - sums * mean_label
    direction = residual / hessian_diag
    initial_norm_sq = norm_sq = residual @ direction
    for _ in range(max_iter):
        if norm_sq <= tol**2 * initial_norm_sq:
            break
        batch_matvec = partial(
            sparse_gradient, coefficients=np.append(direction, -means @ direction)
        )
        hessian_product = (
            sum_batches(zero_label_df, batch_matvec, (width + 1,))[:-1]
            + penalty * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        weights = weights + step_size * direction
        residual = residual - step_size * hessian_product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / hessian_diag)
        direction = residual / hessian_diag + norm_sq / prev_norm_sq * direction
    return np.append(weights, mean_label - means @ weights)


def mean_gradient(points: DataFrame, coefficients: Sequence[float]) -> DataFrame:
    """Average ``[features, 1] * (prediction - label)`` into ``pos``, ``gradient``, ``n`` rows."""
    factors = [*(f"features[{index}]" for index in range(len(coefficients) - 1)), "1"]
    means_sql = ", ".join(f"avg({factor} * residual)" for factor in factors)
    return (
        points.withColumn("residual", predict(coefficients) - F.col("label"))
        .selectExpr(f"array({means_sql}) AS gradient", "count(*) AS n")
        .select(F.posexplode("gradient").alias("pos", "gradient"), "n")
    )
