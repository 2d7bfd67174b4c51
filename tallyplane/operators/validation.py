"""Cross-validation over contiguous, unshuffled folds.

With ``n`` rows, each of the ``k`` folds has ``n div k`` rows. The trailing remainder is assigned to
fold -1, which is always used for training and never for validation.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.vectors import double_sql, vector_dot
from tallyplane.kernels.summary import FitError, Summary
from tallyplane.operators.ranking import Order, number_rows
from tallyplane.operators.regression import mean_absolute_error, summarize_groups
from tallyplane.sources.file_order import assign_runs_in_file_order, with_scan_position
from tallyplane.workspace import measure

Learner = Callable[[Summary], np.ndarray]

REMAINDER_FOLD = -1


def kfold_assign(df: DataFrame, order_by: Order, k: int = 5) -> DataFrame:
    """Add each row's ``pos`` in the given order, and its ``fold``."""
    numbered = number_rows(df, order_by)
    return _with_fold(numbered.frame, f"pos DIV {_rows_per_fold(numbered.rows, k)}", k)


def assign_folds_in_file_order(scan: DataFrame, k: int = 5) -> DataFrame:
    """Materialise a (possibly filtered) file scan and add ``fold`` without a shuffle."""
    measured = measure(with_scan_position(scan))
    runs = assign_runs_in_file_order(
        measured.frame, _rows_per_fold(measured.rows, k), k
    )
    return _with_fold(runs, "run", k).drop("run")


def assign_folds_by_key(df: DataFrame, key_col: str, k: int = 5) -> DataFrame:
    """Add ``fold``, ordering rows by a unique key.

    Only the keys are sorted to find the fold boundaries; the full rows are not shuffled.
    """
    key_folds = kfold_assign(df.select(key_col), [key_col], k)
    upper_bounds = dict(key_folds.groupBy("fold").agg(F.max(key_col)).collect())
    fold = F.coalesce(
        *[F.when(F.col(key_col) <= upper_bounds[i], i) for i in range(k)],
        F.lit(REMAINDER_FOLD),
    )
    return df.withColumn("fold", fold)


class CrossValidation:
    """Cross-validates any number of learners in two passes over points with a ``fold`` column.

    The first pass computes summary statistics per fold; each fold's models are trained on the
    merged summaries of the other folds. The second pass computes out-of-fold predictions.
    """

    def __init__(self, points: DataFrame, width: int, k: int = 5):
        self._points, self._width = points, width
        remainder, *summaries = summarize_groups(
            points, width, F.col("fold") - REMAINDER_FOLD, k + 1
        )
        self.everything = reduce(Summary.merge, summaries, remainder)
        self._training = [
            reduce(Summary.merge, summaries[:fold] + summaries[fold + 1 :], remainder)
            for fold in range(k)
        ]

    def predictions(self, learners: Sequence[Learner]) -> DataFrame:
        """Return the out-of-fold ``prediction`` for each validation point and ``learner`` index."""

        def build_model_sql(index: int, summary: Summary) -> str:
            *weights, bias = map(double_sql, learners[index](summary))
            return (
                f"struct({index} AS learner, {summary.n}L AS train_rows, "
                f"array({', '.join(weights)}) AS weights, {bias} AS bias)"
            )

        fold_models_sql = ", ".join(
            f"array({', '.join(build_model_sql(index, summary) for index in range(len(learners)))})"
            for summary in self._training
        )
        with_models = self._points.selectExpr(
            "*", f"inline(get(array({fold_models_sql}), fold))"
        )
        prediction = vector_dot("features", "weights", self._width) + F.col("bias")
        scored = with_models.withColumn("prediction", prediction)
        return scored.drop("weights", "bias")

    def errors(self, learners: Sequence[Learner]) -> DataFrame:
        """Return ``train_rows``, ``valid_rows`` and ``mae`` for each ``learner`` and ``fold``."""
        return (
            self.predictions(learners)
            .groupBy("learner", "fold", "train_rows")
            .agg(
                F.count("*").alias("valid_rows"),
                mean_absolute_error(F.col("prediction")),
            )
        )


def least_squares(
    excluded_index: int | None = None, intercept: bool = False
) -> Learner:
    """Build a least-squares learner, optionally fixing one feature's weight at zero."""

    def fit(summary: Summary) -> np.ndarray:
        feature_indices = [
            index for index in range(summary.width) if index != excluded_index
        ]
        coefficients = np.zeros(summary.width + 1)
        coefficients[[*feature_indices, -1]] = summary.keeping(
            feature_indices
        ).least_squares(intercept)
        return coefficients

    return fit


def cross_validate(
    points: DataFrame, width: int, key_col: str, k: int = 5
) -> DataFrame:
    """Return the per-fold validation error of least squares without an intercept."""
    validation = CrossValidation(assign_folds_by_key(points, key_col, k), width, k)
    return validation.errors([least_squares()]).drop("learner")


def _rows_per_fold(num_rows: int, k: int) -> int:
    if not 2 <= k <= num_rows:
        raise FitError(f"cannot cut {num_rows} usable rows into {k} folds")
    return num_rows // k


def _with_fold(df: DataFrame, index_sql: str, k: int) -> DataFrame:
    return df.withColumn(
        "fold", F.expr(f"if({index_sql} < {k}, int({index_sql}), {REMAINDER_FOLD})")
    )
