"""Train a least-squares model on one numeric CSV dataset and use it to score another."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyplane.concurrency import run_concurrently
from tallyplane.operators.features import (
    assemble_features,
    split_features_label,
    filter_valid_points,
)
from tallyplane.operators.regression import predict
from tallyplane.operators.validation import (
    CrossValidation,
    assign_folds_in_file_order,
    least_squares,
)
from tallyplane.sources.csv_files import scan_numeric_csv, write_predictions
from tallyplane.sources.file_order import scan_order, with_scan_position
from tallyplane.sources.outputs import require_disjoint_paths
from tallyplane.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)


def train_and_score(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate, refit on all rows, and write one prediction per test row, in file order.

    Both inputs have a header. The last training column is the label, and the test data has the
    feature columns in the same order. Training rows with an empty or non-finite field are dropped;
    such test rows produce a blank output line. Logs and returns each fold's mean absolute error.
    """
    require_disjoint_paths(spark, output_path, train_path, test_path)
    scans = (partial(scan_numeric_csv, spark, path) for path in (train_path, test_path))
    train_df, test_df = run_concurrently(spark, *scans)
    num_features = len(train_df.columns) - 1
    if len(test_df.columns) != num_features:
        raise ValueError(
            f"the test data has {len(test_df.columns)} columns for {num_features} features"
        )

    points = filter_valid_points(split_features_label(train_df), num_features)
    cv = CrossValidation(
        assign_folds_in_file_order(points, num_folds), num_features, num_folds
    )
    metrics_df = cv.errors([least_squares()]).drop("learner")
    weights = cv.everything.least_squares(intercept=False)

    def score_test_rows() -> None:
        features_df = assemble_features(with_scan_position(test_df), test_df.columns)
        predictions_df = features_df.withColumn("prediction", predict(weights))
        write_predictions(predictions_df, output_path, scan_order())

    fold_metrics, _ = run_concurrently(
        spark, lambda: sorted(metrics_df.collect()), score_test_rows
    )
    for row in fold_metrics:
        logger.info("fold %d has a mean absolute error of %s", row["fold"], row["mae"])
    logger.info("wrote the predictions for %s to %s", test_path, output_path)
    return create_local_dataframe(spark, fold_metrics, metrics_df.schema)
