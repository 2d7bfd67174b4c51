"""Least-squares regression on graduate admissions: cross-validation, fitting and scoring."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.concurrency import run_concurrently
from tallyplane.jobs.train_and_score import train_and_score
from tallyplane.operators import validation
from tallyplane.operators.descent import descend
from tallyplane.operators.features import (
    assemble_features,
    split_features_label,
    filter_valid_points,
)
from tallyplane.operators.ranking import with_row_id
from tallyplane.operators.regression import mean_absolute_error, predict, summarize
from tallyplane.plans.staging import new_scratch_path
from tallyplane.settings import SHUFFLE_PARTITIONS
from tallyplane.sources.csv_files import read_predictions, scan_numeric_csv, write_csv
from tallyplane.sources.tables import read_table, create_local_dataframe

FEATURES = (
    "gre_score",
    "toefl_score",
    "university_rating",
    "sop",
    "lor",
    "cgpa",
    "research",
)
LABEL = "chance_of_admit"
WIDTH = len(FEATURES)


def admission_train_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each applicant's line in the prediction file that the train-and-score job writes."""
    train_path, test_path, output_path = (
        new_scratch_path(spark, name) for name in ("train", "test", "predictions")
    )
    applicants, _ = run_concurrently(
        spark,
        lambda: _export_applicants(spark, data_dir, test_path),
        lambda: _export_admissions(spark, data_dir, train_path),
    )
    train_and_score(spark, train_path, test_path, output_path)

    line_numbers = applicants.select("row_id", (F.col("pos") + 1).alias("line_no"))
    scored = line_numbers.join(read_predictions(spark, output_path), "line_no")
    return scored.select("row_id", "line_no", "prediction")


def admission_feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid rows of a numeric training CSV to features (intercept last) and a label."""
    path = new_scratch_path(spark, "train")
    write_csv(read_table(spark, data_dir, "admissions"), path)
    points = split_features_label(
        scan_numeric_csv(spark, path, key="row_id"), keep=["row_id"]
    )
    return assemble_features(
        filter_valid_points(points, WIDTH), ["features"], intercept=True
    )


def admission_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the valid applications in file order and assign them to five folds."""
    return validation.kfold_assign(
        _points(spark, data_dir).select("row_id"), ["row_id"]
    )


def admission_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute error of least squares for each of five contiguous folds."""
    return validation.cross_validate(_points(spark, data_dir), WIDTH, "row_id")


def admission_out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for each application."""
    predictions = _build_five_fold_cv(spark, data_dir).predictions(
        [validation.least_squares()]
    )
    return predictions.select("row_id", "fold", "label", "prediction")


def admission_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature importance as the cross-validated error with each feature dropped in turn."""
    learners = [
        validation.least_squares(excluded_index)
        for excluded_index in (None, *range(WIDTH))
    ]
    dropped_feature = F.lit(["none", *FEATURES])[F.col("learner")]
    return (
        _build_five_fold_cv(spark, data_dir)
        .errors(learners)
        .groupBy(dropped_feature.alias("dropped"))
        .agg(F.avg("mae").alias("mean_mae"), F.max("mae").alias("worst_mae"))
    )


def admission_ols_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares weights and training error, with and without an intercept."""
    points = _points(spark, data_dir)
    summary = summarize(points, WIDTH)
    origin_fit = summary.least_squares(False)
    intercept_fit = summary.least_squares(True)
    errors = points.agg(
        *[mean_absolute_error(predict(fit)) for fit in (origin_fit, intercept_fit)]
    ).first()
    rows = [
        ("origin", name, origin_fit[i], errors[0]) for i, name in enumerate(FEATURES)
    ] + [
        ("intercept", name, intercept_fit[i], errors[1])
        for i, name in enumerate([*FEATURES, "bias"])
    ]
    return create_local_dataframe(
        spark, rows, "model string, feature string, weight double, mae double"
    )


def admission_gd_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run gradient descent to convergence on standardised features and return the weights."""
    summary = summarize(_points(spark, data_dir), WIDTH).standardized()
    final_step = descend(
        summary.gradient, np.zeros(WIDTH + 1), step_size=0.1, max_iter=1000, tol=1e-6
    )
    rows = [
        (name, final_step.coefficients[i], final_step.number)
        for i, name in enumerate([*FEATURES, "bias"])
    ]
    return create_local_dataframe(
        spark, rows, "feature string, weight double, n_steps int"
    )


def _export_applicants(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write the applicants as CSV sorted by id, and return them with their ``pos``."""
    applicants = with_row_id(
        read_table(spark, data_dir, "applicants"), "pos", ["row_id"]
    )
    write_csv(applicants.drop("row_id", "pos"), folder)
    return applicants


def _export_admissions(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the training rows as CSV sorted by id, with one part file per shuffle partition."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    partitioned = read_table(spark, data_dir, "admissions").repartitionByRange(
        num_partitions, "row_id"
    )
    write_csv(partitioned.sortWithinPartitions("row_id").drop("row_id"), folder)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    admissions = read_table(spark, data_dir, "admissions").select(
        "row_id", *FEATURES, LABEL
    )
    return filter_valid_points(split_features_label(admissions, keep=["row_id"]), WIDTH)


def _build_five_fold_cv(
    spark: SparkSession, data_dir: str
) -> validation.CrossValidation:
    points_with_folds = validation.assign_folds_by_key(
        _points(spark, data_dir), "row_id"
    )
    return validation.CrossValidation(points_with_folds, WIDTH)
