"""Tests for regression estimators and models: fitting, errors, params and persistence."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseVector, SparseVector, Vectors
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import functions as F

from tallyplane.functions.vectors import as_ml_vector
from tallyplane.kernels.summary import FitError
from tallyplane.ml.linear import (
    GradientDescentModel,
    GradientDescentRegression,
    LeastSquaresRegression,
    LinearModel,
    register_predictor,
)
from tallyplane.operators.descent import fit_gradient_descent
from tallyplane.operators.features import assemble_features
from tallyplane.operators.regression import (
    MAX_SUMMARY_WIDTH,
    fit_ols,
    summarize,
    summarize_groups,
)
from tallyplane.operators.validation import kfold_assign
from tallyplane.sources.tables import create_local_dataframe
from tests import brute_force as brute
from tests.support import assert_rows_equal

POINTS_SCHEMA = "features array<double>, label double"
# The weights and bias used to generate the synthetic data in the `planted` fixture.
TRUE_COEFFICIENTS = [1.5, 0.3, -0.7, 1.0]


@pytest.fixture(scope="module")
def planted(spark):
    """Return 100,000 synthetic points with ML vector features and very little label noise."""
    features_df = spark.range(0, 100_000, numPartitions=4).select(
        *[F.rand(10 * i).alias(f"x{i}") for i in range(3)]
    )
    label = (
        sum(TRUE_COEFFICIENTS[i] * F.col(f"x{i}") for i in range(3))
        + TRUE_COEFFICIENTS[3]
        + F.rand(99) / 1e4
    )
    assembler = VectorAssembler(inputCols=features_df.columns, outputCol="features")
    return assembler.transform(features_df.withColumn("label", label))


def test_gradient_descent_recovers_true_coefficients_and_predicts_labels(planted):
    model = GradientDescentRegression().setMaxIter(100).setStepSize(1.0).fit(planted)
    assert model.getCoefficients() == pytest.approx(TRUE_COEFFICIENTS, abs=0.01)
    scored_df = model.transform(planted)
    assert scored_df.schema == model.transformSchema(planted.schema)
    assert scored_df.filter("abs(prediction - label) < 0.01").count() == 100_000


def test_seeded_initialization_is_reproducible_and_converges_to_least_squares(planted):
    def fit_coefficients(**params):
        return (
            GradientDescentRegression(stepSize=1.0, **params)
            .fit(planted)
            .getCoefficients()
        )

    assert (
        fit_coefficients(seed=1, maxIter=0)
        == fit_coefficients(seed=1, maxIter=0)
        != [0.0] * 4
    )
    ols_model = LeastSquaresRegression(fitIntercept=True).fit(planted)
    assert fit_coefficients(seed=1) == pytest.approx(ols_model.getCoefficients())


def test_params_can_be_tuned_with_train_validation_split(planted):
    estimator = GradientDescentRegression(maxIter=50, numFeatures=3)
    grid = ParamGridBuilder().addGrid(estimator.stepSize, [0.001, 1.0]).build()
    search = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(),
        seed=1,
    )
    assert search.fit(planted).bestModel.getStepSize() == 1.0


def test_single_step_from_zero_weights_skips_invalid_rows(spark):
    invalid_rows = [
        (None, 1),
        ([], 1),
        ([math.nan], 1),
        ([1], None),
        ([1], math.inf),
        ([1, 1], 1),
    ]
    points_df = create_local_dataframe(spark, [([2], 1), *invalid_rows], POINTS_SCHEMA)
    model = GradientDescentRegression(maxIter=1).fit(points_df)
    assert (model.getNumRows(), model.getWeights(), model.getBias()) == (1, [0.2], 0.1)


def test_least_squares_has_no_intercept_by_default(spark):
    points_df = create_local_dataframe(spark, [([1], 3), ([2], 5)], POINTS_SCHEMA)
    assert LeastSquaresRegression().fit(points_df).getCoefficients() == pytest.approx(
        [2.6, 0]
    )
    assert fit_ols(points_df, 1, intercept=True) == pytest.approx([2, 1])


@pytest.mark.parametrize("width", [2, 12])
def test_least_squares_handles_large_offsets_and_mixed_feature_scales(spark, width):
    x = np.random.default_rng(0).integers(0, 9, (60, width)).astype(float)
    scales = np.append(2.0**-20, np.ones(width - 1))
    points_df = create_local_dataframe(
        spark, zip((x + 1e9) * scales, x.sum(axis=1), strict=True), POINTS_SCHEMA
    )
    assert fit_ols(points_df, width, intercept=True)[:-1] == pytest.approx(
        1 / scales, rel=1e-9
    )


def test_gradient_descent_above_max_summary_width_matches_brute_force(any_limits):
    rng = np.random.default_rng(0)
    width = MAX_SUMMARY_WIDTH + 1
    x = rng.normal(size=(9, width))
    y = rng.normal(size=9)
    points_df = create_local_dataframe(
        any_limits, zip(x, y, strict=True), POINTS_SCHEMA
    )
    assert fit_gradient_descent(points_df, width, 3, 0.001) == pytest.approx(
        brute.gradient_descent(x, y, 3, 0.001)
    )


def test_constant_feature_is_standardized_to_zero(spark):
    points_df = create_local_dataframe(
        spark, [([0.1, x], x) for x in (1, 2, 3)], POINTS_SCHEMA
    )
    summary = summarize(points_df, 2).standardized()
    assert summary.gradient(np.zeros(3)) == pytest.approx([0, -2 / 3, -2])


@pytest.mark.parametrize(
    ("kind", "settings", "rows", "message"),
    [
        (
            LeastSquaresRegression,
            {},
            [([x, 0.1 * x], 1) for x in (1, 2, 3)],
            "not unique",
        ),
        (LeastSquaresRegression, {}, [([1, 2], 1)], "not unique"),
        (
            LeastSquaresRegression,
            {"fitIntercept": True},
            [([0.1], 1)] * 3,
            "not unique",
        ),
        (LeastSquaresRegression, {}, [([1], None)], "no usable rows"),
        (GradientDescentRegression, {}, [(None, 1)], "no usable rows"),
        (GradientDescentRegression, {}, [([1e6], 1)], "not finite"),
    ],
)
def test_failed_fit_raises_descriptive_error(spark, kind, settings, rows, message):
    with pytest.raises(FitError, match=message):
        kind(**settings).fit(create_local_dataframe(spark, rows, POINTS_SCHEMA))


@pytest.mark.parametrize(
    ("schema", "error"),
    [
        ("features string, label double", TypeError),
        ("features array<string>, label double", TypeError),
        ("features array<double>, label string", TypeError),
        ("x array<double>, label double", ValueError),
    ],
)
def test_schema_is_validated_before_fitting(spark, schema, error):
    with pytest.raises(error, match="column"):
        GradientDescentRegression(numFeatures=1).fit(
            create_local_dataframe(spark, [], schema)
        )


def test_saved_or_copied_estimator_preserves_params(spark, tmp_path):
    estimator = GradientDescentRegression(maxIter=1, stepSize=0.5)
    estimator.setFeaturesCol("x").setLabelCol("y").setPredictionCol("guess")
    path = str(tmp_path / "saved")
    Pipeline(stages=[GradientDescentRegression()]).save(path)
    Pipeline(stages=[estimator]).write().overwrite().save(path)
    points_df = create_local_dataframe(spark, [([2], 1)], "x array<int>, y int")
    for stage in (Pipeline.load(path), estimator.copy()):
        assert stage.fit(points_df).transform(points_df).first()["guess"] == 2.5
    assert estimator.copy({estimator.maxIter: 7}).getMaxIter() == 7
    assert estimator.getMaxIter() == 1


def test_reloaded_model_gives_identical_predictions(spark, tmp_path):
    points_df = create_local_dataframe(
        spark, [([1, 2], 1 / 3), ([3, 1], 1 / 7), ([1], 1), (None, 1)], POINTS_SCHEMA
    )
    pipeline_model = Pipeline(stages=[GradientDescentRegression(maxIter=9)]).fit(
        points_df
    )
    pipeline_model.save(str(tmp_path / "chain"))
    LinearModel(weights=[0]).save(str(tmp_path / "alone"))
    pipeline_model.stages[0].write().overwrite().save(str(tmp_path / "alone"))
    gd_model = GradientDescentModel.load(str(tmp_path / "alone"))
    assert (gd_model.uid, gd_model.getMaxIter(), gd_model.getStepsDone()) == (
        pipeline_model.stages[0].uid,
        9,
        9,
    )
    for loaded_model in (gd_model, PipelineModel.load(str(tmp_path / "chain"))):
        assert (
            loaded_model.transform(points_df).collect()
            == pipeline_model.transform(points_df).collect()
        )


def test_overwrite_rejects_non_model_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        LinearModel(weights=[1]).write().overwrite().save(str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_resume_does_not_repeat_completed_steps(spark):
    points_df = create_local_dataframe(spark, [([1], 3), ([2], 5)], POINTS_SCHEMA)
    paused_model = GradientDescentRegression(maxIter=8, stopAfter=3).fit(points_df)
    final_model = paused_model.resume(points_df).resume(points_df)
    assert (paused_model.getStepsDone(), final_model.getStepsDone()) == (3, 8)
    assert final_model.getCoefficients() == pytest.approx(
        fit_gradient_descent(points_df, 1, 8), rel=1e-14
    )


@pytest.mark.parametrize("arrays_only", [False, True])
def test_sql_predictor_matches_model(spark, arrays_only):
    model = LinearModel(weights=[2, -1], bias=0.5)
    assert register_predictor(spark, model) == f"{model.uid}_transform"
    register_predictor(spark, model, "guess", arrays_only)
    calls = "guess(array(3, 1)), guess(array(3)), guess(array(3, NULL)), guess(NULL)"
    assert_rows_equal(spark.sql(f"SELECT {calls}"), [(5.5, None, None, None)])


def test_features_are_assembled_from_scalars_arrays_and_ml_vectors(spark):
    df = create_local_dataframe(
        spark, [(1, [2, 3], 4)], "a int, b array<float>, c double"
    )
    df = VectorAssembler(inputCols=["c"], outputCol="v").transform(df)
    assembled_df = assemble_features(df, ["a", "b", "v"], intercept=True)
    assert assembled_df.first()["features"] == [1, 2, 3, 4, 1]


def test_kfold_leaves_remainder_rows_unassigned(spark):
    folds_df = kfold_assign(spark.range(70, 0, -10), ["id"], k=3)
    assert [row.fold for row in folds_df.orderBy("id").collect()] == [
        0,
        0,
        1,
        1,
        2,
        2,
        -1,
    ]
    with pytest.raises(FitError, match="cannot cut 4 usable rows into 5 folds"):
        kfold_assign(spark.range(4), ["id"])


def test_sql_predictor_scores_dense_and_sparse_ml_vectors(spark):
    register_predictor(spark, LinearModel(weights=[2, -1], bias=0.5), "guess")
    valid_vectors = [
        Vectors.dense(3, 1),
        Vectors.sparse(2, {1: 4}),
        Vectors.sparse(2, {}),
    ]
    invalid_vectors = [
        None,
        Vectors.dense(1, 2, 3),
        Vectors.sparse(9, {8: 1}),
        Vectors.dense(1, math.nan),
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in invalid_vectors + valid_vectors], ["v"]
    ).coalesce(1)
    scores = spark.sql("SELECT guess(v) FROM {table}", table=df).collect()
    assert [score for (score,) in scores] == [None] * 4 + [5.5, -3.5, 0.5]


def test_arrays_with_a_zero_become_sparse_vectors(spark):
    df = create_local_dataframe(
        spark, [([1, 2],), (None,), ([0, 3],)], "x array<double>"
    )
    actual = [
        repr(vector) for (vector,) in df.select(as_ml_vector(F.col("x"))).collect()
    ]
    assert actual == list(
        map(repr, [DenseVector([1, 2]), None, SparseVector(2, {1: 3})])
    )


@pytest.mark.parametrize("width", [3, 40])
def test_outlier_affects_only_its_own_group_summary(any_limits, width):
    values = np.random.default_rng(0).normal(100, 1, (300, width + 1))
    values[0, 0] = 1e12
    rows = [(row[:-1], row[-1], i % 2) for i, row in enumerate(values)]
    points_df = create_local_dataframe(any_limits, rows, f"{POINTS_SCHEMA}, part int")
    _, clean_summary, empty_summary = summarize_groups(
        points_df, width, F.col("part"), 3
    )
    assert (clean_summary.n, empty_summary.n) == (150, 0)
    assert clean_summary.scatter == pytest.approx(
        149 * np.cov(values[1::2].T), abs=1e-9
    )
