"""Tests for the LSH estimator and model: hashing, joins, neighbor search and persistence."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors

from tallyplane.functions.vectors import cosine_distance, hash_agreement
from tallyplane.ml.linear import LinearModel
from tallyplane.ml.lsh import HyperplaneLSH, HyperplaneLSHModel
from tallyplane.sources.tables import create_local_dataframe
from tests import brute_force as brute
from tests.support import assert_rows_equal, get_physical_plan

VECTORS_SCHEMA = "id int, features array<double>"
PLANES = [[1, 0, -1], [0, 1, 1], [-1, -1, 0]]
ROWS = [[5, 1, 2], [2, 7, 2], [1, -2, 9]]
EXPECTED_HASHES = [[1, 1, -1], [0, 1, -1], [-1, 1, 1]]


@pytest.fixture
def rows(spark):
    return create_local_dataframe(spark, enumerate(ROWS), VECTORS_SCHEMA)


def _compute_hashes(model, df):
    return [row.hashes for row in model.transform(df).orderBy("id").collect()]


def test_worked_example_in_four_dimensions(spark):
    # Three planes, three rows to join, and two more vectors to compare with each other.
    model = HyperplaneLSHModel(planes=[[1, -1, 1, 1], [-1, 1, -1, 1], [1, 1, -1, -1]])
    df = create_local_dataframe(
        spark, enumerate([[1, 2, 3, 4], [5, 4, 9, 7], [9, 6, 4, 5]]), VECTORS_SCHEMA
    )
    pair_df = create_local_dataframe(
        spark, [([3, 4, 5, 6], [4, 3, 2, 1])], "a array<int>, b array<int>"
    )
    for column in "ab":
        pair_df = (
            model.copy()
            .setInputCol(column)
            .setOutputCol(f"hashes_{column}")
            .transform(pair_df)
        )
    metrics_df = pair_df.select(
        hash_agreement("hashes_a", "hashes_b"), cosine_distance("a", "b")
    )
    assert pair_df.first()["hashes_a"] == [1, 1, -1]
    assert metrics_df.first() == pytest.approx((1 / 3, 0.2125), abs=1e-4)
    assert model.approxSimilarityJoin(df, df, 1.0).count() == 9


def test_hash_is_sign_of_dot_product(spark):
    edge_cases = [
        [0, 0, 0],
        [-5e-320, 0, 0],
        [1e308, 1e308, -1e308],
        None,
        [1, 2],
        [1, 2, math.nan],
    ]
    expected = [*EXPECTED_HASHES, [0, 0, 0], [-1, 0, 1], [1, 0, -1], None, None, None]
    df = create_local_dataframe(spark, enumerate([*ROWS, *edge_cases]), VECTORS_SCHEMA)
    assert _compute_hashes(HyperplaneLSHModel(planes=PLANES), df) == expected


def test_dense_and_sparse_ml_vectors_hash_like_arrays(spark):
    vectors = [Vectors.dense(ROWS[0]), Vectors.sparse(3, {2: 4.0}), None]
    df = spark.createDataFrame(enumerate(vectors), ["id", "features"])
    model = HyperplaneLSHModel(planes=[Vectors.dense(plane) for plane in PLANES])
    assert _compute_hashes(model, df) == [EXPECTED_HASHES[0], [-1, 1, 0], None]
    assert_rows_equal(model.neighborsById(df, vectors[1], 1), [(1, 1, 0.0)])


def test_self_join_includes_symmetric_pairs_and_self_pairs(rows):
    exact_distances = brute.distances(np.array(ROWS), np.array(ROWS))
    expected = [(a, b, exact_distances[a, b]) for a in range(3) for b in range(3)]
    model = HyperplaneLSHModel(planes=PLANES)
    assert_rows_equal(model.pairsById(rows, rows, 1.0), expected)
    assert_rows_equal(model.pairsById(rows, rows.alias("other"), 1.0), expected)


def test_join_and_search_return_full_rows_when_input_has_no_ids(any_limits):
    notes = [{"name": "first"}, {"name": "second"}, None]
    records = list(zip(map(Vectors.dense, ROWS), notes, strict=True))
    df = any_limits.createDataFrame(records, ["features", "notes"]).coalesce(1)
    model = HyperplaneLSHModel(planes=PLANES)
    exact_distances = brute.distances(np.array(ROWS), np.array(ROWS))

    joined_df = model.approxSimilarityJoin(df, df, 0.55)
    assert joined_df.columns == ["datasetA", "datasetB", "distCol"]
    actual = [
        (records.index(a), records.index(b), distance)
        for a, b, distance in joined_df.collect()
    ]
    assert_rows_equal(
        actual,
        [
            (int(a), int(b), exact_distances[a, b])
            for a, b in np.argwhere(exact_distances < 0.55)
        ],
    )

    neighbors = model.approxNearestNeighbors(df, ROWS[1], 2, "gap").collect()
    assert [row[:2] for row in neighbors] == [records[1], records[0]]
    assert [row.gap for row in neighbors] == pytest.approx([0, exact_distances[0, 1]])


def test_threshold_is_exclusive_and_zero_vector_has_distance_one(spark):
    df = create_local_dataframe(
        spark, enumerate([[1, 0, 0], [0, 1, 0], [0, 0, 0]]), VECTORS_SCHEMA
    )
    model = HyperplaneLSHModel(planes=[[0, 0, 1]])
    assert_rows_equal(model.pairsById(df, df, 1.0), [(0, 0, 0.0), (1, 1, 0.0)])
    all_pairs = [(a, b, float(a != b or a == 2)) for a in range(3) for b in range(3)]
    assert_rows_equal(model.pairsById(df, df, 1.01), all_pairs)


def test_neighbor_search_returns_only_rows_in_same_bucket(rows):
    model = HyperplaneLSHModel(planes=PLANES[:1])
    assert_rows_equal(model.neighborsById(rows, [10, 2, 4], 3), [(1, 0, 0.0)])
    with pytest.raises(ValueError, match="3 finite entries"):
        model.neighborsById(rows, [1, 2], 3)


def test_planes_are_determined_by_seed_and_most_common_dimension(spark):
    df = create_local_dataframe(
        spark, enumerate([[1] * 9, [2] * 40, [3] * 40, None]), VECTORS_SCHEMA
    )
    estimator = HyperplaneLSH().setNumHashTables(4).setPlanesPerTable(2).setSeed(-7)
    planes = estimator.fit(df).getPlanes()
    assert planes.shape == (4, 2, 40) and set(planes.ravel()) == {-1, 0, 1}
    assert np.array_equal(estimator.copy().fit(df.filter("id > 0")).getPlanes(), planes)
    assert not np.array_equal(estimator.setSeed(7).fit(df).getPlanes(), planes)


def test_validates_input_and_output_columns(rows):
    with pytest.raises(TypeError, match="numeric vectors"):
        HyperplaneLSH().setInputCol("id").fit(rows)
    with pytest.raises(ValueError, match="already exists"):
        HyperplaneLSHModel(planes=PLANES).setOutputCol("id").transform(rows)


def test_reloaded_estimator_produces_same_hashes(rows, tmp_path):
    estimator = HyperplaneLSH(numHashTables=5, seed=3)
    path = str(tmp_path / "saved")
    Pipeline(stages=[estimator]).save(path)
    assert _compute_hashes(Pipeline.load(path).fit(rows), rows) == _compute_hashes(
        estimator.fit(rows), rows
    )


def test_reloaded_model_produces_same_hashes(rows, tmp_path):
    model = HyperplaneLSHModel(planes=PLANES)
    model.save(str(tmp_path / "alone"))
    Pipeline(stages=[model]).fit(rows).save(str(tmp_path / "chain"))
    assert (
        _compute_hashes(HyperplaneLSHModel.load(str(tmp_path / "alone")), rows)
        == EXPECTED_HASHES
    )
    assert (
        _compute_hashes(PipelineModel.load(str(tmp_path / "chain")), rows)
        == EXPECTED_HASHES
    )


def test_empty_model_does_not_overwrite_saved_model(spark, tmp_path):
    path = str(tmp_path / "saved")
    HyperplaneLSHModel(planes=PLANES).save(path)
    with pytest.raises(ValueError, match="empty set of planes"):
        HyperplaneLSHModel().write().overwrite().save(path)
    assert HyperplaneLSHModel.load(path).getPlanes()[:, 0].tolist() == PLANES


@pytest.mark.parametrize(
    "planes", [[], [[1, 2], [1]], [[math.inf]], np.ones((1, 40, 2))]
)
def test_rejects_invalid_planes(spark, planes):
    with pytest.raises(ValueError):
        HyperplaneLSHModel(planes=planes)


def test_load_rejects_wrong_model_type(spark, tmp_path):
    LinearModel(weights=[1]).save(str(tmp_path / "saved"))
    with pytest.raises(TypeError, match="LinearModel"):
        HyperplaneLSHModel.load(str(tmp_path / "saved"))


def test_neighbor_search_scans_without_shuffle_or_checkpoint(spark):
    df = spark.range(50).selectExpr("id", "array(1D, id, 2D) AS features")
    neighbors_df = HyperplaneLSHModel(planes=PLANES).approxNearestNeighbors(
        df, [1, 7, 2], 3
    )
    assert [row.id for row in neighbors_df.collect()] == [7, 8, 6]
    assert "Range" in get_physical_plan(neighbors_df)
    assert "Exchange" not in get_physical_plan(
        neighbors_df
    ) and "ExistingRDD" not in get_physical_plan(neighbors_df)
