"""Broadcast and shuffle-based similarity searches both match brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tallyplane.operators import bucket_search, hashing, similarity
from tallyplane.settings import BROADCAST_BYTES, TILE_ROWS, configured
from tallyplane.sources.tables import create_local_dataframe
from tests import brute_force as brute
from tests.support import assert_rows_equal, get_physical_plan

PLANES = hashing.generate_ternary_planes(tables=3, depth=2, dimension=5, seed=1)


def _random_vectors_with_duplicates(seed: int, num_rows: int) -> np.ndarray:
    """Generate vectors of small integers to force ties. A third are duplicates, and some are zero."""
    matrix = np.random.default_rng(seed).integers(-2, 3, (num_rows, 5)).astype(float)
    matrix[::3], matrix[1::20] = [1, 2, 0, -1, 1], 0
    return matrix


QUERIES = _random_vectors_with_duplicates(1, 45)
CANDIDATES = _random_vectors_with_duplicates(2, 120)


def _vector_id(row_index: int) -> str:
    return f"v{row_index:03d}"


def _make_vectors_df(spark, matrix):
    rows = [(_vector_id(i), vector) for i, vector in enumerate(matrix)]
    return create_local_dataframe(spark, rows[::-1], "id string, vector array<double>")


def _expected_similar_pairs(left, right, threshold):
    signs = [np.sign(np.einsum("tpd,nd->ntp", PLANES, side)) for side in (left, right)]
    shares_bucket = (signs[0][:, None] == signs[1]).all(axis=3).any(axis=2)
    distances = brute.distances(left, right)
    return [
        (_vector_id(a), _vector_id(b), distances[a, b])
        for a, b in np.argwhere(shares_bucket & (distances < threshold))
    ]


def _top_k_neighbours(pairs, k):
    ranked = sorted(pairs, key=lambda pair: (round(pair[2], 9), pair[1]))
    matches_per_query = (
        [pair for pair in ranked if pair[0] == query_id]
        for query_id in {p[0] for p in pairs}
    )
    return [
        (*pair, rank)
        for matches in matches_per_query
        for rank, pair in enumerate(matches[:k], 1)
    ]


@pytest.mark.parametrize("threshold", [0.31, 1.21])
def test_cosine_join(any_limits, threshold):
    input_dfs = _make_vectors_df(any_limits, QUERIES), _make_vectors_df(
        any_limits, CANDIDATES
    )
    result_df = similarity.cosine_join(*input_dfs, PLANES, threshold)
    assert_rows_equal(
        result_df, _expected_similar_pairs(QUERIES, CANDIDATES, threshold)
    )


def test_nearest_neighbors(any_limits):
    input_dfs = _make_vectors_df(any_limits, QUERIES), _make_vectors_df(
        any_limits, CANDIDATES
    )
    result_df = similarity.find_nearest_neighbors(*input_dfs, PLANES, 4)
    assert_rows_equal(
        result_df,
        _top_k_neighbours(_expected_similar_pairs(QUERIES, CANDIDATES, math.inf), 4),
    )


def test_similar_pairs_are_unique_with_lower_id_first(any_limits):
    expected = [
        pair
        for pair in _expected_similar_pairs(CANDIDATES, CANDIDATES, 0.41)
        if pair[0] < pair[1]
    ]
    assert_rows_equal(
        similarity.find_similar_pairs(
            _make_vectors_df(any_limits, CANDIDATES), PLANES, 0.41
        ),
        expected,
    )


def test_neighbor_graph(any_limits):
    non_self_pairs = [
        pair
        for pair in _expected_similar_pairs(CANDIDATES, CANDIDATES, 0.41)
        if pair[0] != pair[1]
    ]
    result_df = similarity.build_neighbor_graph(
        _make_vectors_df(any_limits, CANDIDATES), PLANES, 3, 0.41
    )
    assert_rows_equal(result_df, _top_k_neighbours(non_self_pairs, 3))


@pytest.mark.parametrize("jitter", [0, 1e-7])
def test_distance_ties_at_nine_decimals_are_broken_by_id(any_limits, jitter):
    rng = np.random.default_rng(4)
    vectors = rng.uniform(1, 9, (150, 1)) * rng.normal(
        [3.1, -1.7, 0.6, 2.3, 5.9], jitter, (150, 5)
    )
    input_dfs = _make_vectors_df(any_limits, vectors[:20]), _make_vectors_df(
        any_limits, vectors
    )
    result_df = similarity.find_nearest_neighbors(*input_dfs, PLANES, 2)
    assert_rows_equal(
        result_df,
        _top_k_neighbours(_expected_similar_pairs(vectors[:20], vectors, math.inf), 2),
    )


def test_finds_all_pairs_in_large_bucket_repeated_across_hash_tables(spark):
    vectors = np.random.default_rng(6).normal(
        [3.1, -1.7, 0.6, 2.3, 5.9], 1.5, (3000, 5)
    )
    expected = [
        pair
        for pair in _expected_similar_pairs(vectors, vectors, 0.003)
        if pair[0] < pair[1]
    ]
    assert_rows_equal(
        similarity.find_similar_pairs(_make_vectors_df(spark, vectors), PLANES, 0.003),
        expected,
    )


def test_empty_queries_or_candidates_return_no_neighbors(any_limits):
    df = _make_vectors_df(any_limits, QUERIES)
    assert similarity.find_nearest_neighbors(df.limit(0), df, PLANES, 1).count() == 0
    assert similarity.find_nearest_neighbors(df, df.limit(0), PLANES, 1).count() == 0


def test_small_query_set_does_not_shuffle_candidates(spark):
    result_df = similarity.cosine_join(
        _make_vectors_df(spark, QUERIES),
        _make_vectors_df(spark, CANDIDATES),
        PLANES,
        0.3,
    )
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("rows", [10**3, 10**10])
def test_tuned_planes_reach_target_recall_at_threshold(rows):
    planes = hashing.generate_tuned_planes(rows, 64, threshold=0.1, recall=0.9)
    bases = np.linalg.qr(np.random.default_rng(5).normal(size=(1000, 64, 2))).Q
    a, b = (
        np.sign(planes @ (bases @ weights).T)
        for weights in ([1, 0], [0.9, math.sqrt(0.19)])
    )
    assert 0.87 < (a == b).all(axis=1).any(axis=0).mean() < 0.97


def test_bucket_entries_omit_full_vectors_and_full_key_lists(cramped, monkeypatch):
    payload_sizes = []
    original_tile_matches = bucket_search.tile_matches

    def spy_tile_matches(entries_df, *args):
        payload_sizes.extend(
            entries_df.selectExpr("max(length(vector))", "max(size(buckets))").collect()
        )
        assert [dtype for _, dtype in entries_df.dtypes].count("binary") == 1
        return original_tile_matches(entries_df, *args)

    monkeypatch.setattr(bucket_search, "tile_matches", spy_tile_matches)
    df = _make_vectors_df(cramped, np.random.default_rng(0).normal(size=(60, 64)))
    planes = hashing.generate_ternary_planes(tables=20, depth=3, dimension=64, seed=0)
    similarity.find_similar_pairs(df, planes, 0.8)
    similarity.build_neighbor_graph(df, planes, 2, 0.8)
    similarity.find_nearest_neighbors(df, df, planes, 2)
    assert payload_sizes == [(2 * 64, 3)] * 3


def test_pairs_within_quantization_error_of_threshold_use_exact_distance(cramped):
    angles = np.arccos(0.9) + np.linspace(-1e-6, 1e-6, 40)
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 2))).Q.T
    queries_df = _make_vectors_df(
        cramped, np.column_stack([np.cos(angles), np.sin(angles)]) @ basis
    )
    result_df = similarity.cosine_join(
        queries_df,
        _make_vectors_df(cramped, basis[:1]),
        hashing.exact_search_planes(5),
        0.1,
    )
    assert_rows_equal(
        result_df.select("query_id"), [(_vector_id(i),) for i in range(20)]
    )


def test_neighbors_within_quantization_error_are_ranked_at_full_precision(spark):
    vectors = np.random.default_rng(7).normal(
        [3.1, -1.7, 0.6, 2.3, 5.9], 0.01, (300, 5)
    )
    non_self_pairs = [
        pair
        for pair in _expected_similar_pairs(vectors, vectors, 0.1)
        if pair[0] != pair[1]
    ]
    with configured(spark, {BROADCAST_BYTES: "300"}):
        result_df = similarity.build_neighbor_graph(
            _make_vectors_df(spark, vectors), PLANES, 2, 0.1
        )
    assert_rows_equal(result_df, _top_k_neighbours(non_self_pairs, 2))


@pytest.mark.parametrize(
    ("tables", "rows", "dealt_first"), [(8, 600, False), (160, 30, True)]
)
def test_codes_are_repartitioned_before_bucketing_only_to_bound_task_size(
    spark, monkeypatch, tables, rows, dealt_first
):
    df = _make_vectors_df(
        spark, np.random.default_rng(8).normal(size=(rows, 5))
    ).coalesce(1)
    planes = hashing.generate_ternary_planes(tables, depth=12, dimension=5, seed=2)
    expected = similarity.cosine_self_join(df, planes, 0.1).collect()
    captured = {}
    original_tile_matches = bucket_search.tile_matches

    def spy_tile_matches(entries_df, *args):
        partition_counts = entries_df.groupBy(F.spark_partition_id()).count().collect()
        captured.update(
            plan=get_physical_plan(entries_df),
            largest=max(row["count"] for row in partition_counts),
        )
        return original_tile_matches(entries_df, *args)

    monkeypatch.setattr(bucket_search, "tile_matches", spy_tile_matches)
    with configured(spark, {BROADCAST_BYTES: "20000", TILE_ROWS: "16"}):
        assert_rows_equal(similarity.cosine_self_join(df, planes, 0.1), expected)
    assert len(expected) > rows
    assert ("Exchange" in captured["plan"]) == dealt_first
    assert captured["largest"] < 2000


def test_shuffle_self_join_handles_duplicate_ids_zero_vectors_and_empty_input(cramped):
    vector = [1, 2, 0, -1, 1]
    negated = [-1, -2, 0, 1, -1]
    rows = [
        (1, vector),
        (1, vector),
        (2, vector),
        (3, [0] * 5),
        (4, negated),
        (None, negated),
    ]
    df = create_local_dataframe(cramped, rows, "id int, vector array<double>")
    expected_pairs = [
        *[(1, 1)] * 4,
        *[(1, 2), (2, 1)] * 2,
        (2, 2),
        (4, 4),
        (None, None),
    ]
    assert_rows_equal(
        similarity.cosine_self_join(df, PLANES, 0.1),
        [(*ids, 0.0) for ids in expected_pairs],
    )
    assert_rows_equal(
        similarity.cosine_self_join(
            _make_vectors_df(cramped, np.zeros((9, 5))), PLANES, 0.1
        ),
        [],
    )
    assert_rows_equal(similarity.cosine_self_join(df.limit(0), PLANES, 0.1), [])
