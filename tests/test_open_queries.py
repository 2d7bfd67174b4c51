"""Tests that approximate queries stay within error bounds and matrices match brute-force results."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tallyplane.plans import prices, reviews, vectors
from tallyplane.plans.prices_sql import WITH_PRICED
from tests import brute_force as brute
from tests.support import assert_rows_equal, run_sql, read_table_rows


def _vectors(data_dir):
    rows = read_table_rows(data_dir, "feature_vectors")
    features = {row["vector_id"]: row["features"] for row in rows}
    valid_ids = [
        key for key in sorted(features) if brute.is_valid_vector(features[key], 64)
    ]
    return valid_ids, np.array([features[key] for key in valid_ids])


def _review_tfidf_matrix(data_dir, size, drop_empty):
    rows = sorted(
        read_table_rows(data_dir, "reviews"), key=lambda row: row["review_id"]
    )
    terms, matrix = brute.tfidf_matrix(
        [row["review"] for row in rows], size, drop_empty
    )
    return [row["review_id"] for row in rows], terms, matrix


def _assert_pair_recall(actual, ids, matrix, threshold, may_miss):
    distances = brute.distances(matrix, matrix)
    true_pairs = {
        (ids[a], ids[b]): distances[a, b]
        for a, b in np.argwhere(np.triu(distances < threshold, 1))
    }
    actual_pairs = {(row.id_a, row.id_b) for row in actual}
    assert_rows_equal(actual, [(*pair, true_pairs[pair]) for pair in actual_pairs])
    missing_pairs = true_pairs.keys() - actual_pairs
    assert true_pairs and len(missing_pairs) <= math.ceil(may_miss * len(true_pairs))
    assert all(true_pairs[pair] > 0 for pair in missing_pairs)


def test_approx_cosine_pairs_meet_recall_target_and_are_deterministic(spark, data_dir):
    actual = vectors.cosine_pairs_approx(spark, data_dir).collect()
    _assert_pair_recall(actual, *_vectors(data_dir), threshold=0.05, may_miss=0.05)
    assert sorted(vectors.cosine_pairs_approx(spark, data_dir).collect()) == sorted(
        actual
    )


def test_approx_similar_review_pairs_meet_recall_target(spark, data_dir):
    ids, _, matrix = _review_tfidf_matrix(data_dir, None, drop_empty=True)
    actual = reviews.review_similar_pairs_approx(spark, data_dir).collect()
    _assert_pair_recall(actual, ids, matrix, threshold=0.2, may_miss=0.1)


def test_approx_neighbor_graph_meets_recall_target(spark, data_dir):
    ids, matrix = _vectors(data_dir)
    exact_distances = brute.distances(matrix, matrix)
    np.fill_diagonal(exact_distances, np.inf)
    knn_distances = [
        nearest[nearest < 0.1] for nearest in np.sort(exact_distances, axis=1)[:, :5]
    ]
    edges = vectors.cosine_neighbor_graph_approx(spark, data_dir).collect()
    true_positives = 0
    for vector_id, neighbor_id, distance in edges:
        row_index = ids.index(vector_id)
        assert (
            0.1
            > distance
            == pytest.approx(
                exact_distances[row_index, ids.index(neighbor_id)], abs=1e-12
            )
        )
        true_positives += distance <= knn_distances[row_index][-1] + 1e-9
    assert len({edge[:2] for edge in edges}) == len(edges)
    assert max(Counter(edge.vector_id for edge in edges).values()) <= 5
    assert true_positives >= 0.9 * sum(map(len, knn_distances))


def test_lsh_random_hyperplanes_and_hashes(spark, data_dir):
    ids, matrix = _vectors(data_dir)
    actual = vectors.lsh_fit_and_hash_job(spark, data_dir).collect()
    planes = {row.table_no: row.plane for row in actual}
    expected = [
        (key, table_no, planes[table_no], int(np.sign(vector @ planes[table_no])))
        for key, vector in zip(ids, matrix, strict=True)
        for table_no in (0, 1)
    ]
    assert_rows_equal(actual, expected)
    value_counts = Counter(planes[0] + planes[1])
    assert planes[0] != planes[1]
    assert all(0.15 <= value_counts[value] / 128 <= 0.55 for value in (-1, 0, 1))


def test_approx_price_percentiles_are_within_rank_error(spark, data_dir):
    sql = (
        f"{WITH_PRICED} SELECT neighbourhood_group, list(price) FROM priced GROUP BY 1"
    )
    groups = {group: np.array(values) for group, values in run_sql(data_dir, sql)[1]}
    actual = {
        row[:2]: row for row in prices.price_quantiles_approx(spark, data_dir).collect()
    }
    assert len(actual) == 5 * len(groups)
    for group, values in groups.items():
        rows = [actual[group, pct] for pct in (25, 50, 75, 95, 99)]
        assert [row.estimate for row in rows] == sorted(row.estimate for row in rows)
        for _, pct, n, estimate in rows:
            assert n == len(values) and estimate in values
            assert (values < estimate).sum() <= (pct / 100 + 0.001) * n + 1
            assert (values <= estimate).sum() >= (pct / 100 - 0.001) * n - 1


def test_approx_distinct_counts_are_within_error_bounds(spark, data_dir):
    sql = """SELECT neighbourhood, [count(*), count(DISTINCT host_id), count(DISTINCT listing_id)]
        FROM listings GROUP BY 1"""
    expected = dict(run_sql(data_dir, sql)[1])
    actual = {
        row[0]: row[1:]
        for row in prices.distinct_hosts_approx(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for neighbourhood, (row_count, *distinct_counts) in expected.items():
        assert actual[neighbourhood][0] == row_count
        assert list(actual[neighbourhood][1:]) == pytest.approx(
            distinct_counts, rel=0.04, abs=1
        )


def test_approx_frequent_terms_are_within_error_bounds(spark, data_dir):
    texts = [row["review"] for row in read_table_rows(data_dir, "reviews")]
    doc_freq = Counter(
        term for text in texts for term in set(brute.tokenize(text, drop_empty=False))
    )
    actual = dict(reviews.widespread_terms_approx(spark, data_dir).collect())
    assert actual.keys() >= {
        term for term, count in doc_freq.items() if count >= 0.02 * len(texts)
    }
    for term, estimate in actual.items():
        assert doc_freq[term] >= 0.016 * len(texts)
        assert 0 <= doc_freq[term] - estimate <= 0.004 * len(texts)


def test_row_positions(spark, data_dir):
    rows = read_table_rows(data_dir, "reviews")
    rows.sort(key=lambda row: (row["posted_at"] or datetime.max, row["review_id"]))
    actual = reviews.review_row_positions(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(row["review_id"], i) for i, row in enumerate(rows)],
    )
    assert len({row.doc_id for row in actual} - {None}) == len(rows)


def test_document_by_term_matrix(spark, data_dir):
    ids, terms, matrix = _review_tfidf_matrix(data_dir, 100, drop_empty=False)
    actual_df = reviews.review_tfidf_matrix(spark, data_dir)
    expected = [
        (key, *scores) for key, scores in zip(ids, matrix, strict=True) if scores.any()
    ]
    assert actual_df.columns == ["review_id", *(f"t_{term}" for term in terms)]
    rows = actual_df.collect()
    assert [row.review_id for row in rows] == [row[0] for row in expected]
    assert_rows_equal(rows, expected)


def test_term_by_document_matrix(spark, data_dir):
    ids, terms, matrix = _review_tfidf_matrix(data_dir, 100, drop_empty=False)
    expected = [
        (
            start // 1000,
            term,
            ids[start : start + 1000],
            list(matrix[start : start + 1000, term_index]),
        )
        for start in range(0, len(ids), 1000)
        for term_index, term in enumerate(terms)
    ]
    assert_rows_equal(reviews.review_term_by_document_matrix(spark, data_dir), expected)
