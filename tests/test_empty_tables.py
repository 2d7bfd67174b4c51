"""Tests that queries on empty tables return the expected result or raise a descriptive error."""

import pytest

from tallyplane.kernels.summary import FitError
from tallyplane.plans import (
    admissions,
    artists,
    descent,
    exports,
    price_models,
    prices,
    reviews,
    streams,
    vectors,
)
from tallyplane.sources.tables import SCHEMAS
from tests.odd_tables import write_table
from tests.support import assert_rows_equal

EXPECTED_RESULTS = {
    exports.price_variance_job: [(0, None, None, None)],
    exports.price_moments_by_header: [(0, None, None)],
    prices.price_summaries_merge_job: [(0, 0, 0, None, None, None, None)],
    reviews.review_csv_tfidf_job: [],
    reviews.document_text_search: [],
    artists.tag_pair_similarity: [],
    exports.listings_csv_ingest: [],
    exports.text_folder_copy: [],
    prices.price_moments_incremental: [],
    price_models.listing_price_regression: [],
    artists.artist_report_job: [],
    artists.similar_artists_by_tags: [],
    reviews.review_tfidf_matrix: [],
    reviews.review_similar_pairs_approx: [],
    reviews.review_term_weights_gd: [],
    reviews.review_rating_regression: [],
    descent.given_model_error: [(0, 0, None, None)],
    vectors.lsh_fit_and_hash_job: [],
    vectors.cosine_neighbor_graph_approx: [],
    vectors.vector_norms_and_distances: [],
    streams.stream_price_moments: [(0, None, None)],
    streams.stream_ols_refit: [(0, None, None, None, None)],
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_handles_empty_tables(spark, empty_dir, query):
    assert_rows_equal(query(spark, empty_dir), EXPECTED_RESULTS[query])


@pytest.mark.parametrize(
    "query",
    [
        admissions.admission_cross_validation,
        descent.gd_regression_fit,
        vectors.vector_ols_fit,
    ],
)
def test_fit_raises_on_empty_tables(spark, empty_dir, query):
    with pytest.raises(FitError, match="usable rows"):
        query(spark, empty_dir)
