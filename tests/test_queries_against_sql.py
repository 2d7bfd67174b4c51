"""Tests that each query with a SQL equivalent matches the result of that SQL in DuckDB."""

import pytest

from tallyplane.plans import (
    admissions,
    admissions_sql,
    artists,
    artists_sql,
    descent,
    descent_sql,
    exports,
    exports_sql,
    prices,
    prices_sql,
    reviews,
    reviews_sql,
    streams,
    streams_sql,
    vectors,
    vectors_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    exports.price_mean_job: exports_sql.MEAN_PRICE,
    exports.price_variance_job: exports_sql.PRICE_VARIANCES,
    exports.price_file_summaries: exports_sql.PRICE_SUMMARY_PER_FILE,
    exports.price_moments_by_header: exports_sql.EXPORT_PRICE_MOMENTS,
    exports.listings_csv_ingest: exports_sql.WELL_FORMED_RECORDS,
    exports.file_head_and_tail: exports_sql.FILE_HEAD_AND_TAIL,
    exports.text_folder_copy: exports_sql.NUMBERED_LINES,
    prices.listing_price_parse: prices_sql.PRICE_STATUS,
    prices.chunk_mean_merge: prices_sql.MARKET_MEANS,
    prices.chunk_variance_merge: prices_sql.MARKET_VARIANCES,
    prices.price_summaries_merge_job: prices_sql.ALL_CHUNKS_MERGED,
    prices.host_listing_counts: prices_sql.COUNTS_PER_HOST,
    prices.price_pivot_by_room_type: prices_sql.MEAN_PRICE_BY_ROOM_TYPE,
    prices.price_moments_rollup: prices_sql.MOMENTS_AT_EACH_LEVEL,
    prices.price_moments_incremental: prices_sql.DAILY_MOMENTS_PER_DISTRICT,
    prices.price_trailing_week: prices_sql.TRAILING_WEEK_MOMENTS,
    prices.price_outliers: prices_sql.PRICE_OUTLIERS,
    prices.listing_price_vs_host: prices_sql.PRICES_WITH_HOST_MOMENTS,
    prices.listings_latest_upsert: prices_sql.LATEST_LISTING_RECORDS,
    artists.artists_table_load: artists_sql.TYPED_DUMP,
    artists.artist_report_job: artists_sql.POPULARITY_REPORT,
    artists.artist_most_scrobbled: artists_sql.MOST_PLAYED_ARTIST,
    artists.tag_most_popular: artists_sql.MOST_USED_TAG,
    artists.artists_of_top_tags: artists_sql.TOP_ARTISTS_IN_TOP_TAGS,
    artists.top_artist_countries: artists_sql.COUNTRIES_OF_TOP_ARTISTS,
    artists.artist_tag_rows: artists_sql.TAG_LIST_ENTRIES,
    artists.artist_listener_ranking: artists_sql.FULL_AUDIENCE_CHART,
    artists.artists_dump_upsert: artists_sql.ARTISTS_AFTER_MERGE,
    artists.top_artists_per_tag: artists_sql.CHART_PER_TAG,
    artists.tag_audience_moments: artists_sql.AUDIENCE_PER_TAG,
    artists.tag_pair_similarity: artists_sql.RELATED_TAGS,
    artists.country_distinctive_tags: artists_sql.DISTINCTIVE_TAGS_PER_COUNTRY,
    artists.similar_artists_by_tags: artists_sql.ARTISTS_WITH_SIMILAR_TAGS,
    reviews.review_tokens: reviews_sql.TOKENS,
    reviews.review_term_frequency: reviews_sql.TERM_FREQUENCIES,
    reviews.review_vocabulary_idf: reviews_sql.TOP_VOCABULARY,
    reviews.review_tfidf_scores: reviews_sql.TFIDF_SCORES,
    reviews.document_tfidf_by_language: reviews_sql.TFIDF_PER_LANGUAGE,
    reviews.review_tfidf_saved_vocabulary: reviews_sql.TFIDF_AGAINST_PAST_VOCABULARY,
    reviews.term_rating_matrix: reviews_sql.MEAN_TFIDF_PER_RATING,
    reviews.review_top_keywords: reviews_sql.KEYWORDS_PER_REVIEW,
    reviews.review_csv_tfidf_job: reviews_sql.MATRIX_OF_EXPORTED_REVIEWS,
    reviews.document_text_search: reviews_sql.BEST_DOCUMENTS_PER_SEARCH,
    reviews.term_top_reviews: reviews_sql.BEST_REVIEWS_PER_TERM,
    reviews.hotel_typical_review: reviews_sql.REPRESENTATIVE_REVIEW_PER_HOTEL,
    admissions.admission_feature_assembly: admissions_sql.ASSEMBLED_FEATURES,
    admissions.admission_fold_assignment: admissions_sql.CONTIGUOUS_FOLDS,
    descent.gd_mean_gradient: descent_sql.GRADIENT_AT_ONE_HALF,
    descent.given_model_error: descent_sql.ERROR_OF_GIVEN_COEFFICIENTS,
    vectors.lsh_model_reload_hash: vectors_sql.PLAIN_HASHES,
    vectors.lsh_similarity_join: vectors_sql.PROBE_PAIRS_SHARING_A_HASH,
    vectors.lsh_self_join: vectors_sql.SIMILAR_LSH_PAIRS,
    vectors.lsh_nearest_neighbors: vectors_sql.NEAREST_TO_FIRST_PROBE,
    vectors.lsh_batch_neighbors: vectors_sql.LSH_NEIGHBORS_PER_PROBE,
    vectors.exact_cosine_neighbors: vectors_sql.NEAREST_VECTORS_PER_PROBE,
    vectors.vector_norms_and_distances: vectors_sql.DISTANCES_TO_FIRST_PROBE,
    vectors.lsh_hash_agreement: vectors_sql.DISTANCE_BY_HASH_AGREEMENT,
    vectors.lsh_neighbor_agreement: vectors_sql.AGREEMENT_WITH_TRUE_NEIGHBORS,
    vectors.lsh_recall_by_tables: vectors_sql.RECALL_PER_TABLE_COUNT,
    vectors.lsh_bucket_profile: vectors_sql.BUCKET_SIZES_PER_TABLE,
    vectors.lsh_index_append: vectors_sql.OLD_MATCH_PER_NEW_VECTOR,
    vectors.vector_label_from_neighbors: vectors_sql.MEAN_LABEL_OF_NEIGHBORS,
    streams.stream_price_moments: exports_sql.EXPORT_PRICE_MOMENTS,
    streams.stream_daily_price_windows: streams_sql.DEDUPLICATED_DAILY_MOMENTS,
    streams.stream_top_tags: streams_sql.TEN_MOST_USED_TAGS,
    streams.stream_term_idf: streams_sql.IDF_OF_ALL_TERMS,
    streams.stream_probe_matches: streams_sql.SIMILAR_LSH_PROBE_PAIRS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
