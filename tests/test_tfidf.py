"""TF-IDF tests on a corpus small enough to verify by hand."""

import math

import pytest

from tallyplane.operators import term_matrices, tfidf
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal

LN2, LN4 = math.log(2), math.log(4)


@pytest.fixture
def docs(spark):
    return create_local_dataframe(
        spark, enumerate(["a b b b", "A!", None, "c"]), "doc int, text string"
    )


def test_null_texts_count_as_documents_and_idf_is_not_smoothed(docs):
    expected = [(0, "a", LN2 / 4), (0, "b", 3 * LN4 / 4), (1, "a", LN2), (3, "c", LN4)]
    assert_rows_equal(tfidf.tfidf(docs, "text"), expected)


def test_term_frequency_is_exact_for_small_and_large_counts(spark):
    counts = [1, 2, 3, 4, 5, 31, 32, 33, 256, 257, 3000, 131_072, 131_073]
    text = " ".join(f"w{count}" for count in counts for _ in range(count))
    result_df = tfidf.term_frequency(
        create_local_dataframe(spark, [(text,)], "text string"), "text"
    )
    assert_rows_equal(
        result_df, [(f"w{count}", count, count / sum(counts)) for count in counts]
    )


def test_vocabulary_uses_document_frequency_and_excluded_terms_count_toward_length(
    docs,
):
    assert_rows_equal(
        tfidf.tfidf(docs, "text", vocab_size=1), [(0, "a", LN2 / 4), (1, "a", LN2)]
    )


def test_term_in_every_document_is_retained_with_zero_score(docs):
    two_docs_df = docs.filter("doc < 2")
    assert_rows_equal(
        tfidf.tfidf(two_docs_df, "text", vocab_size=1), [(0, "a", 0.0), (1, "a", 0.0)]
    )
    assert_rows_equal(
        term_matrices.tfidf_matrix(two_docs_df, "doc", "text", 1), [(0, 0.0), (1, 0.0)]
    )


def test_matrix_excludes_documents_without_vocabulary_terms(docs):
    matrix_df = term_matrices.tfidf_matrix(docs, "doc", "text", vocab_size=2)
    assert matrix_df.columns == ["doc", "t_a", "t_b"]
    assert_rows_equal(matrix_df, [(0, LN2 / 4, 3 * LN4 / 4), (1, LN2, 0.0)])


def test_term_document_matrix_is_paginated(docs):
    pages_df = term_matrices.term_by_document_pages(
        docs, "doc", "text", vocab_size=1, page_width=3
    )
    assert_rows_equal(
        pages_df, [(0, "a", [0, 1, 2], [LN2 / 4, LN2, 0.0]), (1, "a", [3], [0.0])]
    )


def test_corpus_without_terms_returns_empty_matrices(docs):
    null_text_df = docs.filter("text IS NULL")
    assert term_matrices.tfidf_matrix(null_text_df, "doc", "text").collect() == []
    assert (
        term_matrices.term_by_document_pages(null_text_df, "doc", "text").collect()
        == []
    )


def test_rejects_oversized_in_memory_vocabulary(docs):
    with pytest.raises(ValueError, match="at most"):
        tfidf.vocabulary_weights(docs, "text", tfidf.MAX_MODEL_TERMS + 1)
    with pytest.raises(ValueError, match="at most"):
        term_matrices.tfidf_matrix(
            docs, "doc", "text", term_matrices.MAX_TERM_COLUMNS + 1
        )
