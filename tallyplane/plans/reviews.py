"""TF-IDF queries on hotel reviews, including keyword extraction, search and rating models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.text import NON_EMPTY_TOKENIZER, WHITESPACE_TOKENIZER
from tallyplane.jobs.tfidf_export import tfidf_job
from tallyplane.ml.text import TextRegression, TextRegressionModel
from tallyplane.operators import term_matrices, text_centres, text_similarity, tfidf
from tallyplane.operators.descent import fit_gradient_descent
from tallyplane.operators.ranking import with_row_id
from tallyplane.operators.text_search import find_best_matches
from tallyplane.operators.text_vectors import tfidf_features
from tallyplane.plans.staging import CUTOFF, export_files, new_scratch_path
from tallyplane.sources.outputs import overwrite_table
from tallyplane.sources.tables import (
    read_repartitioned,
    read_table,
    create_local_dataframe,
)


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize reviews, returning each token with its position and the review's token count."""
    tokens = tfidf.tokenize(_read_reviews(spark, data_dir), "review")
    return tokens.select("review_id", "pos", "term", "n_terms")


def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each term in each review."""
    counts = tfidf.term_frequency(_read_reviews(spark, data_dir), "review")
    return counts.select("review_id", "term", "cnt", "tf")


def review_vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 terms by document frequency, with their IDF."""
    vocabulary = tfidf.fit_vocabulary(_read_reviews(spark, data_dir), "review")
    return vocabulary.select("term", "place", "doc_freq", "idf")


def review_tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for each review's terms, limited to the top 100 by document frequency."""
    return tfidf.tfidf(_read_reviews(spark, data_dir), "review").select(
        "review_id", "term", "tf_idf"
    )


def review_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled TF-IDF matrix with one row per review and one column per term."""
    return term_matrices.tfidf_matrix(
        _read_reviews(spark, data_dir), "review_id", "review"
    )


def review_csv_tfidf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the TF-IDF matrix for the raw review exports and return it unpivoted."""
    if read_table(spark, data_dir, "review_lines").isEmpty():
        return create_local_dataframe(
            spark, [], "doc_id bigint, term string, tf_idf double"
        )
    export_dir = export_files(spark, data_dir, "review_lines", repeat_header=True)
    matrix = tfidf_job(
        spark, export_dir, "Review", new_scratch_path(spark, "review_matrix")
    )
    return term_matrices.unpivot_matrix(matrix, "doc_id")


def review_term_by_document_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a term-document TF-IDF matrix, paginated at 1,000 reviews per page."""
    pages = term_matrices.term_by_document_pages(
        _read_reviews(spark, data_dir), "review_id", "review"
    )
    return pages.withColumnsRenamed({"doc_ids": "review_ids", "scores": "tf_idf"})


def document_tfidf_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF, treating each language as a separate corpus with a 100-term vocabulary."""
    documents = read_repartitioned(spark, data_dir, "documents")
    scores = tfidf.tfidf(documents, "text", tokenizer=WHITESPACE_TOKENIZER, by=["lang"])
    return scores.select("doc_id", "term", "lang", "tf_idf")


def document_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten documents for each benchmark query by TF-IDF cosine similarity."""
    queries = read_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "id"
    )
    documents = read_repartitioned(spark, data_dir, "documents").withColumnRenamed(
        "doc_id", "id"
    )
    return find_best_matches(queries, documents).withColumnRenamed(
        "search_id", "item_id"
    )


def review_tfidf_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for newer reviews using a saved vocabulary fitted on pre-cutoff reviews."""
    reviews = _read_reviews(spark, data_dir)
    vocabulary = tfidf.fit_vocabulary(reviews.filter(_is_before_cutoff()), "review")
    saved_vocabulary = overwrite_table(
        vocabulary, new_scratch_path(spark, "vocabulary")
    )
    counts = tfidf.term_frequency(reviews.filter(~_is_before_cutoff()), "review")
    return tfidf.weigh_terms(counts, saved_vocabulary).select(
        "review_id", "term", "tf_idf"
    )


def term_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean TF-IDF of each frequent term per star rating."""
    reviews = _read_reviews(spark, data_dir)
    return term_matrices.mean_score_by_class(
        reviews, "review", "rating", [1, 2, 3, 4, 5]
    )


def review_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top five terms by TF-IDF, using the full vocabulary."""
    scores = tfidf.tfidf(
        _read_reviews(spark, data_dir), "review", None, NON_EMPTY_TOKENIZER
    )
    return tfidf.top_keywords(scores, "review_id").select(
        "review_id", "place", "term", "tf_idf"
    )


def term_top_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save an inverted index of the top ten reviews for each term."""
    reviews = _read_reviews(spark, data_dir)
    index = tfidf.search_index(
        reviews, "review_id", "review", tokenizer=NON_EMPTY_TOKENIZER
    )
    return overwrite_table(index, new_scratch_path(spark, "search_index"))


def widespread_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in at least 2% of reviews, with a count error of up to 0.4% of all reviews."""
    return tfidf.approximate_frequent_terms(
        _read_reviews(spark, data_dir), "review", support=0.02, error=0.004
    )


def review_row_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review a consecutive row index by posting time and a new unique ID."""
    reviews = read_table(spark, data_dir, "reviews").select("review_id", "posted_at")
    indexed = with_row_id(reviews, "pos", [F.asc_nulls_last("posted_at"), "review_id"])
    return with_row_id(indexed, "doc_id").drop("posted_at")


def hotel_typical_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hotel's most representative review: the one closest to its TF-IDF centroid."""
    reviews = _read_reviews(spark, data_dir)
    representatives = text_centres.find_representative_documents(
        reviews, "review_id", "review", "hotel_id"
    )
    return representatives.withColumnRenamed("n_docs", "n_reviews")


def review_similar_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review pairs within a TF-IDF cosine distance of 0.2. A few pairs may be missed."""
    reviews = _read_reviews(spark, data_dir)
    return text_similarity.similar_documents(
        reviews, "review_id", "review", threshold=0.2
    )


def review_term_weights_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weights for 5,000 terms to predict ratings, using 20 gradient descent iterations."""
    reviews = _read_reviews(spark, data_dir)
    idf = tfidf.vocabulary_weights(reviews, "review", 5000, NON_EMPTY_TOKENIZER)
    points = reviews.filter("rating IS NOT NULL").select(
        tfidf_features(NON_EMPTY_TOKENIZER("review"), idf).alias("features"),
        F.col("rating").cast("double").alias("label"),
    )
    *weights, bias = (
        fit_gradient_descent(points, len(idf), max_iter=20, step_size=1.0)
        if idf
        else [None]
    )
    rows = [(term, weight, bias) for term, weight in zip(idf, weights, strict=True)]
    return create_local_dataframe(
        spark, rows, "term string, weight double, bias double"
    )


def review_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from text using a saved model trained on rated pre-cutoff reviews."""
    reviews = _read_reviews(spark, data_dir)
    model_path = new_scratch_path(spark, "rating_model")
    is_training = _is_before_cutoff() & F.coalesce(
        F.col("rating").between(1, 5), F.lit(False)
    )
    estimator = TextRegression(inputCol="review", labelCol="rating", bounds=[1, 5])
    estimator.fit(reviews.filter(is_training)).save(model_path)
    predictions = TextRegressionModel.load(model_path).transform(
        reviews.filter(~is_training)
    )
    return predictions.select("review_id", "prediction")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "reviews")


def _is_before_cutoff() -> Column:
    """Check whether a review predates the cutoff. A null ``posted_at`` evaluates to false."""
    return F.coalesce(F.col("posted_at") < CUTOFF, F.lit(False))
