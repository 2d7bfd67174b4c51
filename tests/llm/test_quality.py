import numpy as np
from pyspark.sql import functions as F

from tallyplane.llm.kernels.additive import fit_additive, probabilities
from tallyplane.llm.quality import QualityModel, fit_quality_model
from tallyplane.llm.queries import quality_scores
from tallyplane.sources.tables import create_local_dataframe
from tests.llm import texts
from tests.llm.texts import make_documents_df, random_words
from tests.support import assert_rows_equal, read_table_rows


def _make_labelled_examples(spark):
    """Build synthetic prose labelled 1, plus uppercase copies with exclamation marks labelled 0."""
    prose = [" ".join(random_words(seed, 20 + seed)) + "." for seed in range(40)]
    docs = make_documents_df(
        spark, prose + [text.upper().replace(" ", "!! ") for text in prose]
    )
    return docs, docs.select(
        "doc_id", (F.col("doc_id") < 40).cast("int").alias("quality")
    )


def test_predicts_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    for label in (0, 1):
        held_out = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_detects_and_fits_pure_feature_interaction():
    features = np.random.default_rng(0).random((6000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(num_pairs: int) -> float:
        intercept, terms = fit_additive(
            features[:4000], labels[:4000], 40, 0.03, num_pairs
        )
        assert [term.features for term in terms[5:]] == [(1, 3)] * num_pairs
        return (
            (probabilities(intercept, terms, features[4000:]) > 0.5) == labels[4000:]
        ).mean()

    assert compute_accuracy(num_pairs=0) < 0.6 and compute_accuracy(num_pairs=1) > 0.95


def test_fit_ignores_row_order_duplicates_and_invalid_labels(spark):
    docs, labels = _make_labelled_examples(spark)
    invalid_labels = create_local_dataframe(
        spark, [(None, 1), (3, None), (4, 7), (999, 0)], labels.schema
    )
    baseline_model = fit_quality_model(docs, labels, max_training_rows=50)
    noisy_input_model = fit_quality_model(
        texts.with_conflicting_columns(docs.union(docs).repartition(5)),
        labels.union(invalid_labels).union(labels),
        max_training_rows=50,
    )
    assert (
        baseline_model.to_json()
        == noisy_input_model.to_json()
        != fit_quality_model(docs, labels).to_json()
    )


def test_serialization_edge_case_scoring_and_filtering(spark):
    docs, labels = _make_labelled_examples(spark)
    model = fit_quality_model(docs, labels)
    edge_case_docs = make_documents_df(
        spark, [*texts.EDGE_CASE_TEXTS, random_words(1, 200_000)]
    )
    scores = [
        row.score
        for row in QualityModel.from_json(model.to_json())
        .score(edge_case_docs)
        .collect()
    ]
    assert scores == [
        row.score for row in model.score(edge_case_docs.coalesce(1)).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]

    docs_with_conflicts = texts.with_conflicting_columns(docs).withColumn(
        "score", F.lit(0)
    )
    filtered = model.keep_good(docs_with_conflicts).collect()
    assert [row.doc_id for row in filtered] == list(
        range(40)
    ) and texts.conflicting_columns_preserved(filtered)


def test_few_or_no_labels(spark):
    docs, labels = _make_labelled_examples(spark)
    assert_rows_equal(
        fit_quality_model(docs, labels.limit(0)).score(docs).select("score"),
        [(0.5,)] * 80,
    )
    single_class_model = fit_quality_model(docs, labels.filter("doc_id = 0"))
    assert single_class_model.keep_good(docs).count() == 80
    assert single_class_model.score(make_documents_df(spark, [])).collect() == []
