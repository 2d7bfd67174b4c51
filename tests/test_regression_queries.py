"""Tests for regression queries against NumPy reference fits and holdout accuracy thresholds."""

import math
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyplane.ml.text import TextRegression
from tallyplane.plans import (
    admissions,
    descent,
    price_models,
    reviews,
    streams,
    vectors,
)
from tallyplane.plans.prices_sql import WITH_PRICED
from tallyplane.sources.tables import read_table, create_local_dataframe
from tests import brute_force as brute
from tests.odd_tables import write_table
from tests.support import assert_rows_equal, run_sql, read_table_rows


def _load_applications(data_dir, table_name):
    return [
        {
            "row_id": row["row_id"],
            "features": [row[name] for name in admissions.FEATURES],
            "label": row.get(admissions.LABEL),
        }
        for row in sorted(
            read_table_rows(data_dir, table_name), key=lambda row: row["row_id"]
        )
    ]


def _load_admission_points(data_dir):
    return brute.labelled_points(
        _load_applications(data_dir, "admissions"), "row_id", 7
    )


def _points(data_dir):
    return brute.labelled_points(
        read_table_rows(data_dir, "training_points"), "point_id", 3
    )[1:]


def _load_feature_vector_points(data_dir):
    return brute.labelled_points(
        read_table_rows(data_dir, "feature_vectors"), "vector_id", 64
    )[1:]


def _cross_validation_errors(x, y):
    return [
        np.abs(
            x[test_mask] @ brute.least_squares(x[~test_mask], y[~test_mask])
            - y[test_mask]
        ).mean()
        for test_mask in brute.fold_masks(len(y))
    ]


def _expected_applicant_scores(data_dir):
    weights = brute.least_squares(*_load_admission_points(data_dir)[1:])
    return [
        (
            row["row_id"],
            line_no,
            weights @ row["features"] if brute.all_finite(row["features"]) else None,
        )
        for line_no, row in enumerate(_load_applications(data_dir, "applicants"), 1)
    ]


def _expected_point_scores(data_dir, coefs):
    points = [
        (row["point_id"], row["features"])
        for row in read_table_rows(data_dir, "training_points")
    ]
    return [
        (key, coefs @ [*x, 1] if brute.is_valid_vector(x, 3) else None)
        for key, x in points
    ]


def test_train_and_score_job(spark, data_dir):
    scored_df = admissions.admission_train_and_score_job(spark, data_dir)
    assert_rows_equal(scored_df, _expected_applicant_scores(data_dir))


def test_streaming_applicant_scoring(spark, data_dir):
    expected = [
        (key, score)
        for key, _, score in _expected_applicant_scores(data_dir)
        if score is not None
    ]
    assert_rows_equal(streams.stream_applicant_scoring(spark, data_dir), expected)


def test_cross_validation(spark, data_dir):
    _, x, y = _load_admission_points(data_dir)
    fold_size = len(y) // 5
    expected = [
        (fold, len(y) - fold_size, fold_size, mae)
        for fold, mae in enumerate(_cross_validation_errors(x, y))
    ]
    assert_rows_equal(admissions.admission_cross_validation(spark, data_dir), expected)


def test_out_of_fold_predictions(spark, data_dir):
    ids, x, y = _load_admission_points(data_dir)
    expected = []
    for fold, test_mask in enumerate(brute.fold_masks(len(y))):
        weights = brute.least_squares(x[~test_mask], y[~test_mask])
        expected += [
            (ids[i], fold, y[i], x[i] @ weights) for i in np.flatnonzero(test_mask)
        ]
    assert_rows_equal(
        admissions.admission_out_of_fold_predictions(spark, data_dir), expected
    )


def test_feature_ablation(spark, data_dir):
    _, x, y = _load_admission_points(data_dir)
    ablated = {
        name: np.delete(x, i, axis=1) for i, name in enumerate(admissions.FEATURES)
    }
    errors = {
        name: _cross_validation_errors(features, y)
        for name, features in {"none": x, **ablated}.items()
    }
    expected = [(name, np.mean(maes), max(maes)) for name, maes in errors.items()]
    assert_rows_equal(admissions.admission_feature_ablation(spark, data_dir), expected)


def test_ols_weights(spark, data_dir):
    _, x, y = _load_admission_points(data_dir)
    names = [*admissions.FEATURES, "bias"]
    expected = []
    for model_name, design_matrix in [
        ("origin", x),
        ("intercept", brute.add_intercept_column(x)),
    ]:
        weights = brute.least_squares(design_matrix, y)
        mae = np.abs(design_matrix @ weights - y).mean()
        expected += [
            (model_name, names[i], weight, mae) for i, weight in enumerate(weights)
        ]
    assert_rows_equal(admissions.admission_ols_weights(spark, data_dir), expected)


def test_gradient_descent_until_converged(spark, data_dir):
    _, x, y = _load_admission_points(data_dir)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    coefs, steps = np.zeros(8), 0
    while steps < 1000 and np.abs(brute.gradient(x, y, coefs)).max() >= 1e-6:
        coefs, steps = brute.gradient_descent(x, y, 1, 0.1, coefs), steps + 1
    expected = [
        (name, coefs[i], steps) for i, name in enumerate([*admissions.FEATURES, "bias"])
    ]
    assert_rows_equal(
        admissions.admission_gd_until_converged(spark, data_dir), expected
    )


def test_default_gradient_descent_and_sql_predictor(spark, data_dir):
    x, y = _points(data_dir)
    coefs = brute.gradient_descent(x, y, 1000, 0.1)
    assert_rows_equal(descent.gd_regression_fit(spark, data_dir), [(len(y), *coefs)])
    assert_rows_equal(
        descent.sql_predictor(spark, data_dir), _expected_point_scores(data_dir, coefs)
    )


def test_reloaded_estimator_and_model(spark, data_dir):
    coefs = brute.gradient_descent(*_points(data_dir), 100, 1.0)
    assert_rows_equal(
        descent.gd_estimator_reload_fit(spark, data_dir), [(100, 1.0, *coefs)]
    )
    assert_rows_equal(
        descent.gd_model_save_and_score(spark, data_dir),
        _expected_point_scores(data_dir, coefs),
    )


def test_loss_curve(spark, data_dir):
    x, y = _points(data_dir)
    coefs, expected = np.zeros(4), []
    for step in range(101):
        expected.append(
            (step, *coefs, ((brute.add_intercept_column(x) @ coefs - y) ** 2).mean())
        )
        coefs = brute.gradient_descent(x, y, 1, 1.0, coefs)
    assert_rows_equal(descent.gd_loss_curve(spark, data_dir), expected)


def test_hyperparameter_grid_search(spark, data_dir):
    x, y = _points(data_dir)

    def compute_mae(test_mask, step_size, steps):
        coefs = brute.gradient_descent(x[~test_mask], y[~test_mask], steps, step_size)
        return np.abs(
            brute.add_intercept_column(x[test_mask]) @ coefs - y[test_mask]
        ).mean()

    errors = {
        (step_size, steps): np.mean(
            [compute_mae(mask, step_size, steps) for mask in brute.fold_masks(len(y))]
        )
        for step_size in (0.01, 0.1, 0.5, 1.0)
        for steps in (10, 100)
    }
    expected = [
        (*params, mae, params == min(errors, key=errors.get))
        for params, mae in errors.items()
    ]
    assert_rows_equal(descent.gd_settings_search(spark, data_dir), expected)


def test_high_dimensional_least_squares(spark, data_dir):
    x, y = _load_feature_vector_points(data_dir)
    coefs = brute.least_squares(brute.add_intercept_column(x), y)
    mae = np.abs(brute.add_intercept_column(x) @ coefs - y).mean()
    expected = [(pos, weight, len(y), mae) for pos, weight in enumerate(coefs)]
    assert_rows_equal(vectors.vector_ols_fit(spark, data_dir), expected)


def test_high_dimensional_gradient_descent_resumes(spark, data_dir):
    x, y = _load_feature_vector_points(data_dir)
    paused_coefs, final_coefs = (
        brute.gradient_descent(x, y, steps, 0.05) for steps in (15, 40)
    )
    expected = zip(range(65), paused_coefs, final_coefs, strict=True)
    assert_rows_equal(vectors.gd_wide_fit_resumed(spark, data_dir), expected)


def test_streaming_least_squares_matches_batch_fit(spark, data_dir):
    x, y = _points(data_dir)
    expected = [(len(y), *brute.least_squares(brute.add_intercept_column(x), y))]
    assert_rows_equal(streams.stream_ols_refit(spark, data_dir), expected)


def test_online_gradient_descent_approaches_least_squares(spark, sample_dir):
    x, y = _points(sample_dir)
    model = streams.stream_gd_online_updates(spark, sample_dir).first()
    assert (model.batches, model.n) == (3, len(y))
    ols_coefs = brute.least_squares(brute.add_intercept_column(x), y)
    assert [model.w1, model.w2, model.w3, model.bias] == pytest.approx(
        ols_coefs, abs=0.05
    )
    assert model.mse_after <= model.mse_before


def test_online_gradient_descent_processes_micro_batches_in_order(spark, odd_dir):
    batched_df = read_table(spark, odd_dir, "training_points").withColumn(
        "delivery", F.pmod(F.xxhash64("point_id"), 3)
    )
    rows, coefs = batched_df.collect(), np.zeros(4)
    for batch_id in range(3):
        batch_rows = [row for row in rows if row.delivery == batch_id]
        _, x, y = brute.labelled_points(batch_rows, "point_id", 3)
        previous_coefs, coefs = coefs, brute.gradient_descent(x, y, 100, 0.5, coefs)
    errors = [
        ((brute.add_intercept_column(x) @ weights - y) ** 2).mean()
        for weights in (previous_coefs, coefs)
    ]
    expected = (3, len(_points(odd_dir)[1]), *coefs, *errors)
    assert_rows_equal(streams.stream_gd_online_updates(spark, odd_dir), [expected])


def test_term_weights(spark, data_dir):
    rows = read_table_rows(data_dir, "reviews")
    terms, matrix = brute.tfidf_matrix(
        [row["review"] for row in rows], 5000, drop_empty=True
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-300)
    rated_indices = [i for i, row in enumerate(rows) if row["rating"] is not None]
    coefs = brute.gradient_descent(
        matrix[rated_indices],
        np.array([rows[i]["rating"] for i in rated_indices]),
        20,
        1.0,
    )
    expected = [(term, coefs[i], coefs[-1]) for i, term in enumerate(terms)]
    assert_rows_equal(reviews.review_term_weights_gd(spark, data_dir), expected)


def _is_training_review(row):
    is_before_cutoff = (row["posted_at"] or datetime.max) < datetime(2025, 3, 1)
    return is_before_cutoff and row["rating"] in range(1, 6)


def test_every_holdout_review_gets_a_valid_rating_determined_by_text(spark, data_dir):
    holdout_rows = [
        row
        for row in read_table_rows(data_dir, "reviews")
        if not _is_training_review(row)
    ]
    predictions = dict(reviews.review_rating_regression(spark, data_dir).collect())
    assert sorted(predictions) == sorted(row["review_id"] for row in holdout_rows)
    assert all(1 <= value <= 5 for value in predictions.values())
    text_prediction_pairs = {
        (row["review"], predictions[row["review_id"]]) for row in holdout_rows
    }
    assert len(text_prediction_pairs) == len({row["review"] for row in holdout_rows})


def test_rating_model_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_table_rows(sample_dir, "reviews")
    predictions = dict(reviews.review_rating_regression(spark, sample_dir).collect())
    train_mean = np.mean([row["rating"] for row in rows if _is_training_review(row)])
    holdout_rows = [
        row for row in rows if row["review_id"] in predictions and row["rating"]
    ]
    error = sum(
        abs(row["rating"] - predictions[row["review_id"]]) for row in holdout_rows
    )
    assert error <= 0.8 * sum(abs(row["rating"] - train_mean) for row in holdout_rows)

    for row in holdout_rows:
        row["rating"] = 1
    write_table(tmp_path, "reviews", [row.values() for row in rows])
    assert_rows_equal(
        reviews.review_rating_regression(spark, str(tmp_path)), predictions.items()
    )


def _load_positive_prices(data_dir):
    columns, rows = run_sql(
        data_dir, f"{WITH_PRICED} SELECT * FROM priced WHERE price > 0"
    )
    return [dict(zip(columns, row, strict=True)) for row in rows]


def test_every_holdout_price_gets_a_finite_prediction(spark, data_dir):
    holdout_rows = [
        row
        for row in _load_positive_prices(data_dir)
        if row["delivered_on"] >= date(2025, 3, 1)
    ]
    actual = price_models.listing_price_regression(spark, data_dir).collect()
    expected = [
        (row["listing_id"], row["delivered_on"], math.log(row["price"]))
        for row in holdout_rows
    ]
    assert_rows_equal([row[:3] for row in actual], expected)
    assert all(math.isfinite(row.prediction) for row in actual)


def test_price_model_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    priced_rows = _load_positive_prices(sample_dir)
    train_rows = [row for row in priced_rows if row["delivered_on"] < date(2025, 3, 1)]
    train_mean = np.mean([math.log(row["price"]) for row in train_rows])
    predictions = price_models.listing_price_regression(spark, sample_dir).collect()
    error = sum(abs(row.prediction - row.log_price) for row in predictions)
    assert error <= 0.8 * sum(abs(train_mean - row.log_price) for row in predictions)

    rows = read_table_rows(sample_dir, "listings")
    for row in rows:
        if row["delivered_on"] >= date(2025, 3, 1) and (row["price"] or "").isdigit():
            row["price"] += "0"
    write_table(tmp_path, "listings", [row.values() for row in rows])
    rerun_df = price_models.listing_price_regression(spark, str(tmp_path)).drop(
        "log_price"
    )
    assert_rows_equal(
        rerun_df,
        [(row.listing_id, row.delivered_on, row.prediction) for row in predictions],
    )


def test_neighbourhood_models(spark, data_dir):
    groups = defaultdict(list)
    for row in _load_positive_prices(data_dir):
        counts = [row["availability_365"], row["number_of_reviews"]]
        if None not in [row["neighbourhood"], row["room_type"], *counts]:
            is_whole_home = row["room_type"] == "whole home"
            groups[row["neighbourhood"]].append(
                [1, is_whole_home, *counts, math.log(row["price"])]
            )
    expected = []
    for name, rows in groups.items():
        x = np.array(rows)[:, :-1]
        y = np.array(rows)[:, -1]
        can_fit = len(y) >= 50 and np.linalg.matrix_rank(x) == 4
        expected.append(
            (name, len(y), *(brute.least_squares(x, y) if can_fit else [None] * 4))
        )
    assert any(row[2] is not None for row in expected)
    assert_rows_equal(
        price_models.neighbourhood_price_models(spark, data_dir), expected
    )


@pytest.mark.parametrize("direction", [1, -1], ids=["stored first", "stored last"])
def test_outlier_in_holdout_fold_does_not_affect_fold_model(
    spark, sample_dir, tmp_path, direction
):
    rows = sorted(
        read_table_rows(sample_dir, "admissions"), key=lambda row: row["row_id"]
    )
    next(row for row in rows if brute.all_finite(row.values()))[
        "gre_score"
    ] = 999_999_999.0
    write_table(tmp_path, "admissions", [row.values() for row in rows[::direction]])
    ids, x, y = _load_admission_points(tmp_path)
    test_mask = next(iter(brute.fold_masks(len(y))))
    expected_predictions = x[test_mask] @ brute.least_squares(
        x[~test_mask], y[~test_mask]
    )

    actual_df = admissions.admission_out_of_fold_predictions(
        spark, str(tmp_path)
    ).filter("fold = 0")
    assert_rows_equal(
        actual_df.select("row_id", "prediction"),
        zip(ids, expected_predictions, strict=False),
    )
    fold_errors = sorted(
        admissions.admission_cross_validation(spark, str(tmp_path)).collect()
    )
    assert [row.mae for row in fold_errors] == pytest.approx(
        _cross_validation_errors(x, y), rel=1e-6
    )
    ablation_df = admissions.admission_feature_ablation(spark, str(tmp_path)).filter(
        "dropped = 'none'"
    )
    assert ablation_df.first().worst_mae == pytest.approx(fold_errors[0].mae)


def test_price_model_learns_high_cardinality_neighbourhood_effects(
    spark, sample_dir, tmp_path
):
    rng = np.random.default_rng(0)
    template = read_table_rows(sample_dir, "listings")[0]
    rows = []
    for neighbourhood_id, mean_log_price in enumerate(rng.normal(5, 1, 8000)):
        for i, noise in enumerate(rng.normal(0, 0.2, 11)):
            overrides = {
                "neighbourhood": str(neighbourhood_id),
                "delivered_on": date(2025, 2 + i // 10, 1),
            }
            rows.append(
                template | overrides | {"price": str(math.exp(mean_log_price + noise))}
            )
    write_table(tmp_path, "listings", [row.values() for row in rows])
    scored_df = price_models.listing_price_regression(spark, str(tmp_path))
    relative_mae_df = scored_df.selectExpr(
        "avg(abs(prediction - log_price)) / avg(abs(5 - log_price))"
    )
    assert relative_mae_df.first()[0] < 0.3


@pytest.mark.parametrize(("weights", "worst_error"), [(10**6, 0.4), (2400, 0.9)])
def test_text_regression_learns_ratings_from_rare_terms(spark, weights, worst_error):
    # Synthetic reviews: 1,200 uninformative common terms and 1,500 rare terms that determine the rating.
    common_text = " ".join(f"common{n}" for n in range(1200))
    ratings = np.random.default_rng(0).choice([1, 5], 1500).tolist()
    rare_term_rows = [(f"rare{n}", rating) for n, rating in enumerate(ratings)]
    df = create_local_dataframe(
        spark, [(common_text, 3)] * 9 + rare_term_rows * 5, "text string, label int"
    )
    model = TextRegression(inputCol="text", maxWeights=weights).fit(df)
    (mae,) = model.transform(df).selectExpr("avg(abs(prediction - label))").first()
    assert model.table.count() == 2700 and mae < worst_error


def test_ml_vectors_are_scored_from_sql(spark, sample_dir):
    coefs = brute.gradient_descent(*_load_feature_vector_points(sample_dir), 1000, 0.1)
    rows = [
        (r["vector_id"], r["features"])
        for r in read_table_rows(sample_dir, "feature_vectors")
    ]
    expected = [
        (key, coefs @ [*x, 1] if brute.is_valid_vector(x, 64) else None)
        for key, x in rows
    ]
    assert_rows_equal(vectors.sql_vector_scoring_job(spark, sample_dir), expected)
