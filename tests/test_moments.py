"""Tests that merged partial moments match the moments computed directly from the rows."""

import math
import statistics
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyplane.operators import moments
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal


def _compute_partial_moments(spark, chunks):
    rows = [
        (chunk_id, value)
        for chunk_id, chunk in enumerate(chunks)
        for value in chunk or [None]
    ]
    return moments.partial_moments(
        create_local_dataframe(spark, rows, "chunk int, x double"), "x", ["chunk"]
    )


@pytest.mark.parametrize(
    ("chunks", "expected"),
    [
        ([[1, 3], [5, 7]], (4, 4.0, 20 / 3, 6.0)),
        ([[1], [3, 5], []], (3, 3.0, 4.0, 10 / 3)),
        ([[2]], (1, 2.0, None, 0.0)),
        ([[], []], (0, None, None, None)),
        ([[1, 2], [math.nan]], (3, math.nan, math.nan, math.nan)),
        ([[1, 2], [math.inf]], (3, math.inf, math.nan, math.nan)),
    ],
)
def test_merge_variances_returns_sample_and_chunked_variance(spark, chunks, expected):
    assert_rows_equal(
        moments.merge_variances(_compute_partial_moments(spark, chunks)), [expected]
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    chunks=st.lists(
        st.lists(st.integers(-999, 999), min_size=1, max_size=6), min_size=2
    )
)
def test_merged_variance_matches_direct_variance_for_any_chunking(spark, chunks):
    values = [float(value) for chunk in chunks for value in chunk]
    merged_df = moments.merge_variances(_compute_partial_moments(spark, chunks)).drop(
        "chunked_variance"
    )
    assert_rows_equal(
        merged_df, [(len(values), statistics.mean(values), statistics.variance(values))]
    )


def test_merge_variances_is_numerically_stable_for_large_means(any_limits):
    chunks = [(3, 0.0, 1.0), (7, 0.25, 2.0), (1, 1.5, None)]
    rows = [
        (shift, n, mean + shift, variance)
        for shift in (0.0, 1e14)
        for n, mean, variance in chunks
    ]
    partials_df = create_local_dataframe(
        any_limits, rows, "shift double, n bigint, mean double, variance double"
    )
    unshifted, shifted = (
        moments.merge_variances(partials_df, ["shift"]).drop("shift", "mean").collect()
    )
    assert_rows_equal([shifted], [unshifted])


def test_pool_moments_preserves_null_keys_and_single_value_groups(spark):
    def compute_moments(rows):
        df = create_local_dataframe(spark, rows, "key string, x double")
        return moments.partial_moments(df, "x", ["key"])

    old_df = compute_moments([(None, 1), ("old", 2)])
    new_df = compute_moments([(None, 3), (None, 5), ("new", 4)])
    expected = [(None, 3, 3.0, 4.0), ("old", 1, 2.0, None), ("new", 1, 4.0, None)]
    assert_rows_equal(moments.pool_moments(old_df.union(new_df), ["key"]), expected)


def test_rollup_distinguishes_null_key_from_grand_total(spark):
    df = create_local_dataframe(spark, [(None, 1), ("a", 3)], "key string, x double")
    expected = [(None, 1, 1, 1.0, None), ("a", 1, 1, 3.0, None), (None, 0, 2, 2.0, 2.0)]
    assert_rows_equal(moments.rollup_moments(df, "x", ["key"]), expected)
    assert_rows_equal(
        moments.rollup_moments(df.limit(0), "x", ["key"]), [(None, 0, 0, None, None)]
    )


def test_trailing_window_spans_calendar_days(spark):
    days = [date(2025, 1, 1), date(2025, 1, 7), date(2025, 1, 8)]
    df = create_local_dataframe(
        spark, [(0, day, day.day) for day in days], "key int, day date, x double"
    )
    actual_df = moments.trailing_moments(df, "x", ["key"], "day", 7).drop("key")
    assert_rows_equal(
        actual_df,
        [(days[0], 1, 1.0, None), (days[1], 2, 4.0, 18.0), (days[2], 2, 7.5, 0.5)],
    )


def test_equal_values_are_never_outliers(spark):
    rows = [("equal", 0.1)] * 30 + [("lone", 9)] + [(None, 0)] * 15 + [(None, 16)]
    outliers_df = moments.find_outliers(
        create_local_dataframe(spark, rows, "key string, x double"), "x", ["key"]
    )
    assert_rows_equal(outliers_df, [(None, 16.0, 1.0, 3.75)])
