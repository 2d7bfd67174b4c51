"""Tests for top-k selection, row numbering, popularity rankings and reshaping."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyplane.operators import charts, ranking, reshape
from tallyplane.settings import configured
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal

BANDS_SCHEMA = "name string, country string, tags string, plays int"


def test_row_numbers_are_consecutive_and_returned_in_order(any_limits):
    df = any_limits.range(0, 500, numPartitions=5).withColumn("key", F.expr("id % 3"))
    numbered = ranking.number_rows(df, [F.desc("key"), "id"])
    expected = sorted(range(500), key=lambda value: (-(value % 3), value))
    assert numbered.rows == 500
    assert [(row.pos, row.id) for row in numbered.frame.collect()] == list(
        enumerate(expected)
    )
    assert ranking.number_rows(df.filter("id < 0"), ["id"]).rows == 0


@pytest.mark.parametrize("group_limit", ["1000", "1"])
def test_top_k_per_group(spark, group_limit):
    df = spark.range(0, 90, numPartitions=4).withColumn(
        "key", F.expr("nullif(id DIV 89, 0)")
    )
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top_k_df = ranking.top_k_per_group(df, ["key"], [F.desc("id")], 2)
        assert_rows_equal(top_k_df, [(88, None, 1), (87, None, 2), (89, 1, 1)])


def test_preview_numbers_rows_from_head_or_tail(spark):
    assert_rows_equal(ranking.preview(spark.range(9), "id", 2), [(0, 1), (1, 2)])
    assert_rows_equal(
        ranking.preview(spark.range(9), "id", 2, tail=True), [(8, 1), (7, 2)]
    )


def test_top_entity_breaks_ties_by_name_with_nulls_last(spark):
    rows = [("b", "", "", 5), ("a", "", "", 5), (None, "", "", 5), ("A", "", "", None)]
    assert_rows_equal(
        charts.top_entity(
            create_local_dataframe(spark, rows, BANDS_SCHEMA), "name", "plays"
        ),
        [("a", 5)],
    )


def test_top_tags_ignores_empty_tags_and_counts_duplicates(spark):
    rows = [
        ("a", "", ";; ;rock; rock ", 1),
        ("b", "", "Rock;pop", 1),
        ("c", "", None, 1),
    ]
    actual_df = charts.top_tags(
        create_local_dataframe(spark, rows, BANDS_SCHEMA), "tags", k=2
    )
    assert_rows_equal(actual_df, [("rock", 2), ("Rock", 1)])


def test_entity_is_ranked_once_per_matching_top_tag(spark):
    df = create_local_dataframe(
        spark, [("star", "", "x;y;z", 9), ("other", "", "x;y;z", 8)], BANDS_SCHEMA
    )
    actual_df = charts.top_entities_in_top_tags(
        df, "name", "plays", "tags", n_tags=3, n_rows=3
    )
    assert_rows_equal(actual_df, [("star", 3)])


def test_distribution_drops_null_and_empty_categories_before_limit(spark):
    countries = ["", None, " ", "B", "B", "A"]
    rows = [("", country, "", -rank) for rank, country in enumerate(countries)]
    actual_df = charts.top_n_distribution(
        create_local_dataframe(spark, rows, BANDS_SCHEMA), "country", "plays", n=3
    )
    assert actual_df.collect() == [("B", 2), (" ", 1)]


def test_lenient_parsing_drops_invalid_rows_and_strict_parsing_raises(spark):
    df = create_local_dataframe(
        spark, enumerate(["10", " 20 ", "nan", "", "n/a", None]), "id int, x string"
    )
    expected = [(0, 10.0), (1, 20.0), (2, math.nan)]
    assert_rows_equal(reshape.parse_numeric(df, "x"), expected)
    assert_rows_equal(reshape.parse_finite(df, "x"), expected[:2])
    assert_rows_equal(
        reshape.parse_numeric(df.filter("id < 3"), "x", strict=True), expected
    )
    for invalid_id in (3, 4, 5):
        with pytest.raises(PySparkException, match="x is not a number"):
            reshape.parse_numeric(
                df.filter(F.col("id") == invalid_id), "x", strict=True
            ).collect()


def test_pivot_fills_missing_values_and_preserves_null_key(spark):
    df = create_local_dataframe(
        spark, [(None, "a", 2), (1, "b", 3)], "key int, kind string, x double"
    )
    pivoted_df = reshape.pivot_fill(df, "key", "kind", ["a", "b"], F.sum("x"))
    assert_rows_equal(pivoted_df, [(None, 2.0, 0.0), (1, 0.0, 3.0)])
