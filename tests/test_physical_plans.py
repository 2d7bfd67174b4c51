"""Physical plan tests for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from tallyplane.plans import artists, descent, exports, prices, reviews, vectors
from tests.support import get_physical_plan


def _get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, from the scan upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (artists.artist_most_scrobbled, "artist_lastfm:string,scrobbles_lastfm:int"),
        (artists.tag_most_popular, "tags_lastfm:string"),
        (
            prices.price_pivot_by_room_type,
            "neighbourhood:string,room_type:string,price:string",
        ),
        (reviews.review_tfidf_scores, "review_id:bigint,review:string"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, query, columns):
    assert re.findall(
        "ReadSchema: struct<(.*)>", get_physical_plan(query(spark, sample_dir))
    ) == [columns]


def test_filters_are_pushed_down(spark, sample_dir):
    plan = get_physical_plan(artists.top_artist_countries(spark, sample_dir))
    assert (
        "PushedFilters: [IsNotNull(country_lastfm), Not(EqualTo(country_lastfm,))]"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        reviews.review_term_frequency,
        reviews.review_tfidf_scores,
        prices.listing_price_vs_host,
        descent.sql_predictor,
        vectors.vector_norms_and_distances,
    ],
)
def test_rows_are_scored_in_the_jvm_without_a_shuffle(spark, sample_dir, query):
    assert not {"Exchange", "ArrowEvalPython", "MapInArrow"} & set(
        _get_plan_operators(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [artists.artist_most_scrobbled, artists.artists_of_top_tags]
)
def test_top_k_queries_avoid_full_sort(spark, sample_dir, query):
    operators = _get_plan_operators(query(spark, sample_dir))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


@pytest.mark.parametrize(
    "query", [exports.file_head_and_tail, reviews.review_top_keywords]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    operators = _get_plan_operators(query(spark, sample_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
