"""Broadcasts stay within the size limit, and heavily skewed keys do not overload any task."""

from collections import Counter, defaultdict
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tallyplane.operators.joins import Lookup, build_filtered_lookup
from tallyplane.operators.tag_similarity import find_related_tags
from tallyplane.operators.tiles import (
    find_skewed_groups,
    prefilter_skewed_groups,
    split_into_tiles,
)
from tallyplane.settings import broadcast_bytes
from tallyplane.sources.tables import create_local_dataframe
from tallyplane.workspace import estimate_row_bytes
from tests.support import assert_rows_equal, get_physical_plan


def _make_skewed_df(spark):
    """Build a DataFrame where a third of the keys are 0, a sixth are null and the rest are unique."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(600).selectExpr("id", key_expr)


def test_small_lookup_is_fully_broadcast(spark):
    df = _make_skewed_df(spark)
    lookup = Lookup.of(df.groupBy("key").count(), "count")
    assert lookup.rare is None
    assert "SortMergeJoin" not in get_physical_plan(lookup.join(df, ["key"]))


def test_large_lookup_broadcasts_only_hot_keys(cramped):
    lookup = Lookup.of(_make_skewed_df(cramped).groupBy("key").count(), "count")
    assert_rows_equal(lookup.hot, [(0, 200), (None, 100)])
    assert lookup.rare.agg(F.max("count")).first()[0] == 1


def test_broadcast_limit_accounts_for_row_width(cramped):
    wide_df = cramped.range(1, 9).selectExpr(
        "id", "pow(3, id) AS weight", "space(90) AS note"
    )
    hot_df = Lookup.of(wide_df, "weight").hot
    assert (
        0
        < hot_df.agg(F.sum(estimate_row_bytes(hot_df.schema))).first()[0]
        <= broadcast_bytes(cramped)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_keeps_every_matching_row(any_limits, how):
    df = _make_skewed_df(any_limits)
    counts_df = df.groupBy("key").count().filter("key IS NULL OR key < 300")
    counts_by_key = dict(counts_df.collect())
    expected = [(*row, counts_by_key.get(row.key)) for row in df.collect()]
    result_df = Lookup.of(counts_df, "count").join(df, ["key"], how)
    assert_rows_equal(result_df, [row for row in expected if row[-1] or how == "left"])


def test_filtered_lookup_contains_only_referenced_keys(spark):
    dimension_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    references_df = create_local_dataframe(
        spark, [(3,), (3,), (5,), (5000,)], "key bigint"
    )
    assert_rows_equal(
        build_filtered_lookup(references_df, dimension_df, "key").hot,
        [(3, -3), (5, -5)],
    )


def test_tiles_are_small_and_cover_each_pair_once(spark):
    skewed_rows = [
        ("crowd", i if i < 70 else None, i if i >= 40 else None) for i in range(90)
    ]
    rows = [*skewed_rows, ("few", 100, 100), ("few", None, 101)]
    members_df = create_local_dataframe(spark, rows, "group string, a int, b int")
    tiling_cols = (["group"], "a", "b")
    tiles = defaultdict(list)
    for row in split_into_tiles(
        members_df, find_skewed_groups(members_df, *tiling_cols, 10), *tiling_cols
    ).collect():
        tiles[row.group, row.tile].append(row)

    def count_pairs(rows):
        pairs = ((x[1], y[2]) for x, y in product(rows, rows) if x[0] == y[0])
        return Counter(pair for pair in pairs if None not in pair)

    assert sum(map(count_pairs, tiles.values()), Counter()) == count_pairs(rows)
    assert len(tiles) == 7 * 5 + 1
    assert max(map(len, tiles.values())) <= 35


@pytest.mark.parametrize("size", [40, 41])
def test_skewed_groups_are_detected_exactly_without_counting_small_groups(spark, size):
    skewed_rows = [
        row for i in range(size) for row in [("left", i, None), (None, None, i)]
    ]
    rows = [*skewed_rows, *((f"tiny{i}", i, i) for i in range(2000))]
    members_df = create_local_dataframe(spark, rows, "group string, a int, b int")
    tiling_cols = (["group"], "a", "b")
    prefiltered_df = prefilter_skewed_groups(members_df, *tiling_cols, 40, len(rows))
    expected = [("left", 41, 2, 1), (None, 41, 1, 2)] if size > 40 else []
    assert_rows_equal(find_skewed_groups(prefiltered_df, *tiling_cols, 40), expected)
    assert prefiltered_df.count() < len(skewed_rows) + 40


@pytest.mark.parametrize("min_shared", [1, 3])
def test_related_tags_are_exact_for_long_and_duplicate_lists(spark, min_shared):
    tag_id_lists = [
        range(12),
        range(2, 14),
        range(5, 12),
        *[range(0, 20, 2), [1, 2]] * 2,
    ]
    tag_lists = [sorted(f"t{tag_id}" for tag_id in tag_ids) for tag_ids in tag_id_lists]
    df = create_local_dataframe(
        spark, enumerate(map(";".join, tag_lists)), "band int, tags string"
    )
    tag_counts = Counter(tag for tags in tag_lists for tag in tags)
    pair_counts = Counter(pair for tags in tag_lists for pair in combinations(tags, 2))
    expected = [
        (a, b, n, n / (tag_counts[a] * tag_counts[b]) ** 0.5)
        for (a, b), n in pair_counts.items()
    ]
    result_df = find_related_tags(df, "band", "tags", min_shared, tile_tags=4)
    assert_rows_equal(result_df, [row for row in expected if row[2] >= min_shared])
