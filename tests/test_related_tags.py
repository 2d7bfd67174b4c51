"""Related-tag counts are exact and avoid shuffling one row per exploded tag."""

import re

import pytest

from tallyplane.operators import tag_similarity
from tallyplane.operators.tag_similarity import find_related_tags
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal, get_physical_plan

SCHEMA = "band string, tags string"

# Synthetic bands with deliberately messy tag lists.
SINGLE_TAG_LIST_ROWS = [
    ("x", "a; b;a ;;"),
    ("x", "a; b;a ;;"),
    ("x", None),
    ("y", "a; b;a ;;"),
    ("z", "b;A"),
]
MULTIPLE_TAG_LIST_ROWS = [
    ("u", "a;b"),
    ("u", "c; b"),
    ("u", "a;b"),
    ("v", "c; b"),
    ("v", "a;b"),
    ("v", ""),
]
UNTAGGED_ROWS = [
    (None, "a;b"),
    (None, "a;c"),
    ("n", None),
    ("e", ""),
    ("s", " ; "),
    ("s", ";"),
]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (UNTAGGED_ROWS, []),
        (SINGLE_TAG_LIST_ROWS, [("a", "b", 2, 2 / 6**0.5), ("A", "b", 1, 1 / 3**0.5)]),
        (
            MULTIPLE_TAG_LIST_ROWS,
            [("a", "b", 2, 1.0), ("a", "c", 2, 1.0), ("b", "c", 2, 1.0)],
        ),
    ],
    ids=["empty", "untagged", "one list", "several lists"],
)
def test_handles_empty_untagged_single_list_and_multi_list_inputs(
    spark, rows, expected
):
    assert_rows_equal(
        find_related_tags(
            create_local_dataframe(spark, rows, SCHEMA), "band", "tags", 1
        ),
        expected,
    )


def test_nulls_and_duplicates_do_not_affect_counts(any_limits):
    single_tag_rows = [(f"band {i}", tag) for i in range(20) for tag in "de"]
    df = create_local_dataframe(
        any_limits,
        SINGLE_TAG_LIST_ROWS + MULTIPLE_TAG_LIST_ROWS + UNTAGGED_ROWS + single_tag_rows,
        SCHEMA,
    )
    tag_counts = {"A": 1, "a": 4, "b": 5, "c": 2, "d": 20, "e": 20}
    pair_counts = {"Ab": 1, "ab": 4, "ac": 2, "bc": 2, "de": 20}
    expected = [
        (a, b, n, n / (tag_counts[a] * tag_counts[b]) ** 0.5)
        for (a, b), n in pair_counts.items()
    ]
    assert_rows_equal(find_related_tags(df, "band", "tags", 1), expected)


def test_shuffles_exploded_tags_only_for_entities_with_multiple_lists(
    spark, monkeypatch
):
    exploded_lists = []
    original_non_empty_items = tag_similarity.non_empty_items

    def spy_non_empty_items(tag_lists_df, *args):
        exploded_lists.extend(tag_lists_df.select("tags", "copies").collect())
        return original_non_empty_items(tag_lists_df, *args)

    monkeypatch.setattr(tag_similarity, "non_empty_items", spy_non_empty_items)
    result_df = find_related_tags(
        create_local_dataframe(
            spark, SINGLE_TAG_LIST_ROWS + MULTIPLE_TAG_LIST_ROWS, SCHEMA
        ),
        "band",
        "tags",
        1,
    )
    assert_rows_equal(exploded_lists, [("a;b", 2), ("c; b", 2)])
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(result_df), re.MULTILINE
    )
    assert plan_nodes.index("ObjectHashAggregate") < plan_nodes.index("Exchange")
