import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyplane.llm.decontamination import find_contamination, remove_contamination
from tallyplane.llm.kernels.fm_index import FMIndex, suffix_array
from tallyplane.llm.queries import benchmark_contamination
from tallyplane.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from tallyplane.settings import BROADCAST_BYTES, configured
from tests.llm import texts
from tests.llm.texts import make_documents_df, random_words, words_of
from tests.support import assert_matches_sql, assert_rows_equal, get_physical_plan


def _make_benchmark_df(spark, items, ids=None):
    return make_documents_df(spark, items, ids).withColumnRenamed("doc_id", "item_id")


def _expected_contamination(
    text: str | None, items: list[str | None]
) -> tuple[set[int], list[int]]:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return hit_positions, sorted(matched_ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 4), max_size=200), st.lists(st.integers(1, 4), min_size=1)
)
def test_fm_index_locates_all_occurrences(body, pattern):
    text = [*body, 4, 0]
    suffixes = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array(np.array(text)).tolist() == suffixes
    index = FMIndex(np.array(text))
    pattern_length = np.array([len(pattern)])
    (first,), (count,) = index.search(np.array(pattern), pattern_length, pattern_length)
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_sample_contamination_matches_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_contamination(spark, sample_dir), sample_dir, BENCHMARK_OVERLAP_SQL
    )


@pytest.mark.parametrize("budget", ["33554432", "1500"])
def test_hits_match_brute_force_regardless_of_benchmark_sharding(spark, budget):
    item = random_words(1, 25)
    items = [
        " ".join(item),
        "W1, w2!",
        "É",
        None,
        "...",
        " ".join(item[5:] + random_words(2, 5)),
    ]
    corpus = [
        *texts.EDGE_CASE_TEXTS,
        *(
            " ".join(words)
            for words in (item[:9], item[9:], item[:12] + ["gap"] + item[12:])
        ),
        " ".join(random_words(3, 40_000) + item) + ".",
        "\n".join(item).upper(),
        " ".join(random_words(4, 500, vocabulary=3)),
    ]
    docs = texts.with_conflicting_columns(make_documents_df(spark, corpus * 2))
    with configured(spark, {BROADCAST_BYTES: budget}):
        benchmark = _make_benchmark_df(spark, items * 2, [*range(len(items))] * 2)
        rows = find_contamination(docs, benchmark, shard_bytes=2000).collect()
    assert len(rows) == 2 * len(corpus) and texts.conflicting_columns_preserved(rows)
    for row in rows:
        words, (hit_positions, matched_ids) = words_of(
            row.text
        ), _expected_contamination(row.text, items)
        assert (row.n_words, row.n_hit, row["items"]) == (
            len(words),
            len(hit_positions),
            matched_ids,
        )
        assert [i for start, end in row.spans for i in range(start, end)] == sorted(
            hit_positions
        )
        assert words_of(row.clean_text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row.clean_text == row.text


def test_removal_leaves_no_benchmark_ngrams(spark):
    corpus = [
        "Keep. Red fox! Also this",
        "red fox",
        "blue red fox whale",
        None,
        "",
        "red",
    ]
    docs = texts.with_conflicting_columns(make_documents_df(spark, corpus))
    cleaned = remove_contamination(
        docs, _make_benchmark_df(spark, ["red fox", "blue whale"], [None, 1])
    )
    assert cleaned.columns == docs.columns and "Exchange" not in get_physical_plan(
        cleaned
    )
    expected = [(0, "Keep. Also this"), (3, None), (4, ""), (5, "red")]
    assert_rows_equal(cleaned.select("doc_id", "text"), expected)


def test_removal_rechecks_against_all_benchmark_shards(spark):
    items = [f"a{n} b{n}" for n in range(4)]
    corpus = [f"a{n} {item} b{n}" for n in range(4) for item in items] + [
        "c a0 b0 a3 b3 d"
    ]
    with configured(spark, {BROADCAST_BYTES: "100"}):
        cleaned = remove_contamination(
            make_documents_df(spark, corpus), _make_benchmark_df(spark, items)
        )
    assert_rows_equal(cleaned, [(16, "c d")])


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), _make_benchmark_df(spark, ["a"])
        ).collect()
        == []
    )
    actual = find_contamination(
        make_documents_df(spark, ["a b"]), _make_benchmark_df(spark, [])
    )
    assert_rows_equal(actual, [(0, "a b", 2, 0, [], [], "a b")])
