import random
import re

import pytest
from pyspark.sql import functions as F

from tallyplane.llm.queries import documents_without_repeats
from tallyplane.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tallyplane.settings import BROADCAST_BYTES, configured
from tallyplane.sources.outputs import overwrite_table
from tests.llm import texts
from tests.llm.texts import (
    make_documents_df,
    replace_random_words,
    random_words,
    words_of,
)
from tests.support import assert_rows_equal, read_table_rows


def _assert_repeated_windows_removed(
    rows: list, corpus: list[str | None], size: int
) -> None:
    """Assert that each row, in ID order, drops exactly the words in windows seen in earlier documents."""
    seen = set()
    for row, text in zip(sorted(rows, key=lambda row: row.doc_id), corpus, strict=True):
        words = words_of(text)
        windows = [
            hash(tuple(words[i : i + size])) for i in range(len(words) - size + 1)
        ]
        removed_positions = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(size)
        }
        seen.update(windows)
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert words_of(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row.text == text
    assert any(row.n_removed for row in rows)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    actual = documents_without_repeats(spark, sample_dir).collect()
    _assert_repeated_windows_removed(actual, [row["text"] for row in rows], 50)


@pytest.mark.parametrize(("size", "run_size"), [(50, 256), (50, 3), (7, 256)])
def test_overlapping_passages_match_brute_force(any_limits, size, run_size):
    rng = random.Random(size)
    source = random_words(0, 300)
    corpus = [replace_random_words(source, seed, 4) for seed in range(5)]
    for seed in range(1, 60):
        start = rng.randrange(250)
        passage = source[
            start : start + rng.choice([size - 1, size, size + 1, 2 * size])
        ]
        corpus.append(
            random_words(seed, seed % 9) + passage + random_words(-seed - 100, seed % 7)
        )
    corpus += [random_words(seed, 150, vocabulary=2) for seed in range(8)]
    corpus += [["la"] * length for length in (size - 1, size, 4 * size)] + [
        ["a", "b"] * size
    ] * 2
    corpus = [" ".join(words) for words in rng.sample(corpus, len(corpus))]
    actual = find_repeated_passages(
        make_documents_df(any_limits, corpus), min_words=size, run_size=run_size
    )
    _assert_repeated_windows_removed(actual.collect(), corpus, size)


def test_handles_edge_case_texts_ids_and_conflicting_columns(spark):
    passage = " ".join(random_words(1, 50))
    long_text = " ".join(random_words(2, 60_000))
    edge_case_rows = list(enumerate(texts.EDGE_CASE_TEXTS))
    input_rows = [
        (20, passage),
        (20, passage),
        (21, passage.upper()),
        (22, long_text),
        (22, "other"),
    ]
    input_rows += [(23, f"Before, {long_text}. After"), (None, f"{passage}\nÉnd.")]
    ids, corpus = zip(*edge_case_rows, *input_rows, strict=True)
    docs = texts.with_conflicting_columns(make_documents_df(spark, corpus, ids))
    cleaned = remove_repeated_passages(docs)
    rows = cleaned.collect()
    assert cleaned.columns == docs.columns and texts.conflicting_columns_preserved(rows)
    expected = [
        *edge_case_rows,
        *input_rows[:2],
        *input_rows[3:5],
        (23, "Before, After"),
        (None, "Énd."),
    ]
    assert_rows_equal([row[:2] for row in rows], expected)


def test_heavily_duplicated_row_is_spread_across_partitions(cramped):
    passage = " ".join(random_words(1, 50))
    docs = make_documents_df(
        cramped, [passage, *[f"{passage} again"] * 200], [1, *[2] * 200]
    )
    with configured(cramped, {BROADCAST_BYTES: "10000"}):
        rows = (
            remove_repeated_passages(docs)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_rows_equal([row[:2] for row in rows], [(1, passage), *[(2, "again")] * 200])
    assert len({row.task for row in rows if row.doc_id == 2}) > 1


def test_handles_empty_table_and_short_documents(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).collect() == []
    assert_rows_equal(
        find_repeated_passages(make_documents_df(spark, ["a b"])),
        [(0, "a b", 2, 0, [])],
    )


def test_text_column_is_shuffled_once(cramped, tmp_path):
    docs = overwrite_table(
        make_documents_df(cramped, [random_words(1, 900)] * 2), str(tmp_path)
    )
    result = find_repeated_passages(docs)
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"ReusedExchange \[doc#\d+, text#", plan)) == 2
    assert "hashpartitioning(cast(" not in plan
