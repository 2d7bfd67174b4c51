import re

import pytest
from pyspark.sql import functions as F

from tallyplane.llm import fingerprints
from tallyplane.llm.fingerprints import scaled_sketch, with_fingerprints
from tests.llm import texts
from tests.llm.texts import make_documents_df, random_words
from tests.support import get_physical_plan


def _compute_sketches(spark, scale: int = 8, **words_by_column: list[str]):
    return spark.range(1).select(
        *(
            scaled_sketch(F.lit(" ".join(words)), scale).alias(name)
            for name, words in words_by_column.items()
        )
    )


def test_estimates_are_exact_at_scale_one(spark):
    a = random_words(1, 400, vocabulary=3)
    b = random_words(2, 90, vocabulary=3)
    x, y = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (a, b)
    )
    estimates = _compute_sketches(spark, 1, a=a, b=b).select(
        F.size("a"),
        fingerprints.containment("a", "b"),
        fingerprints.jaccard_similarity("a", "b"),
    )
    assert estimates.first() == pytest.approx(
        (len(x), len(x & y) / len(x), len(x & y) / len(x | y))
    )


def test_containment_detects_excerpt_of_long_document(spark):
    book = random_words(1, 200_000)
    sketches = _compute_sketches(
        spark, book=book, note=book[5000:6000] + random_words(2, 1000)
    )
    sketch_size, containment, jaccard = sketches.select(
        F.size("book"),
        fingerprints.containment("note", "book"),
        fingerprints.jaccard_similarity("note", "book"),
    ).first()
    assert sketch_size == pytest.approx(25_000, rel=0.03)
    assert containment == pytest.approx(0.5, abs=0.1) and jaccard < 0.01


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    words = random_words(1, 2000)
    merged, full_sketch, downsampled = (
        _compute_sketches(spark, whole=words, first=words[:1004], second=words[1000:])
        .select(
            fingerprints.merge_sketches("first", "second"),
            "whole",
            fingerprints.downsample_sketch("whole", 50),
        )
        .first()
    )
    assert (
        merged == full_sketch
        and downsampled == _compute_sketches(spark, 50, whole=words).first().whole
    )


def test_handles_edge_case_texts_and_conflicting_columns(spark):
    text = " ".join(random_words(1, 100))
    corpus = [*texts.EDGE_CASE_TEXTS, text, text.upper().replace(" ", " \n")]
    fingerprinted = with_fingerprints(
        texts.with_conflicting_columns(make_documents_df(spark, corpus)), scale=1
    )
    rows = fingerprinted.withColumn(
        "own", fingerprints.containment("sketch", "sketch")
    ).collect()
    assert [(row.fingerprint, row.own) for row in rows[:4]] == [("", None)] * 4
    assert all(
        len(row.fingerprint) == 16 * len(row.sketch) and row.own == 1
        for row in rows[4:]
    )
    assert rows[-1].fingerprint == rows[
        -2
    ].fingerprint and texts.conflicting_columns_preserved(rows)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", get_physical_plan(fingerprinted)
    )
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []
