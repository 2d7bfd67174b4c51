"""Tests for column expressions on hand-picked values. The corrupted strings are synthetic."""

import math
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyplane.functions import numbers, text, vectors
from tallyplane.functions.digests import row_digest
from tallyplane.sources.tables import create_local_dataframe
from tests.support import assert_rows_equal

NAN, INF = math.nan, math.inf


def _evaluate(spark, inputs, *functions):
    df = create_local_dataframe(spark, [(value,) for value in inputs], "text string")
    return df.select("text", *[function(F.col("text")) for function in functions])


def test_number_parsing_and_status(spark):
    invalid = [
        "$5",
        "1,200",
        "1d",
        "0x1p3",
        "1_0",
        "\t4",
        "4\n",
        "١٢",
        ".",
        "- 1",
        "1e",
        "infinit",
    ]
    expected = [
        *[(value, "missing", None) for value in (None, "", "  ")],
        *[
            (value, "ok", float(value))
            for value in (" 20 ", "-3", "+.5", "5.", "1E2", "1e-999")
        ],
        *[
            (value, "not_finite", float(value))
            for value in ("-nAn", "INF", "-Infinity", "1e999")
        ],
        *[(value, "invalid", None) for value in invalid],
    ]
    inputs = [row[0] for row in expected]
    assert_rows_equal(
        _evaluate(spark, inputs, numbers.number_status, numbers.to_number), expected
    )


def test_integer_and_boolean_parsing_is_strict(spark):
    expected = [
        ("+007", 7, None),
        ("-2147483648", -(2**31), None),
        ("1", 1, None),
        ("tRuE", None, True),
        ("FALSE", None, False),
        *[
            (value, None, None)
            for value in ("2147483648", " 5", "5.0", "t", "yes", " true", None)
        ],
    ]
    inputs = [row[0] for row in expected]
    assert_rows_equal(
        _evaluate(spark, inputs, numbers.to_integer, numbers.to_boolean), expected
    )


def test_tokenizers(spark):
    expected = [
        (" It's  café ", ["its", "", "caf"], ["its", "caf"], ["its", "caf"]),
        ("A\tb\nc", ["a\tb\nc"], ["a\tb\nc"], ["a", "b", "c"]),
        ("?!", [""], [], []),
        (None, None, None, None),
    ]
    tokenizers = (
        text.LITERAL_TOKENIZER,
        text.NON_EMPTY_TOKENIZER,
        text.WHITESPACE_TOKENIZER,
    )
    assert_rows_equal(
        _evaluate(spark, [row[0] for row in expected], *tokenizers), expected
    )


def test_split_uses_literal_separator_and_preserves_empty_items(spark):
    functions = [
        partial(function, sep="|") for function in (text.split_items, text.has_items)
    ]
    actual = _evaluate(spark, ["a||b|", " | "], *functions)
    assert_rows_equal(
        actual, [("a||b|", ["a", "", "b", ""], True), (" | ", [" ", " "], False)]
    )


def test_digests_match_only_for_equal_rows(spark):
    distinct_rows = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", NAN),
        ("", "a", None),
    ]
    duplicate_rows = [("a", None, -0.0), ("", "a", NAN)]
    df = create_local_dataframe(
        spark, distinct_rows + duplicate_rows, "x string, y string, z double"
    )
    assert df.select(row_digest("x", "y", "z")).distinct().count() == len(distinct_rows)


@pytest.mark.parametrize("size", [None, 4])
def test_dot_product_norm_and_cosine_distance(spark, size):
    pairs = [
        ([3, 4, 5, 6], [4, 3, 2, 1]),
        ([0] * 4, [0] * 4),
        ([1, 2, 2, 0], [3, 6, 6, 0]),
    ]
    actual = create_local_dataframe(
        spark, [*pairs, (None, [1] * 4)], "a array<int>, b array<float>"
    ).select(
        vectors.vector_dot("a", "b", size),
        vectors.vector_norm("a"),
        vectors.cosine_distance("a", "b", size),
    )
    expected_first_row = (40.0, math.sqrt(86), 1 - 40 / math.sqrt(86 * 30))
    assert_rows_equal(
        actual,
        [expected_first_row, (0.0, 0.0, 1.0), (27.0, 3.0, 0.0), (None, None, None)],
    )


@pytest.mark.parametrize("other", ["b", [1.0, 2.0, 3.0], [1.0] * 40])
def test_dot_product_rejects_unequal_lengths(spark, other):
    df = create_local_dataframe(
        spark, [([1, 2], [1, 2, 3])], "a array<double>, b array<double>"
    )
    with pytest.raises(PySparkException, match="vectors of unequal length: 2 and"):
        df.select(vectors.vector_dot("a", other)).collect()


def test_is_valid_vector(spark):
    invalid_vectors = [
        None,
        [],
        [1],
        [1, 2, 3],
        [1, None],
        [NAN, 1],
        [1, INF],
        [-INF, 1],
        [None, None],
    ]
    df = create_local_dataframe(
        spark,
        [(vector,) for vector in [*invalid_vectors, [0, -1e308]]],
        "v array<double>",
    )
    assert_rows_equal(df.filter(vectors.is_valid_vector("v", 2)), [([0.0, -1e308],)])
    assert df.filter(~vectors.is_valid_vector("v", 2)).count() == len(invalid_vectors)


def test_hash_agreement_is_fraction_of_matching_hashes(spark):
    pairs = [([1, 1, -1], [1, -1, 1]), ([0, 1], [0, 1]), ([0], [1]), (None, [1])]
    df = create_local_dataframe(spark, pairs, "a array<int>, b array<int>")
    actual = df.select(vectors.hash_agreement("a", "b"))
    assert_rows_equal(actual, [(1 / 3,), (1.0,), (0.0,), (None,)])


def test_hash_agreement_treats_nulls_as_mismatches_and_rejects_unequal_lengths(spark):
    df = create_local_dataframe(spark, [([1, None], [1])], "a array<int>, b array<int>")
    assert_rows_equal(df.select(vectors.hash_agreement("a", "a")), [(0.5,)])
    with pytest.raises(Exception, match="unequal length: 1 and 2"):
        df.select(vectors.hash_agreement("b", "a")).collect()
