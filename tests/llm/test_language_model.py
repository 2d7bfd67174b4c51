import math
import random
import zlib
from collections import Counter

import pytest

from tallyplane.llm.language_model import LanguageModel, train_language_model
from tallyplane.llm.queries import language_model_scores
from tests.llm import texts
from tests.llm.texts import make_documents_df, random_words
from tests.support import assert_rows_equal, read_table_rows


def _tokenize(text: str | None) -> list[str | None]:
    return [*texts.tokenize_on_whitespace(text), None]


def _expected_unigram_scores(
    train_texts: list[str | None], eval_texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in _tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),
        )
        for tokens in map(_tokenize, eval_texts)
    ]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    docs = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    )
    train_texts = [
        text for doc_id, text in docs if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = sorted(language_model_scores(spark, sample_dir).collect())
    expected = _expected_unigram_scores(train_texts, [text for _, text in docs])
    for row, expected_row in zip(rows, expected, strict=True):
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected_row, rel=1e-9
        )
    assert {row.train_tokens for row in rows} == {
        sum(len(_tokenize(text)) for text in train_texts)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert len(held_out) == len(docs) - len(train_texts)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2


@pytest.mark.parametrize("distance", [1, 2])
def test_learns_bigram_and_skip_gram_dependencies(spark, distance):
    """In this synthetic language, each keyword determines the word ``distance`` positions later."""
    rng = random.Random(0)

    def generate_sentence() -> list[str]:
        keys = rng.choices(range(20), k=30)
        fillers = [f"f{rng.randrange(500)}" for _ in keys]
        pairs = zip(keys, fillers, strict=True)
        return [
            word
            for key, filler in pairs
            for word in (f"k{key}", *[filler][: distance - 1], f"v{key}")
        ]

    model = train_language_model(
        make_documents_df(spark, [generate_sentence() for _ in range(400)])
    )
    valid = generate_sentence()
    corrupted = [
        f"v{(int(word[1:]) + 1) % 20}" if word[0] == "v" else word for word in valid
    ]
    valid_row, corrupted_row = sorted(
        model.score(make_documents_df(spark, [valid, corrupted])).collect()
    )
    assert valid_row.score > corrupted_row.score + 30 * 0.8


def test_text_probabilities_sum_to_nearly_one(spark):
    corpus = ["", "a", "b", "a b", "b a"]
    model = train_language_model(make_documents_df(spark, corpus * 4000))
    scored = model.score(
        make_documents_df(spark, [*corpus, "a a", "b b", "a b a", "c"])
    ).collect()
    assert 0.9 < sum(10**row.score for row in scored) <= 1


def test_handles_edge_case_texts_and_words_outside_broadcast_vocabulary(cramped):
    corpus = [
        *texts.EDGE_CASE_TEXTS,
        *(" ".join(random_words(n, 300, vocabulary=2000)) for n in range(30)),
    ]
    train_texts = corpus[::2] * 2 + ["la " * 100_000]
    model = train_language_model(
        make_documents_df(cramped, train_texts), hash_bits=10, frequent_words=10
    )
    docs = texts.with_conflicting_columns(
        make_documents_df(cramped, corpus, [None] * len(corpus))
    )
    rows = model.score(docs).collect()
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in rows]
    assert_rows_equal(actual, _expected_unigram_scores(train_texts, corpus))
    assert all(
        -math.inf < row.score < 0 for row in rows
    ) and texts.conflicting_columns_preserved(rows)


def test_empty_tables(spark):
    model = train_language_model(make_documents_df(spark, []), hash_bits=8)
    assert model.score(make_documents_df(spark, [])).collect() == []
    (row,) = model.score(make_documents_df(spark, ["a b"]).select("text")).collect()
    assert row[:3] == (3, 0, 0.0) and row.score == pytest.approx(
        3 * math.log10(1 / 256)
    )


def test_distributed_training_retains_most_of_single_partition_gain(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    train_docs = docs.filter("doc_id % 5 > 0")
    held_out = docs.filter("doc_id % 5 = 0")

    def compute_gain(num_partitions: int) -> float:
        model = train_language_model(
            train_docs.repartition(num_partitions, "doc_id"), hash_bits=10
        )
        return model.score(held_out).selectExpr("sum(score - base_score)").first()[0]

    assert compute_gain(6) > 0.9 * compute_gain(1) > 0


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark, [random_words(seed, 200, vocabulary=300) for seed in range(10)]
    )
    model = train_language_model(docs, hash_bits=10, steps=1, frequent_words=50)
    model.save(str(tmp_path))
    assert_rows_equal(
        LanguageModel.load(spark, str(tmp_path)).score(docs),
        model.score(docs).collect(),
    )
