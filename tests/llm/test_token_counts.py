import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tallyplane.llm.queries import TOKENIZER, document_token_counts
from tallyplane.llm.token_counts import TokenCounter, count_tokens
from tests.llm import texts
from tests.llm.texts import make_documents_df, random_words
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

# Synthetic fragments, combined to put whitespace next to everything a tokenizer treats specially.
_TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    " ",
    "　",
    " ",
    "\x85",
]
_TEXT_FRAGMENTS += [
    "the",
    "é",
    "漢",
    "😀",
    "'s",
    "12",
    ".",
    "\x00",
    "́",
    "<s>",
    "<|endoftext|>",
]


def _reference_token_counts(name: str, corpus: list[str | None]) -> list[int]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    input_texts = [text or "" for text in corpus]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(model_file=path).encode(
                    input_texts
                ),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in input_texts
    ]


def test_sample_counts_match_reference_tokenizer(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    counts = zip(
        rows,
        _reference_token_counts(TOKENIZER, [row["text"] for row in rows]),
        strict=True,
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 4096) for row, n in counts
    ]
    assert_rows_equal(document_token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    corpus = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=length % 12)) for length in range(3000)
    ]
    corpus += [
        *texts.EDGE_CASE_TEXTS,
        " ".join(random_words(1, 30_000)),
        *["a " + "漢😀" * 200] * 3,
    ]
    docs = texts.with_conflicting_columns(
        make_documents_df(spark, corpus, [None] * len(corpus))
    )
    token_counts = TokenCounter.of(docs, name, table_size=50).count(docs)
    rows = token_counts.collect()
    assert [row.n_tokens for row in rows] == _reference_token_counts(name, corpus)
    assert texts.conflicting_columns_preserved(
        rows
    ) and "Exchange" not in get_physical_plan(token_counts)


def test_lookup_table_size_is_bounded_with_many_partitions(spark):
    docs = make_documents_df(
        spark, [random_words(seed, 300, vocabulary=100) for seed in range(80)]
    )
    counter = TokenCounter.of(docs.repartition(40), TOKENIZER, table_size=20)
    assert 10 <= np.count_nonzero(counter.shared.value["table"]) <= 20


@pytest.mark.parametrize("corpus", [[], [None], ["once"]])
def test_handles_corpus_without_frequent_words(spark, corpus):
    rows = count_tokens(make_documents_df(spark, corpus), TOKENIZER).collect()
    assert [row.n_tokens for row in rows] == _reference_token_counts(TOKENIZER, corpus)
