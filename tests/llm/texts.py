"""Synthetic test data and simple reference implementations for validating the operators."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.sources.tables import create_local_dataframe

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts covering tokenization and UTF-8 edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "?!",
    "a",
    "É é ß 😀 漢字",
    "a\x00b \x0bC\r\nd",
    "x" * 70_000,
]

# Column names the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "id",
        "row",
        "remainder",
        "node",
        "tile",
        "found",
        "cut",
        "number",
        "weight",
        "rows",
    ),
    *(
        "shared",
        "crowded",
        "content",
        "payload",
        "first",
        "y",
        "up",
        "_",
        "a.b",
        "with space",
    ),
)


def random_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    """Generate random words, so that texts with different seeds share no passage."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(
    words: Sequence[str], seed: int, num_replacements: int
) -> list[str]:
    positions = set(random.Random(seed).sample(range(len(words)), num_replacements))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def make_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns from strings or lists of words."""
    doc_texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    rows = zip(range(len(texts)) if ids is None else ids, doc_texts, strict=True)
    return create_local_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def conflicting_columns_preserved(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
