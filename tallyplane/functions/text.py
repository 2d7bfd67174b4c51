"""Tokenize free text and split delimited lists."""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches everything except ASCII letters, digits and whitespace. Java compiles an enumerated
# character class to a single bit test, about five times as fast as the equivalent ranges.
_DISALLOWED_CHARS_PATTERN = (
    f"[^{string.ascii_letters}{string.digits}{string.whitespace}]"
)


def normalize_text(text: Column | str) -> Column:
    """Keep only ASCII letters, digits and whitespace, then lowercase and trim spaces."""
    return F.trim(F.lower(F.regexp_replace(text, _DISALLOWED_CHARS_PATTERN, "")))


@dataclass(frozen=True)
class Tokenizer:
    """Normalize text and split it into an array of tokens. Null input returns null.

    ``separator`` is a regular expression. Consecutive separators and empty text produce empty
    tokens unless ``drop_empty`` is set.
    """

    separator: str = " "
    drop_empty: bool = False

    def __call__(self, text: Column | str) -> Column:
        tokens = F.split(normalize_text(text), self.separator)
        return F.array_remove(tokens, "") if self.drop_empty else tokens


LITERAL_TOKENIZER = Tokenizer()
NON_EMPTY_TOKENIZER = Tokenizer(drop_empty=True)
WHITESPACE_TOKENIZER = Tokenizer(separator=r"\s", drop_empty=True)


def split_items(text: Column | str, sep: str) -> Column:
    """Split on the literal ``sep``, keeping empty items, including trailing ones."""
    return F.split(text, re.escape(sep))


def has_items(text: Column | str, sep: str) -> Column:
    """Check whether a delimited list has a non-blank item. Null input returns null."""
    return F.trim(F.replace(text, F.lit(sep))) != ""


def is_non_empty(text: Column | str) -> Column:
    """Check whether the text is non-empty (spaces count). As a filter, this also drops nulls."""
    return (F.col(text) if isinstance(text, str) else text) != ""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"
