"""Parse numbers and booleans from raw text.

Spark's casts accept values that are invalid in an export (``1d``, hexadecimal, control characters
as padding), so the text is validated against a regex before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyplane.functions.text import quoted
from tallyplane.kernels.cosine import RANK_SCALE

_DECIMAL = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INFINITY = r"(?i)\A *[+-]?inf(?:inity)? *\z"
_NAN = r"(?i)\A *[+-]?nan *\z"
_INTEGER = r"\A[+-]?\d+\z"
_BOOLEAN = r"(?i)\A(?:true|false)\z"


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Null input returns null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_finite_number(text: Column) -> Column:
    """Check whether the text, trimmed of spaces, is a decimal number that fits in a double."""
    return text.rlike(_DECIMAL) & is_finite(text.try_cast("double"))


def to_number(text: Column) -> Column:
    """Parse the text as a double, returning null if it is invalid.

    Accepts ``nan``, ``inf`` and ``infinity`` (case-insensitive).
    """
    return F.when(
        text.rlike(_DECIMAL) | text.rlike(_INFINITY), text.try_cast("double")
    ).when(text.rlike(_NAN), math.nan)


def require_number(text: Column, col_name: Column | str) -> Column:
    """Like :func:`to_number`, but fail the job on invalid text, reporting the column and value."""
    message = F.format_string("%s is not a number: '%s'", F.lit(col_name), text)
    return F.coalesce(to_number(text), F.raise_error(message))


def number_sql(col_name: str) -> str:
    """Build the SQL equivalent of :func:`require_number`, except that blank text yields null."""
    text = quoted(col_name)
    name_literal = f"string(X'{col_name.encode().hex()}')"
    return f"""CASE
        WHEN {text} RLIKE r'{_DECIMAL}' OR {text} RLIKE r'{_INFINITY}' THEN double({text})
        WHEN {text} RLIKE r'{_NAN}' THEN double('nan')
        WHEN trim({text}) != ''
            THEN raise_error(concat({name_literal}, ' is not a number: ', chr(39), {text}, chr(39)))
    END"""


def number_status(text: Column) -> Column:
    """Classify the text as ``ok``, ``missing``, ``not_finite`` or ``invalid``."""
    return (
        F.when(is_blank(text), "missing")
        .when(is_finite_number(text), "ok")
        .when(to_number(text).isNotNull(), "not_finite")
        .otherwise("invalid")
    )


def to_integer(text: Column, kind: str = "int") -> Column:
    """Parse optionally signed ASCII digits as type ``kind``; null on invalid text or overflow."""
    return F.when(text.rlike(_INTEGER), text.try_cast(kind))


def to_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive) as a boolean; other text returns null."""
    return F.when(text.rlike(_BOOLEAN), text.try_cast("boolean"))


def rounded_sort_key(score_col: str) -> Column:
    """Return a sort key with nine-decimal precision, so summation order cannot affect rankings."""
    # Unlike round(), which goes through BigDecimal, this is two machine instructions.
    return F.rint(F.col(score_col) * RANK_SCALE)
