"""Language-agnostic quality signals that measure how closely a text resembles prose."""

import string

import numpy as np
import pyarrow as pa

from tallyplane.llm.kernels.arrays import (
    hash_ranges,
    hash_windows,
    is_run_start,
    offsets_to_group_ids,
)
from tallyplane.llm.kernels.words import ALPHANUMERIC, Words

_BYTE_KINDS = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "quote_share": b"\"'()-",
    "non_ascii_share": bytes(range(128, 256)),
    "symbol_share": bytes(range(128)),
}
# Each byte is assigned to the first category that contains it.
_KIND_OF_BYTE = bytes(
    next(
        category
        for category, members in enumerate(_BYTE_KINDS.values())
        if byte in members
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_HASH_BITS = 50

SIGNALS = (
    *_BYTE_KINDS,
    "words",
    "mean_word_length",
    "word_length_spread",
    "longest_word",
    "short_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "mean_line_length",
    "ended_line_share",
    "repeated_line_share",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return one row of ``SIGNALS`` per text in a slice. Ratios and means of empty input are 0."""
    words = Words(texts, ALPHANUMERIC)
    num_rows = len(texts)
    signals = (
        _byte_signals(words, num_rows)
        | _word_signals(words, num_rows)
        | _line_signals(words, num_rows)
    )
    return np.column_stack([signals[name] for name in SIGNALS]).astype(np.float32)


def _byte_signals(words: Words, num_rows: int) -> dict[str, np.ndarray]:
    num_categories = len(_BYTE_KINDS)
    sizes = np.diff(words.offsets)
    flat_idx = (np.arange(num_rows) * num_categories).repeat(sizes)
    flat_idx += np.frombuffer(words.original.translate(_KIND_OF_BYTE), np.uint8)
    counts = np.bincount(flat_idx, minlength=num_rows * num_categories).reshape(
        num_rows, num_categories
    )
    counts[:, _KIND_OF_BYTE[ord("\n")]] -= 1
    return dict(zip(_BYTE_KINDS, counts.T / np.maximum(sizes - 1, 1), strict=True))


def _word_signals(words: Words, num_rows: int) -> dict[str, np.ndarray]:
    row_ids = words.owners
    lengths = words.ends - words.starts
    mean_length = _means(row_ids, lengths, num_rows)
    repeats_previous = ~(is_run_start(words.hashes) | is_run_start(row_ids))
    term_row_ids, term_counts = _count_values_per_row(row_ids, words.hashes)

    def duplicate_ngram_ratio(n: int) -> np.ndarray:
        starts = words.run_starts(n)
        return _duplicate_ratio(
            *_count_values_per_row(
                row_ids[starts], hash_windows(words.hashes, n)[starts]
            ),
            num_rows
        )

    return {
        "words": words.counts,
        "mean_word_length": mean_length,
        "word_length_spread": _means(
            row_ids, np.abs(lengths - mean_length[row_ids]), num_rows
        ),
        "longest_word": _maxima(row_ids, lengths, num_rows),
        "short_word_share": _means(row_ids, lengths <= _SHORT_WORD_BYTES, num_rows),
        "top_word_share": _maxima(term_row_ids, term_counts, num_rows)
        / np.maximum(words.counts, 1),
        "stutter_share": _means(row_ids, repeats_previous, num_rows),
        "repeated_word_share": _duplicate_ratio(term_row_ids, term_counts, num_rows),
        "repeated_pair_share": duplicate_ngram_ratio(2),
        "repeated_phrase_share": duplicate_ngram_ratio(4),
    }


def _line_signals(words: Words, num_rows: int) -> dict[str, np.ndarray]:
    data = np.frombuffer(words.data, np.uint8)
    ends = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    starts = np.append(0, ends[:-1] + 1)
    row_ids = offsets_to_group_ids(np.searchsorted(ends, words.offsets))
    starts, ends, row_ids = (
        column[ends > starts] for column in (starts, ends, row_ids)
    )
    line_hashes = hash_ranges(words.data, starts, ends)
    return {
        "mean_line_length": _means(row_ids, ends - starts, num_rows),
        "ended_line_share": _means(
            row_ids, np.isin(data[ends - 1], list(b'.!?"')), num_rows
        ),
        "repeated_line_share": _duplicate_ratio(
            *_count_values_per_row(row_ids, line_hashes), num_rows
        ),
    }


def _count_values_per_row(
    row_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and occurrence count of each distinct (row, hash) pair."""
    keys = row_ids.astype(np.uint64) << _HASH_BITS | hashes >> (64 - _HASH_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _HASH_BITS).astype(np.int64), counts


def _duplicate_ratio(
    row_ids: np.ndarray, counts: np.ndarray, num_rows: int
) -> np.ndarray:
    return np.bincount(row_ids, counts - 1, num_rows) / np.maximum(
        np.bincount(row_ids, counts, num_rows), 1
    )


def _means(row_ids: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    return np.bincount(row_ids, values, num_rows) / np.maximum(
        np.bincount(row_ids, minlength=num_rows), 1
    )


def _maxima(row_ids: np.ndarray, values: np.ndarray, num_rows: int) -> np.ndarray:
    maxima = np.zeros(num_rows, values.dtype)
    np.maximum.at(maxima, row_ids, values)
    return maxima
