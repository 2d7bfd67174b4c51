"""Merge overlapping word spans and remove them from their texts."""

import numpy as np
import pyarrow as pa

from tallyplane.llm.kernels.arrays import (
    from_ragged,
    is_run_start,
    to_ragged,
    to_struct,
)
from tallyplane.llm.kernels.words import Words

SPANS_TYPE = "array<struct<start: int, end: int>>"
CUT_FIELDS = f"n_words long, n_removed long, spans {SPANS_TYPE}, remainder string"


def read_spans(words: Words, spans: pa.Array) -> np.ndarray:
    """Convert a column of span lists to two rows, start and end word indices across all texts."""
    values, row_ids = from_ragged(spans)
    return (
        np.array([field.to_numpy() for field in values.flatten()])
        + words.bounds[row_ids]
    )


def cut_spans(words: Words, *spans: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
    """Remove spans and return the ``CUT_FIELDS`` columns; ``remainder`` is null without a span.

    The separators after a span's last word are removed too. The separator before its first word
    is kept, so the words on either side are never concatenated.
    """
    starts, ends = _merge_spans(words, *np.concatenate(spans, axis=1))
    row_ids = words.owners[starts]
    num_rows = len(words.counts)
    text_ends = words.offsets[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[row_ids]
    )

    remainders = [None] * num_rows
    row_starts = np.flatnonzero(is_run_start(row_ids))
    for lo, hi in zip(row_starts, [*row_starts[1:], len(row_ids)], strict=False):
        row = row_ids[lo]
        segment_starts = [words.offsets[row], *byte_ends[lo:hi]]
        segment_ends = [*words.starts[starts[lo:hi]], text_ends[row]]
        segments = zip(segment_starts, segment_ends, strict=True)
        remainders[row] = b"".join(words.original[start:end] for start, end in segments)

    start, end = (
        (indices - words.bounds[row_ids]).astype(np.int32) for indices in (starts, ends)
    )
    return {
        "n_words": words.counts,
        "n_removed": np.bincount(row_ids, ends - starts, num_rows).astype(np.int64),
        "spans": to_ragged(to_struct(start=start, end=end), row_ids, num_rows),
        "remainder": pa.array(remainders, pa.binary()).view(pa.string()),
    }


def _merge_spans(
    words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text into sorted, disjoint spans."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = is_run_start(words.owners[starts])
    is_new_span[1:] |= starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
