"""Vectorized word splitting for batches of texts, without materializing Python strings."""

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyplane.kernels.batches import concat_ranges
from tallyplane.llm.kernels.arrays import (
    hash_ranges,
    is_run_start,
    offsets_to_group_ids,
)

# Lookup tables of word bytes: all but ASCII whitespace, or only letters, digits and non-ASCII.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

SLICE_BYTES = 2**20
_ROW_BYTES = 256


def slice_bounds(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows into ranges of about ``size`` bytes of text. Longer texts are never split."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(_ROW_BYTES)
    starts = np.flatnonzero(is_run_start((np.cumsum(row_sizes) - row_sizes) // size))
    return pairwise([*starts.tolist(), len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound memory usage."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"]):
            yield batch[start:end]


def map_slices(
    func: Callable[..., pa.Array],
    texts: pa.Array,
    *other_cols: pa.Array,
    size: int = SLICE_BYTES
) -> pa.Array:
    """Apply ``func`` to each slice of the texts and other columns, returning one value per row."""
    return pa.concat_arrays(
        [
            func(*(column[start:end] for column in (texts, *other_cols)))
            for start, end in slice_bounds(texts, size)
        ]
    )


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts as newline-terminated UTF-8 and return the bytes and the text offsets."""
    lines = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
    )
    offsets = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1).astype(
        np.int64
    )
    return lines.buffers()[2][: offsets[-1]].to_pybytes(), offsets


class Words:
    """The words in a batch of texts, in order and with ASCII letters lowercased.

    Word ``i`` is ``data[starts[i]:ends[i]]``, belongs to row ``owners[i]`` and has the hash
    ``hashes[i]``. Row ``r`` has ``counts[r]`` words starting at word index ``bounds[r]``, and its
    bytes start at ``offsets[r]``.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        self.original, self.offsets = concat_text_bytes(texts)
        self.data = self.original.lower()
        in_word = np.frombuffer(self.data.translate(alphabet), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.hashes = hash_ranges(self.data, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owners = offsets_to_group_ids(self.bounds)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word n-gram that lies within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))
