"""Convert between Arrow batches and NumPy arrays."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray, absent: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to a list column, with nulls where ``absent`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if absent is None else pa.array(absent)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def to_packed_binary(matrix: np.ndarray) -> pa.Array:
    """Pack matrix rows into a binary column, which Spark transfers much faster than lists."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def from_packed(rows: pa.Array, kind: type = np.float64) -> np.ndarray:
    """Unpack a non-empty column produced by :func:`to_packed_binary` into a matrix."""
    fixed_binary = rows.cast(pa.binary(len(rows[0].as_py())))
    byte_width = fixed_binary.type.byte_width
    buffer = fixed_binary.buffers()[1].slice(
        fixed_binary.offset * byte_width, len(rows) * byte_width
    )
    return np.frombuffer(buffer, kind).reshape(len(rows), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + (starts - (np.cumsum(lengths) - lengths)).repeat(
        lengths
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by non-null ``keys`` so that no group spans multiple batches.

    Yields each batch with its rows' group ids, which start at 0 in every batch.
    """
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        key_changes = [
            np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1])) for key in keys
        ]
        group_ids = np.append(0, np.cumsum(np.any(key_changes, axis=0)))
        last_group_start = np.searchsorted(group_ids, group_ids[-1])
        if last_group_start:
            yield batch.slice(0, last_group_start), group_ids[:last_group_start]
        pending_group = batch.slice(last_group_start)
    if pending_group is not None:
        yield pending_group, np.zeros(pending_group.num_rows, dtype=np.int64)
