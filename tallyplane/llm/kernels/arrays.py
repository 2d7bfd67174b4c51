"""Hashing and ragged-array helpers shared by the text kernels."""

import numpy as np
import pyarrow as pa

from tallyplane.kernels.batches import concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def leading_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Read up to eight bytes from the start of each range as a little-endian integer."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return uint64_view[starts] & _BYTE_MASKS[np.minimum(ends - starts, 8)]


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, eight bytes at a time."""
    lengths = ends - starts
    hashes = mix64(
        leading_bytes(data, starts, ends)
        + (lengths + 1).astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        counts = (lengths[long_idx] - 1) // 8
        block_idx = concat_ranges(np.ones_like(counts), counts)
        blocks = leading_bytes(
            data,
            starts[long_idx].repeat(counts) + 8 * block_idx,
            ends[long_idx].repeat(counts),
        )
        block_hashes = mix64(blocks - block_idx.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] += np.add.reduceat(
            block_hashes, counts_to_offsets(counts)[:-1]
        )
    return hashes


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` values by repeatedly doubling the window width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        width += step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.arange(len(offsets) - 1).repeat(np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first value and every value that differs from the previous one."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def to_ragged(
    values: pa.Array | np.ndarray, row_ids: np.ndarray, num_rows: int
) -> pa.Array:
    """Build a list column with ``num_rows`` rows from values sorted by ``row_ids``."""
    offsets = counts_to_offsets(np.bincount(row_ids, minlength=num_rows)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, values)


def from_ragged(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list column into values and their row indices, treating null as an empty list."""
    counts = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten(), np.arange(len(lists)).repeat(counts)


def to_struct(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_by_bin(bins: np.ndarray, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Pack one row of lists per ``bin``, which Spark transfers far faster than a row per value."""
    order = np.argsort(bins, kind="stable")
    unique_bins, row_ids = np.unique(bins[order], return_inverse=True)
    lists = {
        name: to_ragged(values.take(order), row_ids, len(unique_bins))
        for name, values in columns.items()
    }
    return pa.record_batch({"bin": unique_bins.astype(np.int64), **lists})
