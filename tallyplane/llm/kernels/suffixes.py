"""Kernels for a word-level sparse suffix array, with sorting delegated to Spark.

Every window of ``window`` words selects an anchor (minimizer): the ``seed``-word n-gram with the
smallest hash, leftmost on a tie. Equal windows select equal anchors at equal offsets, so only
suffixes that start at an anchor are kept. See Roberts et al., "Reducing storage requirements for
biological sequence comparison" (2004), and Grabowski and Raniszewski, "Sampling the suffix array
with minimizers" (2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyplane.kernels.batches import (
    from_packed,
    concat_ranges,
    to_packed_binary,
    rebatch_by_group,
)
from tallyplane.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_ragged,
    hash_windows,
    is_run_start,
    mix64,
    pack_by_bin,
    to_ragged,
    to_struct,
)
from tallyplane.llm.kernels.spans import cut_spans, read_spans
from tallyplane.llm.kernels.words import ALPHANUMERIC, Words, slice_batches


class _Anchors:
    """Anchors for a batch of texts: word ``positions[i]`` is selected by ``windows[i]`` consecutive
    windows, the first of which starts at word ``first_window[i]``.
    """

    def __init__(self, words: Words, window: int, seed: int):
        self.words = words
        seed_hashes = hash_windows(words.hashes, seed)
        minimizers = seed_hashes >> 32 << 32 | np.arange(
            len(seed_hashes), dtype=np.uint64
        )
        width, seeds_per_window = 1, window - seed + 1
        while width < seeds_per_window:
            step = min(width, seeds_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        starts = words.run_starts(window)
        selected = (minimizers[starts] & (2**32 - 1)).astype(np.int64)
        first_idx = np.flatnonzero(is_run_start(selected))
        self.positions = selected[first_idx]
        self.first_window = starts[first_idx]
        self.windows = np.diff(first_idx, append=len(starts))
        self.keys = seed_hashes[self.positions].view(np.int64)

    def find(self, position_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor index and row index for each position in a list column."""
        positions, rows = from_ragged(position_lists)
        return (
            np.searchsorted(
                self.positions, positions.to_numpy() + self.words.bounds[rows]
            ),
            rows,
        )

    def window_starts(self, position_lists: pa.Array) -> np.ndarray:
        """Return the first word index of every window that selects one of the given anchors."""
        anchor_idx, _ = self.find(position_lists)
        return concat_ranges(self.first_window[anchor_idx], self.windows[anchor_idx])


def select_anchors(texts: pa.Array, window: int, seed: int) -> pa.StructArray:
    """Return each text's anchors as lists of ``keys`` and word ``positions``."""
    words = Words(texts, ALPHANUMERIC)
    anchors = _Anchors(words, window, seed)
    rows = words.owners[anchors.positions]
    positions = (anchors.positions - words.bounds[rows]).astype(np.int32)
    return to_struct(
        keys=to_ragged(anchors.keys, rows, len(texts)),
        positions=to_ragged(positions, rows, len(texts)),
    )


def shared_anchors(
    batches: Iterator[pa.RecordBatch], crowd: int
) -> Iterator[pa.RecordBatch]:
    """Filter suffixes sorted by ``key`` and ``doc`` to those whose key occurs in another text.

    A key with more than ``crowd`` rows is a hot key: it is flagged ``crowded`` and always kept. The
    first and last key of a batch may continue in another, so they are flagged too, in every batch
    that contains them.
    """
    for batch in batches:
        run_ids = np.cumsum(is_run_start(batch["key"].to_numpy())) - 1
        bounds = counts_to_offsets(np.bincount(run_ids))
        ranks = _document_ranks(batch["doc"])
        is_hot = np.diff(bounds) > crowd
        is_hot[[0, -1]] = True
        is_shared = is_hot | (ranks[bounds[:-1]] != ranks[bounds[1:] - 1])
        flagged = batch.select(["doc", "position"]).append_column(
            "crowded", is_hot[run_ids]
        )
        yield flagged.filter(is_shared[run_ids])


def anchor_contexts(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor in ``shared``, with the context words that its windows cover.

    ``after`` and ``before`` are zero-padded 32-bit word hashes, ordered outward from the anchor.
    """
    offsets = np.arange(window - seed)
    for batch in slice_batches(batches):
        words = Words(batch["text"], ALPHANUMERIC)
        anchors = _Anchors(words, window, seed)
        anchor_idx, rows = anchors.find(batch["shared"])
        symbols = np.maximum(words.hashes.astype(np.uint32), 1)
        pos = anchors.positions[anchor_idx, None]
        start = anchors.first_window[anchor_idx, None]
        after = pos + seed + offsets
        before = pos - 1 - offsets
        end = start + anchors.windows[anchor_idx, None] - 1 + window
        yield pa.record_batch(
            {
                "key": anchors.keys[anchor_idx],
                "after": to_packed_binary(
                    symbols.take(after, mode="clip") * (after < end)
                ),
                "before": to_packed_binary(
                    symbols.take(before, mode="clip") * (before >= start)
                ),
                "doc": batch["doc"].take(rows),
                "position": (pos[:, 0] - words.bounds[rows]).astype(np.int32),
            }
        )


def extend_matches(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find spans that also occur in an earlier document, in suffixes sorted by ``key``, ``after``.

    Comparing adjacent suffixes extends each match to the right. All matches are then extended to
    the left one word at a time, which splits their groups and requires one fewer word on the right.
    At each step the members of a group share a full window.
    """
    for batch, keys in rebatch_by_group(batches, ["key"]):
        after, before = (
            from_packed(batch[side], np.uint32) for side in ("after", "before")
        )
        num_rows, context_len = after.shape
        ranks = _document_ranks(batch["doc"])
        right_len = np.count_nonzero(after, axis=1)
        left_len = np.count_nonzero(before, axis=1)
        lcp = np.logical_and.accumulate(after[1:] == after[:-1], axis=1).sum(axis=1)
        lcp = np.where(is_run_start(keys), -1, np.append(0, lcp))

        min_offset = np.full(num_rows, context_len)
        max_offset = np.full(num_rows, -1)
        left_hashes = np.zeros(num_rows, np.uint64)
        for offset in range(context_len + 1):
            if offset:
                left_hashes = mix64(left_hashes + before[:, offset - 1])
            candidates = np.flatnonzero(
                (left_len >= offset) & (right_len >= context_len - offset)
            )
            right_group_ids = np.cumsum(lcp < context_len - offset).astype(np.uint64)
            groups = (
                left_hashes[candidates] + right_group_ids[candidates] * GOLDEN_RATIO_64
            )
            duplicates = candidates[
                ranks[candidates] > _group_minimum(groups, ranks[candidates])
            ]
            min_offset[duplicates] = np.minimum(min_offset[duplicates], offset)
            max_offset[duplicates] = offset

        pos = batch["position"].to_numpy()
        start = (pos - max_offset).astype(np.int32)
        end = (pos - min_offset + window).astype(np.int32)
        spans = pa.record_batch(
            {"doc": batch["doc"], "span": to_struct(start=start, end=end)}
        )
        yield spans.filter(max_offset >= 0)


def crowded_windows(
    batches: Iterator[pa.RecordBatch], window: int, seed: int, bins: int
) -> Iterator[pa.RecordBatch]:
    """Bin the ``windows`` around ``crowded`` anchors, each with its earliest document per slice."""
    for batch in slice_batches(batches):
        words = Words(batch["text"], ALPHANUMERIC)
        starts = _Anchors(words, window, seed).window_starts(batch["crowded"])
        hashes = hash_windows(words.hashes, window)[starts].view(np.int64)
        rows = words.owners[starts]
        ranks = _document_ranks(batch["doc"])[rows]
        is_first = ranks == _group_minimum(hashes, ranks)
        first_docs = batch["doc"].take(rows[is_first])
        yield pack_by_bin(
            hashes[is_first] % bins, windows=hashes[is_first], docs=first_docs
        )


def first_holders(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, for each document, the windows in one bin that occur in no earlier document."""
    state, names = [], ["windows", "docs"]
    for batch in parcels:
        merged = pa.concat_batches(
            [*state, pa.record_batch({n: batch[n].flatten() for n in names})]
        )
        ranks = _document_ranks(merged["docs"])
        first_idx = np.flatnonzero(
            ranks == _group_minimum(merged["windows"].to_numpy(), ranks)
        )
        state = [merged.take(first_idx[np.argsort(ranks[first_idx])])]
    for merged in state:
        is_doc_start = is_run_start(_document_ranks(merged["docs"]))
        owned = to_ragged(
            merged["windows"], np.cumsum(is_doc_start) - 1, is_doc_start.sum()
        )
        yield pa.record_batch(
            {"doc": merged["docs"].filter(is_doc_start), "owned": owned}
        )


def cut_repeats(
    texts: pa.Array,
    spans: pa.Array,
    crowded: pa.Array,
    owned: pa.Array,
    window: int,
    seed: int,
) -> pa.StructArray:
    """Remove ``spans`` and any windows around ``crowded`` anchors that are not in ``owned``."""
    words = Words(texts, ALPHANUMERIC)
    starts = _Anchors(words, window, seed).window_starts(crowded)
    if len(starts):
        hashes, rows = from_ragged(owned)
        owned_keys = hashes.to_numpy().view(np.uint64) + rows.astype(np.uint64)
        keys = hash_windows(words.hashes, window)[starts] + words.owners[starts].astype(
            np.uint64
        )
        starts = starts[~np.isin(keys, owned_keys)]
    duplicate_spans = np.array([starts, starts + window])
    return to_struct(**cut_spans(words, read_spans(words, spans), duplicate_spans))


def _document_ranks(docs: pa.StructArray) -> np.ndarray:
    """Return the dense rank of each document, ordered by its key."""
    ids, digests = (field.to_numpy() for field in docs.flatten())
    order = np.lexsort((digests, ids))
    ranks = np.empty(len(docs), np.int64)
    ranks[order] = np.cumsum(is_run_start(ids[order]) | is_run_start(digests[order]))
    return ranks


def _group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value in its group."""
    group_ids = pa.array(groups).dictionary_encode().indices.to_numpy()
    minima = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]
