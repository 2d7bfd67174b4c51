"""A word-level FM-index over one corpus shard, used to search for benchmark phrases.

See Ferragina and Manzini, "Opportunistic data structures with applications" (2000), and for the
level-wise layout of the wavelet tree Claude, Navarro and Ordonez, "The wavelet matrix" (2015).
"""

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyplane.kernels.batches import concat_ranges
from tallyplane.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    from_ragged,
    is_run_start,
    mix64,
    to_ragged,
    to_struct,
)
from tallyplane.llm.kernels.spans import cut_spans, read_spans
from tallyplane.llm.kernels.words import ALPHANUMERIC, Words

_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = 0, 1, 2
_SAMPLE_EVERY = 16


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._lanes = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = counts_to_offsets(np.bitwise_count(self._lanes).astype(np.int64))
        self.zeros = len(bits) - self._before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._lanes[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ) == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._lanes[positions >> 6] & mask
        )

    def descend(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet level, where zeros are ordered before ones."""
        ones = self.rank(positions)
        return np.where(is_set, self.zeros + ones, positions - ones)


class FMIndex:
    """Counts and locates phrases in a symbol sequence terminated by a unique 0 sentinel.

    The wavelet tree over the Burrows-Wheeler transform branches on the lowest bit first. Its
    leaves are therefore sorted by symbol, and descending from row i with symbol c ends at the
    number of smaller symbols plus the rank of c before i: one step of backward search.
    """

    def __init__(self, symbols: np.ndarray):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % _SAMPLE_EVERY == 0
        self._rows = len(symbols)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._levels = []
        level = symbols.astype(np.int32)[suffixes - 1]
        for bit in range(int(symbols.max()).bit_length()):
            is_set = level & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            level = np.concatenate([level.compress(~is_set), level.compress(is_set)])

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and the match count for each phrase in ``symbols``."""
        rows = np.array([np.zeros_like(ends), np.full_like(ends, self._rows)])
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero((lengths > step) & (rows[0] < rows[1]))
            query_symbols = symbols[ends[active] - 1 - step]
            interval = rows[:, active]
            for bit, level in enumerate(self._levels):
                interval = level.descend(interval, query_symbols & (1 << bit) != 0)
            rows[:, active] = interval
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's suffix position by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_EVERY):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = rows[~is_sampled]
            pending = pending[~is_sampled]
            if not len(rows):
                break
            for level in self._levels:
                rows = level.descend(rows, level.get(rows))
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Sort all suffixes by prefix doubling. Each pass sorts only those that are still tied."""
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = symbols.astype(np.int64)
    radix, step = max(size, ranks.max() + 1), 1
    while len(tied):
        tied_suffixes = suffixes[tied]
        keys = (
            ranks[tied_suffixes] * radix
            + ranks[np.minimum(tied_suffixes + step, size - 1)]
        )
        order = np.argsort(keys)
        suffixes[tied] = tied_suffixes = tied_suffixes[order]
        is_group_start = is_run_start(keys[order])
        ranks[tied_suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        step *= 2
    return suffixes


def build_phrase_table(
    item_ids: pa.Array, texts: pa.Array, window: int
) -> dict[str, Any]:
    """Build a table of distinct benchmark windows and the items that contain each one."""
    words = Words(texts, ALPHANUMERIC)
    counts = np.maximum(words.counts - window + 1, words.counts > 0)
    lengths = np.minimum(words.counts, window).repeat(counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    keys = np.zeros(len(starts), np.uint64)
    for step in range(window):
        active = lengths > step
        keys[active] = mix64(
            keys[active] * GOLDEN_RATIO_64 + words.hashes[starts[active] + step]
        )
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    distinct_idx = order[is_first]
    return {
        "items": item_ids,
        "words": pc.dictionary_encode(words.hashes),
        "ends": (starts + lengths)[distinct_idx],
        "lengths": lengths[distinct_idx],
        "holders": to_ragged(
            words.owners[starts[order]], np.cumsum(is_first) - 1, len(distinct_idx)
        ),
    }


def search_shard(
    phrases: dict[str, Any], texts: pa.Array, known_spans: pa.Array
) -> pa.StructArray:
    """Index the texts, then remove all phrase matches along with ``known_spans``."""
    words = Words(texts, ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.hashes)
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.bounds[1:], _END_OF_TEXT
    )
    index = FMIndex(np.append(symbols, _END_OF_SHARD))

    # A phrase with a word outside the shard's vocabulary cannot match.
    vocab_ids = pc.index_in(phrases["words"].dictionary, encoded.dictionary).fill_null(
        -1
    )
    word_ids = vocab_ids.take(phrases["words"].indices).to_numpy()
    oov_cumsum = counts_to_offsets(word_ids < 0)
    ends = phrases["ends"]
    lengths = phrases["lengths"]
    candidates = np.flatnonzero(oov_cumsum[ends] == oov_cumsum[ends - lengths])
    first_rows, counts = index.search(
        word_ids + _FIRST_WORD, ends[candidates], lengths[candidates]
    )

    phrase_ids = candidates.repeat(counts)
    positions = index.locate(concat_ranges(first_rows, counts))
    row_ids = np.searchsorted(words.bounds[1:] + np.arange(len(texts)), positions)
    starts = positions - row_ids
    spans = np.array([starts, starts + lengths[phrase_ids]])
    return to_struct(
        **cut_spans(words, spans, read_spans(words, known_spans)),
        items=_items_per_text(phrases, row_ids, phrase_ids, len(texts)),
    )


def search_and_recheck(
    phrases: dict[str, Any], texts: pa.Array, known_spans: pa.Array
) -> pa.StructArray:
    """Run :func:`search_shard` and set ``fused`` where removing spans creates a new match."""
    result = search_shard(phrases, texts, known_spans)
    rechecked = search_shard(
        phrases, result.field("remainder"), pa.nulls(len(texts), known_spans.type)
    )
    fields = dict(zip(result.type.names, result.flatten(), strict=True))
    return to_struct(**fields, fused=pc.greater(rechecked.field("n_removed"), 0))


def _items_per_text(
    phrases: dict[str, Any], row_ids: np.ndarray, phrase_ids: np.ndarray, num_rows: int
) -> pa.Array:
    row_ids, phrase_ids = np.divmod(np.unique(row_ids * 2**32 + phrase_ids), 2**32)
    item_idx, match_idx = from_ragged(phrases["holders"].take(phrase_ids))
    row_ids, item_idx = np.divmod(
        np.unique(row_ids[match_idx] * 2**32 + item_idx.to_numpy()), 2**32
    )
    return to_ragged(phrases["items"].take(item_idx), row_ids, num_rows)
