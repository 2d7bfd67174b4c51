"""ProbMinHash signatures and the probability Jaccard similarity of weighted shingles.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020), and Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of
probability distributions" (2018).
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyplane.kernels.batches import concat_ranges, to_lists, rebatch_by_group
from tallyplane.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    hash_windows,
    is_run_start,
    mix64,
    offsets_to_group_ids,
)
from tallyplane.llm.kernels.words import (
    ALPHANUMERIC,
    Words,
    slice_batches,
    slice_bounds,
)

_HASH_BITS = 51
_PRODUCT_COLUMNS = 2048
_PRODUCT_ERROR = 1e-3
_ROUNDING_ERROR = 1e-12

Bag = tuple[np.ndarray, np.ndarray]


def compute_weighted_shingles(
    texts: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles of each text in a slice, their counts and row offsets.

    A text with fewer than ``length`` words forms a single shingle; a text without words has none.
    """
    words = Words(texts, ALPHANUMERIC)
    row_ids = np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + length * len(texts), np.uint64)
    padded[np.arange(len(words.hashes)) + length * words.owners] = words.hashes
    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    hashes = hash_windows(padded, length)[
        concat_ranges(words.bounds[:-1] + length * row_ids, counts)
    ]

    # Put the row index in the high bits so that a single sort orders the shingles of every text.
    prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS
    keys = prefixes[:-1].repeat(counts) | hashes >> (64 - _HASH_BITS)
    keys, weights = np.unique(keys, return_counts=True)
    return keys & (2**_HASH_BITS - 1), weights, np.searchsorted(keys, prefixes)


def compute_signatures(
    shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute each text's signature: the earliest-arriving shingle in each of ``size`` slots.

    Each shingle seeds a Poisson process with its weight as the rate, and arrivals are assigned to
    random slots. A process stops once its time exceeds every slot minimum of its text, since it can
    no longer update one. Two texts collide in a slot with their probability Jaccard similarity.
    """
    min_arrivals = np.full((len(offsets) - 1, size), np.inf)
    signatures = np.zeros(min_arrivals.size, np.uint64)
    row_ids = offsets_to_group_ids(offsets)
    seeds = mix64(shingles)
    last_arrivals = np.zeros(len(shingles))
    total_draws = 0
    while len(seeds):
        num_draws = max(1, total_draws // 2)
        counters = (
            np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )
        random_bits = mix64(seeds + counters[:, None])
        uniform = ((random_bits >> 24).astype(np.int64) + 0.5) * 2.0**-40
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / weights
        slots = row_ids * size + (
            (random_bits & (2**24 - 1)).astype(np.int64) * size >> 24
        )
        np.minimum.at(min_arrivals.ravel(), slots.ravel(), arrivals.ravel())
        is_min = arrivals == min_arrivals.ravel()[slots]
        signatures[slots[is_min]] = np.broadcast_to(seeds, is_min.shape)[is_min]

        total_draws += num_draws
        active = np.flatnonzero(arrivals[-1] < min_arrivals.max(axis=1)[row_ids])
        row_ids = row_ids[active]
        seeds = seeds[active]
        weights = weights[active]
        last_arrivals = arrivals[-1, active]
    return signatures.reshape(min_arrivals.shape)


def band_keys(texts: pa.Array, length: int, bands: int, band_size: int) -> pa.Array:
    """Return one LSH bucket key per band of each text's signature; null for texts without words."""
    shingles, weights, offsets = compute_weighted_shingles(texts, length)
    signatures = compute_signatures(shingles, weights, offsets, bands * band_size)
    slot_hashes = mix64(
        signatures + np.arange(bands * band_size, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    keys = slot_hashes.reshape(len(texts), bands, band_size).sum(axis=2)
    return to_lists(keys.view(np.int64), absent=np.diff(offsets) == 0)


def with_mates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop singleton buckets from rows sorted by ``bucket``, except at batch boundaries."""
    for batch in batches:
        is_bucket_start = is_run_start(batch["bucket"].to_numpy())
        is_singleton = is_bucket_start & np.roll(is_bucket_start, -1)
        is_singleton[[0, -1]] = False
        yield batch.filter(~is_singleton)


def probability_jaccard(first: Bag, second: Bag) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(x[j]/x[i], y[j]/y[i])."""
    _, first_idx, second_idx = np.intersect1d(
        first[0], second[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(first[1][first_idx] / second[1][second_idx])
    x = first[1][first_idx][order]
    y = second[1][second_idx][order]
    # Sorted by weight ratio, the maximum comes from the second text up to i, then from the first.
    first_sums = first[1].sum() - np.cumsum(x)
    second_sums = second[1].sum() - y.sum() + np.cumsum(y)
    return float((1 / (first_sums / x + second_sums / y)).sum())


def tile_links(
    batches: Iterator[pa.RecordBatch], length: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Link each document to the first in its connected component of the tile's similarity graph.

    Rows must be sorted by ``tile`` and ``doc``. A tile yields fewer edges than it has rows,
    regardless of how many of its pairs are similar.
    """
    for batch, tile_ids in rebatch_by_group(batches, ["tile"]):
        bags = shingle_bags(batch["text"], length)
        roots = np.concatenate(
            [
                start
                + _cluster_bags([next(bags) for _ in range(start, end)], threshold)
                for start, end in pairwise(counts_to_offsets(np.bincount(tile_ids)))
            ]
        )
        non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
        docs = batch["doc"]
        yield pa.record_batch(
            {"node": docs.take(non_root_idx), "parent": docs.take(roots[non_root_idx])}
        )


def shingle_bags(texts: pa.Array, length: int) -> Iterator[Bag]:
    """Yield each text's sorted, distinct shingles and their counts."""
    for slice_start, slice_end in slice_bounds(texts):
        shingles, weights, offsets = compute_weighted_shingles(
            texts[slice_start:slice_end], length
        )
        for start, end in pairwise(offsets):
            yield shingles[start:end], weights[start:end]


def _cluster_bags(bags: list[Bag], threshold: float) -> np.ndarray:
    """Return the lowest index in each bag's cluster, skipping pairs already in the same cluster."""
    is_candidate = _similarity_upper_bounds(bags) >= threshold - _PRODUCT_ERROR
    roots = np.arange(len(bags))
    for i in range(1, len(bags)):
        candidates = np.flatnonzero(is_candidate[i, :i])
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            if probability_jaccard(bags[j], bags[i]) >= threshold - _ROUNDING_ERROR:
                min_root, max_root = sorted((roots[j], roots[i]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    return roots


def _similarity_upper_bounds(bags: list[Bag]) -> np.ndarray:
    """Return an upper bound on each pairwise similarity, exact when no shingle repeats in a text.

    If the shared shingles account for fractions a and b of two texts' weights, their similarity is
    at most ab / (a + b - ab). The fractions are a matrix product over shingles in multiple texts.
    """
    row_ids = np.arange(len(bags)).repeat([len(shingles) for shingles, _ in bags])
    weight_fractions = np.concatenate([weights / weights.sum() for _, weights in bags])
    shingles = np.concatenate([shingles for shingles, _ in bags])
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    entries = order[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1

    overlap = np.zeros((len(bags), len(bags)), np.float32)
    for start, end in pairwise(
        counts_to_offsets(np.bincount(columns // _PRODUCT_COLUMNS))
    ):
        block = np.zeros((len(bags), columns[end - 1] - columns[start] + 1), np.float32)
        block_entries = entries[start:end]
        block[row_ids[block_entries], columns[start:end] - columns[start]] = (
            weight_fractions[block_entries]
        )
        overlap += block @ np.sign(block).T
    product = overlap * overlap.T
    return product / np.maximum(
        overlap + overlap.T - product, np.finfo(np.float32).tiny
    )
