"""Compute shingle document frequencies in batches and select each text's rarest shingles.

Each batch of texts (identified by ``lot``) hash-partitions its shingle counts into bins, and the
bins return the global totals. However common a shingle is, it is shuffled once per batch.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyplane.llm.kernels.arrays import pack_by_bin
from tallyplane.llm.kernels.minhash import shingle_bags


def count_shingles_by_bin(batch: pa.Table, length: int, bins: int) -> pa.Table:
    """Return a batch's distinct ``shingles`` and their document counts (``holders``) by ``bin``."""
    bags = shingle_bags(batch["text"].combine_chunks(), length)
    all_shingles = np.concatenate([shingles for shingles, _ in bags]).view(np.int64)
    shingles, doc_freqs = np.unique(all_shingles, return_counts=True)
    partial_counts = pa.table(
        pack_by_bin(shingles % bins, shingles=shingles, holders=doc_freqs)
    )
    return partial_counts.append_column(
        "lot", pa.repeat(batch["lot"][0], len(partial_counts))
    )


def recurring(parcels: pa.Table) -> pa.Table:
    """Sum a bin's partial counts and return each batch's shingles that occur in multiple texts."""
    shingles = _flatten_column(parcels, "shingles")
    counts = _flatten_column(parcels, "holders")
    batch_ids = (
        parcels["lot"]
        .to_numpy()
        .repeat(pc.list_value_length(parcels["shingles"]).to_numpy())
    )
    shingle_ids, _ = pd.factorize(shingles)
    doc_freqs = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    is_shared = doc_freqs > 1
    totals = pack_by_bin(
        batch_ids[is_shared], shingles=shingles[is_shared], holders=doc_freqs[is_shared]
    )
    return pa.table(totals).rename_columns({"bin": "lot"})


def select_rarest_shingles(
    batch: pa.Table, totals: pa.Table, length: int, min_overlap: float
) -> pa.Table:
    """Return texts with at least ``min_overlap`` of their weight ``shared`` with other texts.

    A text's ``keys`` are the shingles that could be the rarest in an overlap of that size (prefix
    filtering). Each key is emitted only for its first text per ``class`` in the batch.
    """
    shingle_index = pd.Index(_flatten_column(totals, "shingles"))
    doc_freqs = np.append(_flatten_column(totals, "holders"), 1)
    bags = shingle_bags(batch["text"].combine_chunks(), length)
    seen_keys = defaultdict(set)
    overlaps = []
    keys = []
    for label, (hashes, weights) in zip(batch["class"].to_pylist(), bags, strict=True):
        shingles = hashes.view(np.int64)
        normalized_weights = weights / weights.sum()
        counts = doc_freqs[shingle_index.get_indexer(shingles)]
        by_freq_desc = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts > 1)
        ]
        coverage = np.cumsum(normalized_weights[by_freq_desc])
        new_keys = (
            set(shingles[by_freq_desc[coverage >= min_overlap]].tolist())
            - seen_keys[label]
        )
        seen_keys[label] |= new_keys
        overlaps.append(coverage.max(initial=0))
        keys.append(list(new_keys))
    scored = batch.select(["doc", "class"]).append_column("shared", pa.array(overlaps))
    with_keys = scored.append_column("keys", pa.array(keys, pa.list_(pa.int64())))
    return with_keys.filter(np.array(overlaps) >= min_overlap)


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
