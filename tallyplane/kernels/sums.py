"""Compute and merge per-batch partial aggregates for model fitting.

Dense batches have the columns ``features`` and ``label``. In sparse batches ``features`` is a
struct of ``indices`` and ``values``.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from tallyplane.kernels.batches import to_lists, to_matrix
from tallyplane.kernels.sparse import entries
from tallyplane.kernels.summary import Summary

_STRIPE_CELLS = 2**10
_STRIPE_ROWS = 16


def sum_partition(
    batches: Iterator[pa.RecordBatch],
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's per-batch aggregates and emit the total as stripes keyed by start offset."""
    total = sum(aggregate_batch(batch).ravel() for batch in batches)
    if isinstance(total, np.ndarray):
        starts = np.arange(0, len(total), _STRIPE_CELLS)
        stripes = pa.ListArray.from_arrays(
            np.append(starts, len(total)).astype(np.int32), total
        )
        yield pa.record_batch({"start": starts, "cells": stripes})


def stripe_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the partial sums that different tasks emitted for one stripe."""
    total = 0.0
    for batch in batches:
        start = batch["start"][:1]
        total = total + to_matrix(batch["cells"]).sum(axis=0)
    yield pa.record_batch({"start": start, "cells": to_lists(total[None, :])})


def summary_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit a partition's summary per ``group``, splitting the scatter matrix into row stripes."""
    summaries: dict[int, Summary] = {}
    for batch in batches:
        values = np.column_stack(
            [to_matrix(batch["features"]), batch["label"].to_numpy()]
        )
        groups = batch["group"].to_numpy()
        for group in np.unique(groups).tolist():
            partial = Summary.of(values[groups == group])
            summaries[group] = (
                summaries[group].merge(partial) if group in summaries else partial
            )
    for group, summary in summaries.items():
        for start_row in range(0, len(summary.mean), _STRIPE_ROWS):
            scatter = summary.scatter[start_row : start_row + _STRIPE_ROWS]
            yield _stripe(group, start_row, summary.n, summary.mean, scatter)


def merge_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the per-task partial summaries of one stripe, using the ``Summary.merge`` formula."""
    n, mean, scatter = 0, 0.0, 0.0
    for partial in (row for batch in batches for row in batch.to_pylist()):
        start_row = partial["top"]
        weight = partial["n"] / (n + partial["n"])
        delta = np.frombuffer(partial["mean"]) - mean
        correction = (
            n * weight * np.outer(delta[start_row : start_row + _STRIPE_ROWS], delta)
        )
        scatter = scatter + np.frombuffer(partial["scatter"]) + correction.ravel()
        n, mean = n + partial["n"], mean + weight * delta
    yield _stripe(partial["group"], start_row, n, mean, scatter)


def from_stripes(stripes: pa.Table) -> dict[int, Summary]:
    """Reassemble each group's summary from its merged stripes."""
    summaries = {}
    sorted_rows = stripes.sort_by(
        [("group", "ascending"), ("top", "ascending")]
    ).to_pylist()
    for group, group_rows in groupby(sorted_rows, itemgetter("group")):
        parts = list(group_rows)
        mean = np.frombuffer(parts[0]["mean"])
        scatter = np.concatenate([np.frombuffer(part["scatter"]) for part in parts])
        summaries[group] = Summary(parts[0]["n"], mean, scatter.reshape(len(mean), -1))
    return summaries


def _stripe(
    group: int, start_row: int, n: int, mean: np.ndarray, scatter: np.ndarray
) -> pa.RecordBatch:
    row = {
        "group": group,
        "top": start_row,
        "n": n,
        "mean": mean.tobytes(),
        "scatter": scatter.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def dense_gradient(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    """Sum ``[features, 1] * (prediction - label)`` over a dense batch."""
    features = to_matrix(batch["features"])
    residuals = (
        features @ coefficients[:-1] + coefficients[-1] - batch["label"].to_numpy()
    )
    return np.append(residuals @ features, residuals.sum())


def sparse_gradient(batch: pa.RecordBatch, coefficients: np.ndarray) -> np.ndarray:
    """Sum ``[features, 1] * (prediction - label)`` over a sparse batch."""
    row_indices, col_indices, values = entries(batch["features"])
    dots = np.bincount(row_indices, values * coefficients[col_indices], batch.num_rows)
    residuals = dots + coefficients[-1] - batch["label"].to_numpy()
    weight_gradient = np.bincount(
        col_indices, values * residuals[row_indices], len(coefficients) - 1
    )
    return np.append(weight_gradient, residuals.sum())


def sparse_totals(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """Return the sums of ``x``, ``x^2`` and ``x * label`` for each column ``x`` of ``[features, 1]``."""
    row_indices, col_indices, values = entries(batch["features"])
    labels = batch["label"].to_numpy()
    sums = [
        np.bincount(col_indices, values * factor, width)
        for factor in (1, values, labels[row_indices])
    ]
    return np.column_stack([np.array(sums), [len(labels), len(labels), labels.sum()]])
