"""Sparse gradient updates and scoring for a hashed maximum-entropy language model.

    p(word | history) = p(class | history) p(subclass | class, history) p(word | subclass)

The first two factors are softmaxes. Each feature of the history is hashed to a row of weights, one
per outcome, and the rows are added to the outcomes' log frequencies. See Goodman, "Classes
for fast maximum entropy training" (2001), and Mikolov et al., "Strategies for training large scale
neural network language models" (2011).

A model is a dict of arrays: the lexicographic ``bounds`` between subclasses, the smoothed ``mass``
of each subclass, the ``weights``, and the update count of each weight row (``uses``).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyplane.kernels.batches import from_packed, to_packed_binary
from tallyplane.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    leading_bytes,
    mix64,
    to_ragged,
    to_struct,
)
from tallyplane.llm.kernels.words import NON_SPACE, Words, slice_batches

FAN_OUT = 16
SUBCLASSES = FAN_OUT**2
BLOCK_ROWS = 256

_START, _END = 1, 2
_MINIBATCH = 4096
# A row's learning rate is 1 / (prior + curvature * update count), like a running mean with a prior.
_PRIOR, _CURVATURE = 4.0, 0.15
_LARGEST_LOGIT = 30

Model = dict[str, np.ndarray]


class _Tokens:
    """Token ``hashes`` and prefix sort keys (``spellings``), with an end token after each text."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, NON_SPACE)
        sort_keys = leading_bytes(words.data, words.starts, words.ends).byteswap() >> 33
        self.hashes = np.insert(words.hashes, words.bounds[1:], _END)
        self.spellings = np.insert(sort_keys.astype(np.int32), words.bounds[1:], -1)
        self.counts = words.counts + 1
        self.firsts = words.bounds[:-1] + np.arange(len(texts))

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.firsts] = fill_value
        return shifted


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts per batch, with a lexicographic sort key from each token's prefix."""
    for batch in batches:
        partial_counts = []
        for batch_slice in slice_batches([batch]):
            tokens = _Tokens(batch_slice["text"])
            codes, words = pd.factorize(tokens.hashes.view(np.int64))
            sort_keys = np.empty(len(words), np.int32)
            sort_keys[codes] = tokens.spellings
            partial_counts.append((words, sort_keys, np.bincount(codes)))
        hashes, sort_keys, counts = map(
            np.concatenate, zip(*partial_counts, strict=True)
        )
        codes, words = pd.factorize(hashes)
        merged_sort_keys = np.empty(len(words), np.int32)
        merged_sort_keys[codes] = sort_keys
        merged_counts = np.bincount(codes, counts).astype(np.int64)
        yield pa.record_batch(
            {"word": words, "spelling": merged_sort_keys, "count": merged_counts}
        )


def subclass_of(bounds: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, sort_keys)


def train_partition(
    batches: Iterator[pa.RecordBatch], model: Model
) -> Iterator[pa.RecordBatch]:
    """Run minibatch SGD on a copy of the weights and yield the updates by block.

    Each update row holds a weight row's delta times its precision, then its update count delta.
    Updates can be summed across any number of tasks; see :func:`apply_updates`.
    """
    # Unlike copy(), astype() restores NumPy's built-in dtypes after pickling, as fast add.at needs.
    weights = model["weights"].astype(np.float32)
    update_counts = model["uses"].astype(np.float64)
    priors = _priors(model)
    # Adding weights two at a time, as complex numbers, halves the scattered writes.
    columns = weights.view(np.complex64).T
    for batch in slice_batches(batches):
        rows, nodes, targets = _build_softmax_inputs(model, _Tokens(batch["text"]))
        num_minibatches = len(nodes) // _MINIBATCH + 1
        for minibatch in (
            slice(start, None, num_minibatches) for start in range(num_minibatches)
        ):
            active_rows = rows[:, minibatch].astype(np.intp)
            scores, totals = _unnormalized_probabilities(
                weights, priors, active_rows, nodes[minibatch]
            )
            scores /= -totals[:, None]
            scores[np.arange(len(scores)), targets[minibatch]] += 1
            gradients = scores.view(np.complex64).T.copy().view(np.float32)
            np.add.at(update_counts, active_rows.ravel(), 1.0)
            for feature_rows in active_rows:
                learning_rates = (
                    (1 / _precision(update_counts[feature_rows]))
                    .astype(np.float32)
                    .repeat(2)
                )
                for column, gradient in zip(columns, gradients, strict=True):
                    np.add.at(
                        column,
                        feature_rows,
                        (gradient * learning_rates).view(np.complex64),
                    )

    weighted_deltas = (weights - model["weights"]) * _precision(update_counts).astype(
        np.float32
    )[:, None]
    updates = np.column_stack(
        [weighted_deltas, (update_counts - model["uses"]).astype(np.float32)]
    )
    blocks = updates.reshape(len(weights) // BLOCK_ROWS, -1)
    nonzero_idx = np.flatnonzero(blocks.any(axis=1))
    yield pa.record_batch(
        {"block": nonzero_idx, "update": to_packed_binary(blocks[nonzero_idx])}
    )


def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the updates for each block, holding at most one copy of the model in memory."""
    sums = {}
    for batch in batches:
        updates = from_packed(batch["update"], np.float32)
        for block, update in zip(batch["block"].to_pylist(), updates, strict=True):
            sums[block] = sums.get(block, 0) + update.astype(np.float64)
    if sums:
        updates = to_packed_binary(np.array(list(sums.values()), np.float32))
        yield pa.record_batch({"block": list(sums), "update": updates})


def apply_updates(model: Model, summed_updates: pa.Table) -> Model:
    """Return the model with the tasks' precision-weighted deltas applied to each weight row."""
    updates = np.zeros((len(model["uses"]), FAN_OUT + 1), np.float32)
    blocks = updates.reshape(len(updates) // BLOCK_ROWS, -1)
    for batch in filter(len, summed_updates.to_batches()):
        blocks[batch["block"].to_numpy()] = from_packed(batch["update"], np.float32)
    update_counts = model["uses"] + updates[:, -1]
    deltas = updates[:, :-1] / _precision(update_counts).astype(np.float32)[:, None]
    return model | {"weights": model["weights"] + deltas, "uses": update_counts}


def score_slice(model: dict, texts: pa.Array) -> pa.StructArray:
    """Compute partial scores for texts using the model's frequent ``words`` and their ``counts``.

    ``log_counts`` sums log10(count + 1) over the frequent words, and ``rare`` lists the others.
    The log10 probability of a text is ``log_context`` plus that sum over all its words.
    """
    tokens = _Tokens(texts)
    rows, nodes, targets = _build_softmax_inputs(model, tokens)
    priors = _priors(model)
    probs = np.empty(len(nodes))
    for start in range(0, len(nodes), _MINIBATCH):
        minibatch = slice(start, start + _MINIBATCH)
        scores, totals = _unnormalized_probabilities(
            model["weights"], priors, rows[:, minibatch], nodes[minibatch]
        )
        probs[minibatch] = scores[
            np.arange(len(scores)), targets[minibatch]
        ] / totals.astype(np.float64)
    classes, subclasses = targets.reshape(2, -1)
    context_factors = (
        probs.reshape(2, -1).prod(axis=0)
        / model["mass"][classes * FAN_OUT + subclasses]
    )

    if "index" not in model:
        model["index"] = pd.Index(model["words"])
    words = tokens.hashes.view(np.int64)
    vocab_ids = model["index"].get_indexer(words)
    is_rare = vocab_ids < 0
    row_ids = np.arange(len(texts)).repeat(tokens.counts)
    log_counts = np.log10(model["counts"][vocab_ids[~is_rare]] + 1)
    return to_struct(
        n_tokens=tokens.counts,
        log_context=np.add.reduceat(np.log10(context_factors), tokens.firsts),
        log_counts=np.bincount(row_ids[~is_rare], log_counts, len(texts)).astype(
            np.float64
        ),
        rare=to_ragged(words[is_rare], row_ids[is_rare], len(texts)),
    )


def _build_softmax_inputs(
    model: Model, tokens: _Tokens
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return weight rows, softmax nodes and targets for all class, then all subclass predictions.

    The features are the previous word, the previous bigram, the word two back (a skip-gram), and
    the classes of the previous three words, which remain informative when the words are rare.
    """
    classes, subclasses = np.divmod(
        subclass_of(model["bounds"], tokens.spellings), FAN_OUT
    )
    prev_word = tokens.previous(tokens.hashes, _START)
    skip_word = tokens.previous(prev_word, _START) * GOLDEN_RATIO_64
    lagged_classes, class_history = classes, 0
    for _ in range(3):
        lagged_classes = tokens.previous(lagged_classes, FAN_OUT)
        class_history = class_history * (FAN_OUT + 1) + lagged_classes
    features = mix64(
        np.array(
            [
                prev_word,
                prev_word + skip_word,
                skip_word,
                ~class_history.astype(np.uint64),
            ]
        )
    )

    rows = (features >> 33).astype(np.int32)
    nodes = np.concatenate([np.zeros_like(classes), classes + 1]).astype(np.int32)
    rows = (np.tile(rows, 2) + nodes) & (len(model["weights"]) - 1)
    return rows, nodes, np.concatenate([classes, subclasses])


def _priors(model: Model) -> np.ndarray:
    """Return the log priors of the classes, then of the subclasses within each class."""
    subclass_masses = model["mass"].reshape(FAN_OUT, FAN_OUT)
    masses = np.vstack([subclass_masses.sum(axis=1), subclass_masses])
    return np.log(masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)


def _unnormalized_probabilities(
    weights: np.ndarray, priors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalised outcome probabilities of each prediction, and their sum."""
    logits = priors.take(nodes, axis=0)
    for feature_rows in rows:
        logits += weights.take(feature_rows, axis=0)
    scores = np.exp(
        logits.clip(-_LARGEST_LOGIT, _LARGEST_LOGIT, out=logits), out=logits
    )
    return scores, scores @ np.ones(FAN_OUT, np.float32)


def _precision(update_counts: np.ndarray) -> np.ndarray:
    return _PRIOR + _CURVATURE * update_counts
