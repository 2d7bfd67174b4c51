"""Brute-force reference implementations for verifying the distributed models."""

import math
import re
from collections import Counter

import numpy as np


def all_finite(values) -> bool:
    return values is not None and all(
        x is not None and math.isfinite(x) for x in values
    )


def is_valid_vector(vector, size: int) -> bool:
    return all_finite(vector) and len(vector) == size


def labelled_points(
    rows: list[dict], key: str, size: int
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the ids, features and labels of the valid rows, sorted by ``key``."""
    valid_rows = [
        row
        for row in rows
        if is_valid_vector(row["features"], size) and all_finite([row["label"]])
    ]
    valid_rows.sort(key=lambda row: row[key])
    features, labels = (
        np.array([row[name] for row in valid_rows]) for name in ("features", "label")
    )
    return [row[key] for row in valid_rows], features, labels


def add_intercept_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def least_squares(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(features, labels)[0]


def gradient(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    design_matrix = add_intercept_column(features)
    return (design_matrix * (design_matrix @ weights - labels)[:, None]).mean(axis=0)


def gradient_descent(
    features, labels, steps: int, step_size: float, initial_weights=None
) -> np.ndarray:
    weights = (
        np.zeros(features.shape[1] + 1) if initial_weights is None else initial_weights
    )
    for _ in range(steps):
        weights = weights - step_size * gradient(features, labels, weights)
    return weights


def fold_masks(n: int, k: int = 5) -> list[np.ndarray]:
    return [np.arange(n) // (n // k) == fold for fold in range(k)]


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    result = 1 - left @ right.T / np.where(norms > 0, norms, 1)
    return np.where(result < 1e-12, 0.0, result)


def tokenize(text: str | None, drop_empty: bool) -> list[str]:
    if text is None:
        return []
    terms = (
        re.sub(r"[^a-zA-Z0-9\s]", "", text, flags=re.ASCII)
        .lower()
        .strip(" ")
        .split(" ")
    )
    return [term for term in terms if term or not drop_empty]


def tfidf_matrix(
    texts: list, size: int | None, drop_empty: bool
) -> tuple[list[str], np.ndarray]:
    """Return the sorted vocabulary and a TF-IDF matrix with one row per text."""
    term_counts = [Counter(tokenize(text, drop_empty)) for text in texts]
    doc_freq = Counter(term for document in term_counts for term in document)
    vocabulary = sorted(
        sorted(doc_freq, key=lambda term: (-doc_freq[term], term))[:size]
    )
    term_index = {term: index for index, term in enumerate(vocabulary)}
    matrix = np.zeros((len(texts), len(vocabulary)))
    for row, document in enumerate(term_counts):
        for term in document.keys() & term_index.keys():
            idf = math.log(len(texts) / doc_freq[term])
            matrix[row, term_index[term]] = document[term] / document.total() * idf
    return vocabulary, matrix
