"""Score document quality with an interpretable additive model.

The log-odds of good quality are a sum of lookup tables: one per text signal, plus a few pairwise
interactions. The tables are trained by boosting shallow trees, cycling through the signals.
"""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.kernels.batches import to_lists
from tallyplane.llm.kernels.additive import Term, fit_additive, probabilities
from tallyplane.llm.kernels.text_signals import SIGNALS, compute_text_signals
from tallyplane.llm.rows import column, apply_text_kernel, text_or_empty
from tallyplane.workspace import measure


@dataclass(frozen=True)
class QualityModel:
    intercept: float
    terms: list[Term]

    def score(
        self, docs: DataFrame, text_col: str = "text", output_col: str = "score"
    ) -> DataFrame:
        """Add the predicted probability of label 1, computed only from the full text.

        Every row is scored. Null is treated as empty text, and identical texts get the same score.
        """
        intercept, terms = self.intercept, self.terms

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                probabilities(intercept, terms, compute_text_signals(texts))
            )

        return docs.withColumn(
            output_col,
            apply_text_kernel(score_batch, "double", text_or_empty(text_col)),
        )

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Return the rows that score at least ``min_score``, with their columns unchanged."""
        packed = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
        return self.score(packed).filter(F.col("score") >= min_score).select("row.*")

    def to_json(self) -> str:
        """Serialize the model to JSON, including each term's signals, bin edges and log-odds."""
        terms = [
            {
                "signals": [SIGNALS[feature] for feature in term.features],
                "edges": [edges.tolist() for edges in term.edges],
                "log_odds": term.table.tolist(),
            }
            for term in self.terms
        ]
        return json.dumps({"intercept": self.intercept, "terms": terms})

    @classmethod
    def from_json(cls, text: str) -> "QualityModel":
        payload = json.loads(text)
        terms = [
            Term(
                tuple(map(SIGNALS.index, term["signals"])),
                tuple(map(np.array, term["edges"])),
                np.array(term["log_odds"]),
            )
            for term in payload["terms"]
        ]
        return cls(payload["intercept"], terms)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_training_rows: int = 100_000,
    cycles: int = 40,
    learning_rate: float = 0.03,
    n_interactions: int = 8,
) -> QualityModel:
    """Train a quality model on the documents whose id is labeled 0 or 1 in ``labels``.

    The model is fitted on a deterministic random sample of at most ``max_training_rows`` documents.
    Only their ids are broadcast, and only their signals are collected to the driver.

    Null ids and other label values are ignored. Each document counts once, even if it or its label
    is duplicated, and conflicting labels are averaged. With no labels, every text scores 0.5.
    """
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    raw_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("y")
    )
    mean_labels = (
        raw_labels.filter("y IN (0, 1)").groupBy("id").agg(F.avg("y").alias("y"))
    )
    sampled = _sample(
        mean_labels.join(texts.select("id"), "id", "left_semi"), max_training_rows
    )

    signals = apply_text_kernel(
        lambda batch: to_lists(compute_text_signals(batch)),
        "array<float>",
        F.col("text"),
    )
    examples = texts.join(F.broadcast(sampled), "id").select(
        "id", "y", signals.alias("signals")
    )
    table = _sample(examples.distinct(), max_training_rows).toArrow()
    if not len(table):
        return QualityModel(0.0, [])
    features = (
        table["signals"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return QualityModel(
        *fit_additive(
            features, table["y"].to_numpy(), cycles, learning_rate, n_interactions
        )
    )


def _sample(df: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` rows with the smallest hashes, prefiltering to keep each task's sort small."""
    measured = measure(df)
    uniform = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    return (
        measured.frame.filter(uniform * measured.rows <= 2 * size + 100)
        .orderBy(uniform)
        .limit(size)
    )
