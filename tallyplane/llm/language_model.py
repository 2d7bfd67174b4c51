"""Score texts with a hashed maximum-entropy language model trained on the corpus.

The model uses a hierarchical softmax. The vocabulary is split alphabetically into 16 classes of
16 subclasses with roughly equal probability mass, which keeps scripts and word stems together and
isolates the most frequent words. N-gram and skip-gram features predict the class and then the
subclass. Within a subclass, word probabilities use add-one smoothing, with one extra pseudo-count
shared by all out-of-vocabulary words.

The weights have a fixed size and are broadcast. The word counts grow with the corpus and stay in a
DataFrame: only frequent words are broadcast, and the rest are looked up with a join.
"""

import io
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.llm.kernels import maxent
from tallyplane.llm.rows import column, apply_text_kernel, text_or_empty, unpack
from tallyplane.sources.tables import create_local_dataframe
from tallyplane.workspace import MeasuredTable, checkpoint, measure

_SCORE_SCHEMA = "n_tokens long, log_context double, log_counts double, rare array<long>"
_COUNT_THRESHOLDS = [2**power for power in range(40)]
_MAX_TOKENS_PER_TASK = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with its training token count (``tokens``) and vocabulary size (``distinct``)."""

    shared: Broadcast
    rare_words: DataFrame
    tokens: int
    distinct: int

    def save(self, folder: str) -> None:
        """Write the model to a new folder as two Parquet tables."""
        self.rare_words.write.parquet(f"{folder}/rare_words")
        arrays = [(name, _to_bytes(array)) for name, array in self.shared.value.items()]
        arrays.append(("totals", _to_bytes(np.array([self.tokens, self.distinct]))))
        arrays_df = create_local_dataframe(
            self.rare_words.sparkSession, arrays, "name string, array binary"
        )
        arrays_df.write.parquet(f"{folder}/arrays")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        rows = spark.read.parquet(f"{folder}/arrays").collect()
        arrays = {name: np.load(io.BytesIO(content)) for name, content in rows}
        totals = arrays.pop("totals")
        rare_words = spark.read.parquet(f"{folder}/rare_words")
        return cls(spark.sparkContext.broadcast(arrays), rare_words, *totals.tolist())

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``score`` is the log10 probability of the text, including its end-of-text token.
        ``base_score`` is the same under an add-one smoothed unigram model. ``n_known`` counts the
        tokens seen in training. A null or empty text consists of only the end-of-text token. Rows
        are scored independently, and no id column is required.
        """
        broadcast_model = self.shared
        scores = apply_text_kernel(
            lambda texts: maxent.score_slice(broadcast_model.value, texts),
            _SCORE_SCHEMA,
            text_or_empty(text_col),
        )
        passthrough = F.struct(*map(column, docs.drop(text_col).columns)).alias("row")
        row_id = F.monotonically_increasing_id().alias("number")
        scored = checkpoint(docs.select(row_id, passthrough, scores.alias("scored")))

        rare_tokens = scored.select("number", F.explode("scored.rare").alias("word"))
        rare_word_stats = (
            rare_tokens.join(self.rare_words, "word")
            .groupBy("number")
            .agg(
                F.count("*").alias("found"),
                F.sum(F.log10(F.col("count") + 1)).alias("more"),
            )
        )
        totals = scored.select("number", "row", "scored.*").withColumn(
            "rare", F.size("rare")
        )
        joined = totals.join(rare_word_stats, "number", "left")

        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts") + F.coalesce("more", F.lit(0.0))
        output_cols = {
            "n_tokens": n_tokens,
            "n_known": n_tokens - F.col("rare") + F.coalesce("found", F.lit(0)),
            "base_score": log_counts
            - n_tokens * math.log10(self.tokens + self.distinct + 1),
            "score": log_counts + F.col("log_context"),
        }
        return unpack(joined, output_cols)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    hash_bits: int = 18,
    steps: int = 3,
    frequent_words: int = 2**19,
) -> LanguageModel:
    """Build the vocabulary, then train the feature weights for one epoch.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Null and empty texts yield only that token, and duplicate rows are each counted. Empty input
    produces an empty vocabulary.

    The epoch is split into ``steps`` shards. For each shard, every task runs SGD starting from the
    current ``2 ** hash_bits`` weight rows, and the tasks' updates are summed in a shuffle.
    The weights therefore vary slightly with the partitioning; the counts do not. At most
    ``frequent_words`` counts are broadcast.
    """
    if not 8 <= hash_bits <= 24 or steps < 1:
        raise ValueError("hash_bits must be between 8 and 24, and steps at least 1")
    texts = docs.select(text_or_empty(text_col).alias("text"))
    vocabulary = _build_vocabulary(texts)
    n_tokens = vocabulary.totals["tokens"] or 0
    valid_thresholds = (
        n for n in _COUNT_THRESHOLDS if vocabulary.totals[f"from_{n}"] <= frequent_words
    )
    is_frequent = F.col("count") >= next(valid_thresholds, n_tokens + 1)
    frequent_vocab = vocabulary.frame.filter(is_frequent).toArrow()

    model = _init_model(vocabulary.frame, frequent_vocab, 2**hash_bits)
    for step in range(steps):
        shard = texts.filter(F.pmod(F.xxhash64("text"), steps) == step)
        model = _train_step(model, shard, n_tokens // steps)
    counts = {
        "words": frequent_vocab["word"].to_numpy(),
        "counts": frequent_vocab["count"].to_numpy(),
    }
    return LanguageModel(
        docs.sparkSession.sparkContext.broadcast(model | counts),
        vocabulary.frame.filter(~is_frequent).select("word", "count"),
        n_tokens,
        vocabulary.rows,
    )


def _to_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _build_vocabulary(texts: DataFrame) -> MeasuredTable:
    partial_counts = texts.mapInArrow(
        maxent.word_counts, "word long, spelling int, count long"
    )
    vocab_sizes = {
        f"from_{n}": F.count_if(F.col("count") >= n) for n in _COUNT_THRESHOLDS
    }
    word_counts = partial_counts.groupBy("word", "spelling").agg(
        F.sum("count").alias("count")
    )
    return measure(word_counts, tokens=F.sum("count"), **vocab_sizes)


def _init_model(
    vocabulary: DataFrame, frequent_vocab: pa.Table, n_features: int
) -> maxent.Model:
    """Initialize a unigram model: class boundaries, class masses and all-zero weights."""
    spellings, counts = (
        np.append(frequent_vocab[name].to_numpy(), 1) for name in ("spelling", "count")
    )
    quantiles = np.arange(1, maxent.SUBCLASSES) / maxent.SUBCLASSES
    bounds = np.quantile(
        spellings, quantiles, weights=counts, method="inverted_cdf"
    ).astype(np.int32)

    @F.arrow_udf("long")
    def assign_subclass(spelling: pa.Array) -> pa.Array:
        return pa.array(maxent.subclass_of(bounds, spelling.to_numpy()))

    mass = np.ones(maxent.SUBCLASSES)
    totals = vocabulary.groupBy(assign_subclass("spelling")).agg(
        F.sum(F.col("count") + 1)
    )
    for subclass_id, total in totals.collect():
        mass[subclass_id] += total
    weights = np.zeros((n_features, maxent.FAN_OUT), np.float32)
    return {
        "bounds": bounds,
        "mass": mass,
        "weights": weights,
        "uses": np.zeros(n_features),
    }


def _train_step(model: maxent.Model, texts: DataFrame, n_tokens: int) -> maxent.Model:
    """Run one distributed training step.

    Each task emits a delta for every weight, so tasks get at least as many tokens as weights.
    """
    sc = texts.sparkSession.sparkContext
    parallelism = min(sc.defaultParallelism, n_tokens // model["weights"].size)
    broadcast_model = sc.broadcast(model)
    update_schema = "block long, update binary"
    updates = texts.coalesce(
        max(1, parallelism, n_tokens // _MAX_TOKENS_PER_TASK)
    ).mapInArrow(
        lambda batches: maxent.train_partition(batches, broadcast_model.value),
        update_schema,
    )
    summed = (
        updates.repartition("block")
        .mapInArrow(maxent.sum_updates, update_schema)
        .toArrow()
    )
    broadcast_model.destroy()
    return maxent.apply_updates(model, summed)
