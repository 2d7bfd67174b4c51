"""Cosine similarity joins and nearest-neighbour search over vectors that share an LSH bucket.

Inputs are vector tables (see :mod:`tallyplane.operators.hashing`). Results have one row per pair,
with ``query_id``, ``match_id`` and the exact ``distance``. Two strategies give the same result:

* Queries within the broadcast size limit are broadcast, so the candidates are never shuffled.
* Otherwise, compact codes for both sides are shuffled by bucket; see :mod:`.bucket_search`.

In both cases, tasks compare whole blocks by matrix multiplication and emit only matching pairs.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.digests import row_digest
from tallyplane.functions.numbers import rounded_sort_key
from tallyplane.kernels import matching
from tallyplane.kernels.batches import from_packed, to_packed_binary
from tallyplane.kernels.cosine import Block
from tallyplane.kernels.matching import MatchCriteria, count_by_table
from tallyplane.operators.bucket_search import (
    build_candidate_blocks,
    with_packed_vector,
)
from tallyplane.operators.hashing import with_buckets
from tallyplane.operators.joins import build_filtered_lookup
from tallyplane.operators.ranking import top_k_per_group
from tallyplane.settings import broadcast_bytes
from tallyplane.workspace import checkpoint


@dataclass(frozen=True)
class Search:
    """A search plan: a DataFrame and the match function to run on each partition independently."""

    rows: DataFrame
    match: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    id_types: tuple[str, str]

    @classmethod
    def of_blocks(cls, blocks: DataFrame, wanted: MatchCriteria) -> "Search":
        """Build a search that computes exact distances for :mod:`.bucket_search` candidates."""
        match_fn = partial(matching.measure_blocks, threshold=wanted.threshold)
        return cls(
            blocks,
            match_fn,
            (_column_type(blocks, "query_id"), _column_type(blocks, "match_id")),
        )

    def pairs(self) -> DataFrame:
        schema = "query_id {}, match_id {}, distance double, table_no int".format(
            *self.id_types
        )
        return self.rows.mapInArrow(self.match, schema).drop("table_no")

    def counts(self, threshold: float) -> DataFrame:
        """Return partial counts of all ``pairs`` and ``close`` pairs by first shared ``table_no``."""
        match_fn = self.match
        return self.rows.mapInArrow(
            lambda batches: count_by_table(match_fn(batches), threshold),
            "table_no bigint, pairs bigint, close bigint",
        )


def cosine_join(
    queries: DataFrame, candidates: DataFrame, planes: np.ndarray, threshold: float
) -> DataFrame:
    """Return pairs that share a bucket and have a cosine distance strictly below ``threshold``."""
    return build_searcher(queries, planes, MatchCriteria(threshold))(candidates).pairs()


def find_similar_pairs(
    vectors: DataFrame, planes: np.ndarray, threshold: float
) -> DataFrame:
    """Return same-bucket pairs in one table with distance below ``threshold``, lower id first."""
    if searcher := build_broadcast_searcher(vectors, planes, MatchCriteria(threshold)):
        return searcher(vectors).pairs().filter("query_id < match_id")
    hashed = hash_and_pack(vectors, planes, threshold)
    search_input = hashed.withColumn("query_id", F.col("id")).withColumnRenamed(
        "id", "match_id"
    )
    pairs = _shuffled_search(
        search_input, planes, MatchCriteria(threshold, unordered=True)
    ).pairs()
    id_cols = ("query_id", "match_id")
    return pairs.withColumns(
        {"query_id": F.least(*id_cols), "match_id": F.greatest(*id_cols)}
    )


def cosine_self_join(
    vectors: DataFrame, planes: np.ndarray, threshold: float
) -> DataFrame:
    """Self-join a table as :func:`cosine_join` would, including both pair orders and self-pairs."""
    symmetric_pairs = find_similar_pairs(vectors, planes, threshold).selectExpr(
        "stack(2, query_id, match_id, match_id, query_id) AS (query_id, match_id)",
        "distance",
    )
    self_pairs = vectors.select(
        "id", "id", F.when(_is_zero_vector(), 1.0).otherwise(0.0).alias("distance")
    )
    return symmetric_pairs.union(self_pairs.filter(F.col("distance") < threshold))


def find_nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    planes: np.ndarray,
    k: int,
    threshold: float = math.inf,
) -> DataFrame:
    """Return the ``k`` nearest candidates that share a bucket with each query.

    ``place`` holds the rank. Ties are broken by the lower id.
    """
    return keep_nearest(
        build_searcher(queries, planes, MatchCriteria(threshold, k))(
            candidates
        ).pairs(),
        k,
    )


def build_neighbor_graph(
    vectors: DataFrame, planes: np.ndarray, k: int, threshold: float
) -> DataFrame:
    """Return each vector's ``k`` nearest same-bucket neighbours, excluding the vector itself."""
    criteria = MatchCriteria(threshold, k + 1)
    if searcher := build_broadcast_searcher(vectors, planes, criteria):
        return keep_nearest(searcher(vectors).pairs().filter("query_id != match_id"), k)
    hashed = checkpoint(hash_and_pack(vectors, planes, threshold))
    candidate_ids = _drop_excess_duplicates(hashed, k + 1).select(
        F.col("id").alias("match_id")
    )
    search_input = hashed.withColumnRenamed("id", "query_id").join(
        candidate_ids, F.col("query_id") == F.col("match_id"), "left"
    )
    return keep_nearest(_shuffled_search(search_input, planes, criteria).pairs(), k)


def mean_neighbor_label(neighbors: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each query's count of ``neighbors`` and their mean ``label`` as ``prediction``.

    Labels are looked up by ``id`` in ``labels``.
    """
    edges = checkpoint(neighbors.select("query_id", F.col("match_id").alias("id")))
    return (
        build_filtered_lookup(edges, labels.select("id", "label"), "id")
        .join(edges, ["id"])
        .groupBy("query_id")
        .agg(
            F.count("*").cast("int").alias("neighbors"),
            F.avg("label").alias("prediction"),
        )
    )


def build_searcher(
    queries: DataFrame, planes: np.ndarray, wanted: MatchCriteria
) -> Callable[[DataFrame], Search]:
    """Return a reusable search function, choosing broadcast or shuffle once by query table size."""

    def search_with_shuffle(candidates: DataFrame) -> Search:
        left, right = (
            hash_and_pack(df, planes, wanted.threshold) for df in (queries, candidates)
        )
        if wanted.k is not None:
            right = _drop_excess_duplicates(right, wanted.k)
        search_input = left.withColumnRenamed("id", "query_id").unionByName(
            right.withColumnRenamed("id", "match_id"), allowMissingColumns=True
        )
        return _shuffled_search(search_input, planes, wanted)

    return build_broadcast_searcher(queries, planes, wanted) or search_with_shuffle


def build_broadcast_searcher(
    queries: DataFrame, planes: np.ndarray, wanted: MatchCriteria
) -> Callable[[DataFrame], Search] | None:
    """Return a search function that broadcasts ``queries``, or None if it is empty or too large."""
    n_tables, _, dimension = planes.shape
    max_queries = broadcast_bytes(queries.sparkSession) // (
        8 * (1 + n_tables + dimension)
    )
    if queries.select("id").offset(max_queries).take(1) or not (
        batches := queries.toArrow().to_batches()
    ):
        return None
    hashed_queries = matching.to_hashed_vector_batch(pa.concat_batches(batches), planes)
    match_fn = partial(
        matching.match_probes, probes=hashed_queries, planes=planes, wanted=wanted
    )
    return lambda df: Search(
        df, match_fn, (_column_type(queries, "id"), _column_type(df, "id"))
    )


def _shuffled_search(
    search_input: DataFrame, planes: np.ndarray, wanted: MatchCriteria
) -> Search:
    n_tables, _, dimension = planes.shape
    return Search.of_blocks(
        build_candidate_blocks(search_input, n_tables, dimension, wanted), wanted
    )


def hash_and_pack(
    vectors: DataFrame, planes: np.ndarray, threshold: float = math.inf
) -> DataFrame:
    """Assign LSH buckets and pack the vectors.

    Zero vectors always have a distance of 1, so they are dropped when ``threshold <= 1``.
    """
    if threshold <= 1:
        vectors = vectors.filter(~_is_zero_vector())
    return with_packed_vector(with_buckets(vectors, planes))


def _is_zero_vector() -> Column:
    return F.expr("array_max(vector) = 0 AND array_min(vector) = 0")


def _drop_excess_duplicates(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids among vectors with the same direction and buckets.

    Ties are broken by the lower id, so the remaining duplicates can never be in the top ``k``.
    """

    @F.arrow_udf("binary")
    def compute_direction(vectors: pa.Array) -> pa.Array:
        return to_packed_binary(Block(from_packed(vectors)).directions())

    with_direction = df.withColumn("direction", compute_direction("vector"))
    with_dedup_key = with_direction.select(
        *df.columns, row_digest("direction", "buckets").alias("alike")
    )
    return top_k_per_group(
        with_dedup_key, ["alike.low", "alike.high"], ["id"], k
    ).select(*df.columns)


def keep_nearest(pairs: DataFrame, k: int) -> DataFrame:
    """Keep each query's ``k`` closest pairs, ranked in ``place``, breaking ties by the lower id."""
    return top_k_per_group(
        pairs, ["query_id"], [rounded_sort_key("distance"), "match_id"], k
    )


def _column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()
