"""Evaluate LSH planes against a vector table before using them for search."""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.vectors import (
    cosine_distance,
    cosine_distance_from_dot,
    hash_agreement,
)
from tallyplane.kernels.batches import split_batches
from tallyplane.kernels.cosine import signature_totals
from tallyplane.kernels.matching import MatchCriteria, to_hashed_vector_batch
from tallyplane.operators.array_sums import sum_over_batches
from tallyplane.operators.hashing import bucket_keys, exact_search_planes
from tallyplane.operators.joins import build_filtered_lookup
from tallyplane.operators.similarity import build_searcher
from tallyplane.sources.tables import create_local_dataframe
from tallyplane.workspace import checkpoint

_MAX_AGREEMENT_PLANES = 8


def profile_buckets(vectors: DataFrame, models: Mapping[str, np.ndarray]) -> DataFrame:
    """Compute bucket statistics and self-join pair counts per ``model_name`` and ``table_no``."""
    keys = F.array(*[bucket_keys("vector", planes) for planes in models.values()])
    bucket_sizes = (
        vectors.select(F.posexplode(keys).alias("model", "keys"))
        .select("model", F.posexplode("keys").alias("table_no", "bucket"))
        .groupBy("model", "table_no", "bucket")
        .agg(F.count("*").alias("size"))
        .drop("bucket")
    )
    zero_rows = [
        (m, t, 0)
        for m, planes in enumerate(models.values())
        for t in range(len(planes))
    ]
    return (
        bucket_sizes.unionByName(
            create_local_dataframe(vectors.sparkSession, zero_rows, bucket_sizes.schema)
        )
        .groupBy(F.lit(list(models))[F.col("model")].alias("model_name"), "table_no")
        .agg(
            F.sum("size").alias("n_vectors"),
            F.count_if(F.col("size") > 0).alias("buckets"),
            F.max("size").alias("largest"),
            F.sum(F.expr("size * (size - 1) DIV 2")).alias("candidate_pairs"),
        )
    )


def recall_by_tables(
    probes: DataFrame, vectors: DataFrame, planes: np.ndarray, threshold: float
) -> DataFrame:
    """Compute cumulative ``candidates``, ``close_pairs``, ``found`` and ``recall`` by ``n_tables``.

    ``close_pairs`` counts all pairs below ``threshold`` by exact search; ``found`` counts those
    that also share a bucket in the first ``n_tables`` tables. Tasks return only counts.
    """
    lsh_counts = build_searcher(probes, planes, MatchCriteria())(vectors).counts(
        threshold
    )
    exact_search = build_searcher(
        probes, exact_search_planes(planes.shape[2]), MatchCriteria(threshold)
    )(vectors)
    columns = ["candidates", "close_pairs", "found"]
    counts = lsh_counts.selectExpr("table_no", "pairs", "0L", "close").toDF(
        "table_no", *columns
    )
    counts = counts.union(
        exact_search.counts(threshold).selectExpr("0L", "0L", "close", "0L")
    )
    counts = counts.union(
        create_local_dataframe(probes.sparkSession, [(0, 0, 0, 0)], counts.schema)
    )
    n_tables = F.explode(F.expr(f"sequence(int(table_no) + 1, {len(planes)})"))
    return (
        counts.withColumn("n_tables", n_tables)
        .groupBy("n_tables")
        .agg(*[F.sum(column).alias(column) for column in columns])
        .withColumn("recall", F.try_divide("found", "close_pairs"))
    )


def compare_pairs(
    pairs: DataFrame, queries: DataFrame, candidates: DataFrame, planes: np.ndarray
) -> DataFrame:
    """Add the cosine ``distance`` and hash ``agreement`` to (``query_id``, ``match_id``) pairs."""
    checkpointed_pairs = with_vectors = checkpoint(pairs)
    for side, vectors in [("query", queries), ("match", candidates)]:
        join_key = f"{side}_id"
        side_vectors = vectors.selectExpr(
            f"id AS {join_key}", f"vector AS {side}_vector"
        )
        with_vectors = build_filtered_lookup(
            checkpointed_pairs, side_vectors, join_key
        ).join(with_vectors, [join_key])
    signatures = [
        bucket_keys(column, planes) for column in ("query_vector", "match_vector")
    ]
    return with_vectors.select(
        *pairs.columns,
        cosine_distance("query_vector", "match_vector").alias("distance"),
        hash_agreement(*signatures).alias("agreement"),
    )


def profile_hash_agreement(
    probes: DataFrame, vectors: DataFrame, planes: np.ndarray
) -> DataFrame:
    """Compute the pair count and ``mean_distance`` per probe ``id`` and ``equal_tables`` value.

    Pairs are never materialized. A probe's mean cosine similarity to a set of vectors follows from
    its dot product with the sum of their unit vectors, so vectors are summed by signature in one
    pass and probes are compared only with those sums. A model has ``3 ** planes`` signatures,
    which limits it to eight planes.
    """
    tables, depth, dimension = planes.shape
    if tables * depth > _MAX_AGREEMENT_PLANES:
        raise ValueError(
            f"the profile takes a model of at most {_MAX_AGREEMENT_PLANES} planes"
        )
    shape = (*[3**depth] * tables, dimension + 1)
    totals = sum_over_batches(vectors, partial(signature_totals, planes=planes), shape)
    non_empty_mask = totals[..., -1] > 0
    signatures = np.argwhere(non_empty_mask) - 3**depth // 2
    sums = totals[non_empty_mask]

    def compare_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 256):
            ids, block, buckets = to_hashed_vector_batch(batch, planes)
            equal_tables = (buckets[:, None] == signatures).sum(axis=2, dtype=np.int32)
            columns = {
                "id": ids.take(np.arange(len(ids)).repeat(len(sums))),
                "equal_tables": equal_tables.ravel(),
                "pairs": np.tile(sums[:, -1].astype(np.int64), len(ids)),
                "cosines": (block.units() @ sums[:, :-1].T).ravel(),
            }
            yield pa.record_batch(columns)

    id_type = probes.schema["id"].dataType.simpleString()
    return (
        probes.mapInArrow(
            compare_probes,
            f"id {id_type}, equal_tables int, pairs bigint, cosines double",
        )
        .groupBy(
            "id", "equal_tables", (F.col("equal_tables") / tables).alias("agreement")
        )
        .agg(
            F.sum("pairs").alias("pairs"),
            cosine_distance_from_dot(F.sum("cosines"), F.sum("pairs")).alias(
                "mean_distance"
            ),
        )
    )
