"""Random-hyperplane LSH (Charikar, STOC 2002): vectors at a small angle are likely to collide.

``planes`` is an array of shape (tables, planes per table, dimension). Two vectors share a bucket
if, in some table, they have the same sign (-1, 0 or 1) against every plane. More planes per table
make buckets smaller, and more tables improve recall.

A *vector table* has a unique ``id`` and a valid ``vector`` on every row.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.vectors import as_doubles, is_valid_vector
from tallyplane.kernels.batches import to_lists, to_matrix
from tallyplane.kernels.cosine import Block

# A bucket key holds one ternary digit per plane in a 64-bit integer.
MAX_PLANES_PER_TABLE = 39
MAX_PLANES = 2**14
# Comparing two vectors costs far less than shuffling one, so fairly large buckets are cheapest.
_BUCKET_ROWS = 1024


def to_vector_table(
    df: DataFrame, id_column: str, features_column: str, dimension: int
) -> DataFrame:
    """Select ``id`` and ``vector`` for rows with exactly ``dimension`` finite features."""
    vector = as_doubles(df.schema, features_column)
    vectors = df.select(F.col(id_column).alias("id"), vector.alias("vector"))
    return vectors.filter(is_valid_vector("vector", dimension))


def generate_ternary_planes(
    tables: int, depth: int, dimension: int, seed: int
) -> np.ndarray:
    """Generate planes with entries drawn uniformly from -1, 0 and 1."""
    shape = (tables, depth, dimension)
    return np.random.default_rng(seed % 2**64).integers(-1, 2, shape).astype(float)


def generate_tuned_planes(
    row_count: int, dimension: int, threshold: float, recall: float, seed: int = 0
) -> np.ndarray:
    """Generate Gaussian planes that achieve the target ``recall`` at distance ``threshold``.

    A plane separates two vectors with probability ``angle / pi`` regardless of the data, so closer
    pairs have higher recall. Planes per table grow with ``row_count`` to keep bucket sizes stable.
    """
    depth = min(
        math.ceil(math.log2(max(row_count / _BUCKET_ROWS, 16))), MAX_PLANES_PER_TABLE
    )
    tables = num_tables_for_recall(
        (1 - math.acos(1 - threshold) / math.pi) ** depth, recall
    )
    return np.random.default_rng(seed).standard_normal((tables, depth, dimension))


def num_tables_for_recall(collision_probability: float, recall: float) -> int:
    """Return the table count needed for ``recall``, given the per-table collision probability."""
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_probability))


def exact_search_planes(dimension: int) -> np.ndarray:
    """Return one table with no planes, so all vectors share a bucket and the search is exact."""
    return np.zeros((1, 0, dimension))


def planes_from_table(planes: DataFrame) -> np.ndarray:
    """Collect ``table_no``, ``plane_no`` and ``plane`` rows into a planes array."""
    rows = planes.select("table_no", "plane_no", "plane").take(MAX_PLANES + 1)
    if not 0 < len(rows) <= MAX_PLANES:
        raise ValueError(f"a model needs between 1 and {MAX_PLANES} planes")
    planes_by_table: dict[int, list[list[float]]] = {}
    for table_no, _, plane in sorted(rows):
        planes_by_table.setdefault(table_no, []).append(plane)
    return validate_planes(list(planes_by_table.values()))


def validate_planes(planes: object) -> np.ndarray:
    """Validate planes and return them as an array. 2-D input is treated as one plane per table."""
    array = np.array(planes, dtype=float)
    if array.ndim == 2:
        array = array[:, None, :]
    if array.ndim != 3 or not array.size or not np.isfinite(array).all():
        raise ValueError(
            "planes must be a non-empty set of finite vectors of one length"
        )
    if array.shape[1] > MAX_PLANES_PER_TABLE:
        raise ValueError(f"a table can have at most {MAX_PLANES_PER_TABLE} planes")
    return array


def bucket_keys(vector: Column | str, planes: np.ndarray) -> Column:
    """Return a valid vector's bucket key for each hash table, or null for null input."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        non_null_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        keys = np.zeros((len(vectors), len(planes)), dtype=np.int64)
        if non_null_mask.any():
            keys[non_null_mask] = Block(to_matrix(vectors.drop_null())).buckets(planes)
        return to_lists(keys, absent=~non_null_mask)

    return hash_vectors(vector)


def distance_if_same_bucket(
    vector: Column, query: np.ndarray, planes: np.ndarray
) -> Column:
    """Return a valid vector's cosine distance to ``query``, or null if they share no bucket."""
    query_block = Block(query[None, :])

    @F.arrow_udf("double")
    def compute_distances(vectors: pa.Array) -> pa.Array:
        non_null_idx = np.flatnonzero(vectors.is_valid())
        distances = np.full(len(vectors), np.nan)
        if len(non_null_idx):
            block = Block(to_matrix(vectors.drop_null()))
            match_idx = np.flatnonzero(
                (block.buckets(planes) == query_block.buckets(planes)).any(axis=1)
            )
            distances[non_null_idx[match_idx]] = block.distances(
                match_idx, query_block, np.zeros_like(match_idx)
            )
        return pa.array(distances, mask=np.isnan(distances))

    # Mark the UDF nondeterministic so filtering on its result does not evaluate it twice.
    return compute_distances.asNondeterministic()(vector)


def with_buckets(vectors: DataFrame, planes: np.ndarray) -> DataFrame:
    """Add a ``buckets`` column to a vector table if it is missing."""
    if "buckets" in vectors.columns:
        return vectors
    return vectors.withColumn("buckets", bucket_keys("vector", planes))
