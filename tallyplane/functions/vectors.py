"""Vector arithmetic on array columns.

An operand is a column name or a constant sequence. Dot products are unrolled when the length is
known and small, because Spark generates code for plain arithmetic but interprets array lambdas.
"""

import math
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructType

from tallyplane.functions.text import quoted
from tallyplane.kernels.cosine import ZERO_DISTANCE
from tallyplane.kernels.ml_vectors import to_ml_vectors

Vector = str | Sequence[float]

# Above this size, a few unrolled sums in one stage make the generated method too large to JIT.
_MAX_UNROLLED_SIZE = 16


def as_doubles(schema: StructType, column: str) -> Column:
    """A column of numeric arrays or ML vectors as ``array<double>``; any other is rejected."""
    if column not in schema.names:
        raise ValueError(f"there is no column {column!r} among {schema.names}")
    data_type = schema[column].dataType
    vector = F.col(quoted(column))
    if isinstance(data_type, VectorUDT):
        return F.when(vector.isNotNull(), vector_to_array(vector))
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return vector.cast("array<double>")
    raise TypeError(
        f"column {column!r} must hold numeric vectors, not {data_type.simpleString()}"
    )


def as_ml_vector(array: Column) -> Column:
    """Convert a double array to an ML vector (sparse if any element is zero), preserving nulls."""
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(to_ml_vectors, VectorUDT()).asNondeterministic()(array)


def is_valid_vector(column: str, size: int) -> Column:
    """Check whether the array has exactly ``size`` elements, all non-null and finite."""
    return F.expr(_is_valid_vector_sql(column, size))


def vector_dot(a: Vector, b: Vector, size: int | None = None) -> Column:
    """Compute the dot product. Fail the job if the lengths differ or do not match ``size``."""
    size = size or _constant_size(a, b)
    lengths = [f"size({_array_sql(vector)})" for vector in (a, b)]
    size_mismatch = " OR ".join(
        f"{length} != {size or lengths[0]}" for length in lengths
    )
    message = (
        f"concat('vectors of unequal length: ', {lengths[0]}, ' and ', {lengths[1]})"
    )
    return F.expr(
        f"if({size_mismatch}, raise_error({message}), {_dot_sql(a, b, size)})"
    )


def vector_norm(a: Vector) -> Column:
    """Compute the Euclidean norm."""
    if not isinstance(a, str):
        return F.lit(math.hypot(*a))
    return F.expr(
        f"sqrt(aggregate({quoted(a)}, 0D, (total, x) -> total + double(x) * x))"
    )


def cosine_distance(a: Vector, b: Vector, size: int | None = None) -> Column:
    """Compute one minus the cosine similarity; see :func:`cosine_distance_from_dot`."""
    return cosine_distance_from_dot(
        vector_dot(a, b, size), vector_norm(a) * vector_norm(b)
    )


def cosine_distance_from_dot(dot: Column, norm_product: Column) -> Column:
    """Compute the cosine distance from a dot product and the product of the two norms.

    Returns 1 if either vector is zero, and exactly 0 if the distance is within rounding error of 0.
    """
    distance = F.when(norm_product == 0, 1.0).otherwise(1 - dot / norm_product)
    return F.when(distance < ZERO_DISTANCE, 0.0).otherwise(distance)


def hash_agreement(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of hash tables in which two signatures match (1 if identical).

    Null hashes never match. Signatures of different lengths fail the job.
    """
    sizes = F.array_size(a), F.array_size(b)
    matches = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda is_match: is_match)
    size_error = F.raise_error(
        F.format_string("signatures of unequal length: %d and %d", *sizes)
    )
    match_ratio = F.try_divide(F.array_size(matches), sizes[0])
    return F.when(sizes[0] != sizes[1], size_error).otherwise(match_ratio)


def linear_sql(features_col: str, weights: Sequence[float], bias: float) -> str:
    """Build SQL for ``features . weights + bias``, which is null for invalid feature vectors."""
    prediction_sql = (
        f"{_dot_sql(features_col, weights, len(weights))} + {double_sql(bias)}"
    )
    return f"if({_is_valid_vector_sql(features_col, len(weights))}, {prediction_sql}, NULL)"


def double_sql(value: float) -> str:
    """Format a double as a SQL constant without losing precision."""
    return f"double('{float(value)!r}')"


def _is_valid_vector_sql(column: str, size: int) -> str:
    # Also rejects nulls and NaN: array_contains returns null instead of false if the array has a
    # null element, and Spark orders NaN above all other doubles.
    vector = quoted(column)
    return f"""(
        size({vector}) = {size}
        AND array_max({vector}) < double('inf')
        AND NOT array_contains({vector}, double('-inf'))
    ) IS TRUE"""


def _dot_sql(a: Vector, b: Vector, size: int | None) -> str:
    if size and size <= _MAX_UNROLLED_SIZE:
        return " + ".join(
            f"{_entry_sql(a, i)} * {_entry_sql(b, i)}" for i in range(size)
        )
    products = (
        f"zip_with({_array_sql(a)}, {_array_sql(b)}, (x, y) -> double(x) * double(y))"
    )
    return f"aggregate({products}, 0D, (total, product) -> total + product)"


def _entry_sql(vector: Vector, index: int) -> str:
    if isinstance(vector, str):
        return f"double(get({quoted(vector)}, {index}))"
    return double_sql(vector[index]) if index < len(vector) else "NULL"


def _array_sql(vector: Vector) -> str:
    if isinstance(vector, str):
        return quoted(vector)
    return f"array({', '.join(map(double_sql, vector))})"


def _constant_size(a: Vector, b: Vector) -> int | None:
    return next((len(vector) for vector in (a, b) if not isinstance(vector, str)), None)
