"""Helpers for building document keys and adding result columns while preserving input columns."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NullType

from tallyplane.functions.text import quoted
from tallyplane.llm.kernels.words import SLICE_BYTES, map_slices
from tallyplane.operators.joins import Lookup
from tallyplane.settings import tile_rows
from tallyplane.workspace import measure

KEY_TYPE = "struct<id: long, digest: long>"

_NULL_ID_SENTINEL = 2**63 - 1
_HOT_KEY_SHARE = 1 / 32


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains a dot."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def document_key(docs: DataFrame, id_col: str, *content_cols: Column) -> Column:
    """Build a non-null key that sorts documents by integer id, with null ids last.

    The key includes a hash of ``content_cols``, so rows with the same id count as one document
    only if their content also matches.
    """
    id_type = docs.select(column(id_col)).schema[0].dataType
    if not isinstance(id_type, IntegralType | NullType):
        raise TypeError(f"{id_col} must hold integers, not {id_type.simpleString()}")
    doc_id = F.coalesce(column(id_col).cast("long"), F.lit(_NULL_ID_SENTINEL))
    # Join keys with mismatched field nullability would need a cast, causing an extra shuffle.
    return F.struct(doc_id, F.xxhash64(*content_cols)).cast(KEY_TYPE)


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply a kernel to slices of about ``size`` bytes, measured on the first (text) column.

    The UDF is marked nondeterministic so the optimiser does not re-evaluate it for a filter.
    """

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        return map_slices(kernel, *arrays, size=size)

    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()(*columns)


def with_results(
    df: DataFrame, expr: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns ``derive_columns`` builds from it."""
    temp_col = _unused_column_name(df.columns)
    return (
        df.withColumn(temp_col, expr)
        .withColumns(derive_columns(F.col(temp_col)))
        .drop(temp_col)
    )


def unpack(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into the original columns and add the ``results`` columns."""
    temp_col = _unused_column_name(df.schema["row"].dataType.names)
    result_struct = F.struct(*(value.alias(name) for name, value in results.items()))
    fields = {name: F.col(temp_col)[name] for name in results}
    return (
        df.select("row.*", result_struct.alias(temp_col))
        .withColumns(fields)
        .drop(temp_col)
    )


def split_hot_keys(lookup_df: DataFrame, weight_col: str) -> Lookup:
    """Split out the hot keys of a lookup table (one row per key) for a skewed join.

    These tables grow with the corpus, so only a small fraction of the broadcast budget is used. By
    default it covers every key that accounts for more than about one in 10,000 rows.
    """
    return Lookup.of(lookup_df, weight_col, _HOT_KEY_SHARE)


def join_to_rows(per_doc: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Join a table with one row per ``doc`` to ``rows``, using ``keys`` to count them cheaply.

    Heavily duplicated documents are salted so their rows keep roughly the input partition
    distribution.
    """
    max_rows_per_key = tile_rows(rows.sparkSession)
    hot_keys = measure(
        keys.groupBy("doc").count().filter(F.col("count") > max_rows_per_key)
    )
    if not hot_keys.rows:
        return per_doc.join(rows, "doc")
    counts = split_hot_keys(hot_keys.frame, "count")
    left, right = (counts.join(side, ["doc"], "left") for side in (per_doc, rows))
    num_salts = F.ceil(F.coalesce("count", F.lit(1)) / max_rows_per_key)
    left = left.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    right = right.withColumn("salt", F.spark_partition_id() % num_salts)
    return left.drop("count").join(right.drop("count"), ["doc", "salt"]).drop("salt")


def _unused_column_name(existing_names: Sequence[str]) -> str:
    return "_" * (1 + max(map(len, existing_names), default=0))
