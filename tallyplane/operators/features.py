"""Bring a table into the shape that fits take: ``features array<double>`` and ``label double``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tallyplane.functions.numbers import is_finite
from tallyplane.functions.text import quoted
from tallyplane.functions.vectors import as_doubles, is_valid_vector
from tallyplane.kernels.summary import FitError


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    intercept: bool = False,
    output_column: str = "features",
) -> DataFrame:
    """Concatenate scalar and vector columns into one array, appending 1 if ``intercept`` is set."""
    feature_arrays = [
        (
            F.array(F.col(quoted(name)).cast("double"))
            if isinstance(df.schema[name].dataType, NumericType)
            else as_doubles(df.schema, name)
        )
        for name in columns
    ]
    if intercept:
        feature_arrays.append(F.array(F.lit(1.0)))
    return df.withColumn(output_column, F.concat(*feature_arrays))


def split_features_label(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pass ``keep`` through and split the other columns into ``features`` and a final ``label``."""
    *features, label = [
        F.col(quoted(name)).cast("double") for name in df.columns if name not in keep
    ]
    return df.select(*keep, F.array(*features).alias("features"), label.alias("label"))


def filter_valid_points(
    df: DataFrame,
    width: int,
    features_column: str = "features",
    label_column: str = "label",
) -> DataFrame:
    """Keep rows with ``width`` finite features and a finite label, as ``features``, ``label``."""
    vector = as_doubles(df.schema, features_column)
    require_numeric(df.schema, label_column)
    points = df.withColumns(
        {"features": vector, "label": F.col(quoted(label_column)).cast("double")}
    )
    return points.filter(is_valid_vector("features", width) & is_finite(F.col("label")))


def infer_vector_width(df: DataFrame, column: str) -> int:
    """Return the most common vector length in a column, to tolerate a few malformed vectors."""
    widths = df.select(F.size(as_doubles(df.schema, column)).alias("width")).filter(
        "width > 0"
    )
    mode_row = (
        widths.groupBy("width")
        .count()
        .orderBy(F.desc("count"), F.desc("width"))
        .first()
    )
    if mode_row is None:
        raise FitError(f"there are no usable rows: column {column!r} holds no vectors")
    return mode_row["width"]


def require_numeric(schema: StructType, column: str) -> None:
    if column not in schema.names:
        raise ValueError(f"there is no column {column!r} among {schema.names}")
    data_type = schema[column].dataType
    if not isinstance(data_type, NumericType):
        raise TypeError(
            f"column {column!r} must hold numbers, not {data_type.simpleString()}"
        )
