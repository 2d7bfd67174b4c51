"""Clean and reshape DataFrames: parse string columns, explode delimited lists, and pivot."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.functions.numbers import is_finite_number, require_number, to_number
from tallyplane.functions.text import is_non_empty, quoted, split_items


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block predicate pushdown for filters on it.

    Use this for an expensive expression that a later filter references. Spark pushes a filter
    below a projection by inlining the expression once per reference. It does not do this for a
    generator, even one that yields exactly one row.
    """
    exploded = rows.withColumn("_value", F.explode(F.array(expr)))
    return exploded.withColumn(name, F.col("_value")).drop("_value")


def parse_numeric(rows: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Cast a string column to double, accepting NaN and infinity as valid.

    Rows with missing or non-numeric values are dropped, or fail the job if ``strict`` is set.
    """
    raw_value = F.col(quoted(column))
    if strict:
        return rows.withColumn(column, require_number(raw_value, column))
    return with_column_no_pushdown(rows, column, to_number(raw_value)).filter(
        F.col(quoted(column)).isNotNull()
    )


def parse_finite(rows: DataFrame, column: str) -> DataFrame:
    """Cast a string column to double, keeping only rows with a finite value."""
    raw_value = F.col(quoted(column))
    return rows.filter(is_finite_number(raw_value)).withColumn(
        column, raw_value.try_cast("double")
    )


def explode_delimited(
    rows: DataFrame, column: str, item: str, sep: str = ";"
) -> DataFrame:
    """Explode a delimited column into one row per item.

    Adds the 1-based position ``item_no``, the space-trimmed ``item`` and the list size ``n_items``.
    Empty and duplicate items are kept. A null list produces no rows.
    """
    return (
        rows.withColumn("_items", split_items(column, sep))
        .select("*", F.size("_items").alias("n_items"))
        .select("*", F.posexplode_outer("_items").alias("item_no", "_item"))
        .filter(F.col("item_no").isNotNull())
        .drop(column)
        .withColumns({"item_no": F.col("item_no") + 1, item: F.trim("_item")})
        .drop("_items", "_item")
    )


def non_empty_items(
    rows: DataFrame, column: str, item: str, sep: str = ";"
) -> DataFrame:
    """Explode a delimited column into one row per trimmed, non-empty item, keeping duplicates."""
    exploded = rows.withColumn("_item", F.explode(split_items(column, sep))).drop(
        column
    )
    return (
        exploded.withColumn(item, F.trim("_item"))
        .drop("_item")
        .filter(is_non_empty(item))
    )


def explode_distinct_items(
    rows: DataFrame, column: str, item: str, sep: str = ";"
) -> DataFrame:
    """Explode like :func:`non_empty_items`, but deduplicate the items within each list."""
    trimmed = F.transform(split_items(column, sep), lambda x: F.trim(x))
    exploded = rows.withColumn("_item", F.explode(F.array_distinct(trimmed))).drop(
        column
    )
    return exploded.withColumnRenamed("_item", item).filter(is_non_empty(item))


def pivot_fill(
    rows: DataFrame,
    row_key: str,
    column: str,
    values: Sequence[Any],
    agg_expr: Column,
    fill_value: float = 0.0,
) -> DataFrame:
    """Pivot ``column``, aggregating with ``agg_expr`` and filling null cells with ``fill_value``.

    Passing ``values`` explicitly bounds the number of columns and avoids a pass to discover them.
    """
    pivoted = (
        rows.groupBy(F.struct(row_key).alias("_row"))
        .pivot(column, list(values))
        .agg(agg_expr)
    )
    # The key is wrapped in a struct so that na.fill does not overwrite null keys.
    return pivoted.na.fill(fill_value).select("_row.*", "*").drop("_row")
