"""Top-k selection and row numbering. Callers must end every sort order with a tiebreaker key."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyplane.workspace import checkpoint

Order = Sequence[Column | str]

_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    df: DataFrame, order_by: Order, k: int, place: str | None = None
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based rank column ``place`` if given.

    Each task keeps its local top ``k`` in a heap, which avoids a full sort.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return (
        top_df.withColumn(place, F.row_number().over(Window.orderBy(*order_by)))
        if place
        else top_df
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[Column | str],
    order_by: Order,
    k: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in the column ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per
    input task. If ``k`` exceeds the threshold for that optimisation, groups are first salted by
    input partition and limited separately.
    """

    def limit_per_group(
        source_df: DataFrame, keys: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return source_df.withColumn(place, row_number).filter(F.col(place) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        salted = df.withColumn("_salt", F.spark_partition_id())
        df = limit_per_group(salted, [*by, "_salt"]).drop("_salt")
    return limit_per_group(df, by)


def first_per_group(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_k_per_group(df, by, order_by, 1, place="_place").drop("_place")


def preview(
    df: DataFrame,
    order_by: str,
    n: int = 20,
    tail: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``n`` rows, overall or per group, with their rank in ``place``.

    If ``tail`` is set, return the last ``n`` rows instead, ranked in descending order.
    """
    sort_order = [F.desc(order_by) if tail else F.asc(order_by)]
    return (
        top_k_per_group(df, by, sort_order, n)
        if by
        else top_k(df, sort_order, n, "place")
    )


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame with a contiguous index column ``pos`` running from 0 to ``rows - 1``."""

    frame: DataFrame
    rows: int


def number_rows(df: DataFrame, order_by: Order) -> NumberedRows:
    """Sort the DataFrame and add a global row index without a single-partition window.

    The sort is range-partitioned and checkpointed, which keeps partition assignments stable even
    if an executor is lost. The global index is the row's index within its partition plus the row
    counts of all preceding partitions. The result stays in sorted order.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    partition_stats = stats_df.toArrow().sort_by("_range")
    counts = partition_stats["n"].to_numpy()
    offsets = np.cumsum(counts) - counts - partition_stats["first"].to_numpy()
    # Safe to broadcast: 12 bytes per shuffle partition, regardless of the row count.
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_of": partition_stats["_range"], "_by": offsets})
    )
    joined = sorted_df.join(F.broadcast(offsets_df), F.col("_range") == F.col("_of"))
    numbered = joined.withColumn("pos", F.col("_serial") + F.col("_by"))
    return NumberedRows(
        numbered.drop("_range", "_serial", "_of", "_by"), int(counts.sum())
    )


def with_row_id(df: DataFrame, name: str = "doc_id", order_by: Order = ()) -> DataFrame:
    """Add a unique id: a contiguous 0-based index if ``order_by`` is given, otherwise arbitrary.

    The arbitrary id is free to compute but depends on the partitioning. Checkpoint the result if
    the ids must be stable across jobs.
    """
    if order_by:
        return number_rows(df, order_by).frame.withColumnRenamed("pos", name)
    return df.withColumn(name, F.monotonically_increasing_id())
