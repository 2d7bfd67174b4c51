"""Maintain tables through incremental loads.

Each load appended to one of these tables is applied exactly once, at a cost proportional to the
size of the load.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.operators.moments import pool_moments
from tallyplane.operators.ranking import Order, first_per_group
from tallyplane.sources.filesystem import StoragePath
from tallyplane.sources.snapshots import SnapshotTable
from tallyplane.workspace import create_scratch_folder

_MONTH = "load_month"


def split_into_monthly_loads(
    df: DataFrame, date_col: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a ``(load_id, DataFrame)`` pair per calendar month of ``date_col``, oldest first.

    The input is scanned once and staged in monthly partitions, so select only the required columns.
    Empty input yields one empty load, so that the target table is still created.
    """
    spark = df.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'loads')}/months"
    monthly_df = df.filter(F.col(date_col).isNotNull()).withColumn(
        _MONTH, F.date_format(date_col, "yyyy-MM")
    )
    monthly_df.write.partitionBy(_MONTH).parquet(staging_dir)
    partitions = [
        name
        for name in StoragePath(spark, staging_dir).names()
        if name.startswith(_MONTH)
    ]
    for name in partitions:
        yield name.partition("=")[2], spark.read.schema(df.schema).parquet(
            f"{staging_dir}/{name}"
        )
    if not partitions:
        yield "empty", df.limit(0)


def moments_table(spark: SparkSession, path: str, by: Sequence[str]) -> SnapshotTable:
    """Return a table that merges appended summaries into one summary per group."""
    return SnapshotTable(spark, path, lambda summaries: pool_moments(summaries, by))


def upsert_table(
    spark: SparkSession, path: str, key: Sequence[str], order: Order
) -> SnapshotTable:
    """Return a table that deduplicates appended rows by ``key``, keeping the first by ``order``.

    If ``order`` covers every column, loads are idempotent and can be applied in any order.
    """
    return SnapshotTable(spark, path, lambda df: first_per_group(df, key, order))
