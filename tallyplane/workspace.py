"""Shared storage for intermediate results, so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from tallyplane.functions.text import quoted
from tallyplane.settings import configured
from tallyplane.sources.filesystem import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_FIELD_BYTES = 8
# A task that writes or reads Parquet holds one row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = _create_folder(
            spark, Path(tempfile.gettempdir()).as_uri(), "workspace"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that lasts for the lifetime of the application."""
    return _create_folder(spark, get_shared_folder(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage for reuse.

    The upstream shuffle files are no longer needed, so Spark is told to delete them immediately.
    """
    get_shared_folder(rows.sparkSession)
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        planned = rows.select("*")
    return planned.checkpoint()


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    totals: dict[str, Any]


def measure(rows: DataFrame, **totals: Column) -> MeasuredTable:
    """Checkpoint ``rows``, counting them and evaluating ``totals`` in the same pass."""
    return _materialize_with_metrics(rows, checkpoint, totals)


def measure_iteration(rows: DataFrame, **totals: Column) -> MeasuredTable:
    """Like :func:`measure`, for iterative algorithms that self-join their state.

    Writing to Parquet gives Spark accurate size statistics. A checkpoint would propagate the size
    estimate instead, which every self-join squares until planning takes longer than execution.
    """

    def materialize_as_parquet(observed_df: DataFrame) -> DataFrame:
        path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
        with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            observed_df.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    return _materialize_with_metrics(rows, materialize_as_parquet, totals)


@contextmanager
def measured_in_files(
    rows: DataFrame, file_rows: int, **totals: Column
) -> Iterator[MeasuredTable]:
    """Like :func:`measure`, but write Parquet so that each task reads at most ``file_rows`` rows.

    This splits large partitions without a shuffle and allows column pruning. The files are
    deleted when the ``with`` block exits, so checkpoint anything needed afterwards inside it.
    """
    spark = rows.sparkSession
    folder = f"{get_shared_folder(spark)}/tallyplane-files-{uuid.uuid4().hex[:12]}"

    def materialize_as_parquet(observed_df: DataFrame) -> DataFrame:
        writer = observed_df.write.options(
            maxRecordsPerFile=file_rows, **_SMALL_ROW_GROUP_OPTIONS
        )
        with configured(spark, _SHUFFLE_CLEANUP_CONF):
            writer.parquet(f"{folder}/rows")
        return spark.read.schema(rows.schema).parquet(f"{folder}/rows")

    with StoragePath(spark, folder).temporary_folder():
        measured_table = _materialize_with_metrics(rows, materialize_as_parquet, totals)
        # An open cost equal to the split size stops Spark from packing multiple files into a task.
        split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
        with configured(spark, {"spark.sql.files.openCostInBytes": split_bytes}):
            yield measured_table


def _materialize_with_metrics(
    rows: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
    totals: dict[str, Column],
) -> MeasuredTable:
    observation = Observation()
    aggregates = [expr.alias(name) for name, expr in totals.items()]
    materialized_df = materialize(
        rows.observe(observation, F.count(F.lit(1)).alias("_rows"), *aggregates)
    )
    metrics = dict(observation.get)
    return MeasuredTable(materialized_df, metrics.pop("_rows"), metrics)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the in-memory size in bytes of a row with this schema."""
    return _sum_columns(
        [
            _estimate_value_bytes(F.col(quoted(field.name)), field.dataType)
            for field in schema
        ]
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    fixed_bytes = F.lit(_FIELD_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        content_bytes = F.aggregate(
            value,
            fixed_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        arrays = [
            (F.map_keys(value), data_type.keyType),
            (F.map_values(value), data_type.valueType),
        ]
        content_bytes = _sum_columns(
            [
                _estimate_value_bytes(array, ArrayType(element_type))
                for array, element_type in arrays
            ]
        )
    elif isinstance(data_type, UserDefinedType):
        content_bytes = _estimate_value_bytes(F.unwrap_udt(value), data_type.sqlType())
    elif isinstance(data_type, StructType):
        content_bytes = _sum_columns(
            [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ]
        )
    else:
        return fixed_bytes
    return F.coalesce(fixed_bytes + content_bytes, fixed_bytes)


def _sum_columns(columns: list[Column]) -> Column:
    return reduce(lambda left, right: left + right, columns)


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    folder = f"{parent}/tallyplane-{label}-{uuid.uuid4().hex[:12]}"
    StoragePath(spark, folder).make_transient_folder()
    return folder
