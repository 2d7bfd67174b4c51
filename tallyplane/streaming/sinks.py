"""Idempotent sinks that commit each micro-batch exactly once, even if Spark retries it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.sources.snapshots import Combine, SnapshotTable, keep_all

UpdateFn = Callable[[DataFrame | None, DataFrame, int], DataFrame]


def checkpointed_writer(stream: DataFrame, folder: str) -> DataStreamWriter:
    """Return a writer that checkpoints to the job's folder and resumes from it."""
    return stream.writeStream.option("checkpointLocation", f"{folder}/progress")


def update_result(
    stream: DataFrame, folder: str, update_fn: UpdateFn, output_mode: str = "append"
) -> DataStreamWriter:
    """After each micro-batch, commit ``update_fn(previous result or None, batch_df, batch_id)``."""
    table = _result_table(stream.sparkSession, folder)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.apply(
            f"batch-{batch_id}",
            lambda previous_df: update_fn(previous_df, batch_df, batch_id),
        )

    return _idempotent_batch_writer(stream, folder, commit_batch, output_mode)


def append_result(stream: DataFrame, folder: str, combine: Combine) -> DataStreamWriter:
    """Append each micro-batch as a layer of the result, at a cost proportional to the batch size.

    Read the result with the same ``combine``; see :class:`SnapshotTable`.
    """
    table = _result_table(stream.sparkSession, folder, combine)
    return _idempotent_batch_writer(
        stream,
        folder,
        lambda batch_df, batch_id: table.append(f"batch-{batch_id}", batch_df),
        "append",
    )


def replace_result(aggregate: DataFrame, folder: str) -> DataStreamWriter:
    """After each micro-batch, overwrite the result with a streaming aggregate's complete output."""
    return update_result(
        aggregate, folder, lambda previous_df, batch_df, batch_id: batch_df, "complete"
    )


def read_result(
    spark: SparkSession, folder: str, combine: Combine = keep_all
) -> DataFrame | None:
    """Return the result committed by a sink in this module, or ``None`` before the first batch."""
    return _result_table(spark, folder, combine).read()


def _idempotent_batch_writer(
    stream: DataFrame,
    folder: str,
    commit_batch: Callable[[DataFrame, int], bool],
    output_mode: str,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not commit_batch(batch_df, batch_id):
            # The result is already committed, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()

    return (
        checkpointed_writer(stream, folder)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )


def _result_table(
    spark: SparkSession, folder: str, combine: Combine = keep_all
) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/result", combine)
