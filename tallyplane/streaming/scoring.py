"""Score streaming rows with a model and append the results to Parquet files."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.kernels.matching import MatchCriteria
from tallyplane.ml.linear import LinearModel
from tallyplane.operators.similarity import build_searcher
from tallyplane.sources.outputs import build_overwrite_writer
from tallyplane.streaming.sinks import checkpointed_writer


def score_stream(
    stream: DataFrame, model: LinearModel, folder: str
) -> DataStreamWriter:
    """Append each row under ``status=scored``, or ``status=quarantined`` if it is incomplete."""
    has_prediction = F.col(model.getPredictionCol()).isNotNull()
    status = F.when(has_prediction, "scored").otherwise("quarantined")
    writer = checkpointed_writer(
        model.transform(stream).withColumn("status", status), folder
    )
    return (
        writer.format("parquet")
        .partitionBy("status")
        .option("path", f"{folder}/output")
    )


def match_probes(
    vectors: DataFrame,
    probes: DataFrame,
    planes: np.ndarray,
    threshold: float,
    folder: str,
) -> DataStreamWriter:
    """Append matches with static probes in the same LSH bucket at a distance below ``threshold``.

    Each micro-batch overwrites its own output partition, so retries are idempotent.
    """
    search = build_searcher(probes, planes, MatchCriteria(threshold))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matches = search(batch_df).pairs()
        build_overwrite_writer(matches, f"{folder}/output/batch={batch_id}").format(
            "parquet"
        ).save()

    return checkpointed_writer(vectors, folder).foreachBatch(process_batch)


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the rows appended by a job in this module, if any, using the given DDL schema."""
    return spark.read.schema(schema).parquet(f"{folder}/output")
