"""Replay stored data through a streaming job, to backfill it or validate it against a batch job.

A *feed* yields one stream per run of the job, with more input files each time. The job stops
between runs, so it has to resume from its checkpoint, as it would after an outage.
"""

import math
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyplane.sources.file_order import FILE_NAME
from tallyplane.sources.filesystem import StoragePath
from tallyplane.sources.text_files import write_text_files
from tallyplane.workspace import create_scratch_folder

Feed = Iterator[DataFrame]
StreamingJob = Callable[[DataFrame, str], DataStreamWriter]

NUM_BATCHES = 3


def replay(spark: SparkSession, feed: Feed, job: StreamingJob) -> str:
    """Run ``job(stream, folder)`` until the feed is exhausted, and return the job's folder."""
    folder = create_scratch_folder(spark, "job")
    for stream in feed:
        query = job(stream, folder).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    return folder


def feed_parquet_files(spark: SparkSession, folder: str, schema: str) -> Feed:
    """Stream a folder of Parquet files in place: one file first, then the rest in a few batches."""
    table_dir = StoragePath(spark, folder)
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=math.ceil(table_dir.usage().files / (NUM_BATCHES - 1)),
        # By default the file source ignores files a week older than the newest it has seen.
        maxFileAge="36500d",
    )
    for pattern in (re.sub(r"\W", r"\\\g<0>", table_dir.some_data_file()), "*"):
        yield reader.parquet(folder, pathGlobFilter=pattern)


def feed_rows(df: DataFrame, key: str) -> Feed:
    """Stream a DataFrame in hash-partitioned batches. Rows with the same ``key`` arrive together."""
    spark = df.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'deliveries')}/waiting"
    _assign_batches(df, key).write.partitionBy("delivery").parquet(staging_dir)
    if not _list_staged_batches(spark, staging_dir):
        df.write.parquet(f"{staging_dir}/delivery=empty")
    reader = spark.readStream.schema(df.schema)
    return (
        reader.parquet(input_dir, recursiveFileLookup=True)
        for input_dir in _move_batches_to_input(spark, staging_dir)
    )


def feed_text_files(lines: DataFrame, read_stream: Callable[[str], DataFrame]) -> Feed:
    """Stream a table of raw lines as whole text files, moved into ``read_stream``'s input folder."""
    spark = lines.sparkSession
    staging_dir = f"{create_scratch_folder(spark, 'deliveries')}/waiting"
    write_text_files(
        _assign_batches(lines, FILE_NAME), staging_dir, within=["delivery"]
    )
    if not _list_staged_batches(spark, staging_dir):
        lines.select("line").write.text(f"{staging_dir}/delivery=empty")
    return map(read_stream, _move_batches_to_input(spark, staging_dir))


def _assign_batches(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn("delivery", F.pmod(F.xxhash64(key), F.lit(NUM_BATCHES)))


def _list_staged_batches(spark: SparkSession, staging_dir: str) -> list[str]:
    """List the staged batch folders.

    An empty table has none, so callers stage an empty batch to make the job write a result.
    """
    return sorted(StoragePath(spark, f"{staging_dir}/delivery=*").matches())


def _move_batches_to_input(spark: SparkSession, staging_dir: str) -> Iterator[str]:
    """Move staged batches into an input folder one at a time, yielding its path after each."""
    input_dir = create_scratch_folder(spark, "inbox")
    for index, batch_dir in enumerate(_list_staged_batches(spark, staging_dir)):
        StoragePath(spark, batch_dir).move_to(
            StoragePath(spark, f"{input_dir}/{index}")
        )
        yield input_dir
