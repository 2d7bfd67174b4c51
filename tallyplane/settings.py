"""Performance settings read from the session configuration. None of them affects results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.tallyplane.broadcastBytes"
TILE_ROWS = "spark.tallyplane.tileRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Keep streaming state in RocksDB instead of on the heap, and checkpoint only each batch's changes.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one operator may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def tile_rows(spark: SparkSession) -> int:
    """Return the vector count above which a bucket or group is split across multiple tasks."""
    return int(spark.conf.get(TILE_ROWS, "8192"))


def task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Clamp a task count to at least the default parallelism and at most the shuffle partitions."""
    max_tasks = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return min(max(requested_tasks, spark.sparkContext.defaultParallelism), max_tasks)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    """Like :func:`configured`, but only apply keys that are not already set on the session."""
    missing = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return configured(spark, missing)


def fixed_partitions(spark: SparkSession, tasks: int) -> AbstractContextManager:
    """Temporarily use exactly ``tasks`` shuffle partitions, with AQE coalescing disabled."""
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    return configured(spark, {SHUFFLE_PARTITIONS: str(tasks), coalesce_key: "false"})
