"""Parquet folders bucketed by key, so that joins on that key do not shuffle them."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyplane.sources.filesystem import StoragePath


@dataclass(frozen=True)
class BucketedFolder:
    """A bucketed Parquet folder.

    Spark reads bucketing metadata only from the catalog, so each access briefly registers a table.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    shards: int

    def read(self) -> DataFrame:
        with self._declared() as table_name:
            return self.spark.table(table_name)

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the keys into one partition per bucket, for a join or append."""
        return df.repartition(self.shards, *self.keys)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle. Each partition writes one file per bucket it contains.

        To avoid many small files, first repartition by the keys with :meth:`dealt`.
        """
        with self._declared() as table_name:
            df.select(self.spark.table(table_name).columns).write.insertInto(table_name)

    @contextmanager
    def _declared(self) -> Iterator[str]:
        table_name = f"bucketed_{uuid.uuid4().hex[:12]}"
        folder = StoragePath(self.spark, self.path)
        folder.make_folder()
        location = str(folder).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet LOCATION '{location}' "
            f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.shards} BUCKETS"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
