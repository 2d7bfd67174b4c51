"""A persistent LSH index, so that vectors are hashed once and searched many times.

The index stores two datasets: the vectors, bucketed by id, and their compact codes, bucketed by
hash table and bucket. Searches and inserts use bucketed joins, so the stored data is not shuffled.
"""

import math
import uuid

from pyspark.ml.param import TypeConverters
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.kernels.matching import MatchCriteria
from tallyplane.ml.lsh import HyperplaneLSHModel
from tallyplane.ml.stages import param
from tallyplane.operators import bucket_search, similarity
from tallyplane.operators.hashing import with_buckets
from tallyplane.settings import task_count
from tallyplane.sources.bucketed import BucketedFolder
from tallyplane.sources.filesystem import StoragePath
from tallyplane.workspace import MeasuredTable, measure

_VECTORS_PER_SHARD = 100_000


class _IndexParams(HyperplaneLSHModel):
    idType = param("idType", "the SQL type of the ids", TypeConverters.toString)
    shards = param("shards", "the tasks that share a search", TypeConverters.toInt)


class VectorIndex:
    """A single-writer index. Methods take vector tables (:mod:`tallyplane.operators.hashing`)."""

    def __init__(self, spark: SparkSession, path: str):
        params = _IndexParams.load(f"{path}/model")
        id_type = params.getOrDefault(params.idType)
        shards = params.getOrDefault(params.shards)
        vector_schema = (
            f"id {id_type}, vector array<double>, buckets array<long>, load string"
        )
        code_schema = f"{bucket_search.slice_schema(id_type)}, load string"
        self._spark = spark
        self._loads = f"{path}/loads"
        self._planes = params.getPlanes()
        self._vectors = BucketedFolder(
            spark, f"{path}/entries", vector_schema, ["id"], shards
        )
        self._codes = BucketedFolder(
            spark, f"{path}/codes", code_schema, bucket_search.SLICE_COLUMNS, shards
        )

    @classmethod
    def create(
        cls,
        vectors: DataFrame,
        model: HyperplaneLSHModel,
        path: str,
        shards: int | None = None,
    ) -> "VectorIndex":
        """Build an index in a new directory. Set ``shards`` if it will grow significantly."""
        spark = vectors.sparkSession
        hashed = measure(with_buckets(vectors, model.getPlanes()))
        _IndexParams(
            planes=model.getPlanes(),
            idType=vectors.schema["id"].dataType.simpleString(),
            shards=shards or task_count(spark, hashed.rows // _VECTORS_PER_SHARD),
        ).save(f"{path}/model")
        index = cls(spark, path)
        index._store(hashed, by_id=index._vectors.dealt(hashed.frame))
        return index

    def entries(self) -> DataFrame:
        """Return ``id``, ``vector`` and ``buckets`` for all currently committed vectors."""
        return self._finished(self._vectors)

    def nearest(
        self, queries: DataFrame, k: int, threshold: float = math.inf
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours among indexed vectors sharing a bucket."""
        planes = self._planes
        criteria = MatchCriteria(threshold, k)
        if search := similarity.build_broadcast_searcher(queries, planes, criteria):
            return similarity.keep_nearest(search(self.entries()).pairs(), k)
        code_args = self._finished(self._codes), self._codes.shards
        join_inputs = (
            similarity.hash_and_pack(queries, planes, threshold),
            self.entries(),
        )
        blocks = bucket_search.build_blocks_from_slices(
            *join_inputs, *code_args, planes.shape[2], criteria
        )
        return similarity.keep_nearest(
            similarity.Search.of_blocks(blocks, criteria).pairs(), k
        )

    def add(self, vectors: DataFrame) -> None:
        """Append only vectors with new ids, so retrying or resuming a batch is idempotent."""
        existing_ids = self.entries().select("id").hint("merge")
        new_vectors = self._vectors.dealt(vectors).join(existing_ids, "id", "left_anti")
        hashed = measure(with_buckets(new_vectors, self._planes))
        self._store(hashed, by_id=hashed.frame)

    def _store(self, hashed: MeasuredTable, by_id: DataFrame) -> None:
        """Write the vectors and codes, which become visible once the load's commit marker exists.

        ``by_id`` holds the rows of ``hashed``, partitioned into shards by id.
        """
        load_id = uuid.uuid4().hex
        members = similarity.hash_and_pack(
            hashed.frame, self._planes
        ).withColumnRenamed("id", "member")
        self._vectors.append(by_id.withColumn("load", F.lit(load_id)))
        num_codes = hashed.rows * len(self._planes)
        slices = bucket_search.build_code_slices(members, num_codes, self._codes.shards)
        self._codes.append(slices.withColumn("load", F.lit(load_id)))
        StoragePath(self._spark, f"{self._loads}/{load_id}").make_marker()

    def _finished(self, dataset: BucketedFolder) -> DataFrame:
        committed_load_ids = StoragePath(self._spark, self._loads).names()
        return (
            dataset.read().filter(F.col("load").isin(committed_load_ids)).drop("load")
        )
