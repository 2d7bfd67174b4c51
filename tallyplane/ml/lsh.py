"""Locality-sensitive hashing (LSH) pipeline stages for cosine distance.

The input column may contain numeric arrays or ML vectors. Vectors with the wrong length or with
missing or non-finite entries get null hashes and are excluded from joins and searches.
"""

from collections.abc import Sequence
from typing import Any, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallyplane.functions.text import quoted
from tallyplane.functions.vectors import as_doubles, is_valid_vector
from tallyplane.ml.stages import SavedStage, param
from tallyplane.operators import hashing, similarity
from tallyplane.operators.features import infer_vector_width
from tallyplane.operators.joins import build_filtered_lookup
from tallyplane.operators.ranking import top_k, with_row_id
from tallyplane.sources.tables import create_local_dataframe
from tallyplane.workspace import checkpoint


class _LSHParams(SavedStage, HasInputCol, HasOutputCol):
    def defaults(self) -> dict[str, Any]:
        return {"inputCol": "features", "outputCol": "hashes"}

    def setInputCol(self, value: str) -> Self:
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> Self:
        return self._set(outputCol=value)

    def transformSchema(self, schema: StructType) -> StructType:
        """Validate the input column and return the output schema."""
        as_doubles(schema, self.getInputCol())
        if self.getOutputCol() in schema.names:
            raise ValueError(
                f"the output column {self.getOutputCol()!r} already exists"
            )
        hashes = StructField(self.getOutputCol(), ArrayType(LongType()))
        return StructType([*schema, hashes])


class HyperplaneLSHModel(_LSHParams, Model):
    """Appends one hash per table. With one plane per table, the hash is the dot product's sign.

    Can also be built from existing ``planes``: either one vector or a list of vectors per table.
    """

    planes = param(
        "planes",
        "the planes of each hash table",
        lambda planes: hashing.validate_planes(planes).tolist(),
    )

    def getPlanes(self) -> np.ndarray:
        """Return the hyperplanes as an array of shape (tables, planes per table, dimension)."""
        if not self.isDefined(self.planes):
            raise ValueError("the model has an empty set of planes")
        return np.array(self.getOrDefault(self.planes))

    def write(self) -> MLWriter:
        """Refuses an empty set of planes before any earlier save is replaced."""
        self.getPlanes()
        return super().write()

    def vectorTable(self, dataset: DataFrame, idCol: str) -> DataFrame:
        """Return ``id`` and ``vector`` for the rows this model can hash."""
        return hashing.to_vector_table(
            dataset, idCol, self.getInputCol(), self.getPlanes().shape[2]
        )

    def approxSimilarityJoin(
        self,
        datasetA: DataFrame,
        datasetB: DataFrame,
        threshold: float,
        distCol: str = "distCol",
    ) -> DataFrame:
        """Like :meth:`pairsById`, but needs no id column and uses Spark ML's LSH output schema.

        The ``datasetA`` and ``datasetB`` structs contain the full rows of each pair.
        """
        left = self._numbered(datasetA)
        right = left if datasetB is datasetA else self._numbered(datasetB)
        id_pairs = pairs = checkpoint(self.pairsById(left, right, threshold))
        for join_key, struct_col, df in [
            ("id_a", "datasetA", left),
            ("id_b", "datasetB", right),
        ]:
            lookup_df = df.select("id", "row").toDF(join_key, struct_col)
            pairs = build_filtered_lookup(id_pairs, lookup_df, join_key).join(
                pairs, [join_key]
            )
        return pairs.select("datasetA", "datasetB", F.col("distance").alias(distCol))

    def approxNearestNeighbors(
        self, dataset: DataFrame, key: Sequence[float], k: int, distCol: str = "distCol"
    ) -> DataFrame:
        """Like :meth:`neighborsById`, but return full rows, nearest first, as Spark ML's LSH does.

        Runs as a single scan that keeps the top ``k`` per task. Ties are broken arbitrarily.
        """
        planes = self.getPlanes()
        vector = as_doubles(dataset.schema, self.getInputCol())
        packed = dataset.select(F.struct("*").alias("row"), vector.alias("vector"))
        valid_vector = F.when(
            is_valid_vector("vector", planes.shape[2]), F.col("vector")
        )
        distance = hashing.distance_if_same_bucket(
            valid_vector, self._checked_key(key), planes
        )
        candidates = packed.select("row", distance.alias("distance")).filter(
            "distance IS NOT NULL"
        )
        return top_k(candidates, ["distance"], k).select(
            "row.*", F.col("distance").alias(distCol)
        )

    def pairsById(
        self,
        datasetA: DataFrame,
        datasetB: DataFrame,
        threshold: float,
        idColA: str = "id",
        idColB: str | None = None,
    ) -> DataFrame:
        """Return ``id_a``, ``id_b`` and ``distance`` for same-bucket pairs below ``threshold``.

        A self-join returns each pair in both orders and also pairs each vector with itself.
        """
        left = self.vectorTable(datasetA, idColA)
        if datasetA is datasetB and idColB in (None, idColA):
            pairs = similarity.cosine_self_join(left, self.getPlanes(), threshold)
        else:
            right = self.vectorTable(datasetB, idColB or idColA)
            pairs = similarity.cosine_join(left, right, self.getPlanes(), threshold)
        return pairs.toDF("id_a", "id_b", "distance")

    def neighborsById(
        self, dataset: DataFrame, key: Sequence[float], k: int, idCol: str = "id"
    ) -> DataFrame:
        """Return ``place``, id and ``distance`` for up to ``k`` nearest rows in ``key``'s buckets."""
        planes = self.getPlanes()
        vector = self._checked_key(key)
        query = create_local_dataframe(
            dataset.sparkSession, [(0, vector)], "id int, vector array<double>"
        )
        neighbors = similarity.find_nearest_neighbors(
            query, self.vectorTable(dataset, idCol), planes, k
        )
        return neighbors.select("place", F.col("match_id").alias(idCol), "distance")

    def _checked_key(self, key: Sequence[float]) -> np.ndarray:
        vector = np.array(key, dtype=float)
        dimension = self.getPlanes().shape[2]
        if vector.shape != (dimension,) or not np.isfinite(vector).all():
            raise ValueError(f"the key must have {dimension} finite entries")
        return vector

    def _numbered(self, dataset: DataFrame) -> DataFrame:
        """Return the input column, a ``row`` struct and an ``id``, checkpointed for stable ids."""
        packed = dataset.select(quoted(self.getInputCol()), F.struct("*").alias("row"))
        return checkpoint(with_row_id(packed, "id"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        self.transformSchema(dataset.schema)
        vectors = dataset.withColumn(
            "_vector", as_doubles(dataset.schema, self.getInputCol())
        )
        planes = self.getPlanes()
        valid_vector = F.when(
            is_valid_vector("_vector", planes.shape[2]), F.col("_vector")
        )
        hashes = hashing.bucket_keys(valid_vector, planes)
        return vectors.withColumn(self.getOutputCol(), hashes).drop("_vector")


class HyperplaneLSH(_LSHParams, Estimator, HasSeed):
    """Generates seeded ternary (-1, 0, 1) hyperplanes matching the most common vector length."""

    numHashTables = param(
        "numHashTables", "more tables miss fewer pairs", TypeConverters.toInt
    )
    planesPerTable = param(
        "planesPerTable", "more planes shrink the buckets", TypeConverters.toInt
    )

    def defaults(self) -> dict[str, Any]:
        return {
            **super().defaults(),
            "numHashTables": 1,
            "planesPerTable": 1,
            "seed": 0,
        }

    def getNumHashTables(self) -> int:
        return self.getOrDefault(self.numHashTables)

    def getPlanesPerTable(self) -> int:
        return self.getOrDefault(self.planesPerTable)

    def setNumHashTables(self, value: int) -> Self:
        return self._set(numHashTables=value)

    def setPlanesPerTable(self, value: int) -> Self:
        return self._set(planesPerTable=value)

    def setSeed(self, value: int) -> Self:
        return self._set(seed=value)

    def _fit(self, dataset: DataFrame) -> HyperplaneLSHModel:
        self.transformSchema(dataset.schema)
        dimension = infer_vector_width(dataset, self.getInputCol())
        planes = hashing.generate_ternary_planes(
            self.getNumHashTables(), self.getPlanesPerTable(), dimension, self.getSeed()
        )
        return self._copyValues(HyperplaneLSHModel(planes=planes))
