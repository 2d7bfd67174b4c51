"""Cosine similarity search and regression on dense vectors."""

import numpy as np
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.numbers import is_finite
from tallyplane.functions.vectors import (
    as_ml_vector,
    cosine_distance_from_dot,
    is_valid_vector,
    vector_dot,
    vector_norm,
)
from tallyplane.jobs.vector_index import VectorIndex
from tallyplane.ml.linear import (
    GradientDescentModel,
    GradientDescentRegression,
    register_predictor,
)
from tallyplane.ml.lsh import HyperplaneLSH, HyperplaneLSHModel
from tallyplane.operators import hash_quality, hashing, similarity
from tallyplane.operators.features import filter_valid_points
from tallyplane.operators.ranking import top_k
from tallyplane.operators.regression import mean_absolute_error, fit_ols, predict
from tallyplane.plans.staging import CUTOFF, new_scratch_path
from tallyplane.plans.vector_inputs import (
    DIMENSION,
    load_lsh_model,
    read_valid_probes,
    select_valid_vectors,
)
from tallyplane.sources.tables import read_table, create_local_dataframe
from tallyplane.workspace import checkpoint


def lsh_fit_and_hash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, reload and fit an LSH estimator, then hash every vector into its two hash tables."""
    path = new_scratch_path(spark, "estimator")
    estimator = HyperplaneLSH(inputCol="vector", numHashTables=2, seed=42)
    Pipeline(stages=[estimator]).write().overwrite().save(path)
    vectors = _vectors(spark, data_dir)
    if not vectors.take(1):
        return create_local_dataframe(
            spark, [], "vector_id bigint, table_no int, plane array<int>, hash int"
        )
    model = Pipeline.load(path).fit(vectors)

    plane_rows = enumerate(model.stages[0].getPlanes()[:, 0].astype(int).tolist())
    planes = F.broadcast(
        create_local_dataframe(spark, plane_rows, "table_no int, plane array<int>")
    )
    hashes = model.transform(vectors).selectExpr(
        "id", "posexplode_outer(hashes) AS (table_no, h)"
    )
    return hashes.join(planes, "table_no").selectExpr(
        "id AS vector_id", "table_no", "plane", "int(h) AS hash"
    )


def lsh_model_reload_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a model with predefined hyperplanes, then compute three hashes per vector."""
    path = new_scratch_path(spark, "model")
    load_lsh_model(spark, data_dir, "plain").setInputCol(
        "vector"
    ).write().overwrite().save(path)
    hashed = HyperplaneLSHModel.load(path).transform(_vectors(spark, data_dir))
    columns = [f"int(hashes[{table_no}]) AS hash_{table_no}" for table_no in range(3)]
    return hashed.selectExpr("id AS vector_id", *columns)


def lsh_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probe-vector pairs that share a hash and are within a cosine distance of 0.7."""
    probes = read_table(spark, data_dir, "probe_vectors")
    pairs = load_lsh_model(spark, data_dir, "plain").pairsById(
        probes, _read_feature_vectors(spark, data_dir), 0.7, "probe_id", "vector_id"
    )
    return pairs.toDF("probe_id", "vector_id", "distance")


def lsh_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered vector pairs that share a bucket and are within a distance of 0.05."""
    features_df = _read_feature_vectors(spark, data_dir)
    model = load_lsh_model(spark, data_dir, "banded")
    return model.pairsById(features_df, features_df, 0.05, "vector_id")


def lsh_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first probe's ten nearest neighbors among vectors that share a hash with it."""
    query_vector = _read_first_probe(spark, data_dir)
    if query_vector is None:
        return create_local_dataframe(
            spark, [], "place int, vector_id bigint, distance double"
        )
    model = load_lsh_model(spark, data_dir, "plain")
    return model.neighborsById(
        _read_feature_vectors(spark, data_dir), query_vector, 10, "vector_id"
    )


def lsh_batch_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's ten nearest neighbors among vectors that share a bucket with it."""
    return _find_ten_nearest(
        spark, data_dir, load_lsh_model(spark, data_dir, "banded").getPlanes()
    )


def exact_cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's ten exact nearest neighbors, the ground truth for LSH search."""
    return _find_ten_nearest(spark, data_dir, hashing.exact_search_planes(DIMENSION))


def vector_norms_and_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's norm, and its dot product with and distance to the first probe."""
    query_vector = _read_first_probe(spark, data_dir)
    if query_vector is None:
        return create_local_dataframe(
            spark, [], "vector_id bigint, norm double, dot double, distance double"
        )
    dot_products = _vectors(spark, data_dir).select(
        F.col("id").alias("vector_id"),
        vector_norm("vector").alias("norm"),
        vector_dot("vector", query_vector).alias("dot"),
    )
    distance = cosine_distance_from_dot(
        F.col("dot"), F.col("norm") * vector_norm(query_vector)
    )
    return dot_products.withColumn("distance", distance)


def lsh_hash_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each probe's mean distance to vectors, grouped by the number of matching hashes."""
    planes = load_lsh_model(spark, data_dir, "plain").getPlanes()
    probes = read_valid_probes(spark, data_dir)
    vectors = _vectors(spark, data_dir)
    profile = hash_quality.profile_hash_agreement(probes, vectors, planes)
    return profile.withColumnRenamed("id", "probe_id")


def lsh_neighbor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the collision rate across hash tables for each probe and its ten exact neighbors.

    LSH search misses exactly the neighbors with an agreement of 0.
    """
    planes = load_lsh_model(spark, data_dir, "banded").getPlanes()
    probes = read_valid_probes(spark, data_dir)
    vectors = _vectors(spark, data_dir)
    neighbors = similarity.find_nearest_neighbors(
        probes, vectors, hashing.exact_search_planes(DIMENSION), 10
    )
    comparison = hash_quality.compare_pairs(
        neighbors.drop("distance"), probes, vectors, planes
    )
    return comparison.selectExpr(
        "query_id AS probe_id",
        "place",
        "match_id AS vector_id",
        "distance",
        "agreement",
    )


def lsh_recall_by_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the candidate count and recall at a distance of 0.2 by number of hash tables."""
    planes = load_lsh_model(spark, data_dir, "banded").getPlanes()
    probes = read_valid_probes(spark, data_dir)
    vectors = _vectors(spark, data_dir)
    return hash_quality.recall_by_tables(probes, vectors, planes, 0.2)


def lsh_bucket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bucket sizes per predefined model and hash table to estimate self-join cost."""
    model_names = (
        read_table(spark, data_dir, "hyperplanes")
        .agg(F.collect_set("model_name"))
        .first()[0]
    )
    planes_by_model = {
        name: load_lsh_model(spark, data_dir, name).getPlanes() for name in model_names
    }
    return hash_quality.profile_buckets(_vectors(spark, data_dir), planes_by_model)


def lsh_index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each new vector's nearest indexed match within 0.1, then index the new vectors."""
    features_df = _read_feature_vectors(spark, data_dir)
    is_old = F.coalesce(F.col("added_at") < CUTOFF, F.lit(False))
    old_df = select_valid_vectors(features_df.filter(is_old))
    new_df = select_valid_vectors(features_df.filter(~is_old))
    model = load_lsh_model(spark, data_dir, "banded")
    index = VectorIndex.create(old_df, model, new_scratch_path(spark, "index"))
    matches = checkpoint(index.nearest(new_df, k=1, threshold=0.1))
    index.add(new_df)
    joined = new_df.join(matches, F.col("id") == F.col("query_id"), "left")
    return joined.select(F.col("id").alias("vector_id"), "match_id", "distance")


def vector_label_from_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing label as the mean of up to five labeled LSH neighbors within 0.3."""
    features_df = _read_feature_vectors(spark, data_dir)
    has_label = F.coalesce(is_finite(F.col("label")), F.lit(False))
    labeled = features_df.filter(has_label)
    unlabeled = select_valid_vectors(features_df.filter(~has_label))
    planes = load_lsh_model(spark, data_dir, "banded").getPlanes()
    neighbors = similarity.find_nearest_neighbors(
        unlabeled, select_valid_vectors(labeled), planes, 5, 0.3
    )
    mean_labels = similarity.mean_neighbor_label(
        neighbors, labeled.withColumnRenamed("vector_id", "id")
    )
    return unlabeled.join(
        mean_labels, F.col("id") == F.col("query_id"), "left"
    ).selectExpr("id AS vector_id", "nvl(neighbors, 0) AS neighbors", "prediction")


def cosine_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs within a distance of 0.05, with LSH tuned for the table size and 99% recall."""
    features_df = _read_feature_vectors(spark, data_dir)
    planes = hashing.generate_tuned_planes(
        features_df.count(), DIMENSION, threshold=0.05, recall=0.99
    )
    pairs = similarity.find_similar_pairs(
        select_valid_vectors(features_df), planes, 0.05
    )
    return pairs.toDF("id_a", "id_b", "distance")


def cosine_neighbor_graph_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an approximate k-NN graph of each vector's five nearest other vectors within 0.1."""
    features_df = _read_feature_vectors(spark, data_dir)
    planes = hashing.generate_tuned_planes(
        features_df.count(), DIMENSION, threshold=0.1, recall=0.97
    )
    edges = similarity.build_neighbor_graph(
        select_valid_vectors(features_df), planes, k=5, threshold=0.1
    )
    return edges.selectExpr(
        "query_id AS vector_id", "match_id AS neighbor_id", "distance"
    )


def vector_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact OLS weights of all 64 features, then the intercept, with the fit's MAE."""
    points = filter_valid_points(_read_feature_vectors(spark, data_dir), DIMENSION)
    coefficients = fit_ols(points, DIMENSION, intercept=True)
    n, mae = points.agg(
        F.count("*"), mean_absolute_error(predict(coefficients))
    ).first()
    rows = [(pos, weight, n, mae) for pos, weight in enumerate(coefficients)]
    return create_local_dataframe(
        spark, rows, "pos int, weight double, n bigint, mae double"
    )


def gd_wide_fit_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gradient descent coefficients as saved at iteration 15 and after resuming to 40."""
    features_df = _read_feature_vectors(spark, data_dir)
    path = new_scratch_path(spark, "paused_model")
    estimator = GradientDescentRegression(
        numFeatures=DIMENSION, maxIter=40, stepSize=0.05
    )
    estimator.setParams(stopAfter=15).fit(features_df).save(path)
    paused_model = GradientDescentModel.load(path)
    weight_pairs = zip(
        paused_model.getCoefficients(),
        paused_model.resume(features_df).getCoefficients(),
        strict=True,
    )
    rows = [(pos, *weights) for pos, weights in enumerate(weight_pairs)]
    return create_local_dataframe(
        spark, rows, "pos int, weight_at_stop double, weight double"
    )


def sql_vector_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every vector by calling a model as a SQL function on a column of ML vectors."""
    valid_features = F.when(is_valid_vector("features", DIMENSION), F.col("features"))
    vectors = _read_feature_vectors(spark, data_dir).withColumn(
        "features", as_ml_vector(valid_features)
    )
    function_name = register_predictor(
        spark, GradientDescentRegression(numFeatures=DIMENSION).fit(vectors)
    )
    query = (
        f"SELECT vector_id, {function_name}(features) AS prediction FROM {{vectors}}"
    )
    return spark.sql(query, vectors=vectors)


def _read_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_vectors")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_valid_vectors(_read_feature_vectors(spark, data_dir))


def _read_first_probe(spark: SparkSession, data_dir: str) -> list[float] | None:
    first_row = top_k(read_valid_probes(spark, data_dir), ["id"], 1).first()
    return first_row["vector"] if first_row else None


def _find_ten_nearest(
    spark: SparkSession, data_dir: str, planes: np.ndarray
) -> DataFrame:
    probes = read_valid_probes(spark, data_dir)
    vectors = _vectors(spark, data_dir)
    return similarity.find_nearest_neighbors(probes, vectors, planes, 10).selectExpr(
        "query_id AS probe_id", "place", "match_id AS vector_id", "distance"
    )
