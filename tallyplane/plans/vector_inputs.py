"""Prepare the vector, probe and hyperplane tables as inputs for the search operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.ml.lsh import HyperplaneLSHModel
from tallyplane.operators.hashing import planes_from_table, to_vector_table
from tallyplane.sources.tables import read_table

DIMENSION = 64


def load_lsh_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> HyperplaneLSHModel:
    """Load the named LSH model from the ``hyperplanes`` table."""
    planes = read_table(spark, data_dir, "hyperplanes").filter(
        F.col("model_name") == model_name
    )
    return HyperplaneLSHModel(planes=planes_from_table(planes))


def read_valid_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid ``probe_vectors`` rows as a vector table."""
    probes = read_table(spark, data_dir, "probe_vectors")
    return to_vector_table(probes, "probe_id", "features", DIMENSION)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Convert the valid ``feature_vectors`` rows to a vector table."""
    return to_vector_table(df, "vector_id", "features", DIMENSION)
