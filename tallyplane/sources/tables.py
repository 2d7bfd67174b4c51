"""Schemas and readers for the built-in queries' Parquet tables, plus small local DataFrames."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyplane.sources.filesystem import StoragePath

_APPLICATION_SCHEMA = """row_id bigint, gre_score double, toefl_score double, university_rating double,
    sop double, lor double, cgpa double, research double"""

SCHEMAS = {
    "listings": """listing_id bigint, name string, host_id bigint, host_name string,
        neighbourhood_group string, neighbourhood string, latitude double, longitude double,
        room_type string, price string, minimum_nights int, number_of_reviews int,
        last_review date, reviews_per_month double, availability_365 int,
        scraped_at timestamp_ntz, delivered_on date""",
    "listing_lines": "line_id bigint, file_name string, line string",
    "price_chunks": """chunk_id bigint, market string, price_count bigint, price_mean double,
        price_variance double""",
    "artists": """mbid string, artist_mb string, artist_lastfm string, country_mb string,
        country_lastfm string, tags_mb string, tags_lastfm string, listeners_lastfm int,
        scrobbles_lastfm int, ambiguous_artist boolean""",
    "artist_lines": "line_id bigint, file_name string, line string",
    "admissions": f"{_APPLICATION_SCHEMA}, chance_of_admit double",
    "applicants": _APPLICATION_SCHEMA,
    "training_points": "point_id bigint, features array<double>, label double",
    "reviews": """review_id bigint, hotel_id bigint, posted_at timestamp_ntz, review string,
        rating int""",
    "review_lines": "line_id bigint, file_name string, line string",
    "benchmark": "item_id bigint, text string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "feature_vectors": """vector_id bigint, features array<double>, label double,
        added_at timestamp_ntz""",
    "probe_vectors": "probe_id bigint, features array<double>",
    "hyperplanes": """plane_id bigint, model_name string, table_no int, plane_no int,
        plane array<double>""",
}

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 256 * 2**10


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioned if needed for heavy per-row work. Its first column must be an id."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition the Parquet table read from ``path`` if its scan has too little parallelism.

    A task reads at least one whole row group, so a table with few row groups would leave cores
    idle and is repartitioned by its first column, which must be an id. Others are not shuffled.
    """
    spark = df.sparkSession
    num_files, total_bytes = StoragePath(spark, path).usage()
    scan_tasks = max(num_files, total_bytes // _ROW_GROUP_BYTES)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if num_partitions > 2 * scan_tasks
        else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of coefficients, that can be read without running tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
