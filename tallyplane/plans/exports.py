"""Queries on raw export files: statistics, ingestion, previews and copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyplane.jobs.csv_ingest import ingest_csv
from tallyplane.jobs.csv_statistics import (
    mean_job,
    named_column_moments,
    summaries_job,
    variance_job,
)
from tallyplane.operators.ranking import preview
from tallyplane.plans.staging import export_files, new_scratch_path
from tallyplane.sources.csv_files import LF_CSV
from tallyplane.sources.tables import SCHEMAS, read_table, create_local_dataframe
from tallyplane.sources.text_files import copy_text, read_text_files

# Number of leading columns of the listings table included in an export.
_EXPORTED_FIELDS = 15


def price_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of prices in the raw listing exports."""
    export_dir = export_files(spark, data_dir, "listing_lines", repeat_header=False)
    return mean_job(
        spark, export_dir, new_scratch_path(spark, "price_mean"), layout=LF_CSV
    )


def price_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price variance of the raw listing exports by merging per-file summaries."""
    export_dir = export_files(spark, data_dir, "listing_lines", repeat_header=False)
    return variance_job(
        spark, export_dir, new_scratch_path(spark, "price_variance"), layout=LF_CSV
    )


def price_file_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a mergeable price summary per export file as TSV and return the stored summaries."""
    export_dir = export_files(spark, data_dir, "listing_lines", repeat_header=False)
    return summaries_job(
        spark, export_dir, new_scratch_path(spark, "price_summaries"), layout=LF_CSV
    )


def price_moments_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``price`` column's count, mean and variance to validate the merged results."""
    if read_table(spark, data_dir, "listing_lines").isEmpty():
        return create_local_dataframe(
            spark, [(0, None, None)], "n bigint, mean double, variance double"
        )
    export_dir = export_files(spark, data_dir, "listing_lines", repeat_header=True)
    return named_column_moments(spark, export_dir, "price")


def listings_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest well-formed export records as string columns named after the CSV header."""
    if not read_table(spark, data_dir, "listing_lines").take(1):
        names = [
            "file_name",
            *StructType.fromDDL(SCHEMAS["listings"]).names[:_EXPORTED_FIELDS],
        ]
        return create_local_dataframe(
            spark, [], ", ".join(f"{name} string" for name in names)
        )
    export_dir = export_files(spark, data_dir, "listing_lines", repeat_header=True)
    accepted = ingest_csv(
        spark, export_dir, new_scratch_path(spark, "listings")
    ).accepted
    return accepted.select("file_name", *accepted.drop("file_name").columns)


def file_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last 20 records of each export file."""
    lines = read_table(spark, data_dir, "listing_lines")
    head = preview(lines, "line_id", by=["file_name"]).withColumn("side", F.lit("head"))
    tail = preview(lines, "line_id", tail=True, by=["file_name"]).withColumn(
        "side", F.lit("tail")
    )
    return head.unionByName(tail).select(
        "file_name", "side", "place", "line_id", "line"
    )


def text_folder_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the artist dump files and read all lines back from the copy."""
    source = export_files(spark, data_dir, "artist_lines", repeat_header=False)
    destination = new_scratch_path(spark, "dump_copy")
    copy_text(spark, source, destination)
    return read_text_files(spark, destination)
