"""Staging helpers for queries that read or write scratch files and tables."""

from pyspark.sql import SparkSession

from tallyplane.sources.tables import read_table
from tallyplane.sources.text_files import write_text_files
from tallyplane.workspace import create_scratch_folder

# Split date for queries that train on historical rows and score newer ones.
CUTOFF = "2025-03-01"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a path in scratch storage that does not exist yet."""
    return f"{create_scratch_folder(spark, label)}/{label}"


def export_files(
    spark: SparkSession, data_dir: str, table: str, repeat_header: bool
) -> str:
    """Recreate the source files from a table of raw lines and return their directory."""
    export_dir = new_scratch_path(spark, table)
    write_text_files(read_table(spark, data_dir, table), export_dir, repeat_header)
    return export_dir
