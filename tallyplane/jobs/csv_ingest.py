"""Load quoted CSV files into a Parquet table, quarantining malformed records."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.sources.csv_files import DEFAULT_CSV, MALFORMED, CsvFormat, scan_csv


class IngestResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def ingest_csv(
    spark: SparkSession, source: str, output: str, layout: CsvFormat = DEFAULT_CSV
) -> IngestResult:
    """Ingest CSV files into a new directory, as string columns named from the header.

    Records with too few or too many fields are quarantined with their file name and raw text.
    """
    return write_by_status(
        scan_csv(spark, source, layout), F.col(MALFORMED).isNull(), output
    )


def write_by_status(records: DataFrame, is_valid: Column, output: str) -> IngestResult:
    """Write CSV records to ``status=accepted`` or ``status=quarantined``, in one pass."""
    status_df = records.withColumn(
        "status", F.when(is_valid, "accepted").otherwise("quarantined")
    )
    status_df.write.partitionBy("status").parquet(output)
    written_df = records.sparkSession.read.schema(status_df.schema).parquet(output)
    return IngestResult(
        written_df.filter("status = 'accepted'").drop("status", MALFORMED),
        written_df.filter("status = 'quarantined'").drop("status"),
    )
