"""Compute the mean and variance of one field in raw CSV exports, and write them as TSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyplane.functions.moments import variance_or_zero
from tallyplane.functions.numbers import to_number
from tallyplane.functions.text import quoted
from tallyplane.operators import moments
from tallyplane.operators.reshape import parse_numeric
from tallyplane.sources import csv_files
from tallyplane.sources.csv_files import DEFAULT_CSV, CsvFormat
from tallyplane.sources.file_order import FILE_NAME
from tallyplane.sources.outputs import require_disjoint_paths

# Zero-based index of the price field in a listings export.
PRICE_FIELD = 9

_FILE_SUMMARY = f"{FILE_NAME} string, n bigint, mean double, variance double"


def mean_job(
    spark: SparkSession,
    source: str,
    output: str,
    field: int = PRICE_FIELD,
    layout: CsvFormat = DEFAULT_CSV,
) -> DataFrame:
    """Write ``n`` and ``mean`` of the zero-based ``field`` to ``output``, and read them back."""
    values = _read_numeric_field(spark, source, field, layout)
    return _write_and_read_back(moments.column_mean(values, "value"), source, output)


def summaries_job(
    spark: SparkSession,
    source: str,
    output: str,
    field: int = PRICE_FIELD,
    layout: CsvFormat = DEFAULT_CSV,
) -> DataFrame:
    """Write one mergeable summary per input file to ``output``, and read them back."""
    values = _read_numeric_field(spark, source, field, layout)
    return _write_and_read_back(
        moments.partial_moments(values, "value", [FILE_NAME]), source, output
    )


def variance_job(
    spark: SparkSession,
    source: str,
    output: str,
    field: int = PRICE_FIELD,
    layout: CsvFormat = DEFAULT_CSV,
) -> DataFrame:
    """Compute and merge per-file summaries, write the result to ``output``, and read it back."""
    summaries = moments.partial_moments(
        _read_numeric_field(spark, source, field, layout), "value", [FILE_NAME]
    )
    return _write_and_read_back(moments.merge_variances(summaries), source, output)


def merge_summaries_job(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Like :func:`variance_job`, but read :func:`summaries_job` outputs matching a glob.

    The result also includes ``within_variance`` (the count-weighted mean of the variances) and
    the ``merged`` and ``skipped`` row counts. A row is skipped if its count is not positive or a
    statistic is missing; the variance is optional when ``n`` is 1.
    """
    summaries = csv_files.read_tsv(spark, source, _FILE_SUMMARY)
    n = F.col("n")
    var = variance_or_zero(F.col("n"), F.col("variance"))
    is_valid = (n > 0) & F.isnotnull("mean") & var.isNotNull()
    metrics_df = summaries.agg(
        (F.sum(F.when(is_valid, n * var)) / F.sum(F.when(is_valid, n))).alias(
            "within_variance"
        ),
        F.count_if(is_valid).alias("merged"),
        (F.count("*") - F.count_if(is_valid)).alias("skipped"),
    )
    merged_df = moments.merge_variances(summaries.filter(is_valid))
    result_df = merged_df.withColumn("tally", metrics_df.select(F.struct("*")).scalar())
    return _write_and_read_back(
        result_df.select(*merged_df.columns, "tally.*"), source, output
    )


def named_column_moments(
    spark: SparkSession,
    source: str,
    column: str,
    strict: bool = False,
    layout: CsvFormat = DEFAULT_CSV,
) -> DataFrame:
    """Compute ``n``, ``mean`` and ``variance`` directly for a column selected by header name.

    Records without a numeric value are skipped, or fail the job if ``strict`` is set.
    """
    parsed_df = parse_numeric(csv_files.scan_csv(spark, source, layout), column, strict)
    return moments.column_variance(parsed_df, quoted(column))


def _read_numeric_field(
    spark: SparkSession, source: str, field: int, layout: CsvFormat
) -> DataFrame:
    """Read one CSV field as a double, mapping headers and other non-numeric values to null.

    Aggregates ignore the nulls, but their files still appear in per-file results.
    """
    records = csv_files.scan_csv_column(spark, source, field, layout)
    return records.withColumn("value", to_number(records["value"]))


def _write_and_read_back(df: DataFrame, source: str, output: str) -> DataFrame:
    require_disjoint_paths(df.sparkSession, output, source)
    csv_files.write_tsv(df, output)
    return csv_files.read_tsv(df.sparkSession, output, df.schema)
