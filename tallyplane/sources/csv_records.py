"""Read a single CSV file in parallel, even when its quoted fields contain line breaks.

Under RFC 4180, quotes are balanced within a record. A line with an odd number of quotes therefore
opens or closes a multiline record, and the running count of such lines determines which. A stray
quote inside an unquoted field would corrupt the count for the rest of the file, so it fails the
job, as does an unclosed quote.
"""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyplane.operators.joins import join_lookup
from tallyplane.sources.file_order import FILE_NAME, with_scan_position
from tallyplane.sources.text_files import scan_text

_MAX_RECORD_BYTES = 256 * 2**20


def scan_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read the raw text of each non-blank ``record``, with its ``file_name`` and scan position.

    ``_opens_file`` marks the first record of every file and part.
    """
    lines = _with_odd_quote_line_count(with_scan_position(scan_text(spark, path)), sep)
    is_complete_record = F.expr("_odd = 0 AND _odd_before % 2 = 0")
    line_columns = ["_start", "_serial", "_opens_file", "line"]
    multiline_records = (
        lines.filter(~is_complete_record)
        .groupBy(FILE_NAME, "_path", F.expr("_odd_before DIV 2"))
        .agg(F.sort_array(F.collect_list(F.struct(*line_columns))).alias("pieces"))
        .select(
            FILE_NAME,
            "_path",
            *[F.col("pieces")[0][name].alias(name) for name in line_columns[:-1]],
            F.array_join("pieces.line", "\n").alias("line"),
        )
    )
    records = (
        lines.filter(is_complete_record)
        .select(FILE_NAME, "_path", *line_columns)
        .unionByName(multiline_records)
    )
    records = records.withColumn("record", F.rtrim("line", F.lit("\r")))
    return records.filter("record != ''").drop("line")


def _with_odd_quote_line_count(lines: DataFrame, sep: str) -> DataFrame:
    """Count preceding odd-quote lines per input split, adding the file's earlier split totals."""
    split_keys = ["_path", "_start"]
    flagged_lines = lines.withColumn("_odd", F.regexp_count("line", F.lit('"')) % 2)
    split_window = Window.partitionBy(*split_keys).orderBy("_serial")
    with_counts = join_lookup(
        flagged_lines, _summarize_splits(flagged_lines), split_keys, weight="_lines"
    ).withColumns(
        {
            "_odd_before": F.col("_earlier")
            + F.sum("_odd").over(split_window)
            - F.col("_odd"),
            "_opens_file": (F.col("_start") == 0)
            & (F.row_number().over(split_window) == 1),
        }
    )
    open_field = '"(?:[^"]++|"")*+'
    escaped_sep = re.escape(sep)
    multiline_start_pattern = (
        rf'\A(?:(?:{open_field}"|[^"{escaped_sep}]*+){escaped_sep})*+{open_field}\z'
    )
    has_stray_quote = F.expr("_odd = 1 AND _odd_before % 2 = 0") & ~F.col("line").rlike(
        multiline_start_pattern
    )
    error_message = F.format_string(
        "a stray quote in %s: %s", "_path", F.left("line", F.lit(200))
    )
    validated_count = F.when(has_stray_quote, F.raise_error(error_message)).otherwise(
        F.col("_odd_before")
    )
    return with_counts.withColumn("_odd_before", validated_count)


def _summarize_splits(flagged_lines: DataFrame) -> DataFrame:
    """Count each split's lines (``_lines``) and the odd-quote lines before it (``_earlier``).

    Unbalanced quotes in a file fail the job.
    """
    totals = flagged_lines.groupBy("_path", "_start").agg(
        F.sum("_odd").alias("odd"),
        F.count("*").alias("_lines"),
        F.sum(F.octet_length("line")).alias("size"),
    )
    file_window = Window.partitionBy("_path")
    preceding_count = F.sum("odd").over(file_window.orderBy("_start")) - F.col("odd")
    quoted_split_bytes = F.expr("if(odd = 0 AND earlier % 2 = 1, size, 0)")
    open_field_bytes = F.sum(quoted_split_bytes).over(
        Window.partitionBy("_path", "earlier")
    )
    has_unclosed_quote = (F.sum("odd").over(file_window) % 2 == 1) | (
        open_field_bytes > _MAX_RECORD_BYTES
    )
    error_message = F.format_string("a stray quote in %s is not closed", "_path")
    validated_count = F.when(
        has_unclosed_quote, F.raise_error(error_message)
    ).otherwise(F.col("earlier"))
    with_counts = totals.withColumn("earlier", preceding_count)
    return with_counts.select(
        "_path", "_start", "_lines", validated_count.alias("_earlier")
    )
