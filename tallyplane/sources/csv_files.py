"""Read and write quoted CSV, numeric CSV, tab-separated results and prediction files."""

import csv
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyplane.functions.numbers import number_sql, to_number
from tallyplane.functions.text import quoted
from tallyplane.operators.ranking import Order
from tallyplane.sources.csv_records import scan_records
from tallyplane.sources.file_order import (
    FILE_NAME,
    SCAN_POSITION_COLUMNS,
    number_in_file_order,
    with_file_name,
    with_scan_position,
)
from tallyplane.sources.outputs import build_overwrite_writer
from tallyplane.sources.text_files import scan_text

MALFORMED = "malformed_record"

# RFC 4180: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
_QUOTING = {"quote": '"', "escape": '"'}
_PRESERVE_WHITESPACE = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TSV = {**_QUOTING, **_PRESERVE_WHITESPACE, "sep": "\t", "nullValue": r"\N"}


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect options.

    ``multi_line`` allows line breaks inside quotes, but limits reads to one task per file or part.
    For a large file, either disable it or set ``strict_quotes``, which requires RFC 4180 quoting.
    If ``line_end`` is unset, LF or CRLF is detected from each file's first line break.
    """

    sep: str = ","
    multi_line: bool = True
    strict_quotes: bool = False
    line_end: str | None = None

    def options(self) -> dict[str, str | bool]:
        """Return the options for Spark's CSV reader."""
        line_sep_option = {"lineSep": self.line_end} if self.line_end else {}
        return {
            **_QUOTING,
            **line_sep_option,
            "sep": self.sep,
            "multiLine": self.multi_line,
        }


DEFAULT_CSV = CsvFormat()
SINGLE_LINE_CSV = CsvFormat(multi_line=False)
# For continuation parts of a file, whose first line break may be inside a quoted field.
LF_CSV = CsvFormat(line_end="\n")


def read_header_names(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Return the header fields from one of the CSV files under ``path``."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    header_row = lines.filter(
        "_metadata.file_block_start = 0 AND trim(value) != ''"
    ).first()
    if header_row is None:
        raise ValueError(f"there is no CSV header in {path}")
    return next(csv.reader([header_row["value"]], delimiter=sep))


def scan_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = DEFAULT_CSV,
    column_names: Sequence[str] = (),
    places: bool = False,
) -> DataFrame:
    """Read CSV files with a header as string columns, plus ``malformed_record`` and ``file_name``.

    Column names come from the header, and a header mismatch between files fails the job. If
    ``column_names`` is given, columns are mapped by position instead. Empty fields are null.
    ``malformed_record`` holds the raw text of a record with too few or too many fields, and is
    null otherwise. Set ``places`` to include the scan position columns.
    """
    header = () if column_names else read_header_names(spark, path, csv_format.sep)
    schema = _string_schema([*(column_names or _make_safe_header(header)), MALFORMED])
    records = _scan_fields(spark, path, schema, csv_format, header)
    return records if places else records.drop(*SCAN_POSITION_COLUMNS)


def scan_csv_column(
    spark: SparkSession, path: str, index: int, csv_format: CsvFormat = DEFAULT_CSV
) -> DataFrame:
    """Read the field at a 0-based ``index`` as the string column ``value``, with ``file_name``.

    Headers are read as data, and the value is null for records with too few fields.
    """
    records = _scan_fields(spark, path, _schema_up_to(index), csv_format, header=None)
    return records.select(FILE_NAME, "value")


def stream_csv_column(
    spark: SparkSession, folder: str, index: int, csv_format: CsvFormat = DEFAULT_CSV
) -> DataFrame:
    """Stream the ``value`` column of :func:`scan_csv_column` from files that land in a folder."""
    options = dict(csv_format.options(), recursiveFileLookup=True)
    return spark.readStream.load(folder, "csv", _schema_up_to(index), **options).select(
        "value"
    )


def scan_numeric_csv(
    spark: SparkSession, path: str, sep: str = ",", key: str | None = None
) -> DataFrame:
    """Read CSV files with a header as doubles, by position. Empty fields are null.

    A value that is not a number, NaN or infinity fails the job, as does a record with the wrong
    field count. The ``key`` column is read as a 64-bit integer, as a double could lose precision.
    """
    header = read_header_names(spark, path, sep)
    column_names = _make_safe_header(header)
    options = dict(
        _QUOTING, sep=sep, header=True, mode="FAILFAST", recursiveFileLookup=True
    )
    raw_df = spark.read.load(
        path,
        "csv",
        _string_schema(column_names),
        **options,
        **_header_validation_options(header),
    )
    cast_exprs = [
        f"bigint({quoted(name)})" if name == key else number_sql(name)
        for name in column_names
    ]
    # Spark does not push later filters through a generator, so each field is parsed once.
    return raw_df.selectExpr(f"stack(1, {', '.join(cast_exprs)})").toDF(*column_names)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as quoted CSV, with a header in every part file."""
    df.write.options(**_QUOTING, **_PRESERVE_WHITESPACE, header=True).csv(folder)


def write_tsv(df: DataFrame, folder: str) -> None:
    r"""Write headerless TSV with ``\N`` for null, overwriting previous output."""
    build_overwrite_writer(df, folder).format("csv").options(**_TSV).save()


def read_tsv(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """Read the output of :func:`write_tsv`. Doubles and nulls round-trip exactly."""
    return spark.read.load(folder, "csv", schema, **_TSV, mode="FAILFAST")


def write_predictions(
    df: DataFrame, folder: str, order_by: Order, column: str = "prediction"
) -> None:
    """Write one value per line in the given order, blank for null, overwriting previous output."""
    line = F.coalesce(F.col(column).cast("string"), F.lit(""))
    build_overwrite_writer(df.orderBy(*order_by).select(line), folder).format(
        "text"
    ).save()


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_predictions` as a 1-based ``line_no`` and ``prediction``."""
    lines = number_in_file_order(
        with_scan_position(scan_text(spark, folder).select("line"))
    ).frame
    return lines.select(
        (F.col("pos") + 1).alias("line_no"),
        to_number(F.col("line")).alias("prediction"),
    )


def _scan_fields(
    spark: SparkSession,
    path: str,
    schema: StructType,
    csv_format: CsvFormat,
    header: Sequence[str] | None,
) -> DataFrame:
    """Parse CSV files, validating each file's first record against ``header``.

    An empty ``header`` accepts any header. None means the first record is data.
    """
    options = dict(csv_format.options(), columnNameOfCorruptRecord=MALFORMED)
    if not (csv_format.multi_line and csv_format.strict_quotes):
        options |= {"header": header is not None, **_header_validation_options(header)}
        load = partial(spark.read.load, path, "csv", **options)
        return with_scan_position(with_file_name(load, schema))
    fields = F.from_csv("record", schema.toDDL(), options)
    records = scan_records(spark, path, csv_format.sep)
    if header is not None:
        expected = [F.lit(name or None).cast("string") for name in (*header, None)]
        matches_header = fields == F.struct(*expected) if header else F.lit(True)
        error_message = F.format_string(
            "CSV header does not conform in %s: %s", "_path", "record"
        )
        is_header = F.when(matches_header, True).otherwise(F.raise_error(error_message))
        records = records.filter(
            ~F.when(F.col("_opens_file"), is_header).otherwise(False)
        )
    return records.withColumn("fields", fields).select(
        "fields.*", FILE_NAME, *SCAN_POSITION_COLUMNS
    )


def _make_safe_header(header: Sequence[str]) -> list[str]:
    """Suffix empty and duplicate column names with their position, as Spark's reader does."""
    name_counts = Counter(name.lower() for name in header)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{position}"
        for position, name in enumerate(header)
    ]


def _header_validation_options(header: Sequence[str] | None) -> dict[str, bool]:
    """Enable Spark's per-file header validation if the header is used as column names unchanged."""
    return {"enforceSchema": not header or _make_safe_header(header) != header}


def _schema_up_to(index: int) -> StructType:
    return _string_schema([*(f"_c{position}" for position in range(index)), "value"])


def _string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])
