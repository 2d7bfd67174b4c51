"""Write, read and copy UTF-8 text files, preserving line content and order."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyplane.operators.joins import join_lookup
from tallyplane.settings import configured
from tallyplane.sources.file_order import (
    FILE_NAME,
    number_in_file_order,
    path_sort_key,
    with_file_name,
    with_scan_position,
)
from tallyplane.sources.outputs import require_disjoint_paths
from tallyplane.workspace import measure

_TEXT_SCHEMA = StructType([StructField("line", StringType())])
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_PARTITION_ID_STRIDE = 2**33
_ONE_SPLIT_PER_TASK_CONF = {
    "spark.sql.files.openCostInBytes": str(2**36),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"


def write_text_files(
    lines: DataFrame,
    folder: str,
    repeat_header: bool = False,
    within: Sequence[str] = (),
) -> None:
    """Write rows of ``file_name``, ``line_id`` and ``line`` as text files in a new folder.

    Each file becomes a folder of part files in ``line_id`` order, so large files are written in
    parallel. With ``repeat_header`` every part starts with its file's first line and is a
    standalone CSV file. The columns in ``within`` become parent partition columns.
    """
    partition_cols = [*within, FILE_NAME]
    if repeat_header:
        lines = _with_headers(lines)
    sort_cols = [*partition_cols, "line_id"]
    sorted_lines = lines.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    text = _line_with_header() if repeat_header else F.col("line")
    _write_partitioned_text(
        sorted_lines.select(*partition_cols, text.alias("line")), partition_cols, folder
    )


def write_concatenated_files(lines: DataFrame, folder: str) -> None:
    """Write the records of all files as one sequence of part files, each with a header.

    Unlike :func:`write_text_files`, this also preserves ``line_id`` order across files.
    """
    records = _with_headers(lines).filter("line_id != _header_id").orderBy("line_id")
    _write_partitioned_text(
        records.select(_line_with_header().alias("line")), [], folder
    )


def scan_text(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """Return ``line`` and ``file_name`` for every line, including blank lines.

    A ``line_sep`` of ``None`` treats LF, CR and CRLF as line terminators.
    """
    return with_file_name(
        lambda s: spark.read.schema(s).text(path, lineSep=line_sep), _TEXT_SCHEMA
    )


@contextmanager
def text_body(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield a DataFrame of ``line`` and ``file_name``, skipping the header of each file and part.

    Spark's CSV reader can skip headers, but it also skips blank lines. Consume the rows within
    the ``with`` block, where each task reads one input split and so can identify its first line.
    """
    with configured(spark, _ONE_SPLIT_PER_TASK_CONF):
        lines = scan_text(spark, path, line_sep=None).withColumn(
            "_header", _is_first_row_in_file()
        )
        yield lines.filter("NOT _header").select("line", FILE_NAME)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, a 1-based ``line_no`` and the verbatim ``line`` for every line."""
    with _scan_lines_preserving_bom(spark, path) as lines:
        numbered = number_in_file_order(lines, per_file=True).frame
    return numbered.select(FILE_NAME, (F.col("pos") + 1).alias("line_no"), "line")


def copy_text(spark: SparkSession, source: str, destination: str) -> None:
    """Copy text files to a new folder without shuffling their lines.

    Each input split becomes one part file, partitioned by the split's byte offset in its file.
    """
    require_disjoint_paths(spark, destination, source)
    listing = with_file_name(
        lambda s: spark.read.load(source, "binaryFile", s),
        StructType.fromDDL(_BINARY_FILE_SCHEMA),
    )
    part_files = listing.select(
        FILE_NAME, "length", F.col("_metadata.file_path").alias("_path")
    )
    cumulative_window = Window.partitionBy(FILE_NAME).orderBy(
        path_sort_key(F.col("_path"))
    )
    bytes_before = (F.sum("length").over(cumulative_window) - F.col("length")).alias(
        "_before"
    )

    offsets = part_files.select("_path", "length", bytes_before)
    offset = F.lpad((F.col("_before") + F.col("_start")).cast("string"), 16, "0")
    partition_cols = [FILE_NAME, "offset"]
    with _scan_lines_preserving_bom(spark, source) as lines:
        joined = join_lookup(lines, offsets, ["_path"], weight="length")
        sorted_lines = joined.withColumn("offset", offset).sortWithinPartitions(
            *partition_cols, "_serial"
        )
        _write_partitioned_text(
            sorted_lines.select(*partition_cols, "line"), partition_cols, destination
        )


@contextmanager
def _scan_lines_preserving_bom(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield lines with their scan positions, restoring the BOM (U+FEFF) that the reader strips.

    A BOM makes a file three bytes longer than its lines and line terminators account for.
    """
    scan = with_scan_position(scan_text(spark, path))
    unread_bytes = F.max("_metadata.file_size") - F.sum(F.octet_length("line") + 1)
    file_stats = scan.groupBy("_path").agg(
        unread_bytes.alias("_unread"), F.count("*").alias("_lines")
    )
    bom_files = measure(
        file_stats.filter(
            F.col("_unread").isin(2, 3)
            & ~F.col("_path").rlike(_COMPRESSED_SUFFIX_PATTERN)
        )
    )
    if not bom_files.rows:
        yield scan
        return
    with configured(spark, _ONE_SPLIT_PER_TASK_CONF):
        flagged = scan.withColumn("_opens", _is_first_row_in_file())
        lines = join_lookup(
            flagged, bom_files.frame, ["_path"], weight="_lines", how="left"
        )
        bom_prefix = F.when(
            F.col("_opens") & F.isnotnull("_unread"), "\ufeff"
        ).otherwise("")
        yield lines.withColumn("line", F.concat(bom_prefix, "line")).select(
            *scan.columns
        )


def _is_first_row_in_partition() -> Column:
    return F.monotonically_increasing_id() % _PARTITION_ID_STRIDE == 0


def _is_first_row_in_file() -> Column:
    return _is_first_row_in_partition() & (F.col("_metadata.file_block_start") == 0)


def _with_headers(lines: DataFrame) -> DataFrame:
    """Add ``_header`` and ``_header_id``: the text and id of the first line of the row's file."""
    headers = lines.groupBy(FILE_NAME).agg(
        F.min_by("line", "line_id").alias("_header"),
        F.min("line_id").alias("_header_id"),
        F.count("*").alias("_lines"),
    )
    return join_lookup(lines, headers, [FILE_NAME], weight="_lines").drop("_lines")


def _line_with_header() -> Column:
    """Return the line, prefixed with its file's header if it starts a partition mid-file."""
    needs_header = _is_first_row_in_partition() & (
        F.col("line_id") != F.col("_header_id")
    )
    return F.when(needs_header, F.concat_ws("\n", "_header", "line")).otherwise(
        F.col("line")
    )


def _write_partitioned_text(
    lines: DataFrame, partition_cols: Sequence[str], path: str
) -> None:
    lines.write.partitionBy(*partition_cols).option("maxRecordsPerFile", 0).text(path)
