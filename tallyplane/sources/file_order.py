"""Recover the source file of each scanned row and the row's position within that file.

A large file is stored as a directory ``file_name=<name>`` of ordered part files, so that many tasks
can write it. The readers handle such a directory the same way as a plain file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyplane.operators.joins import join_lookup
from tallyplane.operators.ranking import NumberedRows
from tallyplane.workspace import measure

FILE_NAME = "file_name"
# A row's input split (path and byte offset) and an ID that increases within the split.
SCAN_POSITION_COLUMNS = ("_path", "_start", "_serial")


def with_file_name(
    load: Callable[[StructType], DataFrame], schema: StructType
) -> DataFrame:
    """Scan files with ``load(schema)`` and add the string column ``file_name``."""
    scan_df = load(schema)
    if FILE_NAME not in scan_df.columns:
        return scan_df.withColumn(FILE_NAME, _decode_uri(F.col("_metadata.file_name")))
    if scan_df.schema[FILE_NAME].dataType == StringType():
        return scan_df
    # Spark inferred a numeric type for names such as "007"; an explicit string type preserves them.
    return load(StructType([*schema, StructField(FILE_NAME, StringType())]))


def path_sort_key(path: Column) -> Column:
    """Return a path sort key, zero-padded so that Spark's part 99999 sorts before part 100000."""
    return F.regexp_replace(path, r"/part-(\d{5})-", "/part-0$1-")


def with_scan_position(scan_df: DataFrame) -> DataFrame:
    """Add ``SCAN_POSITION_COLUMNS`` to a file scan."""
    return scan_df.withColumns(
        {
            "_path": F.col("_metadata.file_path"),
            "_start": F.col("_metadata.file_block_start"),
            "_serial": F.monotonically_increasing_id(),
        }
    )


def scan_order() -> list[Column]:
    """Return the sort keys that put rows from :func:`with_scan_position` in file order."""
    return [path_sort_key(F.col("_path")), F.col("_start"), F.col("_serial")]


def number_in_file_order(
    positioned_df: DataFrame, per_file: bool = False
) -> NumberedRows:
    """Number the (possibly filtered) rows from :func:`with_scan_position` in file order.

    Files are ordered by path; with ``per_file``, numbering restarts at 0 for each ``file_name``.
    The rows are not shuffled: the running total uses only one row count per input split.
    """
    measured = measure(positioned_df)
    offsets_df = _compute_split_offsets(measured.frame, [FILE_NAME] if per_file else [])
    numbered_df = join_lookup(
        measured.frame, offsets_df, ["_path", "_start"], weight="_rows"
    )
    numbered_df = numbered_df.withColumn("pos", F.expr("_serial - _first + _before"))
    return NumberedRows(
        numbered_df.drop(*SCAN_POSITION_COLUMNS, "_rows", "_first", "_before"),
        measured.rows,
    )


def assign_runs_in_file_order(
    checkpoint_df: DataFrame, length: int, num_runs: int
) -> DataFrame:
    """Add a zero-based ``run`` index that increments every ``length`` rows, capped at ``num_runs``.

    ``checkpoint_df`` is a checkpoint of :func:`with_scan_position` output. Only the start position
    of each run is collected, which avoids a join against the rows.
    """
    first_run = f"(_before + {length - 1}) DIV {length}"
    last_run = f"(_before + _rows - 1) DIV {length}"
    run_starts_df = (
        _compute_split_offsets(checkpoint_df, [])
        .filter(f"{first_run} <= least({last_run}, {num_runs})")
        .selectExpr(
            "*", f"explode(sequence({first_run}, least({last_run}, {num_runs}))) AS run"
        )
        .withColumn("_serial", F.expr(f"_first + run * {length} - _before"))
    )
    run_started_exprs = [
        f"int(_place >= struct(string(X'{path.encode().hex()}'), {split_start}L, {row_id}L))"
        for path, split_start, row_id in run_starts_df.select(*scan_order()).collect()
    ]
    positioned_df = checkpoint_df.withColumn("_place", F.struct(*scan_order()))
    return positioned_df.withColumn(
        "run", F.expr(" + ".join(run_started_exprs)) - 1
    ).drop("_place", *SCAN_POSITION_COLUMNS)


def _compute_split_offsets(
    positioned_df: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Return each split's row count ``_rows``, first row ID ``_first`` and row offset ``_before``."""
    cumulative_window = Window.partitionBy(*partition_cols).orderBy(
        path_sort_key(F.col("_path")), "_start"
    )
    row_offset = (F.sum("_rows").over(cumulative_window) - F.col("_rows")).alias(
        "_before"
    )
    split_stats_df = positioned_df.groupBy(*partition_cols, "_path", "_start").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    window_input_df = split_stats_df if partition_cols else split_stats_df.coalesce(1)
    return window_input_df.select("_path", "_start", "_rows", "_first", row_offset)


def _decode_uri(name: Column) -> Column:
    """Decode percent-encoded file metadata, preserving literal plus signs."""
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
