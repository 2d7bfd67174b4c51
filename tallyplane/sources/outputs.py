"""Write job output with safeguards against accidentally overwriting other data."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyplane.sources.filesystem import StoragePath

_OUTPUT_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")


def build_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer for ``path``, failing if it has anything but Spark output."""
    names = StoragePath(df.sparkSession, path).names()
    unexpected_names = [name for name in names if not name.startswith(_OUTPUT_PREFIXES)]
    if unexpected_names:
        raise FileExistsError(
            f"{path} holds {unexpected_names[0]!r}, which is not earlier job output"
        )
    return df.write.mode("overwrite").option("path", path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting previous output, and read it back."""
    build_overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`overwrite_table`, but require a new or empty folder, so nothing is deleted."""
    require_empty(df.sparkSession, path)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_empty(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists and is not an empty folder."""
    if StoragePath(spark, path).names():
        raise FileExistsError(f"{path} is not empty")


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Fail if the output folder equals, contains, or is inside any of the input paths or globs."""
    target = str(StoragePath(spark, output_path))
    for input_path in input_paths:
        sources = StoragePath(spark, input_path).matches()
        if any(
            _contains_path(target, source) or _contains_path(source, target)
            for source in sources
        ):
            raise ValueError(
                f"the output {output_path} overlaps the input {input_path}"
            )


def _contains_path(folder: str, path: str) -> bool:
    return f"{path}/".startswith(f"{folder.rstrip('/')}/")
