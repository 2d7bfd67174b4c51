"""Load plain delimited text into typed catalog tables.

Plain delimited text has no quoting: a line is split at every separator, extra fields are ignored,
and a field that is missing or cannot be cast to its type is null. The table itself is stored as
Parquet, so the text is parsed once and later queries read only the columns they need.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegralType,
    StructField,
    StructType,
)

from tallyplane.functions.numbers import to_boolean, to_integer, to_number
from tallyplane.functions.text import split_items
from tallyplane.sources.text_files import text_body
from tallyplane.workspace import create_scratch_folder


def cast_field(text: Column, field: StructField) -> Column:
    """Cast and alias a string column to match ``field``. Invalid values become null."""
    data_type = field.dataType
    if isinstance(data_type, IntegralType):
        value = to_integer(text, data_type.simpleString())
    elif isinstance(data_type, DoubleType):
        value = to_number(text)
    elif isinstance(data_type, BooleanType):
        value = to_boolean(text)
    else:
        value = text.try_cast(data_type)
    return value.alias(field.name)


def parse_delimited(lines: DataFrame, schema: StructType, sep: str = ",") -> DataFrame:
    """Parse every ``line`` into a typed row, including blank lines."""
    records = lines.select(split_items("line", sep).alias("fields"))
    return records.select(
        *[
            cast_field(F.get("fields", position), field)
            for position, field in enumerate(schema)
        ]
    )


def create_delimited_table(
    spark: SparkSession, table_name: str, schema: str, location: str | None = None
) -> None:
    """Create a typed table for :func:`load_table` if it does not exist."""
    if not spark.catalog.tableExists(table_name):
        spark.catalog.createTable(
            table_name, location, "parquet", StructType.fromDDL(schema)
        )


def load_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    sep: str = ",",
    overwrite: bool = True,
) -> DataFrame:
    """Load delimited files with a header into an existing table, and return the table."""
    with text_body(spark, path) as lines:
        parse_delimited(lines, spark.table(table_name).schema, sep).write.insertInto(
            table_name, overwrite
        )
    return spark.table(table_name)


@contextmanager
def scratch_table(spark: SparkSession, label: str, schema: str) -> Iterator[str]:
    """Create a uniquely named table in scratch storage, and drop it from the catalog on exit.

    Its files are retained until the application ends, so DataFrames read from it remain valid.
    """
    table_name = f"{label}_{uuid.uuid4().hex[:12]}"
    create_delimited_table(
        spark, table_name, schema, create_scratch_folder(spark, label)
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
