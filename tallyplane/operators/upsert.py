"""Upsert rows into a table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, matching on non-null keys.

    An update overwrites the entire matching row, even where the new values are null.
    The added ``outcome`` column marks each row as ``kept``, ``updated`` or ``inserted``.
    """
    value_cols = [name for name in updates.columns if name not in key_cols]
    old, new = F.col("_old"), F.col("_new")
    joined = target.select(*key_cols, F.struct(*value_cols).alias("_old")).join(
        updates.select(*key_cols, F.struct(*value_cols).alias("_new")),
        list(key_cols),
        "full_outer",
    )
    outcome = (
        F.when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    merged = joined.select(
        *key_cols, F.coalesce(new, old).alias("_row"), outcome.alias("outcome")
    )
    return merged.select(*key_cols, "_row.*", "outcome")
