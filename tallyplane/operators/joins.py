"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyplane.settings import broadcast_bytes
from tallyplane.workspace import measure, estimate_row_bytes


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal, as ``groupBy`` does."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, split into broadcast and shuffle parts.

    ``hot`` is known to fit the broadcast budget. ``rare`` holds the remaining keys, none of which
    is frequent enough to skew a shuffle; it is ``None`` if the whole table fits.
    """

    hot: DataFrame
    rare: DataFrame | None

    @classmethod
    def of(
        cls, lookup_df: DataFrame, weight: str, budget_fraction: float = 1.0
    ) -> "Lookup":
        """Materialize ``lookup_df`` and split it by the key frequencies in column ``weight``.

        If the table exceeds the budget, a key is hot when its fraction of the total weight exceeds
        its fraction of the budget. The weight fractions sum to 1, so all hot keys fit the budget.
        ``budget_fraction`` is the fraction of the session's broadcast budget that may be used.
        """
        budget = broadcast_bytes(lookup_df.sparkSession) * budget_fraction
        row_bytes = estimate_row_bytes(lookup_df.schema)
        materialized = measure(lookup_df, size=F.sum(row_bytes), weight=F.sum(weight))
        if not materialized.rows or materialized.totals["size"] <= budget:
            return cls(materialized.frame, None)
        is_hot = (
            F.coalesce(weight, F.lit(0)) / (materialized.totals["weight"] or 1) * budget
            > row_bytes
        )
        return cls(
            materialized.frame.filter(is_hot), materialized.frame.filter(~is_hot)
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a lookup with both parts projected to ``columns``."""
        rare = None if self.rare is None else self.rare.select(*columns)
        return Lookup(self.hot.select(*columns), rare)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join the lookup columns onto ``df``, shuffling only rows without a hot key."""
        if self.rare is None:
            return null_safe_join(df, F.broadcast(self.hot), on, how)
        hot_rows = null_safe_join(df, F.broadcast(self.hot), on)
        return hot_rows.unionByName(self.join_rare(df, on, how))

    def join_rare(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run the sort-merge part of :meth:`join`, for rows that match no hot key."""
        rare_rows = null_safe_join(
            df, F.broadcast(self.hot.select(*on)), on, "left_anti"
        )
        return null_safe_join(rare_rows, self.rare.hint("merge"), on, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``df`` to a table with one row per key, using a :class:`Lookup`."""
    return Lookup.of(lookup_df, weight).join(df, on, how)


def build_filtered_lookup(keys_df: DataFrame, lookup_df: DataFrame, key: str) -> Lookup:
    """Build a lookup from the rows of a large table whose unique ``key`` appears in ``keys_df``.

    If ``keys_df`` has few distinct keys, the table is filtered without being shuffled.
    """
    key_counts = keys_df.groupBy(key).agg(F.count("*").alias("_uses"))
    return Lookup.of(
        join_lookup(lookup_df, key_counts, [key], "_uses"), "_uses"
    ).select(*lookup_df.columns)
