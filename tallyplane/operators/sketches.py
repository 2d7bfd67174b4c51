"""Approximate aggregations using bounded-size sketches that merge across tasks, days and tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approximate_percentiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    error: float = 5e-4,
) -> DataFrame:
    """Return the exact count ``n`` and a percentile ``estimate`` for each group and ``pct``.

    ``error`` is the maximum relative rank error of the estimate.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    group_stats = df.groupBy(*by).agg(
        F.count(column).alias("n"),
        F.percentile_approx(column, quantiles, int(1 / error)).alias("_estimates"),
    )
    estimates_by_pct = F.map_from_arrays(F.lit(list(percentiles)), "_estimates")
    return group_stats.select(
        *by, "n", F.explode(estimates_by_pct).alias("pct", "estimate")
    )


def build_distinct_sketches(
    df: DataFrame, by: Sequence[str], columns: Mapping[str, str], precision: int = 13
) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog sketch for each ``{name: column}`` entry, per group.

    A sketch has at most ``2 ** precision`` registers; at precision 13 its standard error is 1.2%.
    """
    sketches = [
        F.hll_sketch_agg(column, precision).alias(name)
        for name, column in columns.items()
    ]
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), *sketches)


def estimate_distinct(
    sketches: DataFrame, by: Sequence[str], sketch_cols: Sequence[str]
) -> DataFrame:
    """Merge :func:`build_distinct_sketches` output into coarser groups.

    Returns ``n_rows`` and an approximate distinct count ``est_<name>`` for each sketch column.
    """
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"est_{name}")
        for name in sketch_cols
    ]
    return sketches.groupBy(*by).agg(F.sum("n_rows").alias("n_rows"), *estimates)
