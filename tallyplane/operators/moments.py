"""Compute means and variances, merge partial aggregates, and join them back to the input rows.

A summary is a row with ``n``, ``mean`` and ``variance`` (the sample variance, null for fewer than
two values). Merging the summaries of disjoint chunks gives the exact summary of their union.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyplane.functions.moments import (
    MOMENTS,
    moment_aggregates,
    merge_moments,
    variance_or_zero,
)
from tallyplane.operators.joins import join_lookup
from tallyplane.workspace import checkpoint


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the count ``n`` and ``mean`` of a column."""
    return column_variance(df, column).select("n", "mean")


def column_variance(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the count ``n``, ``mean`` and sample ``variance`` of a column."""
    return df.agg(*moment_aggregates(column))


def partial_moments(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``variance`` for each group."""
    return df.groupBy(*by).agg(*moment_aggregates(column))


def merge_means(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge each group's summaries into a total ``n`` and a count-weighted ``mean``.

    The ``chunks`` column holds the number of non-empty summaries merged.
    """
    n = F.col("n")
    return (
        partials.filter(n > 0)
        .groupBy(*by)
        .agg(
            F.count("*").alias("chunks"),
            F.coalesce(F.sum(n), F.lit(0)).alias("n"),
            (F.sum(n * F.col("mean")) / F.sum(n)).alias("mean"),
        )
    )


def merge_variances(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge any number of summaries per group into ``n``, ``mean`` and two variances.

    ``variance`` is the sample variance of the underlying values, regardless of chunking.
    ``chunked_variance`` applies the population formula, ``sum(k * (v + (m - mean)^2)) / n``,
    directly to the chunk variances. With sample variances as input it depends on the chunking;
    it is provided for reconciliation with systems that merge that way.

    Deviations are computed from the group mean, found in a first pass, to avoid losing precision
    when the mean is large relative to the standard deviation.
    """
    chunks = checkpoint(partials.filter(F.col("n") > 0).select(*by, *MOMENTS))
    group_means = merge_means(chunks, by).select(
        *by, "chunks", F.col("mean").alias("_centre")
    )
    if by:
        with_group_mean = join_lookup(chunks, group_means, by, weight="chunks")
    else:
        with_group_mean = chunks.withColumn(
            "_centre", group_means.select("_centre").scalar()
        )

    k = F.col("n")
    delta = F.col("mean") - F.col("_centre")
    chunk_variance = variance_or_zero(k, F.col("variance"))
    n = F.sum(k)
    # Between-chunk sum of squares. The second term corrects for rounding error in the group mean.
    ss_between = F.greatest(
        F.sum(k * delta * delta) - F.pow(F.sum(k * delta), 2) / n, F.lit(0.0)
    )
    return with_group_mean.groupBy(*by).agg(
        F.coalesce(n, F.lit(0)).alias("n"),
        F.max("_centre").alias("mean"),
        F.try_divide(F.sum((k - 1) * chunk_variance) + ss_between, n - 1).alias(
            "variance"
        ),
        ((F.sum(k * chunk_variance) + ss_between) / n).alias("chunked_variance"),
    )


def pool_moments(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge a small number of summaries per group, such as one per layer of a stored table."""
    non_empty = summaries.filter(F.col("n") > 0)
    collected = non_empty.groupBy(*by).agg(
        F.collect_list(F.struct(*MOMENTS)).alias("_parts")
    )
    return collected.withColumn("_pooled", merge_moments("_parts")).select(
        *by, "_pooled.*"
    )


def rollup_moments(df: DataFrame, column: str, levels: Sequence[str]) -> DataFrame:
    """Compute summaries at every level of a hierarchy, listed outermost first, in a single pass.

    ``depth`` is the number of levels a row is grouped by, which distinguishes a null key from a
    rolled-up level. The grand total row, at depth 0, is returned even for empty input.
    """
    # An all-null row does not affect the aggregates, but forces Spark to emit the grand total.
    padded = df.select(*levels, column).unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    summaries = padded.rollup(*levels).agg(depth, *moment_aggregates(column))
    return summaries.filter((F.col("n") > 0) | (F.col("depth") == 0))


def trailing_moments(
    df: DataFrame, column: str, by: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Compute a rolling summary for each group and date that has values.

    The window covers ``days`` days, up to and including that date. It runs over daily summaries,
    so its size depends on the number of days rather than the number of input rows.
    """
    valid_df = df.filter(F.col(date_col).isNotNull() & F.col(column).isNotNull())
    window = (
        Window.partitionBy(*by).orderBy(F.unix_date(date_col)).rangeBetween(1 - days, 0)
    )
    return (
        partial_moments(valid_df, column, [*by, date_col])
        .withColumn("_days", F.collect_list(F.struct(*MOMENTS)).over(window))
        .withColumn("_pooled", merge_moments("_days"))
        .select(*by, date_col, "_pooled.*")
    )


def with_group_moments(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Join each row to its group's summary without requiring a group to fit in one task."""
    return join_lookup(df, partial_moments(df, column, by), by, weight="n")


def find_outliers(
    df: DataFrame, column: str, by: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Return rows whose absolute z-score within their group exceeds ``z_threshold``.

    Adds the ``group_mean`` and ``z`` columns.
    """
    group_stats = df.groupBy(*by).agg(
        F.count(column).alias("_n"),
        F.avg(column).alias("group_mean"),
        F.stddev_samp(column).alias("_deviation"),
        (F.min(column) < F.max(column)).alias("_varies"),
    )
    # Detect constant groups by min and max, since rounding error can make their stddev nonzero.
    with_stats = join_lookup(
        df, group_stats.filter("_varies").drop("_varies"), by, weight="_n"
    )
    z_score = F.try_divide(F.col(column) - F.col("group_mean"), F.col("_deviation"))
    outliers = with_stats.withColumn("z", z_score).filter(
        (F.abs("z") > z_threshold) & ~F.isnan("z")
    )
    return outliers.drop("_n", "_deviation")
