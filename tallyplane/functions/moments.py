"""Summary statistics (count, mean, sample variance) that can be merged without the raw rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyplane.functions.text import quoted

MOMENTS = ("n", "mean", "variance")


def moment_aggregates(value: Column | str) -> list[Column]:
    """Return the ``n``, ``mean`` and ``variance`` aggregate expressions, ignoring nulls."""
    return [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.var_samp(value).alias("variance"),
    ]


def variance_or_zero(n: Column, variance: Column) -> Column:
    """Return ``variance`` if the summary covers more than one value, otherwise zero."""
    return F.when(n > 1, variance).otherwise(0.0)


def merge_moments(summaries_col: str) -> Column:
    """Merge a short array of non-empty ``(n, mean, variance)`` structs into one.

    Uses the pairwise update of Chan, Golub and LeVeque, which works on differences of means and
    is therefore numerically stable when the mean is large relative to the standard deviation.
    """
    return F.expr(f"""aggregate(
            {quoted(summaries_col)},
            struct(0L AS n, 0D AS mean, 0D AS squares),
            (a, b) -> struct(
                a.n + b.n AS n,
                a.mean + (b.mean - a.mean) * (b.n / (a.n + b.n)) AS mean,
                a.squares + if(b.n > 1, (b.n - 1) * b.variance, 0)
                    + a.n * (b.n / (a.n + b.n)) * (b.mean - a.mean) * (b.mean - a.mean) AS squares
            ),
            a -> struct(a.n AS n, a.mean AS mean, try_divide(a.squares, a.n - 1) AS variance)
        )""")
