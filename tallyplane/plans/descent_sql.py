"""DuckDB reference SQL for the non-iterative :mod:`tallyplane.plans.descent` queries."""

_POINTS = """
WITH points AS (
    SELECT features[1] AS x1, features[2] AS x2, features[3] AS x3, label
    FROM training_points
    WHERE len(features) = 3 AND len([x FOR x IN features IF isfinite(x)]) = 3 AND isfinite(label)
)"""

GRADIENT_AT_ONE_HALF = f"""{_POINTS},
residuals AS (SELECT *, 0.5 * x1 + 0.5 * x2 + 0.5 * x3 + 0.5 - label AS r FROM points)
SELECT unnest([0, 1, 2, 3]) AS pos,
    unnest([avg(x1 * r), avg(x2 * r), avg(x3 * r), avg(r)]) AS gradient, count(*) AS n
FROM residuals
"""

ERROR_OF_GIVEN_COEFFICIENTS = f"""{_POINTS},
errors AS (SELECT abs(label - (1.5 * x1 + 0.3 * x2 - 0.7 * x3 + 1)) AS miss FROM points)
SELECT count(*) AS n, (SELECT count(*) FROM training_points) - count(*) AS skipped,
    avg(miss) AS mae, max(miss) AS max_error
FROM errors
"""
