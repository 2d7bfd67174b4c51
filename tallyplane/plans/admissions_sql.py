"""DuckDB reference SQL for the :mod:`tallyplane.plans.admissions` queries that need no solver."""

_FEATURES = "gre_score, toefl_score, university_rating, sop, lor, cgpa, research"
_IS_VALID = f"len([x FOR x IN [{_FEATURES}, chance_of_admit] IF isfinite(x)]) = 8"

ASSEMBLED_FEATURES = f"""
SELECT row_id, [{_FEATURES}, 1] AS features, chance_of_admit AS label
FROM admissions WHERE {_IS_VALID}
"""

CONTIGUOUS_FOLDS = f"""
SELECT row_id, pos, (CASE WHEN pos < 5 * step THEN pos // step ELSE -1 END)::INT AS fold
FROM (
    SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS pos, count(*) OVER () // 5 AS step
    FROM admissions WHERE {_IS_VALID}
)
"""
