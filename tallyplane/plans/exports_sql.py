"""DuckDB SQL reference queries for :mod:`tallyplane.plans.exports`."""

from tallyplane.plans.common_sql import SKIP_HEADER, CSV_FIELDS, DECIMAL, NOT_FINITE

_PRICES = f"""
WITH fields AS (SELECT file_name, ({CSV_FIELDS})[10] AS text FROM listing_lines),
prices AS (
    SELECT file_name,
        CASE WHEN regexp_full_match(text, {DECIMAL}) OR regexp_full_match(text, {NOT_FINITE})
            THEN try_cast(text AS DOUBLE) END AS price
    FROM fields
),
centred AS (
    SELECT *, price - avg(price) OVER () AS overall_gap,
        price - avg(price) OVER (PARTITION BY file_name) AS gap
    FROM prices
),
files AS (
    SELECT file_name, count(price) AS n, avg(price) AS mean,
        CASE WHEN count(price) > 1 THEN sum(gap * gap) / (count(price) - 1) END AS variance
    FROM centred GROUP BY file_name
)"""

MEAN_PRICE = f"{_PRICES} SELECT count(price) AS n, avg(price) AS mean FROM prices"

PRICE_SUMMARY_PER_FILE = f"{_PRICES} SELECT * FROM files"

PRICE_VARIANCES = f"""{_PRICES},
chunks AS (SELECT *, mean - (SELECT avg(price) FROM prices) AS gap FROM files WHERE n > 0)
SELECT count(price) AS n, avg(price) AS mean,
    CASE WHEN count(price) > 1 THEN sum(overall_gap * overall_gap) / (count(price) - 1) END
        AS variance,
    (SELECT sum(n * (coalesce(variance, 0) + gap * gap)) / sum(n) FROM chunks) AS chunked_variance
FROM centred
"""

EXPORT_PRICE_MOMENTS = f"SELECT n, mean, variance FROM ({PRICE_VARIANCES})"

WELL_FORMED_RECORDS = f"""
WITH records AS (SELECT file_name, {CSV_FIELDS} AS f FROM listing_lines {SKIP_HEADER})
SELECT file_name, f[1] AS listing_id, f[2] AS name, f[3] AS host_id, f[4] AS host_name,
    f[5] AS neighbourhood_group, f[6] AS neighbourhood, f[7] AS latitude, f[8] AS longitude,
    f[9] AS room_type, f[10] AS price, f[11] AS minimum_nights, f[12] AS number_of_reviews,
    f[13] AS last_review, f[14] AS reviews_per_month, f[15] AS availability_365
FROM records WHERE len(f) = 15
"""

FILE_HEAD_AND_TAIL = """
SELECT file_name, side,
    row_number() OVER (PARTITION BY file_name, side ORDER BY line_id * direction)::INT AS place,
    line_id, line
FROM (
    SELECT *, unnest(['head', 'tail']) AS side, unnest([1, -1]) AS direction FROM listing_lines
)
QUALIFY place <= 20
"""

NUMBERED_LINES = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no, line
FROM artist_lines
"""
