"""DuckDB SQL reference queries for :mod:`tallyplane.plans.prices`."""

from tallyplane.plans.common_sql import DECIMAL, NOT_FINITE, PRICE_MOMENTS

_IS_PRICE = (
    f"regexp_full_match(price, {DECIMAL}) AND isfinite(try_cast(price AS DOUBLE))"
)

WITH_PRICED = f"""
WITH priced AS (
    SELECT * REPLACE (try_cast(price AS DOUBLE) AS price), price AS price_text,
        scraped_at::DATE AS seen_on
    FROM listings WHERE {_IS_PRICE}
)"""

PRICE_STATUS = f"""
SELECT listing_id, delivered_on, price AS price_text,
    CASE
        WHEN coalesce(trim(price, ' '), '') = '' THEN 'missing'
        WHEN {_IS_PRICE} THEN 'ok'
        WHEN regexp_full_match(price, {DECIMAL}) THEN 'not_finite'
        WHEN regexp_full_match(price, {NOT_FINITE}) THEN 'not_finite'
        ELSE 'invalid'
    END AS status,
    CASE WHEN {_IS_PRICE} THEN try_cast(price AS DOUBLE) END AS price
FROM listings
"""

MARKET_MEANS = """
SELECT market, count(*) AS chunks, sum(price_count)::BIGINT AS n,
    sum(price_count * price_mean) / sum(price_count) AS mean
FROM (SELECT DISTINCT * FROM price_chunks)
WHERE price_count > 0 AND isfinite(price_mean)
GROUP BY market
"""

MARKET_VARIANCES = """
WITH chunks AS (
    SELECT DISTINCT chunk_id, market, price_count AS k, price_mean AS m,
        CASE WHEN price_count = 1 THEN 0 ELSE price_variance END AS v
    FROM price_chunks
),
centred AS (
    SELECT *, sum(k * m) OVER markets / sum(k) OVER markets AS centre
    FROM chunks WHERE k > 0 AND isfinite(m) AND isfinite(v) AND v >= 0
    WINDOW markets AS (PARTITION BY market)
)
SELECT market, sum(k)::BIGINT AS n, max(centre) AS mean,
    sum((k - 1) * v + k * (m - centre) ** 2) / nullif(sum(k) - 1, 0) AS sample_variance,
    sum(k * v + k * (m - centre) ** 2) / sum(k) AS chunked_variance
FROM centred GROUP BY market
"""

ALL_CHUNKS_MERGED = """
WITH lines AS (
    SELECT DISTINCT chunk_id, price_count AS k, price_mean AS m,
        CASE WHEN price_count = 1 THEN 0 ELSE price_variance END AS v
    FROM price_chunks
),
centred AS (
    SELECT *, sum(k * m) OVER () / sum(k) OVER () AS centre
    FROM lines WHERE k > 0 AND m IS NOT NULL AND v IS NOT NULL
)
SELECT count(*) AS merged, (SELECT count(*) FROM lines) - count(*) AS skipped,
    coalesce(sum(k), 0)::BIGINT AS n, max(centre) AS mean,
    sum((k - 1) * v + k * (m - centre) ** 2) / nullif(sum(k) - 1, 0) AS variance,
    sum(k * v) / sum(k) AS within_variance,
    sum(k * v + k * (m - centre) ** 2) / sum(k) AS chunked_variance
FROM centred
"""

COUNTS_PER_HOST = """
SELECT host_id, count(*) AS n_rows, count(DISTINCT listings) AS distinct_rows,
    count(last_review) AS reviewed_rows, count(DISTINCT listing_id) AS n_listings,
    count(DISTINCT neighbourhood) AS n_neighbourhoods,
    count(*) / (SELECT count(*) FROM listings) AS row_share
FROM listings GROUP BY host_id
"""

MEAN_PRICE_BY_ROOM_TYPE = f"""{WITH_PRICED}
SELECT neighbourhood,
    coalesce(avg(price) FILTER (room_type = 'whole home'), 0) AS whole_home,
    coalesce(avg(price) FILTER (room_type = 'private room'), 0) AS private_room,
    coalesce(avg(price) FILTER (room_type = 'shared room'), 0) AS shared_room,
    coalesce(avg(price) FILTER (
        coalesce(room_type, '') NOT IN ('whole home', 'private room', 'shared room')
    ), 0) AS other_room
FROM priced GROUP BY neighbourhood
"""

MOMENTS_AT_EACH_LEVEL = f"""{WITH_PRICED}
SELECT 'neighbourhood' AS level, neighbourhood_group, neighbourhood, {PRICE_MOMENTS}
FROM priced GROUP BY neighbourhood_group, neighbourhood
UNION ALL
SELECT 'group', neighbourhood_group, NULL, {PRICE_MOMENTS} FROM priced GROUP BY neighbourhood_group
UNION ALL
SELECT 'total', NULL, NULL, {PRICE_MOMENTS} FROM priced
"""

DAILY_MOMENTS_PER_DISTRICT = f"""{WITH_PRICED}
SELECT seen_on, neighbourhood_group, {PRICE_MOMENTS} FROM priced GROUP BY ALL
"""

TRAILING_WEEK_MOMENTS = f"""{WITH_PRICED},
days AS (SELECT DISTINCT neighbourhood, seen_on FROM priced)
SELECT days.neighbourhood, days.seen_on, {PRICE_MOMENTS}
FROM days JOIN priced
    ON priced.neighbourhood IS NOT DISTINCT FROM days.neighbourhood
    AND days.seen_on - priced.seen_on BETWEEN 0 AND 6
GROUP BY ALL
"""

PRICE_OUTLIERS = f"""{WITH_PRICED}
SELECT listing_id, neighbourhood, room_type, price, avg(price) OVER peers AS group_mean,
    (price - avg(price) OVER peers) / stddev_samp(price) OVER peers AS z
FROM priced
WINDOW peers AS (PARTITION BY neighbourhood, room_type)
QUALIFY min(price) OVER peers < max(price) OVER peers AND abs(z) > 3
"""

PRICES_WITH_HOST_MOMENTS = f"""{WITH_PRICED}
SELECT listing_id, host_id, price, count(*) OVER host AS host_rows,
    avg(price) OVER host AS host_mean, var_samp(price) OVER host AS host_variance
FROM priced WHERE host_id IS NOT NULL
WINDOW host AS (PARTITION BY host_id)
"""

LATEST_LISTING_RECORDS = """
SELECT listing_id, scraped_at, delivered_on, price, neighbourhood, room_type
FROM listings
QUALIFY 1 = row_number() OVER (
    PARTITION BY listing_id
    ORDER BY scraped_at DESC NULLS LAST, delivered_on DESC, price DESC NULLS LAST,
        neighbourhood DESC NULLS LAST, room_type DESC NULLS LAST
)
"""
