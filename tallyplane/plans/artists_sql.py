"""DuckDB reference SQL for :mod:`tallyplane.plans.artists`. DuckDB sorts nulls last by default."""

from tallyplane.plans.common_sql import SKIP_HEADER, CSV_FIELDS

_COUNTS = """
    CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN try_cast(f[8] AS INT) END
        AS listeners_lastfm,
    CASE WHEN regexp_full_match(f[9], '[+-]?[0-9]+') THEN try_cast(f[9] AS INT) END
        AS scrobbles_lastfm"""

TYPED_DUMP = f"""
SELECT f[1] AS mbid, f[2] AS artist_mb, f[3] AS artist_lastfm, f[4] AS country_mb,
    f[5] AS country_lastfm, f[6] AS tags_mb, f[7] AS tags_lastfm, {_COUNTS},
    CASE lower(f[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS ambiguous_artist
FROM (SELECT string_split(line, ',') AS f FROM artist_lines {SKIP_HEADER})
"""

_CHARTS = """
uses AS (
    SELECT * FROM (SELECT *, trim(unnest(string_split(tags_lastfm, ';')), ' ') AS tag FROM source)
    WHERE tag != ''
),
tag_chart AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS place, tag, count(*) AS tag_cnt
    FROM uses GROUP BY tag
),
top_artist AS (SELECT * FROM source ORDER BY scrobbles_lastfm DESC, artist_lastfm LIMIT 1),
top_uses AS (
    SELECT * FROM uses WHERE tag IN (SELECT tag FROM tag_chart WHERE place <= 10)
    ORDER BY listeners_lastfm DESC, artist_lastfm LIMIT 10
),
top_located AS (
    SELECT * FROM source WHERE country_lastfm != ''
    ORDER BY listeners_lastfm DESC, mbid, country_lastfm LIMIT 100
)"""

WITH_CHARTS = f"WITH source AS (SELECT * FROM artists), {_CHARTS}"

POPULARITY_REPORT = f"""
WITH source AS ({TYPED_DUMP}), {_CHARTS}
SELECT 'top_artist' AS report, artist_lastfm AS item, scrobbles_lastfm::BIGINT AS amount
FROM top_artist
UNION ALL SELECT 'top_tag', tag, tag_cnt FROM tag_chart WHERE place = 1
UNION ALL SELECT 'tag_artists', artist_lastfm, count(*) FROM top_uses GROUP BY artist_lastfm
UNION ALL SELECT 'countries', country_lastfm, count(*) FROM top_located GROUP BY country_lastfm
"""

MOST_PLAYED_ARTIST = f"{WITH_CHARTS} SELECT artist_lastfm FROM top_artist"

MOST_USED_TAG = f"{WITH_CHARTS} SELECT tag, tag_cnt FROM tag_chart WHERE place = 1"

TOP_ARTISTS_IN_TOP_TAGS = f"{WITH_CHARTS} SELECT DISTINCT artist_lastfm FROM top_uses"

COUNTRIES_OF_TOP_ARTISTS = f"""{WITH_CHARTS}
SELECT country_lastfm, count(*) AS country_cnt FROM top_located GROUP BY country_lastfm
"""

TAG_LIST_ENTRIES = """
SELECT mbid, generate_subscripts(items, 1)::INT AS item_no, trim(unnest(items), ' ') AS tag,
    len(items)::INT AS n_items
FROM (SELECT mbid, string_split(tags_lastfm, ';') AS items FROM artists)
"""

FULL_AUDIENCE_CHART = """
SELECT row_number() OVER (
        ORDER BY listeners_lastfm DESC, scrobbles_lastfm DESC, mbid, artist_lastfm
    ) AS place,
    mbid, artist_lastfm, listeners_lastfm, scrobbles_lastfm
FROM artists
"""

ARTISTS_AFTER_MERGE = f"""
WITH base AS (
    SELECT mbid, artist_lastfm, listeners_lastfm, scrobbles_lastfm FROM artists
    QUALIFY 1 = row_number() OVER (
        PARTITION BY mbid ORDER BY listeners_lastfm DESC, scrobbles_lastfm DESC, artist_lastfm
    )
),
dump AS (
    SELECT f[1] AS mbid, f[3] AS artist_lastfm, {_COUNTS}
    FROM (SELECT line_id, {CSV_FIELDS} AS f FROM artist_lines {SKIP_HEADER})
    WHERE len(f) = 10 AND f[1] IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1])
)
SELECT *, 'kept' AS outcome FROM base ANTI JOIN dump USING (mbid)
UNION ALL SELECT *, 'updated' FROM dump SEMI JOIN base USING (mbid)
UNION ALL SELECT *, 'inserted' FROM dump ANTI JOIN base USING (mbid)
"""

CHART_PER_TAG = f"""{WITH_CHARTS}
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY listeners DESC, artist_lastfm)::INT
        AS place,
    artist_lastfm, listeners
FROM (
    SELECT tag, artist_lastfm, max(listeners_lastfm) AS listeners
    FROM uses WHERE artist_lastfm != '' AND listeners_lastfm IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
"""

AUDIENCE_PER_TAG = """
SELECT tag, count(*) AS n_rows, count(listeners_lastfm) AS n, avg(listeners_lastfm) AS mean,
    var_samp(listeners_lastfm) AS variance, coalesce(sum(scrobbles_lastfm), 0)::BIGINT AS scrobbles
FROM (
    SELECT *,
        unnest(list_distinct([trim(item, ' ') FOR item IN string_split(tags_lastfm, ';')])) AS tag
    FROM artists
)
WHERE tag != '' GROUP BY tag
"""

RELATED_TAGS = f"""{WITH_CHARTS},
sets AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS holders
    FROM (SELECT DISTINCT mbid, tag FROM uses)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_shared,
    count(*) / sqrt(max(a.holders * b.holders)) AS cosine
FROM sets a JOIN sets b ON a.mbid = b.mbid AND a.tag < b.tag
GROUP BY a.tag, b.tag HAVING count(*) >= 5
"""

DISTINCTIVE_TAGS_PER_COUNTRY = f"""{WITH_CHARTS},
located AS (
    SELECT tag,
        unnest(list_distinct([trim(c, ' ') FOR c IN string_split(country_lastfm, ';')])) AS country
    FROM uses
),
counts AS (SELECT country, tag, count(*) AS cnt FROM located WHERE country != '' GROUP BY ALL),
scored AS (
    SELECT country, tag,
        cnt / sum(cnt) OVER (PARTITION BY country)
        * ln((SELECT count(DISTINCT country) FROM counts) / count(*) OVER (PARTITION BY tag))
            AS tf_idf
    FROM counts
)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY round(tf_idf, 9) DESC, tag)::INT AS place,
    tag, tf_idf
FROM scored QUALIFY place <= 5
"""

ARTISTS_WITH_SIMILAR_TAGS = f"""{WITH_CHARTS},
weighted AS (
    SELECT *,
        ln((SELECT count(DISTINCT mbid) FROM uses) / count(*) OVER (PARTITION BY tag)) AS weight
    FROM (SELECT DISTINCT mbid, tag FROM uses)
),
units AS (
    SELECT mbid, tag, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mbid)) AS unit
    FROM weighted WHERE weight > 0
),
seeds AS (
    SELECT mbid FROM artists SEMI JOIN uses USING (mbid)
    GROUP BY mbid ORDER BY max(listeners_lastfm) DESC, mbid LIMIT 100
),
pairs AS (
    SELECT a.mbid, b.mbid AS similar_mbid, sum(a.unit * b.unit) AS cosine
    FROM seeds JOIN units a USING (mbid) JOIN units b ON a.tag = b.tag AND a.mbid != b.mbid
    GROUP BY ALL
)
SELECT mbid,
    row_number() OVER (PARTITION BY mbid ORDER BY round(cosine, 9) DESC, similar_mbid)::INT
        AS place,
    similar_mbid, cosine
FROM pairs QUALIFY place <= 5
"""
