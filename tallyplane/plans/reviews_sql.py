"""DuckDB SQL reference queries for :mod:`tallyplane.plans.reviews`."""

from tallyplane.plans.common_sql import SKIP_HEADER, CSV_FIELDS

_STRIP_CHARS_PATTERN = r"'[^a-zA-Z0-9\s\v]'"
_TERMS = f"string_split(trim(lower(regexp_replace(review, {_STRIP_CHARS_PATTERN}, '', 'g')), ' '), ' ')"

_STATISTICS = """
counts AS (
    SELECT review_id, hotel_id, posted_at, rating, term, count(*) AS cnt,
        count(*) / max(n_terms) AS tf
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term, len(terms) AS n_terms FROM split)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term)::INT AS place,
        count(*) AS doc_freq, ln((SELECT count(*) FROM reviews) / count(*)) AS idf
    FROM counts GROUP BY term
),
scores AS (
    SELECT counts.*, tf * idf AS tf_idf, place <= 100 AS widespread
    FROM counts JOIN vocabulary USING (term)
)"""

WITH_LITERAL_TERMS = (
    f"WITH split AS (SELECT *, {_TERMS} AS terms FROM reviews), {_STATISTICS}"
)

WITH_NON_EMPTY_TERMS = f"""
WITH split AS (SELECT *, [t FOR t IN {_TERMS} IF t != ''] AS terms FROM reviews), {_STATISTICS}"""

TOKENS = f"""{WITH_LITERAL_TERMS}
SELECT review_id, (generate_subscripts(terms, 1) - 1)::INT AS pos, unnest(terms) AS term,
    len(terms)::INT AS n_terms
FROM split
"""

TERM_FREQUENCIES = f"{WITH_LITERAL_TERMS} SELECT review_id, term, cnt, tf FROM counts"

TOP_VOCABULARY = f"{WITH_LITERAL_TERMS} SELECT * FROM vocabulary WHERE place <= 100"

TFIDF_SCORES = (
    f"{WITH_LITERAL_TERMS} SELECT review_id, term, tf_idf FROM scores WHERE widespread"
)

MATRIX_OF_EXPORTED_REVIEWS = f"""
WITH records AS (SELECT * FROM review_lines {SKIP_HEADER}),
reviews AS (
    SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS review_id,
        ({CSV_FIELDS})[2] AS review, NULL AS hotel_id, NULL AS posted_at, NULL AS rating
    FROM records WHERE line != ''
),
split AS (SELECT *, {_TERMS} AS terms FROM reviews), {_STATISTICS}
SELECT review_id AS doc_id, term, coalesce(tf_idf, 0) AS tf_idf
FROM (SELECT DISTINCT review_id FROM scores WHERE widespread)
    CROSS JOIN (SELECT term FROM vocabulary WHERE place <= 100)
    LEFT JOIN scores USING (review_id, term)
"""

BEST_DOCUMENTS_PER_SEARCH = rf"""
WITH texts AS (
    SELECT true AS is_search, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
),
tokens AS (
    SELECT is_search, id,
        unnest(string_split_regex(lower(regexp_replace(text, {_STRIP_CHARS_PATTERN}, '', 'g')), '[\s\v]')) term
    FROM texts
),
counts AS (SELECT *, count(*) AS cnt FROM tokens WHERE term != '' GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((SELECT count(*) FROM documents) / count(*)) AS idf
    FROM counts WHERE NOT is_search GROUP BY term
),
units AS (
    SELECT is_search, id, term,
        cnt * idf / sqrt(sum((cnt * idf) ** 2) OVER (PARTITION BY is_search, id)) AS weight
    FROM counts JOIN vocabulary USING (term) WHERE idf > 0
),
cosines AS (
    SELECT s.id AS item_id, d.id AS doc_id, sum(s.weight * d.weight) AS cosine
    FROM units s JOIN units d USING (term) WHERE s.is_search AND NOT d.is_search GROUP BY ALL
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY round(cosine, 9) DESC, doc_id)::INT AS place,
    doc_id, cosine
FROM cosines QUALIFY place <= 10
"""

TFIDF_PER_LANGUAGE = rf"""
WITH tokens AS (
    SELECT doc_id, lang,
        unnest(regexp_extract_all(lower(regexp_replace(text, {_STRIP_CHARS_PATTERN}, '', 'g')), '[a-z0-9]+'))
            AS term
    FROM documents
),
counts AS (
    SELECT doc_id, lang, term, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf,
        count(*) OVER (PARTITION BY lang, term) AS doc_freq
    FROM tokens GROUP BY doc_id, lang, term
),
corpora AS (SELECT doc_id, count(*) OVER (PARTITION BY lang) AS size FROM documents)
SELECT doc_id, term, lang, tf * ln(size / doc_freq) AS tf_idf
FROM counts JOIN corpora USING (doc_id)
QUALIFY dense_rank() OVER (PARTITION BY lang ORDER BY doc_freq DESC, term) <= 100
"""

TFIDF_AGAINST_PAST_VOCABULARY = f"""{WITH_LITERAL_TERMS},
past AS (
    SELECT term,
        ln((SELECT count(*) FROM reviews WHERE posted_at < '2025-03-01') / count(*)) AS idf
    FROM counts WHERE posted_at < '2025-03-01'
    GROUP BY term ORDER BY count(*) DESC, term LIMIT 100
)
SELECT review_id, term, tf * idf AS tf_idf
FROM counts JOIN past USING (term) WHERE posted_at IS NULL OR posted_at >= '2025-03-01'
"""

_MEANS_PER_RATING = ", ".join(f"""coalesce(
        sum(tf_idf) FILTER (rating = {stars})
        / (SELECT count(*) FROM reviews WHERE rating = {stars}), 0
    ) AS rating_{stars}""" for stars in range(1, 6))

MEAN_TFIDF_PER_RATING = f"""{WITH_LITERAL_TERMS}
SELECT term, {_MEANS_PER_RATING} FROM scores WHERE widespread GROUP BY term
"""

KEYWORDS_PER_REVIEW = f"""{WITH_NON_EMPTY_TERMS}
SELECT review_id,
    row_number() OVER (PARTITION BY review_id ORDER BY round(tf_idf, 9) DESC, term)::INT AS place,
    term, tf_idf
FROM scores QUALIFY place <= 5
"""

BEST_REVIEWS_PER_TERM = f"""{WITH_NON_EMPTY_TERMS}
SELECT term, row_number() OVER (PARTITION BY term ORDER BY tf DESC, review_id)::INT AS place,
    review_id, tf_idf
FROM scores QUALIFY place <= 10
"""

REPRESENTATIVE_REVIEW_PER_HOTEL = f"""{WITH_NON_EMPTY_TERMS},
units AS (
    SELECT hotel_id, review_id, term,
        tf_idf / sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY review_id)) AS unit
    FROM scores WHERE hotel_id IS NOT NULL AND tf_idf > 0
),
centres AS (
    SELECT hotel_id, term,
        sum(unit) / sqrt(sum(sum(unit) ** 2) OVER (PARTITION BY hotel_id)) AS direction
    FROM units GROUP BY hotel_id, term
),
cosines AS (
    SELECT hotel_id, review_id, sum(unit * direction) AS cosine
    FROM units JOIN centres USING (hotel_id, term) GROUP BY ALL
)
SELECT hotel_id, count(*) OVER (PARTITION BY hotel_id) AS n_reviews, review_id, cosine
FROM cosines
QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY round(cosine, 9) DESC, review_id) = 1
"""
