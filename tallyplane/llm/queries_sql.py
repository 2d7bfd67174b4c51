"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS item_id, size, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM items
), stretches AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM worded, (SELECT DISTINCT size FROM items) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word
    FROM stretches JOIN windows USING (phrase)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), ''))
        AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits ON id = doc_id WHERE NOT is_item GROUP BY id
"""
