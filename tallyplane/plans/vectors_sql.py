"""Brute-force DuckDB SQL reference queries for :mod:`tallyplane.plans.vectors`."""

_IS_VALID = "len(features) = 64 AND len([x FOR x IN features IF isfinite(x)]) = 64"

_KEYS = """[
    [sign(list_dot_product(features, plane))::INT FOR plane IN planes] FOR planes IN {model}
]"""

_RAW_DISTANCE = "1 - list_dot_product(a.features, b.features) / (a.norm * b.norm)"
_DISTANCE = f"""CASE
    WHEN a.norm = 0 OR b.norm = 0 THEN 1
    WHEN {_RAW_DISTANCE} < 1e-12 THEN 0
    ELSE {_RAW_DISTANCE}
END"""

WITH_PAIRS = f"""
WITH hash_tables AS (
    SELECT model_name, table_no, list(plane ORDER BY plane_no) AS planes
    FROM hyperplanes GROUP BY ALL
),
models AS (SELECT model_name, list(planes ORDER BY table_no) AS model FROM hash_tables GROUP BY 1),
usable AS MATERIALIZED (
    SELECT *, (SELECT model FROM models WHERE model_name = 'plain') AS plain_model,
        (SELECT model FROM models WHERE model_name = 'banded') AS banded_model
    FROM (SELECT * FROM feature_vectors UNION ALL BY NAME SELECT * FROM probe_vectors)
    WHERE {_IS_VALID}
),
hashed AS MATERIALIZED (
    SELECT * EXCLUDE (plain_model, banded_model),
        sqrt(list_dot_product(features, features)) AS norm,
        {_KEYS.format(model="plain_model")} AS plain,
        [signs::VARCHAR FOR signs IN {_KEYS.format(model="banded_model")}] AS banded
    FROM usable
),
vectors AS (SELECT * FROM hashed WHERE vector_id IS NOT NULL),
probes AS (SELECT * FROM hashed WHERE probe_id IS NOT NULL),
probe_pairs AS (
    SELECT a.probe_id, b.vector_id, b.norm, list_dot_product(a.features, b.features) AS dot,
        {_DISTANCE} AS distance, a.probe_id = (SELECT min(probe_id) FROM probes) AS is_key,
        len([t FOR t IN [1, 2, 3] IF a.plain[t] = b.plain[t]])::INT AS equal_tables,
        len([t FOR t IN range(1, 9) IF a.banded[t] = b.banded[t]]) / 8 AS banded_agreement,
        list_position([a.banded[t] = b.banded[t] FOR t IN range(1, 9)], true) AS first_banded
    FROM probes a, vectors b
),
entries AS (
    SELECT vector_id, 'banded' AS model_name, generate_subscripts(banded, 1) - 1 AS table_no,
        unnest(banded) AS bucket
    FROM vectors
),
bucket_mates AS (
    SELECT id_a, id_b, {_DISTANCE} AS distance, b.label, b.added_at
    FROM (
        SELECT DISTINCT x.vector_id AS id_a, y.vector_id AS id_b
        FROM entries x JOIN entries y USING (table_no, bucket)
    )
    JOIN vectors a ON a.vector_id = id_a JOIN vectors b ON b.vector_id = id_b
)"""

_PROBE_RANK = "row_number() OVER (PARTITION BY probe_id ORDER BY round(distance, 9), vector_id)::INT"
_NEIGHBOR_RANK = (
    "row_number() OVER (PARTITION BY id_a ORDER BY round(distance, 9), id_b)"
)

PLAIN_HASHES = f"""{WITH_PAIRS}
SELECT vector_id, plain[1][1] AS hash_0, plain[2][1] AS hash_1, plain[3][1] AS hash_2 FROM vectors
"""

PROBE_PAIRS_SHARING_A_HASH = f"""{WITH_PAIRS}
SELECT probe_id, vector_id, distance FROM probe_pairs WHERE equal_tables > 0 AND distance < 0.7
"""

SIMILAR_LSH_PAIRS = f"""{WITH_PAIRS}
SELECT id_a, id_b, distance FROM bucket_mates WHERE distance < 0.05
"""

NEAREST_TO_FIRST_PROBE = f"""{WITH_PAIRS}
SELECT {_PROBE_RANK} AS place, vector_id, distance
FROM probe_pairs WHERE is_key AND equal_tables > 0 QUALIFY place <= 10
"""

LSH_NEIGHBORS_PER_PROBE = f"""{WITH_PAIRS}
SELECT probe_id, {_PROBE_RANK} AS place, vector_id, distance
FROM probe_pairs WHERE first_banded IS NOT NULL QUALIFY place <= 10
"""

NEAREST_VECTORS_PER_PROBE = f"""{WITH_PAIRS}
SELECT probe_id, {_PROBE_RANK} AS place, vector_id, distance FROM probe_pairs QUALIFY place <= 10
"""

DISTANCES_TO_FIRST_PROBE = f"""{WITH_PAIRS}
SELECT vector_id, norm, dot, distance FROM probe_pairs WHERE is_key
"""

DISTANCE_BY_HASH_AGREEMENT = f"""{WITH_PAIRS}
SELECT probe_id, equal_tables, equal_tables / 3 AS agreement, count(*) AS pairs,
    avg(distance) AS mean_distance
FROM probe_pairs GROUP BY ALL
"""

AGREEMENT_WITH_TRUE_NEIGHBORS = f"""{WITH_PAIRS}
SELECT probe_id, {_PROBE_RANK} AS place, vector_id, distance, banded_agreement AS agreement
FROM probe_pairs QUALIFY place <= 10
"""

RECALL_PER_TABLE_COUNT = f"""{WITH_PAIRS}
SELECT *, found / nullif(close_pairs, 0) AS recall
FROM (
    SELECT n_tables::INT AS n_tables, count(*) FILTER (first_banded <= n_tables) AS candidates,
        count(*) FILTER (distance < 0.2) AS close_pairs,
        count(*) FILTER (first_banded <= n_tables AND distance < 0.2) AS found
    FROM range(1, 9) counts(n_tables) LEFT JOIN probe_pairs ON true GROUP BY 1
)
"""

BUCKET_SIZES_PER_TABLE = f"""{WITH_PAIRS},
sizes AS (
    SELECT model_name, table_no, count(*) AS size
    FROM (
        SELECT * FROM entries
        UNION ALL
        SELECT vector_id, 'plain', generate_subscripts(plain, 1) - 1, unnest(plain)::VARCHAR
        FROM vectors
    )
    GROUP BY model_name, table_no, bucket
)
SELECT model_name, table_no::INT AS table_no, coalesce(sum(size), 0)::BIGINT AS n_vectors,
    count(size) AS buckets, coalesce(max(size), 0) AS largest,
    coalesce(sum(size * (size - 1) // 2), 0)::BIGINT AS candidate_pairs
FROM hash_tables LEFT JOIN sizes USING (model_name, table_no) GROUP BY 1, 2
"""

OLD_MATCH_PER_NEW_VECTOR = f"""{WITH_PAIRS},
best AS (
    SELECT id_a, id_b, distance FROM bucket_mates WHERE distance < 0.1 AND added_at < '2025-03-01'
    QUALIFY {_NEIGHBOR_RANK} = 1
)
SELECT vector_id, id_b AS match_id, distance
FROM vectors LEFT JOIN best ON id_a = vector_id
WHERE added_at IS NULL OR added_at >= '2025-03-01'
"""

MEAN_LABEL_OF_NEIGHBORS = f"""{WITH_PAIRS},
nearest AS (
    SELECT * FROM bucket_mates WHERE distance < 0.3 AND isfinite(label) QUALIFY {_NEIGHBOR_RANK} <= 5
)
SELECT vector_id, count(id_b)::INT AS neighbors, avg(nearest.label) AS prediction
FROM vectors LEFT JOIN nearest ON id_a = vector_id
WHERE isfinite(vectors.label) IS NOT TRUE GROUP BY vector_id
"""
