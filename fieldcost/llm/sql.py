"""Brute-force DuckDB reference queries for the corpus jobs, run over the same input tables."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ')
                FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY a, b
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH
items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, n,
        unnest([array_to_string(words[i:i + n - 1], ' ')
                FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM items WHERE n > 0
),
texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[i:i + n - 1], ' ')
                FOR i IN range(1, len(words) - n + 2)]) AS passage
    FROM texts, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM passages JOIN windows USING (passage, n)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit,
    coalesce(totals.n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
WITH
points AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS point FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.point, c.point)::BIGINT AS score
    FROM points q JOIN points c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

_ASSIGN_CLUSTERS_CTE = """
assigned_{n} AS (
    SELECT vec_id, cluster, sum((p.x - c.x) * (p.x - c.x)) AS distance
    FROM points p JOIN centroids_{n} c USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
),"""
_UPDATE_CENTROIDS_CTE = """
centroids_{next} AS (
    SELECT cluster, axis, coalesce((total - (total % n + n) % n) // n, x) AS x
    FROM centroids_{n} LEFT JOIN (
        SELECT cluster, axis, sum(x) AS total, count(*) AS n
        FROM assigned_{n} JOIN points USING (vec_id) GROUP BY cluster, axis
    ) USING (cluster, axis)
),"""

VECTOR_CLUSTERS_SQL = f"""
WITH
kept AS (
    SELECT vec_id, embedding, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS turn
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
points AS (
    SELECT vec_id, turn, unnest(range(64)) AS axis,
        floor(64 * unnest(embedding)::DOUBLE)::HUGEINT AS x
    FROM kept
),
centroids_0 AS (SELECT turn::INTEGER AS cluster, axis, x FROM points WHERE turn < 16),
{"".join((_ASSIGN_CLUSTERS_CTE + _UPDATE_CENTROIDS_CTE).format(n=n, next=n + 1) for n in range(3))}
{_ASSIGN_CLUSTERS_CTE.format(n=3)}
digests AS (
    SELECT cluster, sha256(string_agg(x::VARCHAR, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids_3 GROUP BY cluster
)
SELECT vec_id, cluster, distance::BIGINT AS distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM assigned_3 JOIN digests USING (cluster)
"""
