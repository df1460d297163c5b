"""Reference implementations of selected corpus queries in DuckDB SQL, over the same tables."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), passages AS (
    SELECT row, place, size, string_agg(word, ' ') OVER onward AS passage
    FROM placed, sizes
    WINDOW onward AS (
        PARTITION BY row, size ORDER BY place ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING)
    QUALIFY count(*) OVER onward = size
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item, passage
    FROM passages JOIN texts USING (row) WHERE is_item AND size = least(len(words), 10)
), hits AS (
    SELECT row, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT row, item, unnest(range(place, place + size)) AS hit
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.row IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM vectors
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector)
        AND len([x FOR x IN vector IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row, b.row AS other
    FROM usable AS a JOIN usable AS b ON a.row != b.row
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
), reached AS (
    SELECT row, vec_id FROM vectors
    UNION SELECT other, vec_id FROM reached JOIN links USING (row)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.row = vectors.row) AS n_links,
    component_id, vec_id IS NOT DISTINCT FROM component_id AS kept
FROM vectors JOIN (SELECT row, min(vec_id) AS component_id FROM reached GROUP BY row) USING (row)
"""
