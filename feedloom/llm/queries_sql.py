"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 2)), lambda n: array_to_string(words[n:n + 4], ' '))) AS shingle
        FROM worded WHERE len(words) > 0),
    sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n_common >= 75 * (a.n + b.n - n_common)),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
    SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
    WITH
    usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    measured AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
        FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
        WHERE q.vec_id % 100 = 0)
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
    FROM measured QUALIFY rank <= 10
"""
