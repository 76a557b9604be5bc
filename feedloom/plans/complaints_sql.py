"""DuckDB reference SQL for the complaint queries."""

from feedloom.plans import shared_sql as shared

COMPLAINT_REASONS = f"""
    SELECT agent, CAST(row_number() OVER (PARTITION BY agent ORDER BY count(*) DESC, q28) AS INTEGER) AS place,
           q28 AS reason, count(*) AS n_complaints, count(*) / sum(count(*)) OVER (PARTITION BY agent) AS share
    FROM {shared.LATEST_REPORT_LINES} WHERE agent <> '' AND q28 <> ''
    GROUP BY agent, q28 QUALIFY place <= 3
"""

COMPLAINT_TERMS = rf"""
    WITH comments AS (
        SELECT id, q22 = {shared.BAD_RATING} AS is_bad, q30 FROM {shared.LATEST_FORMS}
        WHERE status = 'Complete' AND q22 IS NOT NULL AND q30 IS NOT NULL
    )
    SELECT word, count(DISTINCT id) FILTER (is_bad) AS n_bad, count(DISTINCT id) FILTER (NOT is_bad) AS n_other,
           ((n_bad + 1) / (SELECT count(*) + 2 FROM comments WHERE is_bad))
               / ((n_other + 1) / (SELECT count(*) + 2 FROM comments WHERE NOT is_bad)) AS lift
    FROM (SELECT id, is_bad, unnest(regexp_extract_all(lower(q30), '\pL+')) AS word FROM comments)
    GROUP BY word HAVING count(DISTINCT id) >= 5
"""
