"""DuckDB SQL equivalents of the landed page queries."""

from feedloom.plans import shared_sql as shared

_KEYED_REPLIES = f"""(
    SELECT pull_id, page, fetch_id, total FROM {shared.KEYED_PAGES} WHERE readable
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY pull_id, page)
)"""

PAGE_PLAN = f"""
    SELECT pull_id, page, least(500, planned.total - 500 * (page - 1)) AS expected_records,
           fetch_id IS NOT NULL AS landed
    FROM (
        SELECT pull_id, total, unnest(generate_series(1, CAST(ceil(total / 500) AS BIGINT))) AS page
        FROM {_KEYED_REPLIES} probe WHERE probe.page = 0
    ) planned
    LEFT JOIN {_KEYED_REPLIES} USING (pull_id, page)
"""

PAGED_JSON_SCAN = f"""
    SELECT pull_id, page, pos, id, date_submitted, country, q22 AS rating
    FROM {shared.PAGED_FORMS} SEMI JOIN ({PAGE_PLAN}) USING (pull_id, page)
    WHERE arrival IN (SELECT fetch_id FROM {_KEYED_REPLIES})
      AND status = 'Complete' AND source_time >= TIMESTAMP '2024-09-25 00:00:00'
"""

OFFSET_JSON_SCAN = f"""
    WITH RECURSIVE replies AS MATERIALIZED (
        SELECT pull_id, page_offset, fetch_id, coalesce(total, 0) AS total, len(records) AS n
        FROM {shared.NESTED_PAGES} WHERE readable
        QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY pull_id, page_offset)
    ), requests AS (
        SELECT pull_id, page_offset, fetch_id, total, n
        FROM (SELECT DISTINCT pull_id, CAST(0 AS BIGINT) AS page_offset FROM nested_pages)
        LEFT JOIN replies USING (pull_id, page_offset)
        UNION ALL
        SELECT made.pull_id, made.page_offset + made.n, reply.fetch_id, made.total, reply.n
        FROM requests made
        LEFT JOIN replies reply ON reply.pull_id = made.pull_id AND reply.page_offset = made.page_offset + made.n
        WHERE made.n > 0 AND made.page_offset + made.n < made.total
    ), failed AS (
        SELECT pull_id, page_offset, if(n IS NULL, 'missing_page', 'empty_page') AS error
        FROM requests WHERE n IS NULL OR (n = 0 AND page_offset < total)
    )
    SELECT pull_id, page_offset, pos, id, start_date
    FROM {shared.PAGED_QUESTIONNAIRES}
    WHERE arrival IN (SELECT fetch_id FROM requests ANTI JOIN failed USING (pull_id))
    UNION ALL BY NAME
    SELECT * FROM failed
"""

PAGE_QUARANTINE = f"""
    SELECT feed, fetch_id, pull_id, status_code,
           CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN doc IS NULL THEN 'not_json'
                ELSE 'no_records' END AS reason,
           bool_or(readable) OVER (PARTITION BY feed, pull_id, request) AS recovered
    FROM {shared.ALL_PAGES} QUALIFY NOT readable
"""

PULL_COMPLETENESS = f"""
    SELECT *, coalesce(n_ids >= announced, false) AS is_complete
    FROM (
        SELECT feed, pull_id, count(*) AS n_replies, count(*) FILTER (NOT readable) AS n_unreadable,
               first(total ORDER BY fetch_id) FILTER (readable) AS announced,
               CAST(coalesce(sum(len(records)), 0) AS BIGINT) AS n_records,
               len(list_distinct(flatten(list(ids)))) AS n_ids
        FROM (
            SELECT *, [if(feed = 'keyed', {shared.json_text("r", "$.id")},
                          CAST({shared.json_integer("r", "$.id")} AS VARCHAR)) FOR r IN records] AS ids
            FROM {shared.ALL_PAGES}
        )
        GROUP BY feed, pull_id
    )
"""

PAYLOAD_SCHEMA_DRIFT = f"""
    WITH RECURSIVE visited AS (
        SELECT feed, fetched_at, CAST(NULL AS VARCHAR) AS path, node
        FROM (SELECT feed, fetched_at, unnest(records) AS node FROM {shared.ALL_PAGES})
        WHERE json_type(node) = 'OBJECT'
        UNION ALL
        SELECT feed, fetched_at, child.path, child.node
        FROM (
            SELECT feed, fetched_at, unnest(CASE json_type(node)
                WHEN 'OBJECT' THEN [struct_pack(path := concat_ws('.', path, member.key), node := member.value)
                                    FOR member IN map_entries(CAST(node AS MAP(VARCHAR, JSON)))]
                WHEN 'ARRAY' THEN [struct_pack(path := path || '[]', node := element)
                                   FOR element IN json_extract(node, '$[*]')]
            END) AS child
            FROM visited
        )
    )
    SELECT feed, path,
           CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(node) = 'VARCHAR' THEN 'string'
                ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
           count(*) AS n_values, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM visited WHERE path IS NOT NULL GROUP BY ALL
"""
