"""The monitoring queries in DuckDB SQL."""

from feedloom.plans import shared_sql as shared

FEED_HEALTH = f"""
    SELECT feed, day, count(*) AS n_requests, CAST(sum(len(outcomes)) AS BIGINT) AS n_tries,
           count(*) FILTER (NOT outcomes[1] AND list_contains(outcomes, true)) AS n_recovered,
           count(*) FILTER (NOT list_contains(outcomes, true)) AS n_unanswered
    FROM (
        SELECT feed, CAST(first(fetched_at ORDER BY fetch_id) AS DATE) AS day,
               list(readable ORDER BY fetch_id) AS outcomes
        FROM {shared.ALL_PAGES} GROUP BY feed, pull_id, request
    )
    GROUP BY feed, day
"""

DELIVERY_DELAYS = f"""
    WITH finished AS (
        SELECT 'keyed' AS feed, id, delivery_id, received_at,
               source_time + to_hours(CASE date_submitted[21:] WHEN 'EST' THEN 5 WHEN 'EDT' THEN 4 END) AS finished_at
        FROM {shared.DELIVERED_FORMS} WHERE status = 'Complete'
        UNION ALL
        SELECT 'nested', CAST(id AS VARCHAR), delivery_id, received_at, {shared.epoch_to_timestamp("finish_date")}
        FROM nested_responses
    ), delays AS (
        SELECT feed, CAST(date_trunc('week', received_at) AS DATE) AS week_start,
               {shared.seconds_between("finished_at", "received_at")} AS delay
        FROM finished WHERE finished_at IS NOT NULL
        QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY feed, id)
    )
    SELECT feed, week_start, n AS n_responses, ordered[(n + 1) // 2] AS median_seconds,
           ordered[(99 * n + 99) // 100] AS p99_seconds, ordered[n] AS max_seconds
    FROM (SELECT feed, week_start, count(*) AS n, list(delay ORDER BY delay) AS ordered FROM delays GROUP BY ALL)
"""

STALE_RATINGS = f"""
    WITH latest AS (
        SELECT * FROM (
            SELECT {shared.parse_integer("id")} AS id, delivery_id, status, country, city, q22 AS survey,
                   ticket_id, agent_name, mscw_dttm
            FROM {shared.DELIVERED_FORMS}
        )
        QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY id)
    )
    SELECT id, delivery_id, if(status = 'Complete', 'edited', 'withdrawn') AS change, n_stored
    FROM latest JOIN (SELECT id, count(*) AS n_stored FROM rating_store GROUP BY id) USING (id)
    ANTI JOIN (SELECT {shared.RATING_COLUMNS} FROM latest INTERSECT FROM rating_store) USING (id)
"""
