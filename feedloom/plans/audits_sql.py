"""DuckDB reference SQL for the audit queries."""

from feedloom.plans import shared_sql as shared

CONTRACT_VIOLATIONS = f"""
    WITH forms AS {shared.DELIVERED_FORMS}, questionnaires AS {shared.DELIVERED_QUESTIONNAIRES},
    texts (feed, delivery_id, column_name, text, width) AS (
        SELECT 'keyed', delivery_id, unnest(['status', 'country', 'city', 'survey', 'ticket_id', 'agent_name']),
               unnest([status, country, city, q22, ticket_id, agent_name]), 100
        FROM forms
        UNION ALL
        SELECT 'nested', delivery_id, unnest(['status', 'ticket_value']), unnest([status, ticket_value]),
               unnest([10, 100])
        FROM questionnaires
        UNION ALL
        SELECT 'nested', delivery_id, unnest(['question_name', 'answer_text']),
               unnest([question_name, answer_text]), unnest([1000, 2000])
        FROM {shared.entries("questionnaires")}
        UNION ALL
        SELECT 'nested', delivery_id, 'option_name', option_name, 1000
        FROM {shared.options("questionnaires")} WHERE selected
    )
    SELECT feed, delivery_id, column_name, 'too_long' AS problem, CAST(max(length(text)) AS INTEGER) AS max_length
    FROM texts WHERE length(text) > width GROUP BY ALL
    UNION ALL
    SELECT 'keyed', delivery_id, 'id', 'not_integer', NULL FROM forms WHERE {shared.parse_integer("id")} IS NULL
    UNION ALL
    SELECT 'keyed', delivery_id, 'mscw_dttm', 'bad_time', NULL FROM forms WHERE source_time IS NULL
    UNION ALL
    SELECT 'nested', delivery_id, 'ownerid_value', 'not_integer', NULL FROM questionnaires
    WHERE owner IS NOT NULL AND {shared.parse_integer("owner")} IS NULL
"""

MISSED_BY_CURSOR = f"""
    SELECT 'keyed' AS feed, id, count(*) AS n_copies,
           {shared.seconds_between("max(moment)", shared.RATING_CURSOR)} AS seconds_behind
    FROM (
        SELECT {shared.parse_integer("id")} AS id, mscw_dttm AS moment FROM {shared.DELIVERED_FORMS}
        WHERE status = 'Complete' AND mscw_dttm IS NOT NULL
    ) ANTI JOIN rating_store USING (id)
    WHERE id IS NOT NULL GROUP BY id HAVING max(moment) < {shared.RATING_CURSOR}
    UNION ALL
    SELECT 'nested', id, count(*), {shared.ANSWER_CURSOR} - max(start_date)
    FROM nested_responses ANTI JOIN answer_store USING (id)
    WHERE start_date IS NOT NULL GROUP BY id HAVING max(start_date) < {shared.ANSWER_CURSOR}
"""

LOOKBACK_COVERAGE = """
    WITH responses AS (
        SELECT * FROM nested_responses WHERE start_date IS NOT NULL
        QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY id)
    ), lags AS (
        SELECT survey_id, max(CAST(start_date AS HUGEINT)) OVER (ORDER BY delivery_id) - start_date AS behind
        FROM responses
    )
    SELECT survey_id, CAST(lookback AS BIGINT) AS lookback_seconds, count(*) AS n_responses,
           count(*) FILTER (behind > lookback) AS n_missed, n_missed / n_responses AS missed_share
    FROM (SELECT *, unnest([0, 3600, 86400, 604800, 2592000]) AS lookback FROM lags)
    GROUP BY survey_id, lookback
"""

REPORT_FACT_RECONCILE = f"""
    WITH lines AS (SELECT id, ticket_number, agent FROM report_log WHERE id IS NOT NULL),
    facts AS (
        SELECT CAST(id AS VARCHAR) AS id, ticket_id, string_split(agent_name, '_')[1]
        FROM rating_store WHERE survey = {shared.BAD_RATING}
    )
    SELECT id, coalesce(l.n, 0) AS n_report, coalesce(f.n, 0) AS n_facts,
           CASE WHEN f.n IS NULL THEN 'only_report' WHEN l.n IS NULL THEN 'only_facts'
                WHEN id IN (SELECT id FROM (FROM lines INTERSECT FROM facts)) THEN 'match'
                ELSE 'differs' END AS verdict
    FROM (SELECT id, count(*) AS n FROM lines GROUP BY id) l
    FULL JOIN (SELECT id, count(*) AS n FROM facts GROUP BY id) f USING (id)
"""

ZONE_SHIFT_AUDIT = f"""
    SELECT CAST(mscw_dttm AS DATE) AS loaded_day, zone, count(*) AS n_responses, 8 - true_shift AS hours_late,
           CASE WHEN true_shift IS NOT NULL THEN
               count(*) FILTER (CAST(source_time + to_hours(true_shift) AS DATE) <> CAST(mscw_dttm AS DATE))
           END AS n_wrong_day
    FROM (
        SELECT *, CASE WHEN length(date_submitted) > 19 THEN date_submitted[21:] END AS zone,
               CASE zone WHEN 'EST' THEN 8 WHEN 'EDT' THEN 7 END AS true_shift
        FROM {shared.LATEST_FORMS} WHERE status = 'Complete' AND source_time IS NOT NULL
    )
    GROUP BY loaded_day, zone, true_shift
"""

LOAD_GAPS = f"""
    SELECT *, {shared.seconds_between("gap_start", "gap_end")} AS gap_seconds,
           gap_start - INTERVAL 8 HOUR AS reload_from
    FROM (
        SELECT mscw_dttm AS gap_start, lead(mscw_dttm) OVER (ORDER BY mscw_dttm) AS gap_end
        FROM rating_store WHERE mscw_dttm IS NOT NULL
    )
    WHERE gap_end > gap_start + INTERVAL 6 HOUR
"""
