"""Expected output of the loads, in DuckDB SQL."""

from feedloom.plans import shared_sql as shared

NEGATIVE_FEEDBACK_REPORT = f"""
    SELECT {shared.REPORT_COLUMNS}
    FROM {shared.PAGED_FORMS} ANTI JOIN report_log USING (id)
    WHERE status = 'Complete' AND q22 = {shared.BAD_RATING} AND id IS NOT NULL AND source_time IS NOT NULL
      AND {shared.since("source_time", shared.REPORT_CURSOR)}
    {shared.QUALIFY_FIRST_DELIVERY}
"""

RESPONSE_FACTS_LOAD = f"""
    SELECT {shared.RATING_COLUMNS}
    FROM {shared.valid_ratings(shared.PAGED_FORMS)} ANTI JOIN rating_store USING (id)
    WHERE {shared.since("mscw_dttm", shared.RATING_CURSOR)}
    {shared.QUALIFY_FIRST_DELIVERY}
"""

ANSWERS_LONG_LOAD = f"""
    SELECT {shared.ANSWER_COLUMNS}
    FROM {shared.valid_answers(shared.PAGED_QUESTIONNAIRES)} ANTI JOIN answer_store USING (id)
    WHERE {shared.since("start_date", shared.ANSWER_CURSOR)}
    {shared.QUALIFY_FIRST_DELIVERY}
"""

RESPONSE_FACTS_PLAIN_APPEND = f"""
    SELECT {shared.RATING_COLUMNS} FROM {shared.valid_ratings(shared.DELIVERED_FORMS)}
    WHERE {shared.since("mscw_dttm", shared.RATING_CURSOR)}
"""

RESPONSE_FACTS_FIRST_LOAD = f"""
    SELECT {shared.RATING_COLUMNS} FROM {shared.valid_ratings(shared.DELIVERED_FORMS)} {shared.QUALIFY_FIRST_DELIVERY}
"""

ANSWERS_LONG_RESTART = f"""
    SELECT {shared.ANSWER_COLUMNS}
    FROM {shared.valid_answers(shared.DELIVERED_QUESTIONNAIRES)} ANTI JOIN answer_store USING (id)
    WHERE {shared.since("start_date", shared.ANSWER_CURSOR)}
    {shared.QUALIFY_FIRST_DELIVERY}
"""


def _merged(table: str, changes_sql: str) -> str:
    return f"""
        WITH changes AS MATERIALIZED ({changes_sql} {shared.QUALIFY_LAST_DELIVERY})
        SELECT *, if(id IN (SELECT id FROM {table}), 'updated', 'inserted') AS origin FROM changes
        UNION ALL
        SELECT *, 'kept' FROM {table} ANTI JOIN changes USING (id)
    """


RESPONSE_FACTS_UPSERT = _merged(
    "rating_store",
    f"SELECT {shared.RATING_COLUMNS} FROM {shared.valid_ratings(shared.DELIVERED_FORMS)}",
)

ANSWERS_LONG_LOOKBACK_MERGE = _merged(
    "answer_store",
    f"""
        SELECT {shared.ANSWER_COLUMNS} FROM {shared.valid_answers(shared.DELIVERED_QUESTIONNAIRES)}
        WHERE {shared.since("CAST(start_date AS HUGEINT) + 604800", shared.ANSWER_CURSOR)}
    """,
)

SCHEDULED_LOAD_RUN = f"""
    SELECT *, CAST(0 AS BIGINT) AS rows_added_again, rows_before + rows_added AS rows_after
    FROM (
        SELECT 'negative_feedback_report' AS job, (SELECT count(*) FROM report_log) AS rows_before,
               count(*) AS rows_added
        FROM ({NEGATIVE_FEEDBACK_REPORT})
        UNION ALL
        SELECT 'response_facts_load', (SELECT count(*) FROM rating_store), count(*) FROM ({RESPONSE_FACTS_LOAD})
        UNION ALL
        SELECT 'answers_long_load', (SELECT count(*) FROM answer_store), count(*) FROM ({ANSWERS_LONG_LOAD})
        UNION ALL
        SELECT 'bulk_file_ingest', 0, count(*) FROM {shared.CURRENT_FILES} SEMI JOIN file_manifest USING (path)
    )
"""

LOAD_CURSORS = f"""
    SELECT target, n_rows, CASE WHEN year(moment) BETWEEN 1 AND 9999 THEN moment END AS cursor_time,
           strftime(cursor_time, '%Y-%m-%d') || separator || strftime(cursor_time, '%H:%M:%S') AS date_from
    FROM (
        SELECT 'report_log' AS target, count(*) AS n_rows, {shared.REPORT_CURSOR} AS moment, '+' AS separator
        FROM report_log
        UNION ALL SELECT 'rating_store', count(*), max(mscw_dttm) - INTERVAL 8 HOUR, '+' FROM rating_store
        UNION ALL SELECT 'answer_store', count(*), {shared.epoch_to_timestamp("max(start_date)")}, ' ' FROM answer_store
    )
"""

_TEXT_COLUMNS = ("status", "country", "city", "survey", "ticket_id", "agent_name")

DATABASE_APPEND_AND_QUERY = f"""
    SELECT id, {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)}, mscw_dttm,
           max(mscw_dttm) OVER () AS cursor_dttm
    FROM rating_store
    WHERE greatest(0, {", ".join(f"length({name})" for name in _TEXT_COLUMNS)}) <= 100
"""
