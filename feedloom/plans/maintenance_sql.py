"""DuckDB SQL equivalents of the maintenance queries."""

from feedloom.plans import shared_sql as shared

RATING_STORE_COMPACT = """
    SELECT *, count(*) OVER (PARTITION BY id) AS n_copies FROM rating_store
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY mscw_dttm DESC NULLS LAST, status NULLS FIRST, country NULLS FIRST, city NULLS FIRST,
                 survey NULLS FIRST, ticket_id NULLS FIRST, agent_name NULLS FIRST
    ) = 1
"""

ANSWER_STORE_REPAIR = """
    SELECT *, count(*) AS n_copies
    FROM (
        SELECT * FROM answer_store
        QUALIFY finish_date IS NOT DISTINCT FROM max(finish_date) OVER (PARTITION BY id)
    )
    GROUP BY ALL
"""

REPORT_LOG_EXPORT = """
    SELECT row_number() OVER (ORDER BY batch_id, page, pos) AS line_number,
           nullif(COLUMNS(* EXCLUDE (load_date, batch_id, page, pos)), ''), load_date
    FROM report_log
"""

RESPONSES_NEWEST_FIRST = f"""
    SELECT id, survey_id,
           row_number() OVER (PARTITION BY survey_id ORDER BY start_date DESC NULLS LAST, id DESC) - 1
               AS record_offset,
           start_date, {shared.epoch_to_timestamp("start_date")} AS started_at
    FROM {shared.EARLIEST_QUESTIONNAIRES}
"""

RESPONSE_CHANGE_HISTORY = f"""
    WITH marked AS (
        SELECT *, [status, date_submitted, q22] IS DISTINCT FROM
                  lag([status, date_submitted, q22]) OVER (PARTITION BY id ORDER BY delivery_id) AS changed
        FROM {shared.DELIVERED_FORMS}
    ), versions AS (
        SELECT id, version, status, date_submitted, q22 AS rating,
               arg_min(received_at, delivery_id) AS valid_from, count(*) AS n_copies
        FROM (
            SELECT *, CAST(count_if(changed) OVER (PARTITION BY id ORDER BY delivery_id) AS INTEGER) AS version
            FROM marked
        )
        GROUP BY ALL
    )
    SELECT * EXCLUDE (n_copies), lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to, n_copies
    FROM versions
"""
