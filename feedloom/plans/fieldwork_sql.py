"""DuckDB SQL equivalents of the survey fieldwork queries."""

from feedloom.plans import shared_sql as shared

SURVEY_COMPLETION = f"""
    SELECT survey_id, week_start, n_started, n_finished, n_finished / n_started AS finish_share,
           durations[(n_finished + 1) // 2] AS median_seconds, durations[(9 * n_finished + 9) // 10] AS p90_seconds
    FROM (
        SELECT survey_id, week_start, count(*) AS n_started, count(seconds) AS n_finished,
               list(seconds ORDER BY seconds NULLS LAST) AS durations
        FROM (
            SELECT survey_id, CAST(date_trunc('week', {shared.epoch_to_timestamp("start_date")}) AS DATE) AS week_start,
                   CASE WHEN finish_date >= start_date THEN finish_date - start_date END AS seconds
            FROM {shared.LATEST_QUESTIONNAIRES} WHERE week_start IS NOT NULL
        )
        GROUP BY ALL
    )
"""

QUESTION_NONRESPONSE = f"""
    SELECT survey_id, question_id, count(DISTINCT id) AS n_shown,
           count(DISTINCT id) FILTER (n_ticks > 0 OR trim(answer_text, ' ') <> '') AS n_answered,
           (n_shown - n_answered) / n_shown AS skip_share,
           count(*) FILTER (finish_date IS NULL AND question_pos = last_pos) AS n_stopped_here
    FROM (
        SELECT *, len([o FOR o IN options IF o.answer_value IN ('true', '1', '1.0')]) AS n_ticks,
               max(question_pos) OVER (PARTITION BY id) AS last_pos
        FROM {shared.entries(shared.LATEST_QUESTIONNAIRES)} WHERE question_id IS NOT NULL
    )
    GROUP BY survey_id, question_id
"""

SUSPECT_RESPONSES = f"""
    WITH kept AS (
        SELECT *, finish_date - start_date AS seconds FROM {shared.LATEST_QUESTIONNAIRES}
        WHERE finish_date >= start_date
    ), medians AS (
        SELECT survey_id, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS middle FROM kept GROUP BY survey_id
    ), straight AS (
        SELECT id FROM (
            SELECT id, min(option_pos) AS tick FROM {shared.options("kept")} WHERE selected
            GROUP BY id, question_pos HAVING count(*) = 1
        )
        GROUP BY id HAVING count(*) >= 4 AND count(DISTINCT tick) = 1
    )
    SELECT id, survey_id, seconds, 3 * CAST(seconds AS HUGEINT) < middle AS too_fast,
           id IN (SELECT id FROM straight) AS straight_line,
           coalesce(ticket_value, '') <> ''
               AND row_number() OVER (PARTITION BY survey_id, ticket_value ORDER BY start_date, id) > 1 AS repeat_ticket
    FROM kept JOIN medians USING (survey_id)
    QUALIFY too_fast OR id IN (SELECT id FROM straight) OR repeat_ticket
"""
