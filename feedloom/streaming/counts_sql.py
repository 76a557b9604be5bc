"""DuckDB reference queries for the final results of the streaming counts."""

from feedloom.plans import shared_sql as shared

STREAM_HOURLY_RATINGS = f"""
    SELECT date_trunc('hour', mscw_dttm) AS hour_start, country, count(*) AS n_ratings,
           count(*) FILTER (q22 = {shared.BAD_RATING}) AS n_bad
    FROM {shared.LATEST_FORMS} WHERE status = 'Complete' AND mscw_dttm IS NOT NULL AND q22 IS NOT NULL
    GROUP BY ALL
"""

STREAM_OPTION_COUNTS = f"""
    SELECT survey_id, question_id, option_name, count(DISTINCT id) AS n_votes,
           count(DISTINCT id) FILTER (finish_date IS NOT NULL) AS n_finished
    FROM {shared.options(shared.LATEST_QUESTIONNAIRES)}
    WHERE selected AND question_id IS NOT NULL AND option_name IS NOT NULL
    GROUP BY ALL
"""
