"""DuckDB reference queries for the rows the streaming loads must have appended after processing all input."""

from feedloom.plans import shared_sql as shared

STREAM_RESPONSE_FACTS = f"""
    SELECT {shared.RATING_COLUMNS}
    FROM {shared.valid_ratings(shared.PAGED_FORMS)} ANTI JOIN rating_store USING (id)
    {shared.QUALIFY_FIRST_DELIVERY}
"""

STREAM_ANSWERS_LONG = f"""
    SELECT {shared.ANSWER_COLUMNS}
    FROM {shared.valid_answers(shared.PAGED_QUESTIONNAIRES)} ANTI JOIN answer_store USING (id)
    {shared.QUALIFY_FIRST_DELIVERY}
"""

STREAM_NEGATIVE_FEEDBACK = f"""
    SELECT {shared.REPORT_COLUMNS}
    FROM {shared.DELIVERED_FORMS} ANTI JOIN report_log USING (id)
    WHERE status = 'Complete' AND q22 = {shared.BAD_RATING}
    {shared.QUALIFY_FIRST_DELIVERY}
"""
