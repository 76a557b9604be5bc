"""The reshaping queries in DuckDB SQL."""

from feedloom.plans import shared_sql as shared

KEYED_RECORDS_FLATTEN = f"""
    SELECT arrival AS fetch_id, pos, total AS total_count, CAST(page_records AS INTEGER) AS page_records,
           id, status, date_submitted, country, city,
           ticket AS url_variables_ticket_value, channel AS url_variables_channel_value,
           q22 AS survey_data_22_answer, q28 AS survey_data_28_answer, q30 AS survey_data_30_answer,
           q31 AS survey_data_31_answer, q35 AS survey_data_35_answer
    FROM {shared.PAGED_FORMS}
"""

KEYED_ANSWERS_LONG = f"""
    SELECT id, given.key AS question, given.value.answer, ticket_id, agent_name, mscw_dttm
    FROM (SELECT *, unnest(map_entries(survey_data)) AS given FROM {shared.LATEST_FORMS} WHERE status = 'Complete')
"""

RESPONSE_QUESTIONS = f"""
    SELECT delivery_id, question_pos, id AS answer_id, question_id, question_name, answer_text,
           CAST(len(options) AS INTEGER) AS n_options
    FROM {shared.entries("nested_responses")}
"""

SELECTED_OPTIONS = f"""
    SELECT delivery_id, question_pos, option_pos, id AS answer_id, question_id, option_name
    FROM {shared.options("nested_responses")} WHERE selected
"""

PARAMS_PIVOT = """
    SELECT id AS answer_id, lower(param.name) || '_value' AS column_name,
           first(param.value ORDER BY delivery_id, pos) AS value
    FROM (
        SELECT id, delivery_id, unnest(additional_params) AS param, generate_subscripts(additional_params, 1) AS pos
        FROM nested_responses
    )
    WHERE param.name IS NOT NULL AND param.value IS NOT NULL
    GROUP BY ALL
"""

ANSWERS_LONG_JOINED = f"""
    WITH responses AS {shared.EARLIEST_QUESTIONNAIRES}
    SELECT r.id, r.survey_id, r.start_date, r.finish_date, r.status, r.owner AS ownerid_value, r.ticket_value,
           q.question_id, q.question_name, q.answer_text, o.option_name
    FROM responses r
    LEFT JOIN {shared.entries("responses")} q ON q.id = r.id
    LEFT JOIN (SELECT * FROM {shared.options("responses")} WHERE selected) o
           ON o.id = r.id AND o.question_id = q.question_id
"""

FEEDS_UNION = f"""
    SELECT 'keyed' AS feed, delivery_id, received_at, id, status, ticket_id AS ticket, date_submitted, country, city
    FROM {shared.DELIVERED_FORMS}
    UNION ALL BY NAME
    SELECT 'nested' AS feed, delivery_id, received_at, CAST(id AS VARCHAR) AS id, status, ticket_value AS ticket,
           survey_id, start_date, finish_date
    FROM {shared.DELIVERED_QUESTIONNAIRES}
"""

RESPONSES_RENESTED = """
    SELECT survey_id, id, start_date, finish_date, coalesce(questions, []) AS questions
    FROM (
        SELECT survey_id, id, min(start_date) AS start_date, max(finish_date) AS finish_date
        FROM answer_store GROUP BY ALL
    )
    LEFT JOIN (
        SELECT survey_id, id, list(struct_pack(question_id, answer_text, options) ORDER BY question_id) AS questions
        FROM (
            SELECT survey_id, id, question_id, max(answer_text) AS answer_text,
                   list_sort(list_distinct(list(option_name))) AS options
            FROM answer_store WHERE question_id IS NOT NULL GROUP BY ALL
        )
        GROUP BY ALL
    ) USING (survey_id, id)
"""

QUESTION_CATALOG = """
    SELECT survey_id, question_id, question_name,
           CAST(row_number() OVER (
               PARTITION BY survey_id, question_id ORDER BY min(start_date) NULLS LAST, question_name
           ) AS INTEGER) AS version,
           count(DISTINCT id) AS n_responses, min(start_date) AS first_start, max(start_date) AS last_start,
           list_sort(list_distinct(list(option_name))) AS options
    FROM answer_store WHERE question_id IS NOT NULL AND question_name IS NOT NULL
    GROUP BY survey_id, question_id, question_name
"""
