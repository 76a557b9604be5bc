"""The individual load steps in DuckDB SQL."""

from feedloom.plans import files_sql, loads_sql, reshaping_sql
from feedloom.plans import shared_sql as shared

MAX_CURSOR = """
    SELECT 'rating_store' AS target, CAST(max(mscw_dttm) AS VARCHAR) AS dttm FROM rating_store
    UNION ALL SELECT 'answer_store', CAST(max(start_date) AS VARCHAR) FROM answer_store
"""
LAST_ROW_CURSOR = f"SELECT {shared.REPORT_CURSOR} AS dttm, max({shared.SOURCE_TIME}) AS newest FROM report_log"
REPORT_LOG_SCAN = """
    SELECT row_number() OVER (ORDER BY batch_id, page, pos) AS line_number, date_submitted FROM report_log
"""
ROW_COUNTS = "SELECT batch_id, count(*) AS n FROM report_log GROUP BY batch_id"
JDBC_QUERY_SCAN = f"""
    SELECT CAST(year(mscw_dttm) AS INTEGER) AS load_year, CAST(month(mscw_dttm) AS INTEGER) AS load_month,
           CAST(count(*) AS INTEGER) AS n_rows, max(mscw_dttm) AS newest
    FROM ({loads_sql.DATABASE_APPEND_AND_QUERY}) WHERE mscw_dttm IS NOT NULL GROUP BY ALL
"""

SLICE_CURSOR_TEXT = """
    SELECT batch_id, page, pos, date_submitted[:10] || '+' || date_submitted[12:19] AS date_from FROM report_log
"""
FORMAT_CURSOR = f"""
    SELECT survey_id, strftime(newest, '%Y-%m-%d %H:%M:%S') AS in_body, strftime(newest, '%Y-%m-%d+%H:%M:%S') AS in_url
    FROM (SELECT survey_id, {shared.epoch_to_timestamp("max(start_date)")} AS newest FROM answer_store GROUP BY survey_id)
"""
DATE_TIME_PARTS = """
    SELECT id, CAST(mscw_dttm AS DATE) AS day, strftime(mscw_dttm, '%H:%M:%S') AS clock FROM rating_store
"""
EPOCH_TO_TIMESTAMP = f"""
    SELECT delivery_id, {shared.epoch_to_timestamp("start_date")} AS started_at, {shared.epoch_to_timestamp("finish_date")} AS finished_at
    FROM nested_responses
"""
SPLIT_TIMESTAMP_TEXT = """
    SELECT delivery_id, parts[1] AS day, parts[2] AS clock,
           CASE WHEN len(parts) > 2 THEN array_to_string(parts[3:], ' ') END AS zone
    FROM (SELECT delivery_id, string_split(date_submitted, ' ') AS parts FROM keyed_responses)
"""
COMPOSE_TIMESTAMP = (
    f"SELECT delivery_id, source_time AS submitted_at FROM {shared.DELIVERED_FORMS}"
)
SHIFT_HOURS = f"SELECT delivery_id, source_time AS submitted_at, mscw_dttm FROM {shared.DELIVERED_FORMS}"

DECODE_PAGES = f"""
    SELECT feed, fetch_id, total, CAST(len(records) AS INTEGER) AS n_records,
           CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN doc IS NULL THEN 'not_json'
                WHEN NOT readable THEN 'no_records' END AS fault
    FROM {shared.ALL_PAGES}
"""
EXPLODE_RECORDS = f"""
    SELECT arrival AS fetch_id, pos, id, survey_id, start_date, finish_date, status FROM {shared.PAGED_QUESTIONNAIRES}
"""
UNION_BATCHES = f"""
    SELECT arrival AS fetch_id, pos, id, status, date_submitted FROM {shared.PAGED_FORMS}
    UNION ALL BY NAME SELECT delivery_id, id, status, date_submitted FROM keyed_responses
"""
ORDER_RESPONSES = """
    SELECT start_date, id, delivery_id, survey_id FROM nested_responses ORDER BY start_date DESC, id DESC, delivery_id
"""

SELECT_PATHS = f"""
    SELECT delivery_id, id, status, date_submitted, country, city, ticket, q22, q28, q31, q30
    FROM {shared.DELIVERED_FORMS}
"""
RENAME_COLUMNS = f"SELECT * RENAME (q22 AS survey, q28 AS reason, q31 AS solved, q30 AS comment) FROM ({SELECT_PATHS})"
FILTER_COMPLETED = f"{SELECT_PATHS} WHERE status = 'Complete'"
FILTER_ANSWER = f"{SELECT_PATHS} WHERE q22 = {shared.BAD_RATING}"
FILTER_SINCE = f"{SHIFT_HOURS} WHERE {shared.since('mscw_dttm', shared.RATING_CURSOR)}"
SPLIT_TICKET_TOKENS = f"SELECT delivery_id, ticket, ticket_id AS ticket_number, agent FROM {shared.DELIVERED_FORMS}"
SPLIT_TICKET_ONCE = (
    f"SELECT delivery_id, ticket, ticket_id, agent_name FROM {shared.DELIVERED_FORMS}"
)
STAMP_LOAD_DATE = f"SELECT *, DATE '2025-01-01' AS load_date FROM ({FILTER_ANSWER})"
ALIGN_COLUMNS = f"""
    SELECT id, date_submitted, country, CAST(NULL AS VARCHAR) AS ticket_number, CAST(NULL AS VARCHAR) AS agent,
           q22, q28, q31, q30, load_date
    FROM ({STAMP_LOAD_DATE})
"""
CONFORM_TYPES = f"""
    SELECT *, nullif(concat_ws('; ',
               if(id IS NULL, 'id: not_integer', NULL),
               if(mscw_dttm IS NULL, 'mscw_dttm: bad_time', NULL),
               if(length(status) > 100, 'status: too_long', NULL),
               if(length(country) > 100, 'country: too_long', NULL),
               if(length(city) > 100, 'city: too_long', NULL),
               if(length(survey) > 100, 'survey: too_long', NULL),
               if(length(ticket_id) > 100, 'ticket_id: too_long', NULL),
               if(length(agent_name) > 100, 'agent_name: too_long', NULL)
           ), '') AS reason
    FROM (
        SELECT delivery_id, {shared.parse_integer("id")} AS id, status, country, city, q22 AS survey,
               ticket_id, agent_name, mscw_dttm
        FROM {shared.DELIVERED_FORMS}
    )
"""
RESPONSE_FACTS = (
    f"SELECT {shared.RATING_COLUMNS} FROM {shared.valid_ratings(shared.PAGED_FORMS)}"
)

DROP_COLUMNS = "SELECT * EXCLUDE (additional_params, answer) FROM nested_responses"
FLATTEN_RECORDS = f"""
    SELECT delivery_id, question_pos AS pos, question_id, question_name,
           answer_text AS question_answer_answer_answer_text, options AS question_answer_answer_options
    FROM {shared.entries("nested_responses")}
"""
_ENTRY_COLUMNS = (
    "question_pos, id AS answer_id, question_id, question_name, answer_text"
)
EXPLODE_ANSWERS = f"""
    SELECT arrival AS fetch_id, pos, {_ENTRY_COLUMNS} FROM {shared.entries(shared.PAGED_QUESTIONNAIRES)}
"""
FILTER_HAS_OPTIONS = f"""
    SELECT delivery_id, {_ENTRY_COLUMNS} FROM {shared.entries("nested_responses")} WHERE options IS NOT NULL
"""
EXPLODE_OPTIONS = f"""
    SELECT delivery_id, question_pos, id AS answer_id, question_id, option_pos, option_name, answer_value, selected
    FROM {shared.options("nested_responses")}
"""
FILTER_SELECTED_OPTIONS = (
    f"SELECT * EXCLUDE (selected) FROM ({EXPLODE_OPTIONS}) WHERE selected"
)
EXPLODE_PARAMS = """
    SELECT delivery_id, id AS answer_id, CAST(place - 1 AS INTEGER) AS pos, param.name, param.value
    FROM (
        SELECT *, unnest(additional_params) AS param, generate_subscripts(additional_params, 1) AS place
        FROM nested_responses
    )
"""
FIRST_PARAM_VALUE = f"""
    SELECT * REPLACE (lower(name) AS name) FROM ({EXPLODE_PARAMS}) WHERE name IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY answer_id, lower(name) ORDER BY delivery_id, pos) = 1
"""
PIVOT_PARAMS = f"""
    SELECT answer_id, max(value) FILTER (name = 'ownerid') AS ownerid_value,
           max(value) FILTER (name = 'ticket') AS ticket_value
    FROM ({FIRST_PARAM_VALUE}) WHERE name IN ('ownerid', 'ticket') GROUP BY answer_id
"""
_HEADER_COLUMNS = "id, survey_id, start_date, finish_date, status"
_QUESTIONS = (
    f"(SELECT {_ENTRY_COLUMNS} FROM {shared.entries(shared.EARLIEST_QUESTIONNAIRES)})"
)
JOIN_PARAMS = f"SELECT {_HEADER_COLUMNS}, owner AS ownerid_value, ticket_value FROM {shared.EARLIEST_QUESTIONNAIRES}"
JOIN_ANSWERS = f"""
    SELECT {_HEADER_COLUMNS}, q.* EXCLUDE (answer_id)
    FROM {shared.EARLIEST_QUESTIONNAIRES} LEFT JOIN {_QUESTIONS} q ON answer_id = id
"""
JOIN_SELECTED_OPTIONS = f"""
    SELECT answer_id, q.question_id, q.question_pos, q.question_name, q.answer_text, o.option_name
    FROM {_QUESTIONS} q
    LEFT JOIN (SELECT * FROM {shared.options(shared.EARLIEST_QUESTIONNAIRES)} WHERE selected) o
           ON o.id = answer_id AND o.question_id = q.question_id
"""
SQL_OVER_FRAMES = reshaping_sql.ANSWERS_LONG_JOINED
ANSWERS_LONG = f"SELECT {shared.ANSWER_COLUMNS} FROM {shared.valid_answers(shared.PAGED_QUESTIONNAIRES)}"

TYPED_APPEND = f"SELECT {shared.ANSWER_COLUMNS} FROM {shared.valid_answers(shared.DELIVERED_QUESTIONNAIRES)}"
REPORT_LOG_APPEND = f"""
    SELECT * FROM report_log
    UNION ALL
    SELECT {shared.REPORT_COLUMNS}, (SELECT coalesce(max(batch_id), 0) + 1 FROM report_log), delivery_id, 0
    FROM {shared.DELIVERED_FORMS}
    WHERE status = 'Complete' AND q22 = {shared.BAD_RATING} AND source_time IS NOT NULL
      AND {shared.since("source_time", shared.REPORT_CURSOR)}
"""
INCREMENTAL_LOAD = f"""
    SELECT {shared.RATING_COLUMNS}
    FROM {shared.valid_ratings(shared.DELIVERED_FORMS)} ANTI JOIN rating_store USING (id)
    WHERE {shared.since("mscw_dttm + INTERVAL 7 DAY", shared.RATING_CURSOR)}
    {shared.QUALIFY_FIRST_DELIVERY}
"""
INCREMENTAL_STREAM = (
    f"{TYPED_APPEND} ANTI JOIN answer_store USING (id) {shared.QUALIFY_FIRST_DELIVERY}"
)
MANIFEST_FETCH = f"""
    SELECT path, href, status_code, content, error
    FROM ({files_sql.BULK_FILE_INGEST}) LEFT JOIN (SELECT path, href, content FROM {shared.CURRENT_FILES}) USING (path)
"""
BINARY_SINK = f"SELECT path, status_code, error FROM ({files_sql.BULK_FILE_INGEST}) WHERE error IS NOT NULL"
