"""DuckDB subqueries and other SQL fragments shared across the query modules."""

BAD_RATING = "'Плохо'"


def json_text(value: str, path: str) -> str:
    """Build an expression that extracts a JSON string or number as text."""
    is_text = (
        f"json_type({value}, '{path}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    )
    return f"CASE WHEN {is_text} THEN json_extract_string({value}, '{path}') END"


def json_integer(value: str, path: str) -> str:
    """Build an expression that extracts a JSON integer as BIGINT, or null on overflow or any other type."""
    is_integer = f"json_type({value}, '{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(json_extract_string({value}, '{path}') AS BIGINT) END"


def parse_integer(text: str) -> str:
    """Build an expression that parses an integer string as BIGINT, or null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS BIGINT) END"


def epoch_to_timestamp(seconds: str) -> str:
    """Build an expression that converts epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return f"make_timestamp(CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN {seconds} END * 1000000)"


def seconds_between(start: str, end: str) -> str:
    """Build an expression for the number of whole seconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


SOURCE_TIME = r"""
    CASE WHEN regexp_matches(date_submitted, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( |$)')
          AND date_submitted NOT LIKE '0000%'
         THEN TRY_CAST(date_submitted[:19] AS TIMESTAMP) END
"""


def _decode_pages_sql(table: str, total_field: str, list_field: str) -> str:
    return f"""(
        SELECT *, coalesce(json_type(doc, '$.{list_field}') = 'ARRAY', false) AS readable,
               {json_integer("doc", f"$.{total_field}")} AS total,
               CASE WHEN readable THEN json_extract(doc, '$.{list_field}[*]') END AS records
        FROM (SELECT *, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM {table})
    )"""


def _explode_records_sql(pages: str) -> str:
    return f"""(
        SELECT * EXCLUDE (body, doc, records), len(records) AS page_records, unnest(records) AS record,
               CAST(generate_subscripts(records, 1) - 1 AS INTEGER) AS pos
        FROM {pages}
    )"""


KEYED_PAGES = _decode_pages_sql("keyed_pages", "total_count", "data")
NESTED_PAGES = _decode_pages_sql("nested_pages", "answer_count", "answers")
ALL_PAGES = f"""(
    SELECT 'keyed' AS feed, page AS request, * EXCLUDE (page) FROM {KEYED_PAGES}
    UNION ALL
    SELECT 'nested', page_offset, * EXCLUDE (page_offset, survey_id) FROM {NESTED_PAGES}
)"""


def _forms_sql(source: str) -> str:
    return f"""(
        SELECT *, {SOURCE_TIME} AS source_time, source_time + INTERVAL 8 HOUR AS mscw_dttm,
               string_split(ticket, '_')[1] AS ticket_id, string_split(ticket, '_')[2] AS agent,
               CASE WHEN contains(ticket, '_') THEN ticket[strpos(ticket, '_') + 1:] END AS agent_name
        FROM ({source})
    )"""


_QUESTION_IDS = (22, 28, 30, 31, 35)
_FORM_TEXT_FIELDS = ("id", "status", "date_submitted", "country", "city")

PAGED_FORMS = _forms_sql(f"""
    SELECT fetch_id AS arrival, pos, pull_id, page, total, page_records,
           {", ".join(f"{json_text('record', f'$.{name}')} AS {name}" for name in _FORM_TEXT_FIELDS)},
           {json_text("record", "$.url_variables.ticket.value")} AS ticket,
           {json_text("record", "$.url_variables.channel.value")} AS channel,
           {", ".join(json_text("record", f'$.survey_data."{n}".answer') + f" AS q{n}" for n in _QUESTION_IDS)}
    FROM {_explode_records_sql(KEYED_PAGES)}
""")
DELIVERED_FORMS = _forms_sql(f"""
    SELECT *, delivery_id AS arrival, 0 AS pos, url_variables['ticket'].value AS ticket,
           {", ".join(f"survey_data['{n}'].answer AS q{n}" for n in _QUESTION_IDS)}
    FROM keyed_responses
""")
LATEST_FORMS = f"(SELECT * FROM {DELIVERED_FORMS} QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY id))"


def _questionnaires_sql(source: str) -> str:
    def first_param(name: str) -> str:
        return f"[p.value FOR p IN additional_params IF lower(p.name) = '{name}' AND p.value IS NOT NULL][1]"

    return f"(SELECT *, {first_param('ownerid')} AS owner, {first_param('ticket')} AS ticket_value FROM ({source}))"


_INTEGER_FIELDS = ("id", "survey_id", "start_date", "finish_date")

PAGED_QUESTIONNAIRES = _questionnaires_sql(f"""
    SELECT fetch_id AS arrival, pos, pull_id, page_offset,
           {", ".join(f"{json_integer('record', f'$.{name}')} AS {name}" for name in _INTEGER_FIELDS)},
           {json_text("record", "$.status")} AS status,
           [struct_pack(name := {json_text("p", "$.name")}, value := {json_text("p", "$.value")})
            FOR p IN json_extract(record, '$.additional_params[*]')] AS additional_params,
           [struct_pack(
                question_id := {json_integer("q", "$.question_id")},
                question_name := {json_text("q", "$.question_name")},
                question_answer := struct_pack(answer := struct_pack(
                    answer_text := {json_text("q", "$.question_answer.answer.answer_text")},
                    options := [struct_pack(
                        option_name := {json_text("o", "$.option_name")},
                        answer_value := CAST(json_extract(o, '$.answer_value') AS VARCHAR)
                    ) FOR o IN json_extract(q, '$.question_answer.answer.options[*]')]
                ))
            ) FOR q IN json_extract(record, '$.answer[*]')] AS answer
    FROM {_explode_records_sql(NESTED_PAGES)}
""")
DELIVERED_QUESTIONNAIRES = _questionnaires_sql(
    "SELECT *, delivery_id AS arrival, 0 AS pos FROM nested_responses"
)
EARLIEST_QUESTIONNAIRES = f"""(
    SELECT * FROM {DELIVERED_QUESTIONNAIRES} QUALIFY delivery_id = min(delivery_id) OVER (PARTITION BY id)
)"""
LATEST_QUESTIONNAIRES = f"""(
    SELECT * FROM {DELIVERED_QUESTIONNAIRES} QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY id)
)"""


def entries(questionnaires: str) -> str:
    """Build a subquery with one row per question entry, including the parent questionnaire's columns."""
    return f"""(
        SELECT * EXCLUDE (entry), entry.question_id, entry.question_name,
               entry.question_answer.answer.answer_text, entry.question_answer.answer.options
        FROM (
            SELECT * EXCLUDE (answer, additional_params), unnest(answer) AS entry,
                   CAST(generate_subscripts(answer, 1) - 1 AS INTEGER) AS question_pos
            FROM {questionnaires}
        )
    )"""


def options(questionnaires: str) -> str:
    """Build a subquery with one row per option, including the parent question entry's columns."""
    return f"""(
        SELECT * EXCLUDE (offered), offered.option_name, offered.answer_value,
               coalesce(offered.answer_value IN ('true', '1', '1.0'), false) AS selected
        FROM (
            SELECT * EXCLUDE (options), unnest(options) AS offered,
                   CAST(generate_subscripts(options, 1) - 1 AS INTEGER) AS option_pos
            FROM {entries(questionnaires)}
        )
    )"""


RATING_COLUMNS = "id, status, country, city, survey, ticket_id, agent_name, mscw_dttm"
ANSWER_COLUMNS = """
    id, survey_id, start_date, finish_date, status, ownerid_value, ticket_value,
    question_id, question_name, answer_text, option_name
"""
REPORT_COLUMNS = """
    id, date_submitted, country, ticket_id AS ticket_number, agent, q22, q28, q31, q30,
    DATE '2025-01-01' AS load_date
"""
QUALIFY_FIRST_DELIVERY = (
    "QUALIFY rank() OVER (PARTITION BY id ORDER BY arrival, pos) = 1"
)
QUALIFY_LAST_DELIVERY = (
    "QUALIFY rank() OVER (PARTITION BY id ORDER BY arrival DESC, pos DESC) = 1"
)


def valid_ratings(forms: str) -> str:
    """Build a subquery of rating-table rows from the completed forms that satisfy the table's constraints."""
    return f"""(
        SELECT arrival, pos, {parse_integer("id")} AS id, status, country, city, q22 AS survey,
               ticket_id, agent_name, mscw_dttm
        FROM {forms} f
        WHERE status = 'Complete' AND {parse_integer("f.id")} IS NOT NULL AND mscw_dttm IS NOT NULL
          AND greatest(0, length(country), length(city), length(q22), length(ticket_id), length(agent_name)) <= 100
    )"""


def valid_answers(questionnaires: str) -> str:
    """Build a subquery of long-table rows from the questionnaires that satisfy the table's constraints."""
    return f"""(
        WITH received AS MATERIALIZED (SELECT *, {parse_integer("owner")} AS ownerid_value FROM {questionnaires})
        SELECT arrival, pos, {ANSWER_COLUMNS}
        FROM received
        LEFT JOIN (
            SELECT arrival, pos, question_pos, question_id, question_name, answer_text FROM {entries("received")}
        ) USING (arrival, pos)
        LEFT JOIN (
            SELECT arrival, pos, question_pos, option_name FROM {options("received")} WHERE selected
        ) USING (arrival, pos, question_pos)
        WHERE id IS NOT NULL AND (owner IS NULL OR ownerid_value IS NOT NULL)
        QUALIFY bool_or(
            length(status) > 10 OR length(ticket_value) > 100 OR length(question_name) > 1000
            OR length(answer_text) > 2000 OR length(option_name) > 1000
        ) OVER (PARTITION BY arrival, pos) IS NOT TRUE
    )"""


def since(value: str, cursor: str) -> str:
    """Build a predicate that matches values at or after the cursor, or all rows if the cursor is null."""
    return f"({cursor} IS NULL OR {value} >= {cursor})"


RATING_CURSOR = "(SELECT max(mscw_dttm) FROM rating_store)"
ANSWER_CURSOR = "(SELECT max(start_date) FROM answer_store)"
REPORT_CURSOR = f"(SELECT {SOURCE_TIME} FROM report_log ORDER BY batch_id DESC, page DESC, pos DESC LIMIT 1)"

RATINGS = f"(SELECT DISTINCT *, survey = {BAD_RATING} AS is_bad FROM rating_store WHERE survey IS NOT NULL)"
CHOICES = """(
    SELECT DISTINCT survey_id, id, question_id, option_name FROM answer_store
    WHERE question_id IS NOT NULL AND option_name IS NOT NULL
)"""
LATEST_REPORT_LINES = """(
    SELECT * FROM report_log WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, page DESC, pos DESC) = 1
)"""

LINKS = """(
    SELECT DISTINCT path, json_extract_string(doc, '$.href') AS href
    FROM (SELECT path, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM link_replies)
    WHERE json_type(doc, '$.href') = 'VARCHAR' AND href <> ''
)"""
DOWNLOADS = f"""(
    SELECT *, coalesce(status_code = 200 AND content IS NOT NULL, false) AS success,
           octet_length(content) AS n_bytes, sha256(content) AS sha256
    FROM {LINKS} JOIN download_replies USING (href)
)"""
CURRENT_FILES = f"""(
    SELECT * FROM {DOWNLOADS} WHERE success QUALIFY download_id = max(download_id) OVER (PARTITION BY path)
)"""
