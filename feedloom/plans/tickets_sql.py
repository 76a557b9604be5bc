"""The ticket queries in DuckDB SQL."""

from feedloom.plans import shared_sql as shared

_RECOVERED_AT = "min(mscw_dttm) FILTER (NOT is_bad AND mscw_dttm > first_bad_at)"

TICKET_RATING_HISTORY = f"""
    SELECT ticket_id, count(*) AS n_ratings, count(*) FILTER (is_bad) AS n_bad,
           count(DISTINCT agent_name) AS n_agents,
           first(survey ORDER BY mscw_dttm, id, survey) AS first_rating,
           last(survey ORDER BY mscw_dttm, id, survey) AS last_rating,
           first_bad_at, {shared.seconds_between("first_bad_at", _RECOVERED_AT)} AS recovery_seconds
    FROM (
        SELECT *, min(mscw_dttm) FILTER (is_bad) OVER (PARTITION BY ticket_id) AS first_bad_at
        FROM {shared.RATINGS} WHERE mscw_dttm IS NOT NULL AND ticket_id <> ''
    )
    GROUP BY ticket_id, first_bad_at
"""

TICKET_FEEDBACK_MATCH = f"""
    SELECT q.id, ticket_value, start_date, r.id AS rating_id, r.survey AS rating, r.mscw_dttm AS rated_at
    FROM (
        SELECT DISTINCT id, ticket_value, start_date, {shared.epoch_to_timestamp("start_date")} + INTERVAL 3 HOUR AS moment
        FROM answer_store WHERE start_date IS NOT NULL AND ticket_value <> ''
    ) q
    LEFT JOIN {shared.RATINGS} r
           ON r.ticket_id = ticket_value AND r.mscw_dttm BETWEEN moment - INTERVAL 30 DAY AND moment
    QUALIFY row_number() OVER (
        PARTITION BY q.id, ticket_value, start_date ORDER BY r.mscw_dttm DESC, r.id DESC, r.survey DESC
    ) = 1
"""

LINKED_TICKET_GROUPS = """
    WITH RECURSIVE mentions AS MATERIALIZED (
        SELECT DISTINCT id, param.value AS ticket
        FROM (SELECT id, unnest(additional_params) AS param FROM nested_responses)
        WHERE lower(param.name) = 'ticket' AND param.value <> ''
    ), links AS MATERIALIZED (
        SELECT DISTINCT a.ticket, b.ticket AS other FROM mentions a JOIN mentions b USING (id)
    ), reached (ticket, origin) AS (
        SELECT ticket, ticket FROM mentions
        UNION
        SELECT other, origin FROM reached JOIN links USING (ticket) WHERE origin < other
    ), cases AS (
        SELECT ticket, min(origin) AS case_ticket FROM reached GROUP BY ticket
    )
    SELECT ticket, case_ticket, case_size, case_responses
    FROM cases JOIN (
        SELECT case_ticket, count(DISTINCT ticket) AS case_size, count(DISTINCT id) AS case_responses
        FROM cases JOIN mentions USING (ticket) GROUP BY case_ticket
    ) USING (case_ticket)
"""
