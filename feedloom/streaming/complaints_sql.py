"""DuckDB reference queries for the final results of the complaint streams."""

from feedloom.plans import shared_sql as shared

_RATINGS = f"""(
    SELECT *, mscw_dttm AS rated_at FROM {shared.DELIVERED_FORMS}
    WHERE status = 'Complete' AND mscw_dttm IS NOT NULL AND q22 IS NOT NULL
)"""

STREAM_OPEN_COMPLAINTS = f"""
    SELECT ticket_id, id, agent_name, q28 AS reason, rated_at FROM {_RATINGS} WHERE ticket_id <> ''
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY rated_at DESC, delivery_id DESC) = 1
        AND q22 = {shared.BAD_RATING}
"""

STREAM_COMPLAINT_BURSTS = f"""
    WITH complaints AS (
        SELECT DISTINCT id, agent_name, rated_at FROM {_RATINGS} WHERE q22 = {shared.BAD_RATING} AND agent_name <> ''
    ), marked AS (
        SELECT *, rated_at > lag(rated_at) OVER (PARTITION BY agent_name ORDER BY rated_at) + INTERVAL 6 HOUR AS opens
        FROM complaints
    )
    SELECT agent_name, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS n_complaints
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY agent_name ORDER BY rated_at) AS burst FROM marked)
    GROUP BY agent_name, burst
"""

STREAM_COMPLAINT_FOLLOWUPS = f"""
    SELECT c.id, ticket_id, rated_at, count(DISTINCT q.id) AS n_followups, min(started_at) AS first_followup_at
    FROM (SELECT DISTINCT id, ticket_id, rated_at FROM {_RATINGS} WHERE q22 = {shared.BAD_RATING} AND ticket_id <> '') c
    LEFT JOIN (
        SELECT id, ticket_value, {shared.epoch_to_timestamp("start_date")} + INTERVAL 3 HOUR AS started_at
        FROM {shared.DELIVERED_QUESTIONNAIRES}
    ) q ON ticket_value = ticket_id AND started_at BETWEEN rated_at AND rated_at + INTERVAL 72 HOUR
    GROUP BY ALL
"""
