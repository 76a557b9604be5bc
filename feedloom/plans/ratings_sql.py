"""The rating reports in DuckDB SQL."""

from feedloom.plans import shared_sql as shared

_COUNTS = "count(*) AS n_ratings, count(*) FILTER (is_bad) AS n_bad"

AGENT_SCORECARD = f"""
    WITH months AS (
        SELECT agent_name, CAST(date_trunc('month', mscw_dttm) AS DATE) AS month, {_COUNTS},
               count(DISTINCT ticket_id) AS n_tickets, n_bad / n_ratings AS bad_share
        FROM {shared.RATINGS} WHERE agent_name IS NOT NULL AND mscw_dttm IS NOT NULL GROUP BY 1, 2
    )
    SELECT m.*, p.bad_share AS previous_share,
           CAST(rank() OVER (PARTITION BY m.month ORDER BY m.bad_share DESC) AS INTEGER) AS month_rank
    FROM months m LEFT JOIN months p ON p.agent_name = m.agent_name AND p.month + INTERVAL 1 MONTH = m.month
"""

WORST_AGENTS = f"""
    SELECT country,
           CAST(row_number() OVER (PARTITION BY country ORDER BY lower_bound DESC, agent_name) AS INTEGER) AS place,
           agent_name, n_ratings, n_bad, lower_bound
    FROM (
        SELECT *, CAST(1.96 AS DOUBLE) AS z, CAST(n_ratings AS DOUBLE) AS n, n_bad / n AS p,
               (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
                   AS lower_bound
        FROM (
            SELECT country, agent_name, {_COUNTS} FROM {shared.RATINGS}
            WHERE country IS NOT NULL AND agent_name IS NOT NULL GROUP BY ALL HAVING n_bad > 0
        )
    )
    QUALIFY place <= 10
"""

DAILY_RATING_TREND = f"""
    WITH days AS (
        SELECT agent_name, CAST(mscw_dttm AS DATE) AS day, {_COUNTS}
        FROM {shared.RATINGS} WHERE mscw_dttm IS NOT NULL GROUP BY ALL
    )
    SELECT d.*, CAST(sum(w.n_ratings) AS BIGINT) AS n_ratings_7d, CAST(sum(w.n_bad) AS BIGINT) AS n_bad_7d,
           sum(w.n_bad) / sum(w.n_ratings) AS bad_share_7d
    FROM days d JOIN days w ON w.agent_name IS NOT DISTINCT FROM d.agent_name AND w.day BETWEEN d.day - 6 AND d.day
    GROUP BY ALL
"""

GEO_RATING_ROLLUP = f"""
    SELECT level, if(level = 'all', NULL, r.country) AS country, if(level = 'city', r.city, NULL) AS city,
           count(*) AS n_responses, count(survey) AS n_rated, count(*) FILTER (survey = {shared.BAD_RATING}) AS n_bad,
           count(DISTINCT agent_name) AS n_agents, n_bad / nullif(n_rated, 0) AS bad_share
    FROM (SELECT *, unnest(['city', 'country', 'all']) AS level FROM (SELECT DISTINCT * FROM rating_store)) r
    GROUP BY 1, 2, 3
"""

BAD_RATING_SPIKES = f"""
    WITH days AS (
        SELECT country, CAST(mscw_dttm AS DATE) AS day, {_COUNTS}
        FROM {shared.RATINGS} WHERE country IS NOT NULL AND mscw_dttm IS NOT NULL GROUP BY ALL
    )
    SELECT *, (n_bad - n_ratings * baseline_share) / sqrt(n_ratings * baseline_share * (1 - baseline_share))
                  AS z_score
    FROM (
        SELECT d.*, sum(b.n_bad) / sum(b.n_ratings) AS baseline_share
        FROM days d JOIN days b ON b.country = d.country AND b.day BETWEEN d.day - 28 AND d.day - 1
        GROUP BY ALL HAVING sum(b.n_ratings) >= 30
    )
    WHERE n_ratings >= 5 AND baseline_share > 0 AND baseline_share < 1 AND z_score > 3.09
"""

BAD_RATING_STREAKS = f"""
    SELECT agent_name, CAST(row_number() OVER (PARTITION BY agent_name ORDER BY breaks) AS INTEGER) AS streak_number,
           first(id ORDER BY mscw_dttm, id) AS first_id, min(mscw_dttm) AS started_at, max(mscw_dttm) AS ended_at,
           count(*) AS n_bad
    FROM (
        SELECT *, count(*) FILTER (NOT is_bad) OVER (PARTITION BY agent_name ORDER BY mscw_dttm, id, survey) AS breaks
        FROM {shared.RATINGS} WHERE agent_name IS NOT NULL AND mscw_dttm IS NOT NULL
    )
    WHERE is_bad GROUP BY agent_name, breaks HAVING count(*) >= 3
"""

AGENT_REVIEW_SAMPLE = f"""
    SELECT *,
           CAST(row_number() OVER (PARTITION BY agent_name, is_bad ORDER BY sha256('review:' || id)) AS INTEGER)
               AS draw,
           count(*) OVER (PARTITION BY agent_name, is_bad) AS stratum_size,
           stratum_size / least(stratum_size, 5) AS weight
    FROM (SELECT DISTINCT agent_name, is_bad, id FROM {shared.RATINGS} WHERE agent_name IS NOT NULL)
    QUALIFY draw <= 5
"""
