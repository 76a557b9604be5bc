"""DuckDB SQL implementation of the raking weights."""

from feedloom.plans import shared_sql as shared


def _margin_targets_sql(margin: str) -> str:
    return f"""(
        SELECT month, {margin}, sum(n) OVER (PARTITION BY month) * overall / sum(overall) OVER (PARTITION BY month)
                   AS {margin}_target
        FROM (
            SELECT month, {margin}, sum(n_ratings) AS n, sum(sum(n_ratings)) OVER (PARTITION BY {margin}) AS overall
            FROM cells GROUP BY month, {margin}
        )
    )"""


RAKING_WEIGHTS = f"""
    WITH RECURSIVE cells AS MATERIALIZED (
        SELECT CAST(date_trunc('month', mscw_dttm) AS DATE) AS month, country,
               CAST(isodow(mscw_dttm) AS INTEGER) AS weekday, count(*) AS n_ratings, count(*) FILTER (is_bad) AS n_bad
        FROM {shared.RATINGS} WHERE country IS NOT NULL AND mscw_dttm IS NOT NULL GROUP BY ALL
    ), steps AS (
        SELECT *, CAST(1 AS DOUBLE) AS weight, 0 AS step
        FROM cells NATURAL JOIN {_margin_targets_sql("country")} NATURAL JOIN {_margin_targets_sql("weekday")}
        UNION ALL
        SELECT * EXCLUDE (weight, step),
               weight * if(step % 2 = 0,
                           country_target / sum(weight * n_ratings) OVER (PARTITION BY month, country),
                           weekday_target / sum(weight * n_ratings) OVER (PARTITION BY month, weekday)),
               step + 1
        FROM steps WHERE step < 40
    )
    SELECT month, country, weekday, n_ratings, n_bad, weight FROM steps WHERE step = 40
"""
