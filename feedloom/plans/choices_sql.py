"""DuckDB reference SQL for the queries about selected options."""

from feedloom.plans import shared_sql as shared

OPTION_SHARES = f"""
    SELECT survey_id, question_id, option_name, n_chosen, n_answered, n_chosen / n_answered AS share,
           CAST(rank() OVER (PARTITION BY survey_id, question_id ORDER BY n_chosen DESC) AS INTEGER) AS option_rank
    FROM (SELECT survey_id, question_id, option_name, count(*) AS n_chosen FROM {shared.CHOICES} GROUP BY ALL)
    NATURAL JOIN (SELECT survey_id, question_id, count(DISTINCT id) AS n_answered FROM {shared.CHOICES} GROUP BY ALL)
"""

OWNER_OPTION_SHARES = """
    WITH chosen AS (
        SELECT DISTINCT survey_id, question_id, ownerid_value, id, option_name FROM answer_store
        WHERE question_id IS NOT NULL AND ownerid_value IS NOT NULL AND option_name IS NOT NULL
    ), respondents AS (SELECT DISTINCT * EXCLUDE (option_name) FROM chosen)
    SELECT survey_id, question_id, ownerid_value, option_name, n_chosen, n_answered, n_chosen / n_answered AS share,
           (all_chosen - n_chosen) / nullif(all_answered - n_answered, 0) AS peer_share
    FROM (SELECT * EXCLUDE (id), count(*) AS n_chosen FROM chosen GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (id), count(*) AS n_answered FROM respondents GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (id, ownerid_value), count(*) AS all_chosen FROM chosen GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (id, ownerid_value), count(*) AS all_answered FROM respondents GROUP BY ALL)
"""


def _choice_pairs_sql(choices: str) -> str:
    return f"""(
        SELECT survey_id, id, a.question_id AS question_a, a.option_name AS option_a,
               b.question_id AS question_b, b.option_name AS option_b
        FROM {choices} a JOIN {choices} b USING (survey_id, id) WHERE a.question_id < b.question_id
    )"""


def _respondent_counts_sql(output_col: str, *excluded_cols: str) -> str:
    return f"(SELECT * EXCLUDE ({', '.join(['id', *excluded_cols])}), count(DISTINCT id) AS {output_col} FROM pairs GROUP BY ALL)"


_ALL_CELLS = f"""
    {_respondent_counts_sql("n_base", "option_a", "option_b")}
    NATURAL JOIN {_respondent_counts_sql("n_a", "option_b")}
    NATURAL JOIN {_respondent_counts_sql("n_b", "option_a")}
    NATURAL LEFT JOIN {_respondent_counts_sql("n_both")}
"""

QUESTION_CROSSTAB = f"""
    WITH pairs AS {_choice_pairs_sql(shared.CHOICES)}
    SELECT survey_id, question_a, option_a, question_b, option_b, n_both, n_a, n_b, n_base,
           n_both / n_a AS row_share, n_both * n_base / (n_a * n_b) AS lift
    FROM {_ALL_CELLS} WHERE n_both > 0
"""

QUESTION_ASSOCIATION = f"""
    WITH single AS (SELECT * FROM {shared.CHOICES} QUALIFY count(*) OVER (PARTITION BY survey_id, id, question_id) = 1),
    pairs AS {_choice_pairs_sql("single")}
    SELECT survey_id, question_a, question_b, n_base AS n_responses, CAST((r - 1) * (c - 1) AS INTEGER) AS degrees,
           chi_square, sqrt(chi_square / (n_base * (least(r, c) - 1))) AS cramers_v
    FROM (
        SELECT survey_id, question_a, question_b, n_base, count(DISTINCT option_a) AS r, count(DISTINCT option_b) AS c,
               sum(pow(coalesce(n_both, 0) - n_a * n_b / n_base, 2) / (n_a * n_b / n_base)) AS chi_square
        FROM {_ALL_CELLS} GROUP BY ALL
    )
    WHERE r >= 2 AND c >= 2
"""

FREQUENT_CHOICE_SETS = f"""
    WITH RECURSIVE labels AS MATERIALIZED (
        SELECT survey_id, question_id || ':' || option_name AS label, list(id) AS ids, any_value(n_all) AS n_all
        FROM (SELECT *, count(DISTINCT id) OVER (PARTITION BY survey_id) AS n_all FROM {shared.CHOICES})
        GROUP BY ALL
    ), found AS (
        SELECT survey_id, [label] AS choices, ids, n_all FROM labels
        UNION ALL
        SELECT * FROM (
            SELECT f.survey_id, list_append(f.choices, l.label), list_intersect(f.ids, l.ids) AS ids, f.n_all
            FROM found f JOIN labels l ON l.survey_id = f.survey_id AND l.label > f.choices[-1]
        )
        WHERE len(ids) >= 10 AND len(ids) * 5 >= n_all
    )
    SELECT survey_id, choices, len(ids) AS n_respondents, len(ids) / n_all AS support
    FROM found WHERE len(choices) >= 2
"""
