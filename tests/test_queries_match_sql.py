"""Check that every query with reference SQL matches DuckDB's result on four kinds of input."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from random import Random

import pytest

from feedloom.catalog import get_all_queries
from feedloom.operators.joins import HOT_KEY_ROWS
from tests.awkward import EdgeCaseGenerator
from tests.builders import BAD, GOOD, NOON, write_tables
from tests.compare import assert_same_result, run_sql, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if get_reference_sql(query)
}

# Results must not depend on these settings, or on whether one side of a join is small enough to broadcast.
NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_in_unusual_session", "empty"]
)
def comparisons(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Yield a future for each selected comparison on one dataset. The jobs are small, so they run concurrently."""
    session = spark.newSession()
    tmp_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
    elif request.param == "empty":
        data_dir = write_tables(tmp_dir)
    elif request.param == "awkward":
        data_dir = EdgeCaseGenerator(seed=1).write(tmp_dir)
    else:
        data_dir = EdgeCaseGenerator(seed=2).write(tmp_dir)
        for key, value in NON_DEFAULT_SPARK_CONF.items():
            session.conf.set(key, value)

    def assert_matches_sql(query: Callable) -> None:
        assert_same_result(
            query(session, data_dir), run_sql(get_reference_sql(query), data_dir)
        )

    pool = ThreadPoolExecutor(6)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]
    yield {
        name: pool.submit(assert_matches_sql, QUERIES_WITH_SQL[name])
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ["question_crosstab", "question_association"])
def test_long_questionnaires_match_sql(spark, tmp_path, name):
    rows = [
        {
            "id": n_questions,
            "survey_id": 1,
            "question_id": question_id,
            "option_name": option,
        }
        for n_questions in (19, 20, 21, 40, 45, 61)
        for question_id in range(n_questions)
        for option in ("A", "B", "AB")[
            (n_questions + question_id) % (2 if n_questions == 40 else 3)
        ]
    ]
    data_dir = write_tables(tmp_path, answer_store=rows)
    assert_same_result(
        QUERIES_WITH_SQL[name](spark, data_dir),
        run_sql(get_reference_sql(QUERIES_WITH_SQL[name]), data_dir),
    )


def test_repair_with_regular_and_hot_keys_matches_sql(spark, tmp_path):
    finish_dates_by_id = {
        None: [1, 2],
        0: [1],
        1: [None],
        2: [None, -5],
        3: [7, None, 9],
        4: [None],
        5: [7, None, 9],
    }
    rows = [
        {
            "id": response_id,
            "survey_id": survey_id,
            "finish_date": finish_date,
            "answer_text": text,
            "option_name": option,
        }
        for response_id, finish_dates in finish_dates_by_id.items()
        for survey_id, finish_date in enumerate(finish_dates)
        for n_copies, text in enumerate([None, "", "a", "A", "a "], 1)
        for option in (None, "a")
        for _ in range(
            HOT_KEY_ROWS if response_id in (4, 5) and text is None else n_copies
        )
    ]
    query = QUERIES_WITH_SQL["answer_store_repair"]
    data_dir = write_tables(tmp_path, answer_store=rows[::2] + rows[1::2])
    assert_same_result(
        query(spark, data_dir), run_sql(get_reference_sql(query), data_dir)
    )


def test_streaks_with_duplicates_ties_and_nulls_match_sql(spark, tmp_path):
    rng = Random(6)
    rows = [
        {
            "agent_name": rng.choice(["busy", "busy", "busy", "", None]),
            "mscw_dttm": rng.choice([None, *[NOON + timedelta(days=n // 20)] * 9]),
            "id": rng.choice([None, 1, 1, 2]),
            "survey": rng.choice([None, "", GOOD, "Отлично", f"{BAD} ", *[BAD] * 9]),
            rng.choice(["status", "country", "city", "ticket_id"]): rng.choice(
                [None, "", "a"]
            ),
        }
        for n in range(2000)
    ]
    query = QUERIES_WITH_SQL["bad_rating_streaks"]
    data_dir = write_tables(tmp_path, rating_store=rows + rows[::3])
    # Spark sorts null ids first, while DuckDB sorts them last by default.
    expected = run_sql(
        f"SET default_null_order = 'nulls_first'; {get_reference_sql(query)}", data_dir
    )
    assert expected.num_rows > 50
    assert_same_result(query(spark, data_dir), expected)


def test_owner_option_shares_with_regular_and_hot_keys_match_sql(spark, tmp_path):
    rng = Random(7)
    rows = [
        {
            "id": rng.choice([None, 0, 1, 2]),
            "survey_id": rng.choice([None, 0]),
            "question_id": rng.choice([None, 0, *[rng.randrange(100)] * 4]),
            "ownerid_value": rng.choice([None, 0, 0, 0, 0, 1]),
            "option_name": rng.choice([None, "", "a", "A", "a "]),
        }
        for _ in range(5000)
    ]
    # Rows with a null survey_id count as their own survey. Use a sentinel so the reference SQL joins don't drop them.
    sentinel_rows = [
        {**row, "survey_id": -1} if row["survey_id"] is None else row for row in rows
    ]
    query = QUERIES_WITH_SQL["owner_option_shares"]
    expected = run_sql(
        get_reference_sql(query),
        write_tables(tmp_path / "named", answer_store=sentinel_rows),
    )
    shares_df = query(
        spark, write_tables(tmp_path / "stored", answer_store=rows + rows[::3])
    )
    assert_same_result(shares_df.fillna(-1, "survey_id"), expected)
