"""Tests for models and approximate aggregations, using exact or brute-force references and held-out data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from feedloom.catalog import get_all_queries
from feedloom.models.comments import (
    bad_rating_from_comment,
    classify,
    complaint_reason_coding,
    train_classifier,
)
from feedloom.models.effects import adjusted_agent_scores
from feedloom.models.forecast import rating_volume_forecast
from feedloom.models.segments import respondent_segments
from feedloom.models.weighting import raking_weights
from feedloom.plans import shared_sql as shared
from feedloom.plans.estimates import (
    approx_distinct_tickets,
    approx_duration_quantiles,
    approx_frequent_answers,
)
from tests.awkward import EdgeCaseGenerator
from tests.builders import BAD, GOOD, make_deliveries, make_form, write_tables
from tests.compare import (
    assert_same_result,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return EdgeCaseGenerator(seed=4).write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name",
    [name for name, query in get_all_queries().items() if not get_reference_sql(query)],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert get_all_queries()[name](spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("folder", "max_direct_countries"),
    [("sample", 512), ("awkward", 512), ("awkward", 0)],
)
def test_agent_effects_match_dense_ridge_regression(
    request, spark, folder, max_direct_countries
):
    data_dir = request.getfixturevalue(folder)
    ratings = run_sql(
        f"FROM {shared.RATINGS} WHERE agent_name NOTNULL AND country NOTNULL", data_dir
    ).to_pandas()
    agent_dummies = pd.get_dummies(ratings["agent_name"], dtype=float)
    design = np.hstack([agent_dummies, pd.get_dummies(ratings["country"], dtype=float)])
    is_bad = ratings["is_bad"].astype(float)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (is_bad - is_bad.mean()),
    )

    scores = adjusted_agent_scores(
        spark, data_dir, max_direct_countries=max_direct_countries
    ).toPandas()
    scores = scores.set_index("agent_name").sort_index()
    assert list(scores["n_ratings"]) == list(agent_dummies.sum())
    np.testing.assert_allclose(
        scores["raw_share"], is_bad.groupby(ratings["agent_name"]).mean()
    )
    np.testing.assert_allclose(
        scores["adjusted_share"],
        is_bad.mean() + effects[: agent_dummies.shape[1]],
        rtol=0,
        atol=1e-9,
    )


def test_join_based_raking_matches_reference_weights(spark, awkward):
    weights = raking_weights(spark, awkward, max_cells_per_task=0)
    assert "Pandas" not in weights._jdf.queryExecution().analyzed().toString()
    assert_same_result(weights, run_sql(get_reference_sql(raking_weights), awkward))


def test_forecast_reports_actual_and_naive_counts(spark, data_dir):
    reference_sql = """
        WITH daily AS (
            SELECT country, CAST(mscw_dttm AS DATE) AS day, count(*) AS n
            FROM (SELECT DISTINCT * FROM rating_store) WHERE country IS NOT NULL GROUP BY ALL
        )
        SELECT c.country, DATE '2024-09-01' + ahead AS day, coalesce(a.n, 0) AS actual, coalesce(b.n, 0) AS naive
        FROM (SELECT DISTINCT country, CAST(unnest(range(28)) AS INT) AS ahead FROM daily WHERE day < '2024-09-01') c
        LEFT JOIN daily a ON a.country = c.country AND a.day = DATE '2024-09-01' + ahead
        LEFT JOIN daily b ON b.country = c.country AND b.day = DATE '2024-08-25' + ahead % 7
    """
    forecast = rating_volume_forecast(spark, data_dir)
    assert_same_result(forecast.drop("forecast"), run_sql(reference_sql, data_dir))
    assert all(
        0 <= value < np.inf for (value,) in collect_sorted_rows(forecast, "forecast")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    daily = rating_volume_forecast(spark, str(data_root / scale)).toPandas()
    assert (daily["forecast"] - daily["actual"]).abs().sum() <= 0.97 * (
        daily["naive"] - daily["actual"]
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_rows_after_cutoff(
    spark, tmp_path
):
    days = [datetime(2024, 9, 1) + timedelta(days=offset) for offset in range(-70, 5)]
    volume_by_day = {day: 40 if day.month == 9 else day.weekday() + 1 for day in days}
    ratings = [
        {"id": n, "country": "Aland", "mscw_dttm": day}
        for day in days
        for n in range(volume_by_day[day])
    ]
    forecasts = rating_volume_forecast(
        spark, write_tables(tmp_path, rating_store=ratings)
    )
    for day, forecast in collect_sorted_rows(forecasts, "day", "forecast"):
        assert forecast == pytest.approx(day.weekday() + 1)


def test_forecast_captures_trend_and_uses_full_history(spark, tmp_path):
    def run_forecast(name: str, volume_by_offset: dict[int, int]) -> list[float]:
        volume_by_day = {
            datetime(2024, 9, 1) + timedelta(days=offset): volume
            for offset, volume in volume_by_offset.items()
        }
        ratings = [
            {"id": n, "country": "Aland", "mscw_dttm": day}
            for day in volume_by_day
            for n in range(volume_by_day[day])
        ]
        result = rating_volume_forecast(
            spark, write_tables(tmp_path / name, rating_store=ratings)
        )
        return [
            forecast for _, forecast in collect_sorted_rows(result, "day", "forecast")
        ]

    trend_forecast = run_forecast(
        "rising", {offset: 300 + offset for offset in range(-280, 0)}
    )
    assert trend_forecast == pytest.approx(list(range(300, 328)), rel=0.04)
    assert max(run_forecast("ancient", {-2000: 5})) > 0


def test_rare_answer_patterns_can_form_a_segment(spark, tmp_path):
    def make_answers(respondent_id: int, group: str, variant: int) -> list[dict]:
        choices = [*[(question, group) for question in range(12)], (12, str(variant))]
        return [
            {
                "id": respondent_id,
                "survey_id": 1,
                "question_id": question,
                "option_name": name,
            }
            for question, name in choices
        ]

    common = [row for n in range(2200) for row in make_answers(n, "common", n // 2)]
    rare = [row for n in range(3000, 3300) for row in make_answers(n, "rare", n)]
    assignments = respondent_segments(
        spark, write_tables(tmp_path, answer_store=common + rare)
    )
    assert max(collect_sorted_rows(assignments, "distance")) <= (1,)


def test_segments_reduce_variance_and_centroid_distances_are_exact(
    spark, tmp_path, data_dir
):
    profiles_dir = str(tmp_path / "profiles")
    assignments = respondent_segments(
        spark, data_dir, profiles_dir=profiles_dir
    ).toPandas()
    profiles = pq.read_table(profiles_dir).to_pandas()
    within_sum_squares = total_sum_squares = 0
    for survey_id, choices in (
        run_sql(f"FROM {shared.CHOICES}", data_dir).to_pandas().groupby("survey_id")
    ):
        vectors = pd.crosstab(
            choices["id"], [choices["question_id"], choices["option_name"]]
        )
        respondents = (
            assignments[assignments["survey_id"] == survey_id]
            .set_index("id")
            .sort_index()
        )
        assert list(respondents.index) == list(vectors.index) and set(
            respondents["segment"]
        ) <= {0, 1, 2, 3}
        assert list(respondents["n_choices"]) == list(vectors.sum(axis=1))
        assert (
            respondents["segment"].groupby(vectors.apply(tuple, axis=1)).nunique().max()
            == 1
        )
        segments = vectors.groupby(respondents["segment"])
        distances = ((vectors - segments.transform("mean")) ** 2).sum(axis=1)
        np.testing.assert_allclose(respondents["distance"], distances, atol=1e-9)
        centroids = segments.mean()
        sizes = segments.size()
        for row in profiles[profiles["survey_id"] == survey_id].itertuples():
            assert row.n_respondents == sizes[row.segment]
            assert row.share == pytest.approx(
                centroids.at[row.segment, (row.question_id, row.option_name)]
            )
        if len(respondents) >= 30:
            within_sum_squares += respondents["distance"].sum()
            total_sum_squares += ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    assert within_sum_squares <= 0.75 * total_sum_squares


def test_segmentation_does_not_write_option_names_per_pattern(spark, tmp_path):
    def get_bytes_written() -> int:
        return sum(
            stats.getBytesWritten()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    rng, name_length = np.random.default_rng(0), 1000
    choices = rng.integers(2, size=(1500, 8)).repeat([4, 4, 1, 1, 1, 1, 1, 1], axis=1)
    choices[:, -1] = np.arange(len(choices)) % 7
    # Use random hex strings as option names so that compression cannot hide their size.
    option_names = [
        [rng.bytes(name_length // 2).hex() for _ in range(7)] for _ in choices.T
    ]
    answers = [
        {
            "id": respondent_id,
            "survey_id": 1,
            "question_id": question,
            "option_name": option_names[question][choice],
        }
        for (respondent_id, question), choice in np.ndenumerate(choices)
    ]
    data_dir = write_tables(tmp_path, answer_store=answers)
    bytes_before = get_bytes_written()
    assignments = (
        respondent_segments(spark, data_dir).toPandas().set_index("id").sort_index()
    )
    assert 0 < get_bytes_written() - bytes_before < choices.size * name_length / 4
    vectors = pd.get_dummies(pd.DataFrame(choices).astype(str), dtype=float)
    distances = (
        (vectors - vectors.groupby(assignments["segment"]).transform("mean")) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(assignments["distance"], distances, atol=1e-9)


def test_bad_rating_classifier_meets_auc_threshold(spark, sample):
    scored = bad_rating_from_comment(spark, sample).dropna().toPandas()
    positive_scores, negative_scores = (
        scored.loc[scored["is_bad"] == label, "p_bad"].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75


def test_complaint_reason_classifier_meets_accuracy_threshold(spark, sample):
    predictions = complaint_reason_coding(spark, sample).dropna().toPandas()
    assert (
        predictions["given_reason"] == predictions["predicted_reason"]
    ).mean() >= 0.45


def test_scores_exactly_the_comments_outside_training_set(spark, data_dir):
    ratings = bad_rating_from_comment(spark, data_dir)
    reasons = complaint_reason_coding(spark, data_dir)
    expected_ratings_sql = f"""
        SELECT id, q22 = {shared.BAD_RATING} AS is_bad FROM {shared.LATEST_FORMS}
        WHERE q30 <> '' AND source_time IS NOT NULL AND (q22 IS NULL OR source_time >= '2024-12-01')
    """
    expected_reasons_sql = f"""
        SELECT id, nullif(q28, '') AS given_reason FROM {shared.LATEST_REPORT_LINES}
        WHERE q30 <> '' AND (q28 <> '' AND load_date < '2024-08-01') IS NOT TRUE
    """
    assert_same_result(
        ratings.where("p_bad BETWEEN 0 AND 1").drop("p_bad"),
        run_sql(expected_ratings_sql, data_dir),
    )
    predictions = reasons.where("confidence BETWEEN 0 AND 1 AND predicted_reason <> ''")
    assert_same_result(
        predictions.select("id", "given_reason"),
        run_sql(expected_reasons_sql, data_dir),
    )


@pytest.mark.parametrize(
    "examples", [[], [(GOOD, "!!!")], [(BAD, "slow rude"), (GOOD, "quick kind")]]
)
def test_score_depends_only_on_comment_text(spark, tmp_path, examples):
    train = [
        make_form(n, "2024-01-01 00:00:00", rating, answers={"30": text})
        for n, (rating, text) in enumerate(examples)
    ]
    comment = {"30": "Slow, unseen"}
    holdout = [
        make_form(f"new {rating}", "2024-12-01 00:00:00", rating, answers=comment)
        for rating in (BAD, GOOD, None)
    ]
    data_dir = write_tables(tmp_path, keyed_responses=make_deliveries(*train, *holdout))
    scores = collect_sorted_rows(bad_rating_from_comment(spark, data_dir), "p_bad")
    assert len(scores) == 3 and len(set(scores)) == 1 and 0 <= scores[0][0] <= 1
    assert (scores[0][0] > 0.5) == (len(examples) == 2)


def test_saved_model_classifies_new_comments(spark, tmp_path):
    report_rows = [
        {
            "id": reason,
            "q28": reason,
            "q30": comment,
            "load_date": date(2024, 1, 1),
            "pos": pos,
        }
        for pos, (reason, comment) in enumerate(
            [("Wait", "slow queue"), ("Tone", "rude reply")]
        )
    ]
    data_dir = write_tables(tmp_path / "in", report_log=report_rows)
    model_dir = str(tmp_path / "model")
    complaint_reason_coding(spark, data_dir, model_dir=model_dir)
    assert (
        classify(spark.sql("SELECT 'So RUDE!' AS comment"), model_dir).first().predicted
        == "Tone"
    )
    untrained = complaint_reason_coding(spark, data_dir, train_before=date(2020, 1, 1))
    assert (
        collect_sorted_rows(untrained, "predicted_reason", "confidence")
        == [(None, None)] * 2
    )


def test_classifier_learns_all_labels_and_full_vocabulary(spark, tmp_path):
    # Each synthetic comment is one unique token: the row ID with its digits mapped to letters.
    select_exprs = [
        "STRING(id % 200) AS label",
        "translate(STRING(id), '0123456789', 'abcdefghij') AS comment",
    ]
    assert train_classifier(
        spark.range(140_000).selectExpr(*select_exprs), str(tmp_path)
    )
    predictions = classify(
        spark.range(0, 140_000, 139).selectExpr(*select_exprs), str(tmp_path)
    ).collect()
    assert len({row.label for row in predictions}) == 200 and all(
        row.predicted == row.label for row in predictions
    )
    assert predictions[0].confidence == pytest.approx(1.3 / (1.3 + 199 * 0.3))


@pytest.fixture(params=["largest sample", "awkward"])
def estimated_dir(request, data_root, awkward):
    return awkward if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_ticket_estimates_are_within_five_percent(spark, estimated_dir):
    reference_sql = """
        SELECT country, CAST(date_trunc('month', mscw_dttm) AS DATE) AS month, count(*), count(DISTINCT ticket_id)
        FROM rating_store WHERE country NOTNULL AND mscw_dttm NOTNULL AND ticket_id <> '' GROUP BY CUBE (1, 2)
    """
    exact = {
        (c, m): (n, d)
        for c, m, n, d in map(
            dict.values, run_sql(reference_sql, estimated_dir).to_pylist()
        )
    }
    estimates = approx_distinct_tickets(spark, estimated_dir).collect()
    assert len(estimates) == len(exact)
    for country, month, n_rows, n_tickets in estimates:
        expected_rows, expected_tickets = exact[country, month]
        assert n_rows == expected_rows and abs(n_tickets - expected_tickets) <= max(
            0.05 * expected_tickets, 2
        )


def test_duration_quantile_rank_error_is_within_one_percent(spark, estimated_dir):
    reference_sql = """
        SELECT survey_id, list(finish_date - start_date)
        FROM (SELECT DISTINCT survey_id, id, start_date, finish_date FROM answer_store WHERE finish_date >= start_date)
        GROUP BY ROLLUP (survey_id)
    """
    exact = dict(map(dict.values, run_sql(reference_sql, estimated_dir).to_pylist()))
    estimates = approx_duration_quantiles(spark, estimated_dir).collect()
    assert len(estimates) == len(exact)
    for survey_id, n_durations, *quantiles in estimates:
        durations = np.array(exact[survey_id])
        assert n_durations == len(durations) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations
            assert (durations < value).mean() <= probability + 0.01 and (
                durations <= value
            ).mean() >= probability - 0.01


def test_frequent_answers_include_all_heavy_hitters_and_exclude_rare_phrases(
    spark, estimated_dir
):
    reference_sql = """
        SELECT phrase, count(*)
        FROM (SELECT DISTINCT id, question_id, lower(trim(answer_text, ' ')) AS phrase FROM answer_store)
        WHERE phrase <> '' GROUP BY phrase
    """
    exact = dict(map(dict.values, run_sql(reference_sql, estimated_dir).to_pylist()))
    n_answers = sum(exact.values())
    estimates = dict(approx_frequent_answers(spark, estimated_dir).collect())
    assert {
        phrase for phrase, count in exact.items() if count >= 0.005 * n_answers
    } <= set(estimates)
    for phrase, count in estimates.items():
        assert (
            exact[phrase] >= 0.004 * n_answers
            and abs(count - exact[phrase]) <= 0.001 * n_answers
        )
