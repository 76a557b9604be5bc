"""Forecast daily rating volume per country."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.times import day_of
from feedloom.plans.ratings import read_non_null_ratings
from feedloom.workspace import checkpoint

HALF_LIFE_DAYS = 56
# The slope is halved when the training dates have this standard deviation. Shorter histories shrink it further.
_TREND_SHRINKAGE_DAYS = 16


def rating_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 9, 1), n_days: int = 28
) -> DataFrame:
    """Forecast each country's daily responses from ``start`` onward, training only on earlier days.

    Most countries have too little data to fit individually, so the trend and weekly seasonality are fitted on
    pooled data and scaled by each country's recent share of the volume. For evaluation, ``actual`` is the
    observed count and ``naive`` is a baseline: the count on the same weekday of the last training week.
    """
    start_day = F.lit(start.isoformat()).cast("date")
    daily_counts = checkpoint(
        read_non_null_ratings(spark, data_dir, "country", "mscw_dttm")
        .distinct()
        .groupBy("country", F.datediff(day_of("mscw_dttm"), start_day).alias("ahead"))
        .agg(F.count("*").alias("n"))
    )
    rates = _forecast_volume(
        daily_counts.filter("ahead < 0").select("ahead", "n"), n_days
    )

    countries = daily_counts.groupBy("country").agg(
        F.expr(
            f"sum(n * pow(2, ahead / {HALF_LIFE_DAYS})) FILTER (WHERE ahead < 0) AS recent_volume"
        ),
        F.expr(
            f"map_from_entries(collect_list((ahead, n)) FILTER (WHERE ahead BETWEEN -7 AND {n_days:d})) AS counts"
        ),
    )
    return (
        countries.filter("recent_volume IS NOT NULL")
        .select("*", F.posexplode(F.lit(rates.tolist())).alias("ahead", "rate"))
        .select(
            "country",
            F.date_add(start_day, "ahead").alias("day"),
            F.expr("coalesce(counts[ahead], 0) AS actual"),
            F.expr("coalesce(counts[ahead % 7 - 7], 0) AS naive"),
            F.expr("recent_volume * rate AS forecast"),
        )
    )


def _forecast_volume(history: DataFrame, n_days: int) -> np.ndarray:
    """Return the expected responses on each forecast day per unit of recent volume.

    ``history`` holds response counts ``n`` at day offsets ``ahead`` <= -1. All days since the first, including those
    without responses, are aggregated into a few weighted sums per weekday to estimate seasonality and trend.
    """
    first_day = history.agg(F.min("ahead")).first()[0] or 0
    calendar = history.sparkSession.range(min(first_day, -7), 0).selectExpr(
        "id AS ahead", "0L AS n", "1 AS n_days"
    )
    days = calendar.union(history.withColumn("n_days", F.lit(0)))
    terms = ["n", "n * ahead", "n_days", "n_days * ahead", "n_days * ahead * ahead"]
    weighted_sums = [
        F.expr(f"sum({term} * pow(2, ahead / {HALF_LIFE_DAYS}))") for term in terms
    ]
    by_weekday = np.array(
        sorted(days.groupBy(F.expr("pmod(ahead, 7)")).agg(*weighted_sums).collect())
    )
    _, volume, volume_by_time, *weights = by_weekday.T
    if volume.sum() < np.finfo(float).tiny:
        return np.zeros(n_days)

    seasonality = volume / volume.sum() / weights[0]
    mean_day = seasonality @ weights[1]
    variance = seasonality @ weights[2] - mean_day**2
    slope = (volume_by_time.sum() / volume.sum() - mean_day) / (
        variance + _TREND_SHRINKAGE_DAYS**2
    )
    horizon = np.arange(n_days)
    # A negative slope divides by the growth factor instead of multiplying, so the trend never reaches zero.
    return seasonality[horizon % 7] * (
        1 + abs(slope) * (horizon - mean_day)
    ) ** np.sign(slope)


QUERIES = (rating_volume_forecast,)
