"""Reports on customer ratings of agents.

Reloads leave duplicate rows in the rating table, so every report deduplicates before counting. Windows run only
over daily or monthly aggregates, so each agent or country partition is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.records import BAD_RATING, is_bad
from feedloom.functions.times import day_of, month_of
from feedloom.operators.distributions import rank_descending
from feedloom.operators.ordered import collapse_runs, add_row_number
from feedloom.operators.picking import top_n_per_key
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint


def read_non_null_ratings(
    spark: SparkSession, data_dir: str, *required: str
) -> DataFrame:
    """Read rating rows where all ``required`` columns are non-null, including duplicates."""
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in required)
    return read_table(spark, data_dir, "rating_store").filter(not_null_filter or "true")


def read_distinct_ratings(
    spark: SparkSession, data_dir: str, *required: str
) -> DataFrame:
    """Read distinct rows where the rating and all ``required`` columns are non-null, and add an ``is_bad`` flag."""
    return (
        read_non_null_ratings(spark, data_dir, "survey", *required)
        .distinct()
        .withColumn("is_bad", is_bad("survey"))
    )


def rating_counts() -> list[Column]:
    """Return the ``n_ratings`` and ``n_bad`` aggregate expressions."""
    return [F.count("*").alias("n_ratings"), F.count_if("is_bad").alias("n_bad")]


def _day_range_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )


def agent_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's monthly share of bad ratings, its rank in that month and the previous month's share."""
    month_window = Window.partitionBy("agent_name").orderBy("month")
    is_consecutive_month = F.lag("month").over(month_window) == F.add_months(
        "month", -1
    )
    monthly_stats = (
        read_distinct_ratings(spark, data_dir, "agent_name", "mscw_dttm")
        .groupBy("agent_name", month_of("mscw_dttm").alias("month"))
        .agg(*rating_counts(), F.count_distinct("ticket_id").alias("n_tickets"))
        .withColumn("bad_share", F.expr("n_bad / n_ratings"))
        .withColumn(
            "previous_share",
            F.when(is_consecutive_month, F.lag("bad_share").over(month_window)),
        )
    )
    return rank_descending(
        checkpoint(monthly_stats), ["month"], "bad_share", "month_rank"
    )


def worst_agents(
    spark: SparkSession, data_dir: str, n_agents: int = 10, z: float = 1.96
) -> DataFrame:
    """List the ``n_agents`` worst-rated agents in each country.

    Agents are ranked by the Wilson score lower bound of their share of bad ratings, which stays low for
    small samples.
    """
    n = F.col("n_ratings").cast("double")
    share = F.expr("n_bad / n_ratings")
    adjusted_std_error = F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))
    agents = (
        read_distinct_ratings(spark, data_dir, "country", "agent_name")
        .groupBy("country", "agent_name")
        .agg(*rating_counts())
        .filter("n_bad > 0")
        .withColumn(
            "lower_bound",
            (share + z * z / (2 * n) - z * adjusted_std_error) / (1 + z * z / n),
        )
    )
    ranked = top_n_per_key(
        agents, ["country"], [F.desc("lower_bound"), "agent_name"], n_agents, "place"
    )
    return ranked.select(
        "country", "place", "agent_name", "n_ratings", "n_bad", "lower_bound"
    )


def daily_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's daily rating counts and trailing 7-day share of bad ratings."""
    rolling_window = _day_range_window("agent_name", -6, 0)
    return (
        read_distinct_ratings(spark, data_dir, "mscw_dttm")
        .groupBy("agent_name", day_of("mscw_dttm").alias("day"))
        .agg(*rating_counts())
        .withColumns(
            {
                "n_ratings_7d": F.sum("n_ratings").over(rolling_window),
                "n_bad_7d": F.sum("n_bad").over(rolling_window),
            }
        )
        .withColumn("bad_share_7d", F.expr("n_bad_7d / n_ratings_7d"))
    )


def geo_rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up response and bad rating counts by city, by country and overall.

    ``level`` distinguishes subtotal rows from rows with a null country or city.
    """
    per_agent = (
        read_non_null_ratings(spark, data_dir)
        .distinct()
        .groupBy("country", "city", "agent_name")
        .agg(
            F.count("*").alias("n"),
            F.count("survey").alias("rated"),
            F.count_if(is_bad("survey")).alias("bad"),
        )
    )
    totals = per_agent.rollup("country", "city").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level"
        ),
        F.sum("n").alias("n_responses"),
        F.sum("rated").alias("n_rated"),
        F.sum("bad").alias("n_bad"),
        F.count_distinct("agent_name").alias("n_agents"),
    )
    return totals.selectExpr(
        "level", "* EXCEPT (level)", "try_divide(n_bad, n_rated) AS bad_share"
    )


def bad_rating_spikes(
    spark: SparkSession,
    data_dir: str,
    min_ratings: int = 5,
    min_baseline: int = 30,
    min_z: float = 3.09,
) -> DataFrame:
    """Detect daily spikes in each country's bad ratings, using a z-score against the previous 28 days."""
    window = _day_range_window("country", -28, -1)
    expected = "n_ratings * baseline_share"
    return (
        read_distinct_ratings(spark, data_dir, "country", "mscw_dttm")
        .groupBy("country", day_of("mscw_dttm").alias("day"))
        .agg(*rating_counts())
        .withColumns(
            {
                "n_baseline": F.sum("n_ratings").over(window),
                "bad_baseline": F.sum("n_bad").over(window),
            }
        )
        .withColumn("baseline_share", F.expr("bad_baseline / n_baseline"))
        .withColumn(
            "z_score",
            F.expr(
                f"try_divide(n_bad - {expected}, sqrt({expected} * (1 - baseline_share)))"
            ),
        )
        .filter(
            (F.col("n_ratings") >= min_ratings)
            & (F.col("n_baseline") >= min_baseline)
            & (F.col("z_score") > min_z)
        )
        .drop("n_baseline", "bad_baseline")
    )


def _build_streak_markers(ratings: DataFrame) -> DataFrame:
    """Reduce distinct ratings to one row per bad rating and one per sort position where others break a streak.

    Only bad ratings are counted, so only they are deduplicated on the remaining columns. For other ratings, the
    text matters only in whether it sorts before or after ``BAD_RATING``. Spark replaces the wider upstream
    distinct with this one, provided that the derived column ``is_bad`` is referenced only once.
    """
    key_columns = ["agent_name", "mscw_dttm", "id", "is_bad"]
    sort_flag = (F.col("survey") > BAD_RATING).alias("sorts_after_bad")
    detail_columns = [
        F.when(is_bad("survey"), F.col(name))
        for name in ratings.drop(*key_columns, "survey").columns
    ]
    return (
        ratings.select(*key_columns, sort_flag, *detail_columns)
        .distinct()
        .select(*key_columns, "sorts_after_bad")
    )


def bad_rating_streaks(
    spark: SparkSession, data_dir: str, min_length: int = 3
) -> DataFrame:
    """Find each agent's streaks of at least ``min_length`` consecutive bad ratings."""
    ratings = read_distinct_ratings(spark, data_dir, "agent_name", "mscw_dttm")
    runs = collapse_runs(
        checkpoint(_build_streak_markers(ratings)),
        ["agent_name"],
        ["mscw_dttm", "id", "sorts_after_bad", "is_bad"],
        ["is_bad"],
        F.min_by("id", F.struct("mscw_dttm", "id")).alias("first_id"),
        F.min("mscw_dttm").alias("started_at"),
        F.max("mscw_dttm").alias("ended_at"),
        F.count("*").alias("n_bad"),
        allow_gaps=True,
    )
    streaks = checkpoint(runs.filter(f"is_bad AND n_bad >= {min_length:d}"))
    return add_row_number(streaks, ["agent_name"], ["run"], "place").selectExpr(
        "agent_name",
        "CAST(place AS INT) AS streak_number",
        "first_id",
        "started_at",
        "ended_at",
        "n_bad",
    )


def agent_review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: str = "review:"
) -> DataFrame:
    """Sample ratings for supervisor review, stratified by agent and ``is_bad``, with inverse probability weights.

    Each stratum keeps the ids with the smallest SHA-256 digests of ``seed`` plus id, so the sample is reproducible.
    """
    stratum_keys = ["agent_name", "is_bad"]
    ratings = read_non_null_ratings(spark, data_dir, "agent_name", "survey")
    population = ratings.select(
        "agent_name", is_bad("survey").alias("is_bad"), "id"
    ).distinct()
    digest = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.count("id").alias("stratum_size")
    )
    sample = top_n_per_key(population, stratum_keys, [digest], size, "draw").join(
        stratum_sizes, stratum_keys
    )
    return sample.withColumn(
        "weight", F.expr(f"stratum_size / least(stratum_size, {size:d})")
    )


QUERIES = (
    agent_scorecard,
    worst_agents,
    daily_rating_trend,
    geo_rating_rollup,
    bad_rating_spikes,
    bad_rating_streaks,
    agent_review_sample,
)
