"""Cluster each survey's respondents into segments with similar choices using k-means.

Each respondent is a binary vector over the survey's options. All surveys are clustered at once: each iteration
assigns respondents to their survey's nearest centroid and recomputes the centroids with a regular aggregation,
so large surveys are distributed across tasks. Distinct choice patterns are packed into small blocks once. Each
iteration joins a block to the shares of its own choices, which avoids shuffling a row per pattern or selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.frames import union_batches
from feedloom.operators.joins import join_on
from feedloom.operators.picking import first_per_key
from feedloom.plans.choices import read_respondent_choices
from feedloom.workspace import new_temp_path, written

_MAX_ITERATIONS = 30
_MIN_GAIN = 0.003
_MAX_STARTS = 4
# A fit is poor if it leaves more than this share of the variance unexplained across surveys of at least this size.
_LOOSE_SHARE, _MIN_RESPONDENTS = 0.75, 30
_COST_SQL = "sum(n_chosen * (1 - n_chosen / n_respondents))"
_BLOCK_KEY = ("survey_id", "block")
_CHOICES_PER_BLOCK = 4096


def respondent_segments(
    spark: SparkSession,
    data_dir: str,
    n_segments: int = 4,
    profiles_dir: str | None = None,
) -> DataFrame:
    """Assign each respondent to a segment and compute the squared distance to that segment's mean.

    Each segment's size and option shares are written to ``profiles_dir``. While the fit is poor, k-means is
    restarted a limited number of times, and the best run is kept for each survey.
    """
    respondents = written(read_respondent_choices(spark, data_dir))
    patterns = written(
        respondents.groupBy("survey_id", "choices").agg(F.count("*").alias("weight"))
    )
    blocks = _PatternBlocks(patterns)
    centroids, profiles = _fit_with_restarts(patterns, blocks, n_segments)

    profiles.selectExpr(
        "survey_id",
        "segment",
        "n_respondents",
        "BIGINT(substring_index(choice, ':', 1)) AS question_id",
        "split(choice, ':', 2)[1] AS option_name",
        "share",
    ).write.parquet(profiles_dir or new_temp_path(spark, "segment-profiles"))
    combined = union_batches(
        [centroids, profiles.withColumn("segment", F.col("segment") + n_segments)]
    )
    assignments = _assign_nearest_segment(
        blocks.with_distances(combined, 2 * n_segments), n_segments
    ).selectExpr(
        "survey_id",
        "choices",
        "segment",
        f"greatest(distances[{n_segments} + segment], 0) AS distance",
    )
    return join_on(respondents, assignments, ["survey_id", "choices"]).selectExpr(
        "survey_id", "id", "size(choices) AS n_choices", "segment", "distance"
    )


class _PatternBlocks:
    """Choice patterns stored in single-survey blocks, with each choice encoded as a block-local ``slot`` index."""

    def __init__(self, patterns: DataFrame) -> None:
        n_blocks = F.ceil(F.sum(F.size("choices")) / _CHOICES_PER_BLOCK).alias(
            "n_blocks"
        )
        encoded_choices = written(
            join_on(
                patterns, patterns.groupBy("survey_id").agg(n_blocks), ["survey_id"]
            )
            .withColumn("block", F.expr("pmod(xxhash64(choices), n_blocks)"))
            .repartition(*_BLOCK_KEY)
            .withColumn("pattern", F.monotonically_increasing_id())
            .selectExpr(*_BLOCK_KEY, "pattern", "weight", "explode(choices) AS choice")
            .withColumn(
                "slot",
                F.dense_rank().over(Window.partitionBy(*_BLOCK_KEY).orderBy("choice"))
                - 1,
            )
        )
        self._slots = written(
            encoded_choices.select(*_BLOCK_KEY, "slot", "choice").distinct()
        )
        self._members = written(
            encoded_choices.groupBy(*_BLOCK_KEY, "pattern", "weight")
            .agg(F.expr("sort_array(collect_list(slot)) AS slots"))
            .groupBy(*_BLOCK_KEY)
            .agg(F.expr("collect_list(struct(slots, weight)) AS members"))
        )

    def with_distances(self, profiles: DataFrame, n_segments: int) -> DataFrame:
        """Return the patterns with squared ``distances`` to each centroid, null for segments the survey lacks.

        Each pattern looks up only the shares of its own choices, so the cost is independent of survey length.
        No sum depends on row order, so the nearest centroid is deterministic for the same profiles.
        """
        segments = range(n_segments)
        shares = profiles.groupBy("survey_id", "choice").agg(
            *[
                F.expr(f"sum(share) FILTER (WHERE segment = {n}) AS share_{n}")
                for n in segments
            ]
        )
        norms = (
            profiles.groupBy("survey_id", "segment", "n_respondents")
            .agg(
                F.expr(
                    "DOUBLE(sum(CAST(n_chosen AS DECIMAL(18)) * n_chosen)) / pow(n_respondents, 2) AS norm"
                )
            )
            .groupBy("survey_id")
            .agg(
                *[
                    F.expr(f"sum(norm) FILTER (WHERE segment = {n}) AS norm_{n}")
                    for n in segments
                ]
            )
        )
        shares_sql = ", ".join(f"coalesce(share_{n}, 0) AS share_{n}" for n in segments)
        options = (
            join_on(self._slots, shares, ["survey_id", "choice"], "left")
            .groupBy(*_BLOCK_KEY)
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(slot, choice, {shares_sql}))) AS options"
                )
            )
        )
        distances_sql = ", ".join(
            f"size(member.slots) + norm_{n} - 2 * aggregate(member.slots, 0D, (s, slot) -> s + options[slot].share_{n})"
            for n in segments
        )
        choices_sql = "transform(member.slots, slot -> options[slot].choice)"
        pattern_sql = f"struct({choices_sql} AS choices, member.weight AS weight, array({distances_sql}) AS distances)"
        return join_on(
            self._members, join_on(options, norms, ["survey_id"]), _BLOCK_KEY
        ).selectExpr(
            "survey_id", f"inline(transform(members, member -> {pattern_sql}))"
        )


def _fit_with_restarts(
    patterns: DataFrame, blocks: _PatternBlocks, n_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Run k-means with restarts and return the centroids and profiles of each survey's lowest-cost run."""
    runs = []
    for run_index in range(_MAX_STARTS):
        result = _run_kmeans(
            blocks, _init_kmeans_plus_plus(patterns, n_segments, run_index), n_segments
        )
        runs.append([df.withColumn("start", F.lit(run_index)) for df in result])
        centroids, profiles = map(union_batches, zip(*runs, strict=True))
        if run_index:
            costs = profiles.groupBy("survey_id", "start").agg(
                F.expr(f"round({_COST_SQL}, 6) AS cost")
            )
            best_runs = written(
                first_per_key(costs, ["survey_id"], ["cost", "start"]).drop("cost")
            )
            centroids, profiles = (
                join_on(df, best_runs, best_runs.columns)
                for df in (centroids, profiles)
            )
        if not _is_poor_fit(profiles):
            break
    return centroids, profiles


def _is_poor_fit(profiles: DataFrame) -> bool:
    """Return whether the segments explain too little variance, for example after a poor initialisation."""
    within_cost, total_cost = (
        profiles.groupBy("survey_id", "choice")
        .agg(
            F.expr(f"{_COST_SQL} AS cost"),
            F.sum("n_chosen").alias("n_chosen"),
            F.sum("n_first").alias("n_first"),
        )
        .withColumn(
            "n_respondents", F.sum("n_first").over(Window.partitionBy("survey_id"))
        )
        .filter(F.col("n_respondents") >= _MIN_RESPONDENTS)
        .selectExpr("sum(cost)", _COST_SQL)
        .first()
    )
    return bool(total_cost) and within_cost > _LOOSE_SHARE * total_cost


def _run_kmeans(
    blocks: _PatternBlocks, centroids: DataFrame, n_segments: int
) -> tuple[DataFrame, DataFrame]:
    """Iterate until convergence or the iteration limit. Return the final centroids and their segment profiles."""

    def update_centroids(current: DataFrame) -> DataFrame:
        return written(
            _compute_profiles(
                _assign_nearest_segment(
                    blocks.with_distances(current, n_segments), n_segments
                )
            )
        )

    profiles = update_centroids(centroids)
    for _ in range(_MAX_ITERATIONS - 1):
        next_profiles = update_centroids(profiles)
        (cost,) = profiles.selectExpr(_COST_SQL).first()
        (reassigned_cost,) = next_profiles.selectExpr("sum(cost_before)").first()
        if not cost or cost - reassigned_cost <= _MIN_GAIN * cost:
            break
        centroids, profiles = profiles, next_profiles
    return centroids, profiles


def _assign_nearest_segment(df: DataFrame, n_segments: int) -> DataFrame:
    """Add ``segment``, the index of the smallest of the first ``n_segments`` distances."""
    min_distance_sql = f"array_min(slice(distances, 1, {n_segments}))"
    return df.withColumn(
        "segment", F.expr(f"INT(array_position(distances, {min_distance_sql}) - 1)")
    )


def _compute_profiles(assignments: DataFrame) -> DataFrame:
    """Compute each segment's size and the share of its respondents who made each choice.

    Summing ``cost_before`` gives the total squared distance from respondents to their assigned centroids.
    """
    return (
        assignments.selectExpr(
            "survey_id",
            "segment",
            "weight",
            "distances[segment] AS distance",
            "posexplode(choices) AS (pos, choice)",
        )
        .groupBy("survey_id", "segment", "choice")
        .agg(
            F.sum("weight").alias("n_chosen"),
            F.expr("sum(if(pos = 0, weight, 0)) AS n_first"),
            F.expr("sum(if(pos = 0, weight * distance, 0)) AS cost_before"),
        )
        .withColumn(
            "n_respondents",
            F.sum("n_first").over(Window.partitionBy("survey_id", "segment")),
        )
        .withColumn("share", F.expr("n_chosen / n_respondents"))
    )


def _init_kmeans_plus_plus(
    patterns: DataFrame, n_segments: int, run_index: int
) -> DataFrame:
    """Sample initial centroids with k-means++, with probability proportional to weight times squared distance.

    Each draw selects the pattern with the smallest exponential random key, so it needs only a regular aggregation.
    """
    candidates = patterns.withColumn("distance", F.lit(None).cast("int"))
    samples = []
    for segment in range(n_segments):
        seeded_hash = F.xxhash64(
            "survey_id", "choices", F.lit(run_index * n_segments + segment)
        )
        uniform = (F.pmod(seeded_hash, F.lit(1 << 52)) + 0.5) / (1 << 52)
        sampling_key = -F.log(uniform) / F.expr("weight * coalesce(distance, 1)")
        eligible = candidates.filter("distance IS DISTINCT FROM 0")
        centroids = written(
            eligible.groupBy("survey_id").agg(
                F.min_by("choices", sampling_key).alias("centre")
            )
        )
        samples.append(
            centroids.selectExpr(
                "survey_id", f"{segment} AS segment", "explode(centre) AS choice"
            )
        )
        distance_sql = (
            "size(choices) + size(centre) - 2 * size(array_intersect(choices, centre))"
        )
        candidates = join_on(eligible, centroids, ["survey_id"])
        candidates = candidates.selectExpr(
            *patterns.columns, f"least(distance, {distance_sql}) AS distance"
        )
    return union_batches(samples).withColumns(
        {"n_chosen": F.lit(1), "n_respondents": F.lit(1), "share": F.lit(1.0)}
    )


QUERIES = (respondent_segments,)
