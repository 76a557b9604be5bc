"""Queries about the options that respondents selected.

All stored versions of a response are combined, and duplicate rows do not affect the results. Only a set of survey
options is collected per response, so its size is bounded by the questionnaire rather than the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.itemsets import find_frequent_itemsets
from feedloom.operators.joins import join_on, split_hot_keys
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint

_QUESTION_KEYS = ("survey_id", "question_id")
_QUESTION_PAIR_KEYS = ("survey_id", "question_a", "question_b")
_CHOICES_PER_CHUNK = 20
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def read_selected_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``answer_store`` rows with a non-null question and selected option, including duplicates."""
    return read_table(spark, data_dir, "answer_store").filter(
        "question_id IS NOT NULL AND option_name IS NOT NULL"
    )


def read_respondent_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``choices`` per ``(survey_id, id)`` as sorted ``<question_id>:<option>`` labels."""
    labels = F.expr(
        "sort_array(collect_set(concat(question_id, ':', option_name))) AS choices"
    )
    return read_selected_options(spark, data_dir).groupBy("survey_id", "id").agg(labels)


def _count_options(
    choices_df: DataFrame, *group_cols: str, gathered: bool = False
) -> DataFrame:
    """Compute ``n_chosen`` and ``n_first`` per group and option; ``n_first`` sums to the group's respondent count.

    Every respondent has exactly one first option, so one pass yields both counts. Options are sorted to keep
    task retries deterministic. Set ``gathered`` if the input is already partitioned by question.
    """
    counts_df = (
        _count_by_sorting(choices_df, *group_cols)
        if gathered
        else _count_by_aggregating(choices_df, *group_cols)
    )
    return counts_df.withColumn("share", F.expr("n_chosen / n_answered"))


def _count_by_aggregating(choices_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count options using partial aggregation to reduce large groups and duplicates before each shuffle."""
    return (
        choices_df.groupBy(*group_cols, "id")
        .agg(F.sort_array(F.collect_set("option_name")).alias("options"))
        .selectExpr(*group_cols, "posexplode(options) AS (pos, option_name)")
        .groupBy(*group_cols, "option_name")
        .agg(F.count("*").alias("n_chosen"), F.expr("count_if(pos = 0) AS n_first"))
        .withColumn(
            "n_answered", F.sum("n_first").over(Window.partitionBy(*group_cols))
        )
    )


def _count_by_sorting(choices_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count options using two sorts, which need less memory than running all the aggregations in one task.

    The output is sorted by question and option, so windows over those columns need no further sort.
    """
    option_keys = [
        *_QUESTION_KEYS,
        "option_name",
        *[name for name in group_cols if name not in _QUESTION_KEYS],
    ]
    group_window = Window.partitionBy(*group_cols).orderBy("id", "option_name")
    option_window = Window.partitionBy(*option_keys).orderBy("is_first")
    distinct_choices_df = (
        choices_df.withColumn(
            "previous", F.lag(F.struct("id", "option_name")).over(group_window)
        )
        .filter("NOT previous <=> struct(id, option_name)")
        .withColumn("is_first", F.expr("previous IS NULL OR NOT previous.id <=> id"))
        .withColumn(
            "n_answered",
            F.count_if("is_first").over(group_window.rowsBetween(*_UNBOUNDED_FRAME)),
        )
    )
    counts_df = distinct_choices_df.select(
        *group_cols,
        "option_name",
        F.count("*")
        .over(option_window.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("n_chosen"),
        F.count_if("is_first")
        .over(option_window.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("n_first"),
        "n_answered",
        F.row_number().over(option_window).alias("place"),
    )
    return counts_df.filter("place = 1").drop("place")


def option_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each survey's top-line results: how many of a question's respondents selected each option."""
    rank_window = Window.partitionBy(*_QUESTION_KEYS).orderBy(F.desc("n_chosen"))
    counts_df = _count_options(read_selected_options(spark, data_dir), *_QUESTION_KEYS)
    return counts_df.withColumn("option_rank", F.rank().over(rank_window)).drop(
        "n_first"
    )


def owner_option_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ticket owner's option shares with those of all other owners.

    Aggregating by owner barely reduces a typical question's rows, so they are shuffled once and processed in one
    task. Hot questions, which would fill over a quarter of a partition, are aggregated across all tasks instead.
    """
    owner_choices_df = read_selected_options(spark, data_dir).filter(
        "ownerid_value IS NOT NULL"
    )
    # Use smaller partitions than usual: each task holds two sorts at once, and partitioning by question is uneven.
    num_partitions = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    regular_df, hot_df = split_hot_keys(
        owner_choices_df, _QUESTION_KEYS, share=0.25 / num_partitions
    )

    question_window = Window.partitionBy(*_QUESTION_KEYS).orderBy("option_name")
    counts_df = _count_options(
        regular_df.repartition(num_partitions, *_QUESTION_KEYS),
        *_QUESTION_KEYS,
        "ownerid_value",
        gathered=True,
    )
    with_totals_df = counts_df.select(
        "*",
        F.sum("n_chosen")
        .over(question_window.rangeBetween(Window.currentRow, Window.currentRow))
        .alias("all_chosen"),
        F.sum("n_first")
        .over(question_window.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("all_answered"),
    )

    hot_counts_df = checkpoint(_count_options(hot_df, *_QUESTION_KEYS, "ownerid_value"))
    hot_totals_df = hot_counts_df.groupBy(*_QUESTION_KEYS, "option_name").agg(
        F.sum("n_chosen").alias("all_chosen"),
        F.sum(F.sum("n_first"))
        .over(Window.partitionBy(*_QUESTION_KEYS))
        .alias("all_answered"),
    )
    return with_totals_df.unionByName(
        join_on(hot_counts_df, hot_totals_df, [*_QUESTION_KEYS, "option_name"])
    ).selectExpr(
        "* EXCEPT (n_first, all_chosen, all_answered)",
        "try_divide(all_chosen - n_chosen, all_answered - n_answered) AS peer_share",
    )


def _count_crosstab_cells(choices_df: DataFrame, single_choice_only: bool) -> DataFrame:
    """Count respondents per contingency table cell for each pair of questions answered together.

    Identical answer sets are exploded once, weighted by respondent count. Pairs are generated within one
    questionnaire and yield only result cells, without a join. Very long answer arrays are split into chunks
    that separate tasks explode. ``n_first_a``, ``n_first_b`` and ``n_first_both`` count only each respondent's
    first option on that side, so they sum to marginal totals that count a multi-select respondent once.
    """
    is_first, is_last = (
        f"NOT get(chosen, n {offset}).question_id <=> own.question_id"
        for offset in ("- 1", "+ 1")
    )
    flagged_choices_sql = f"transform(chosen, (own, n) -> struct(own.question_id, own.option_name, {is_first} AS is_first))"
    answers_df = choices_df.groupBy("survey_id", "id").agg(
        F.expr("sort_array(collect_set(struct(question_id, option_name))) AS chosen")
    )
    if single_choice_only:
        answers_df = answers_df.withColumn(
            "chosen", F.expr(f"filter(chosen, (own, n) -> {is_first} AND {is_last})")
        )
    return (
        answers_df.withColumn(
            "skipped",
            F.expr(f"explode(sequence(0, size(chosen), {_CHOICES_PER_CHUNK}))"),
        )
        .groupBy("survey_id", "chosen", "skipped")
        .agg(F.count("*").alias("weight"))
        .withColumn("chosen", F.expr(flagged_choices_sql))
        .selectExpr(
            "*",
            f"posexplode(slice(chosen, skipped + 1, {_CHOICES_PER_CHUNK})) AS (pos, a)",
        )
        .selectExpr(
            "survey_id",
            "weight",
            "a",
            "explode(slice(chosen, skipped + pos + 2, size(chosen))) AS b",
        )
        .filter("a.question_id < b.question_id")
        .groupBy(
            "survey_id",
            F.expr("a.question_id AS question_a"),
            F.expr("a.option_name AS option_a"),
            F.expr("b.question_id AS question_b"),
            F.expr("b.option_name AS option_b"),
        )
        .agg(
            F.sum("weight").alias("n_both"),
            F.expr("sum(if(a.is_first, weight, 0)) AS n_first_a"),
            F.expr("sum(if(b.is_first, weight, 0)) AS n_first_b"),
            F.expr("sum(if(a.is_first AND b.is_first, weight, 0)) AS n_first_both"),
        )
    )


def _add_marginal_totals(cells_df: DataFrame) -> DataFrame:
    """Add the row total ``n_a``, column total ``n_b`` and grand total ``n_base`` to each cell."""
    return (
        cells_df.withColumn(
            "n_base",
            F.sum("n_first_both").over(Window.partitionBy(*_QUESTION_PAIR_KEYS)),
        )
        .withColumn(
            "n_a",
            F.sum("n_first_b").over(
                Window.partitionBy(*_QUESTION_PAIR_KEYS, "option_a")
            ),
        )
        .withColumn(
            "n_b",
            F.sum("n_first_a").over(
                Window.partitionBy(*_QUESTION_PAIR_KEYS, "option_b")
            ),
        )
        .select(
            "survey_id",
            "question_a",
            "option_a",
            "question_b",
            "option_b",
            "n_both",
            "n_a",
            "n_b",
            "n_base",
        )
    )


def question_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each pair of choice questions in a survey, over the respondents who answered both."""
    cells_df = _add_marginal_totals(
        _count_crosstab_cells(
            read_selected_options(spark, data_dir), single_choice_only=False
        )
    )
    return cells_df.selectExpr(
        "*",
        "n_both / n_a AS row_share",
        "DOUBLE(n_both) * n_base / (DOUBLE(n_a) * n_b) AS lift",
    )


def question_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chi-square and Cramér's V for each pair of questions, using single-choice answers only.

    Empty cells contribute their expected counts, derived as the total minus those of the non-empty cells.
    Differences use exact integer arithmetic, so that independent answers give exactly 0.
    """
    cells_df = _add_marginal_totals(
        _count_crosstab_cells(
            read_selected_options(spark, data_dir), single_choice_only=True
        )
    ).selectExpr(
        "*",
        "CAST(n_both AS DECIMAL(18)) * CAST(n_base AS DECIMAL(18)) AS observed",
        "CAST(n_a AS DECIMAL(18)) * CAST(n_b AS DECIMAL(18)) AS expected",
    )
    pair_stats_df = cells_df.groupBy(*_QUESTION_PAIR_KEYS).agg(
        F.max("n_base").alias("n_responses"),
        F.expr("size(collect_set(option_a)) AS n_rows"),
        F.expr("size(collect_set(option_b)) AS n_columns"),
        F.expr("sum(pow(observed - expected, 2) / DOUBLE(expected)) AS filled"),
        F.expr("DOUBLE(sum(observed - expected)) AS empty"),
    )
    return pair_stats_df.filter("n_rows >= 2 AND n_columns >= 2").selectExpr(
        *_QUESTION_PAIR_KEYS,
        "n_responses",
        "(n_rows - 1) * (n_columns - 1) AS degrees",
        "(filled + empty) / n_responses AS chi_square",
        "sqrt((filled + empty) / n_responses / (n_responses * (least(n_rows, n_columns) - 1))) AS cramers_v",
    )


def frequent_choice_sets(
    spark: SparkSession, data_dir: str, min_respondents: int = 10, min_percent: int = 20
) -> DataFrame:
    """Find frequent itemsets of two or more selected options in each survey."""
    itemsets_df = find_frequent_itemsets(
        read_respondent_choices(spark, data_dir),
        "survey_id",
        "choices",
        min_respondents,
        min_percent,
    )
    return itemsets_df.withColumnRenamed("n_baskets", "n_respondents")


QUERIES = (
    option_shares,
    owner_option_shares,
    question_crosstab,
    question_association,
    frequent_choice_sets,
)
