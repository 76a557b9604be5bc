"""Explode the arrays in nested responses into flat tables.

Each result identifies its response by ``answer_id``, as the feed does, and retains ``passthrough_cols``.
Positions are 0-based indexes into the unfiltered arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.records import is_selected


def explode_answers(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per question entry, with its free text and its ``options`` array."""
    entries_df = responses_df.selectExpr(
        *passthrough_cols,
        "id AS answer_id",
        "posexplode(answer) AS (question_pos, entry)",
    )
    return entries_df.select(
        *passthrough_cols,
        "question_pos",
        "answer_id",
        "entry.question_id",
        "entry.question_name",
        "entry.question_answer.answer.answer_text",
        "entry.question_answer.answer.options",
    )


def explode_options(questions_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per option of each question entry, with a ``selected`` flag."""
    parent_cols = [*passthrough_cols, "question_pos", "answer_id", "question_id"]
    options_df = questions_df.selectExpr(
        *parent_cols, "posexplode(options) AS (option_pos, option)"
    )
    selected = F.coalesce(is_selected(F.col("option")), F.lit(False))
    return options_df.select(
        *parent_cols, "option_pos", "option.*", selected.alias("selected")
    )


def explode_params(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per parameter, with its ``pos`` and its raw ``name`` and ``value``."""
    params_df = responses_df.selectExpr(
        *passthrough_cols,
        "id AS answer_id",
        "posexplode(additional_params) AS (pos, param)",
    )
    return params_df.select(
        *passthrough_cols, "answer_id", "pos", "param.name", "param.value"
    )


def get_non_null_params(responses_df: DataFrame) -> DataFrame:
    """Return the parameters with a non-null name and value, normalizing names to lowercase."""
    params_df = explode_params(responses_df, "delivery_id").dropna(
        subset=["name", "value"]
    )
    return params_df.withColumn("name", F.lower("name"))


def pivot_params(params_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per response, with a ``<name>_value`` column holding each name's first delivered value."""
    first_values_df = (
        params_df.filter(F.col("name").isin(*names))
        .groupBy("answer_id", "name")
        .agg(F.min_by("value", F.struct("delivery_id", "pos")).alias("value"))
    )
    param_maps_df = first_values_df.groupBy("answer_id").agg(
        F.expr("map_from_entries(collect_list((name, value))) AS cells")
    )
    return param_maps_df.select(
        "answer_id",
        *[
            F.try_element_at("cells", F.lit(name)).alias(f"{name}_value")
            for name in names
        ],
    )
