"""Text classifiers that predict ratings and complaint reasons from customer comments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.records import (
    COMMENT_QUESTION,
    RATING_QUESTION,
    get_answer,
    is_bad,
)
from feedloom.functions.text import words
from feedloom.functions.times import day_of, source_time
from feedloom.operators.joins import join_on
from feedloom.operators.picking import get_latest_deliveries
from feedloom.plans.complaints import last_report_lines
from feedloom.sinks.exports import export_parquet
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint, new_temp_path

_SMOOTHING = 0.3


def train_classifier(train_df: DataFrame, model_dir: str) -> bool:
    """Train and save a naive Bayes model that predicts ``label`` from ``comment``. Return False for empty input.

    The model is stored as two Parquet tables, counts per word and label and totals per label, so it retains the
    full vocabulary and all labels. Each word counts once per comment so that very long comments do not dominate.
    """
    counts = (
        train_df.select("label", _explode_words())
        .groupBy("word", "label")
        .agg(F.count("*").alias("n"))
    )
    first_labels = counts.groupBy("word").agg(F.min("label").alias("first_label"))
    counts = join_on(counts, first_labels, ["word"]).selectExpr(
        "word", "label", "n", "label = first_label AS is_first"
    )
    counts = export_parquet(counts, f"{model_dir}/words")
    vocab_size = counts.filter("is_first").count()
    totals = counts.groupBy("label").agg(
        F.expr("sum(n) FILTER (WHERE word = '') AS n_examples"),
        F.log(_SMOOTHING / (F.sum("n") + _SMOOTHING * vocab_size)).alias("log_unseen"),
    )
    totals.write.parquet(f"{model_dir}/labels")
    return vocab_size > 0


def classify(comments: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's ``predicted`` label for each ``comment``, and its probability as ``confidence``.

    Each distinct comment is scored once. A label's baseline score treats every in-vocabulary word as unseen for
    that label and is then adjusted for each word observed with it, so only nonzero counts need to be joined.
    """
    counts, totals = (
        comments.sparkSession.read.parquet(f"{model_dir}/{name}")
        for name in ("words", "labels")
    )
    hashed = comments.withColumn("_text", F.unhex(F.md5("comment")))
    matches = join_on(
        hashed.select("_text", "comment").distinct().select("_text", _explode_words()),
        counts,
        ["word"],
    )
    gains = matches.groupBy("_text", "label").agg(
        F.sum(F.log1p(F.col("n") / _SMOOTHING)).alias("gain"),
        F.count_if("is_first").alias("n_known"),
    )
    comment_window = Window.partitionBy("_text")
    log_odds = (
        F.log("n_examples")
        + F.sum("n_known").over(comment_window) * F.col("log_unseen")
        + F.col("gain")
    )
    predictions = (
        join_on(gains, totals, ["label"])
        .withColumn("log_odds", log_odds)
        .withColumn(
            "odds", F.exp(F.col("log_odds") - F.max("log_odds").over(comment_window))
        )
        .groupBy("_text")
        .agg(
            F.max_by("label", F.struct("odds", "label")).alias("predicted"),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return join_on(hashed, predictions, ["_text"], "left").drop("_text")


def _explode_words() -> Column:
    """Explode a comment into its distinct words plus an empty sentinel token.

    The sentinel ensures that a comment joins to every label, even if all its words are out of vocabulary.
    """
    return F.explode(F.array_append(F.array_distinct(words("comment")), "")).alias(
        "word"
    )


def bad_rating_from_comment(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 12, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on rated comments before ``train_before`` and predict the probability of a bad rating for the rest."""
    model_dir = model_dir or new_temp_path(spark, "rating-model")
    comments = checkpoint(
        get_latest_deliveries(
            read_table(spark, data_dir, "keyed_responses"),
            day_of(source_time("date_submitted")).alias("day"),
            get_answer(COMMENT_QUESTION).alias("comment"),
            is_bad(get_answer(RATING_QUESTION)).alias("is_bad"),
        ).filter("day IS NOT NULL AND comment <> ''")
    )
    is_train = F.expr(f"is_bad IS NOT NULL AND day < DATE '{train_before.isoformat()}'")
    train_df = comments.filter(is_train).selectExpr(
        "comment", "if(is_bad, 'bad', 'other') AS label"
    )
    inference_df = comments.filter(~is_train)
    if not train_classifier(train_df, model_dir):
        return inference_df.selectExpr("id", "is_bad", "0.5D AS p_bad")
    p_bad = "if(predicted = 'bad', confidence, 1 - confidence) AS p_bad"
    return classify(inference_df, model_dir).selectExpr("id", "is_bad", p_bad)


def complaint_reason_coding(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2024, 8, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on labelled complaint comments loaded before ``train_before`` and predict a reason for the rest."""
    model_dir = model_dir or new_temp_path(spark, "reason-model")
    report_df = last_report_lines(spark, data_dir, "q28", "q30", "load_date").filter(
        "q30 <> ''"
    )
    complaints = checkpoint(
        report_df.selectExpr(
            "id", "nullif(q28, '') AS label", "q30 AS comment", "load_date"
        )
    )
    is_train = F.expr(
        f"(label IS NOT NULL AND load_date < DATE '{train_before.isoformat()}') IS TRUE"
    )
    inference_df = complaints.filter(~is_train)
    if train_classifier(complaints.filter(is_train), model_dir):
        predictions = classify(inference_df, model_dir)
    else:
        predictions = inference_df.selectExpr(
            "*", "STRING(NULL) AS predicted", "DOUBLE(NULL) AS confidence"
        )
    return predictions.selectExpr(
        "id", "label AS given_reason", "predicted AS predicted_reason", "confidence"
    )


QUERIES = (bad_rating_from_comment, complaint_reason_coding)
