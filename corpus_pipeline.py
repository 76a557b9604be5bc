"""Training corpus pipeline: language filtering, quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except the last
only filters rows, so extra columns pass through regardless of their names. Models are fitted on each stage's own
input. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.decontamination import drop_contaminated_docs
from feedloom.llm.jaccard import JaccardJoin
from feedloom.llm.queries import (
    MIN_QUALITY,
    fit_language_model,
    fit_quality_model,
    load_piece_model,
    read_corpus_table,
)
from feedloom.workspace import written

MIN_LANGUAGE_SHARE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a language known to the model accounts for at least 40% of the words.

    Null texts and texts without letters are dropped. If no document has a language label, the model learns no
    languages and every document is dropped.
    """
    identified_df = fit_language_model(docs).identify(_pack_row_with_text(docs))
    return identified_df.filter(F.col("score") >= MIN_LANGUAGE_SHARE).select(
        "document.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents. Without training labels, only null and blank ones are dropped."""
    scored_df = fit_quality_model(docs, sf_dir).score(_pack_row_with_text(docs))
    return scored_df.filter(F.col("score") >= MIN_QUALITY).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words never match."""
    return JaccardJoin(docs).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows are checked independently; null and empty texts are kept."""
    return drop_contaminated_docs(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_pieces`` and ``round_trips``. Null texts have no ids."""
    return (
        load_piece_model()
        .encode(docs)
        .select("doc_id", "ids", "n_pieces", "round_trips")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside ``text``, so columns added by an operator cannot overwrite the input."""
    return docs.select(F.struct("*").alias("document"), "text")
