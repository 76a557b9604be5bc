"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.decontamination import find_leaks
from feedloom.llm.jaccard import JaccardJoin
from feedloom.llm.languages import LanguageModel
from feedloom.llm.neighbours import find_nearest_neighbours
from feedloom.llm.page_differencing import extract_main_text
from feedloom.llm.pieces import PieceModel
from feedloom.llm.quality import QualityModel
from feedloom.llm.sharding import shard_for_key, with_shards
from feedloom.llm.token_shards import TokenStore
from feedloom.llm.url_templates import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    contains_any_word,
)
from feedloom.sources.tables import get_table_location
from feedloom.workspace import new_temp_path, written

MIN_QUALITY = 0.3
URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring the schema from its files."""
    return spark.read.parquet(get_table_location(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are never trained on. Null ids are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the training split."""
    return LanguageModel.fit(docs.filter(~is_held_out()))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model using the training split of the ``labels`` table."""
    return QualityModel.fit(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def load_piece_model(model_file: str | None = None) -> PieceModel:
    """Load the given SentencePiece model, or the default model from ``TOKENIZER_DIR``."""
    return PieceModel.from_file(
        model_file or _get_tokenizer_path("piece_bpe_32k.model")
    )


def token_shard_checksums(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token ids, then read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = store_dir or new_temp_path(spark, "tokens")
    return TokenStore.write(
        docs, output_dir, tokenizer_file or _get_tokenizer_path("byte_bpe_50k.json")
    ).checksums()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to the spam rate of its URL template."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        contains_any_word(F.col("html")),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it meets ``MIN_QUALITY``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scored = fit_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and its language proportions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = fit_language_model(docs).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking documents with word 5-gram Jaccard >= 0.75."""
    return JaccardJoin(read_corpus_table(spark, data_dir, "documents")).groups()


def piece_ids(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to the original text."""
    encoded = load_piece_model(model_file).encode(
        read_corpus_table(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", "ids", "n_pieces", "round_trips")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and supporting evidence."""
    return find_leaks(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, and compute its shard after scaling to ``n_shards + 1``."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(content).cast("long") + 1
    checksum = F.crc32(content)
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_stats = written(
        docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"))
    )
    sharded = with_shards(
        doc_stats.withColumn("law", F.lit("key")), n_shards, ties=["text_crc32", "size"]
    )
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", n_shards + 1))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k)


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


QUERIES = (
    token_shard_checksums,
    url_verdicts,
    quality_scores,
    language_mixtures,
    near_duplicate_groups,
    piece_ids,
    benchmark_leaks,
    document_shards,
    page_texts,
    nearest_embeddings,
)
