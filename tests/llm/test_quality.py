"""Tests for the quality classifier, including evaluation on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm.network import MLPClassifier, fit_temperature
from feedloom.llm.quality import QualityModel, pool_word_vectors, fit_word_vectors
from feedloom.llm.queries import is_held_out, quality_scores, read_corpus_table
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_df,
    read_sample_rows,
)


def labels(spark, rows):
    ids, quality_labels = ([row[i] for row in rows] for i in (0, 1))
    return make_df(
        spark,
        doc_id=pa.array(ids, pa.int64()),
        quality=pa.array(quality_labels, pa.int32()),
    )


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return collect_sorted_rows(quality_scores(spark, sample_dir))


def test_classifies_held_out_documents_accurately(scores, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    assert len(scores) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scores
    )
    eval_rows = np.array(
        [
            (true_labels[doc_id], *rest)
            for doc_id, held_out, *rest in scores
            if held_out and doc_id in true_labels
        ]
    )
    for label in (0, 1):
        assert np.mean(eval_rows[eval_rows[:, 0] == label, 2] == label) >= 0.9
    assert np.mean((eval_rows[:, 1] - eval_rows[:, 0]) ** 2) < 0.03


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, scores, sample_dir, tmp_path
):
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    overrides = {
        "labels": {"quality": flipped_label},
        "documents": {"lang": F.lit("xx"), "source": F.lit("other")},
    }
    for name, columns in overrides.items():
        read_corpus_table(spark, sample_dir, name).withColumns(columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == scores


def test_words_with_same_context_get_same_vector(spark):
    texts = [f"the small {animal} sleeps here" for animal in ("cat", "dog")] + [
        "buy cheap pills right now"
    ]
    vectors = fit_word_vectors(documents(spark, texts * 3).select("text"))
    cat, dog, pills = pool_word_vectors(vectors, pa.array(["cat", "dog", "pills"]))[
        :, : vectors.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ pills < 0.6


def test_scores_edge_cases_and_long_texts_without_truncation(spark):
    generator = TextGenerator(1)
    # Synthetic low-quality text: words separated by symbols.
    train_texts = [
        (" ### " if n % 2 else " ").join(generator.words(20 + 40 * n))
        for n in range(60)
    ]
    labels_df = labels(
        spark,
        [(n, 1 - n % 2) for n in range(60)] + [(0, 1), (1, None), (None, 0), (999, 0)],
    )
    model = QualityModel.fit(
        documents(spark, train_texts + train_texts[:2], [*range(60), 0, None]),
        labels_df,
        max_training_rows=50,
    )

    eval_texts = [
        *EDGE_CASE_TEXTS,
        generator.text(1000),
        generator.text(1000) + " ### ".join(generator.words(20_000)),
    ] * 2
    scored_df = model.score(
        documents(spark, eval_texts, SCORE=eval_texts, features=eval_texts)
    )
    assert scored_df.columns == ["doc_id", "text", "features", "score"]
    actual = [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]
    assert (
        actual[:3] == [0, 0, 0]
        and actual[-2] > 0.5 > actual[-1]
        and all(0 <= score <= 1 for score in actual)
    )
    assert actual[: len(actual) // 2] == pytest.approx(actual[len(actual) // 2 :])


def test_empty_training_set_yields_default_scores(spark):
    model = QualityModel.fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        model.score(documents(spark, ["some words", None])), "score"
    ) == [(0.0,), (0.5,)]


def test_mlp_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).uniform(-1, 1, (2000, 2))
    true_labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = MLPClassifier.fit(inputs[:1500], true_labels[:1500])
    assert (
        np.mean((network.probabilities(inputs[1500:]) > 0.5) == true_labels[1500:])
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes.astype(float)) == pytest.approx(
        3, rel=0.1
    )
