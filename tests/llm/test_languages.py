"""Test language identification and proportion estimates on held-out and mixed-language documents."""

from __future__ import annotations

import zlib

import pytest

from feedloom.llm.languages import LanguageModel
from feedloom.llm.queries import fit_language_model, language_mixtures
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, read_sample_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "sch ung ach ber tz ü",
    "cc": "да не по ст ов ик",
}


def make_language_text(lang: str, n_words: int, seed: int = 0) -> str:
    return TextGenerator(seed, SYLLABLES[lang]).text(n_words)


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 5
    texts = [make_language_text(lang, 200, seed) for seed, lang in enumerate(langs)]
    return LanguageModel.fit(
        documents(
            spark, [*texts, "unlabelled", None, "123"], lang=[*langs, None, "aa", "dd"]
        )
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = language_mixtures(spark, sample_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_training_excludes_held_out_documents(spark):
    langs = ["bb" if zlib.crc32(str(n).encode()) % 5 == 0 else "aa" for n in range(30)]
    docs = documents(
        spark, [make_language_text(lang, 20) for lang in langs], lang=langs
    )
    assert "bb" in langs and fit_language_model(docs).languages == ["aa"]


def test_estimates_proportions_and_ignores_isolated_foreign_words(spark, model):
    mixes = [
        {"aa": 70, "bb": 30},
        {"aa": 40, "bb": 60, "cc": 100},
        {"bb": 300, "cc": 1},
        {"aa": 5000, "cc": 45_000},
    ]
    texts = [
        " ".join(make_language_text(lang, n_words, 99) for lang, n_words in mix.items())
        for mix in mixes
    ]
    actual = [
        row.languages
        for row in model.identify(documents(spark, texts)).orderBy("doc_id").collect()
    ]
    expected = [
        {"aa": 0.7, "bb": 0.3},
        {"cc": 0.5, "bb": 0.3, "aa": 0.2},
        {"bb": 1},
        {"cc": 0.9, "aa": 0.1},
    ]
    for shares, target in zip(actual, expected, strict=True):
        assert [lang for lang, _ in shares] == list(target) and dict(
            shares
        ) == pytest.approx(target, abs=0.02)


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "🙂 ́", "one"]
    predictions = model.identify(
        documents(spark, texts, [None] * len(texts), Score=texts, lang=texts)
    )
    assert predictions.columns == [
        "doc_id",
        "text",
        "lang",
        "lang_pred",
        "score",
        "languages",
    ]
    rows = predictions.collect()
    assert model.languages == [*SYLLABLES] and len(rows) == len(texts)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])


def test_handles_ties_and_empty_input(spark):
    docs = documents(spark, ["same words"] * 2, lang=["yy", "xx"])
    assert (
        collect_sorted_rows(
            LanguageModel.fit(docs).identify(docs), "lang_pred", "score"
        )
        == [("xx", 1.0)] * 2
    )
    empty_df = documents(spark, [], lang=[])
    empty_model = LanguageModel.fit(empty_df)
    assert (
        empty_model.identify(empty_df).count() == 0
        and collect_sorted_rows(empty_model.identify(docs), "lang_pred")
        == [("und",)] * 2
    )
