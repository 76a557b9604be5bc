"""Test that leak detection matches a brute-force search, detects paraphrases and preserves clean documents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm.alignment import common_subsequence
from feedloom.llm.decontamination import (
    LeakRules,
    _BenchmarkItem,
    _BenchmarkIndex,
    find_leaks,
    drop_contaminated_docs,
)
from feedloom.llm.latent import N_TERMS, STRIDE, LatentSpace, HashedTerms
from feedloom.llm.queries import benchmark_leaks
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_df,
    read_sample_rows,
)


def benchmark(spark, texts, answers=None):
    columns = {"text": texts, "answer": answers or [None] * len(texts)}
    ids = pa.array(range(len(texts)), pa.int64())
    return make_df(
        spark,
        item_id=ids,
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    )


def normalize_words(text: str) -> str:
    return " ".join(re.findall(r"\w+", text.lower()))


def replace_every_nth_word(text: str, interval: int) -> str:
    return " ".join(
        f"new{n}" if n % interval == 1 else word for n, word in enumerate(text.split())
    )


def search(items: list[str], texts: list[str]) -> list[list[dict]]:
    """Return each text's matches from the executor-side search, using random term vectors and uniform IDF."""
    idf = np.minimum(np.arange(N_TERMS), 1).astype(np.float32)
    vectors = (
        np.random.default_rng(0).standard_normal((N_TERMS, 128), np.float32)
        * idf[:, None]
    )
    table = pa.table(
        {"item": range(len(items)), "text": items, "answer": [""] * len(items)}
    )
    return (
        _BenchmarkIndex(table, idf, vectors, LeakRules())
        .search(pa.array(texts))
        .to_pylist()
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_finds_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for value in left:
        prev_row, row = row, [0]
        for i, candidate in enumerate(right):
            row.append(
                prev_row[i] + 1 if value == candidate else max(prev_row[i + 1], row[-1])
            )
    indices = common_subsequence(left, right)
    right_iter = iter(right)
    assert (
        len(indices) == row[-1]
        and indices == sorted(set(indices))
        and all(left[i] in right_iter for i in indices)
    )


def test_randomised_svd_approximates_exact_svd(spark):
    topics = [
        TextGenerator(seed, syllables)
        for seed, syllables in enumerate(["ka lo", "mi ne", "ru sa"])
    ]
    texts = [
        topic.text(70)
        for weight, topic in enumerate(topics)
        for _ in range(10 + 10 * weight)
    ]
    space = LatentSpace.fit(documents(spark, texts).select("text"), rank=3, n_passes=3)

    counts = np.array(
        [
            np.bincount(row, minlength=N_TERMS)
            for row in HashedTerms.of(pa.array(texts)).passages()
        ]
    )
    assert np.allclose(
        space.idf[1:],
        np.log((len(counts) + 2) / (np.count_nonzero(counts, axis=0) + 1))[1:],
    )
    tfidf = counts * space.idf
    tfidf /= np.linalg.norm(tfidf, axis=1, keepdims=True)
    expected = np.sqrt(np.linalg.eigvalsh(tfidf @ tfidf.T)[::-1][:3])
    assert space.singular_values == pytest.approx(expected, rel=0.01)
    assert np.linalg.norm(tfidf @ space.directions, axis=0) == pytest.approx(
        expected, rel=0.01
    )


def test_sample_leaks_match_brute_force_search(spark, sample_dir):
    items = [
        (item["item_id"], normalize_words(item["text"]))
        for item in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = [
        (row["doc_id"], normalize_words(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    expected = sorted(
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text
    )
    assert (
        len(expected) > 10
        and collect_sorted_rows(benchmark_leaks(spark, sample_dir), "doc_id", "item_id")
        == expected
    )


def test_detects_paraphrases_quotes_and_answers_across_blocks(spark):
    gen = TextGenerator(7)
    short = gen.text(9)
    medium = gen.text(40)
    long = gen.text(300)
    question = " ".join(f"term{n}" for n in range(30))
    items = benchmark(
        spark,
        [short, medium, long, question, None, "", "ka"],
        [None] * 3 + ["Forty two"] + [None] * 3,
    )
    partial_question = " ".join(question.split()[:8] + question.split()[16:24])
    snippets = [
        short.upper().replace(" ", ",\n"),
        replace_every_nth_word(medium, 5),
        " ".join(long.split()[100:150]),
        f"{partial_question} forty-two",
        partial_question,
        " ".join(reversed(medium.split())),
    ]
    texts = [
        f"{gen.text(37 + n)} {text} {gen.text(50)}" for n, text in enumerate(snippets)
    ]
    texts += [
        f"{gen.text(40_000)} {medium}",
        *EDGE_CASE_TEXTS,
        *[gen.text(200) for _ in range(200)],
    ]
    docs = documents(spark, texts, item_id=texts, item=texts)
    leaks = find_leaks(
        docs, items.union(items), answer_column="answer", block_bytes=1500
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (6, 1),
    ]


def test_detects_short_quotes_and_answer_paraphrases_at_every_offset(spark):
    gen = TextGenerator(10)
    words = [f"term{n}" for n in range(48)]
    snippets = [
        words[start : start + length]
        for length in range(13, 21)
        for start in (0, 9, 25)
    ]
    snippets.append(
        [part for word in words[:36:2] for part in (word, f"{word}a", f"{word}b")]
        + words[-4:]
    )
    texts = []
    for snippet in snippets:
        for offset in range(STRIDE):
            padding = [f"rare{len(texts)}x{n}" for n in range(64 + offset)]
            texts.append(" ".join(padding[32:] + snippet + padding[:32]))
    docs = documents(
        spark, texts + [" ".join(words[9:21])] + [gen.text(200) for _ in range(100)]
    )
    leaks = find_leaks(docs, benchmark(spark, [" ".join(words)]))
    assert collect_sorted_rows(leaks, "doc_id") == [(n,) for n in range(len(texts))]


def test_index_search_matches_sliding_window_scan():
    rng, rules = np.random.default_rng(0), LeakRules()
    items = [
        [f"w{n}" for n in rng.integers(0, 300, length)] for length in (5, 9, 14, 30, 50)
    ]
    texts = []
    for words in items * 30:
        text = [f"w{n}" for n in rng.integers(0, 2000, rng.integers(0, 200))]
        sampled = [word for word in words[:-4] if rng.random() < 0.55] + [
            " ".join(words[-rng.integers(3, 5) :])
        ]
        for i, word in zip(
            np.sort(rng.integers(0, len(text) + 1, len(sampled)))[::-1],
            sampled[::-1],
            strict=True,
        ):
            text.insert(i, word)
        texts.append(" ".join(text))
    idf = rng.uniform(1, 9, N_TERMS).astype(np.float32)
    table = pa.table(
        {
            "item": range(5),
            "text": [" ".join(words) for words in items],
            "answer": [""] * 5,
        }
    )

    expected = set()
    for item_id, words in enumerate(items):
        terms = HashedTerms.of(pa.array([" ".join(words)]))
        item = _BenchmarkItem(
            terms.hashes.tolist(), idf[terms.columns()].astype(np.float64), [], rules
        )
        window_size = len(words) + 2 * (32 + len(words) // 4)
        for i, text in enumerate(texts):
            hashes = HashedTerms.of(pa.array([text])).hashes.tolist()
            if any(
                item.judge(hashes[start : start + window_size])
                for start in range(len(hashes))
            ):
                expected.add((i, item_id))
    # All-zero term vectors rule out matches by cosine similarity.
    results = (
        _BenchmarkIndex(table, idf, np.zeros((N_TERMS, 1), np.float32), rules)
        .search(pa.array(texts))
        .to_pylist()
    )
    assert 20 < len(expected) < 130
    assert {
        (i, match["item"]) for i, matches in enumerate(results) for match in matches
    } == expected


def test_detects_full_items_in_repetitive_text_at_every_offset(sample_dir):
    items = [item["text"] for item in read_sample_rows(sample_dir, "benchmark")]
    # The padding around the items is synthetic.
    texts = [
        f"{'Again. ' * (48 + offset)}{item}{' again' * 48}"
        for item in items
        for offset in range(STRIDE)
    ]
    results = search(items, texts)
    assert [[match["item"] for match in matches] for matches in results] == [
        [n // STRIDE] for n in range(len(texts))
    ]
    assert all(match["shared"] == 1 and match["cosine"] > 0.7 for (match,) in results)


def test_short_items_require_full_match():
    # The questions and the texts that quote them are synthetic.
    chinese = "小明有五个苹果，吃了两个，还剩几个？"
    japanese = "日本で一番高い山は何ですか"
    clauses = "甲一，乙二，丙三，丁四，戊五"
    items = ["", chinese, japanese, "Who painted Guernica?", "Yes", clauses]
    cases = {
        f"{'word ' * 100}请问小明有五个苹果 吃了两个还剩几个呢": [1],
        f"問題{japanese}答えは富士山": [2],
        "Quiz: WHO painted,\n guernica, and when": [3],
        "yes!": [4],
        f"前{clauses}后": [5],
        "小明有五个苹果，吃了三个，还剩几个？": [],
        "who painted guernicas": [],
        "yes, who painted": [],
        "Guernica": [],
        "": [],
    }
    results = search(items, list(cases))
    assert [[match["item"] for match in matches] for matches in results] == list(
        cases.values()
    )
    assert all(
        match["shared"] == 1 and match["has_answer"]
        for matches in results
        for match in matches
    )
    assert results[0][0]["first_word"] == 80
    assert search(["", "?"], ["", "?"]) == [[], []]


def test_drops_only_contaminated_rows(spark):
    gen = TextGenerator(8)
    item, clean = gen.text(20), gen.text(20)
    docs = documents(
        spark,
        [item, item, clean, item, None],
        [1, 1, 1, None, None],
        shared=list("abcde"),
    )
    assert collect_sorted_rows(
        drop_contaminated_docs(docs, benchmark(spark, [item]))
    ) == [(None, None, "e"), (1, clean, "c")]


def test_empty_input_returns_no_leaks(spark):
    text = TextGenerator(9).text(20)
    assert find_leaks(documents(spark, []), benchmark(spark, [text])).count() == 0
    assert find_leaks(documents(spark, [text, None]), benchmark(spark, [])).count() == 0
