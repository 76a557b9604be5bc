"""Test that the prefix-filtered join returns the same pairs and groups as an all-pairs comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from feedloom.llm import jaccard
from feedloom.llm.jaccard import JaccardJoin
from feedloom.llm.prefix_filter import find_tile_matches
from feedloom.llm.queries import near_duplicate_groups
from feedloom.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from feedloom.llm.shingles import Shingler
from tests.compare import assert_same_result, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    find_connected_components,
    documents,
    run_sql,
    shingles,
    find_similar_pairs,
)


def make_near_duplicate_texts() -> list[str | None]:
    """Generate clusters, edit chains, shared passages and prefixes, with many similarities near the threshold."""
    gen = TextGenerator(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É a",
        "é a",
        "a b c d",
        "a b c d e",
    ]
    for n_words in (30, 60, 120):
        base = gen.text(n_words)
        texts += [gen.edited(base, 1 + n % 3) for n in range(40)]
    revision = gen.text(70)
    texts += [revision := gen.edited(revision, 1) for _ in range(30)]
    passage = gen.text(50)
    texts += [f"{gen.text(1 + n % 20)} {passage}" for n in range(60)]
    unique_words = [f"w{n}" for n in range(44)]
    texts += [" ".join(unique_words[:length]) for length in (44, 34, 26, 20, 7, 8)]
    gen.random.shuffle(texts)
    return texts


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS, sample_dir, "documents")
    assert_same_result(near_duplicate_groups(spark, sample_dir), expected)


def test_finds_all_pairs_with_small_blocks_and_hot_ngrams(spark):
    texts = make_near_duplicate_texts()
    sets = dict(enumerate(map(shingles, texts)))
    docs = documents(spark, texts, key=texts, size=texts)
    join = JaccardJoin(
        docs, shingling=Shingler(bucket_size=1500, hot_from=15), block_tokens=300
    )

    roots = find_connected_components(sets)
    assert collect_sorted_rows(join.groups()) == [
        (doc_id, len(ngrams), roots[doc_id]) for doc_id, ngrams in sets.items()
    ]
    rep_ids = {
        doc_id: list(sets.values()).index(ngrams) if ngrams else doc_id
        for doc_id, ngrams in sets.items()
    }
    assert collect_sorted_rows(join.members(), "doc_id", "representative_id") == list(
        rep_ids.items()
    )
    assert collect_sorted_rows(join.links()) == find_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in rep_ids.values()}
    )


def test_multi_stage_shuffle_produces_same_tokens_as_direct_shuffle(spark):
    texts = documents(spark, [text or "" for text in make_near_duplicate_texts()]).toDF(
        "key", "text"
    )

    def run_shingler(**settings):
        _, shared_tokens, n_buckets = Shingler(hot_from=15, **settings).tokenise(
            texts.repartition(3, "key")
        )
        n_shuffles = (
            shared_tokens._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
        )
        return (
            collect_sorted_rows(shared_tokens.groupBy("key", "token").sum("weight")),
            n_buckets,
            n_shuffles,
        )

    direct_rows, _, n_direct_shuffles = run_shingler()
    multi_stage_rows, n_buckets, n_shuffles = run_shingler(bucket_size=400, fan_out=4)
    assert 4**2 < n_buckets <= 4**3 and n_shuffles == n_direct_shuffles + 2
    assert direct_rows and multi_stage_rows == direct_rows


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="fan-out"):
        Shingler(fan_out=1)


@pytest.mark.parametrize("percent", [30, 60, 75, 100])
def test_filters_have_no_false_negatives(percent):
    rng = random.Random(percent)
    weights = [rng.randint(1, 4) for _ in range(24)]
    tokens = [sorted(rng.sample(range(24), rng.randint(14, 24))) for _ in range(80)]
    sets = {
        key: frozenset(
            [(token, n) for token in doc_tokens for n in range(weights[token])]
            + [(-1, key)] * (key % 2)
        )
        for key, doc_tokens in enumerate(tokens)
    }
    block = pa.array(
        {"key": key, "size": len(sets[key]), "group": key, "checked": key}
        | {
            "tokens": [
                {"token": token, "weight": weights[token]} for token in doc_tokens
            ]
        }
        for key, doc_tokens in enumerate(tokens)
    )
    expected = find_similar_pairs(sets, percent)
    assert (
        expected
        and sorted(find_tile_matches(block, block, percent, spanning=False)) == expected
    )
    cross_block_pairs = [pair for pair in expected if pair[0] < 30 <= pair[1]]
    assert (
        sorted(find_tile_matches(block[:30], block[30:], percent, spanning=False))
        == cross_block_pairs
    )


def test_large_cluster_resolves_via_leader_without_block_pairs(spark, monkeypatch):
    tiles, original_fn = [], jaccard._meeting_blocks

    def record_block_pairs(postings):
        tiles.append(original_fn(postings))
        return tiles[-1]

    monkeypatch.setattr(jaccard, "_meeting_blocks", record_block_pairs)
    base = TextGenerator(4).text(100)
    docs = documents(spark, [f"{base} copy{n}" for n in range(1500)] + [base] * 1500)
    assert set(collect_sorted_rows(JaccardJoin(docs).groups(), "component_id")) == {
        (0,)
    }
    assert [pairs.count() for pairs in tiles] == [0]


def test_deduplication_keeps_one_full_row_per_group(spark):
    gen = TextGenerator(5)
    long = gen.text(60_000)
    short = gen.text(40)
    unrelated = gen.text(40)
    same_prefix = f"{long[: len(long) // 2]} {gen.text(30_000)}"
    rows = [
        (None, long),
        (9, gen.edited(long, 50)),
        (10, same_prefix),
        (1, short),
        (1, short),
        (1, unrelated),
    ]
    rows += [(None, "alone"), (4, None), (5, None)]
    ids, texts = zip(*rows, strict=True)
    deduped = JaccardJoin(
        documents(spark, texts, ids, key=["kept"] * len(rows))
    ).survivors()
    assert deduped.columns == ["doc_id", "text", "key"]
    assert sorted(collect_sorted_rows(deduped, "doc_id", "text"), key=repr) == sorted(
        rows[1:4] + rows[5:], key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(documents(spark, [])).groups().count() == 0
