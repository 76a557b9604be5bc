"""Shard assignment follows jump consistent hashing, so adding shards reassigns as few rows as possible."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.llm.queries import document_shards
from feedloom.llm.sharding import (
    jump_hash,
    find_reassigned_rows,
    with_shards,
    write_shards,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, make_df, read_sample_rows


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    shard_counts = (1, 2, 16, 17, 1000, 2**31 - 1)
    keys = sorted(
        [
            0,
            -1,
            2**63 - 1,
            -(2**63),
            2**32 - 1,
            *[rng.randrange(-(2**63), 2**63) for _ in range(500)],
        ]
    )
    shards_df = make_df(spark, key=pa.array(keys)).select(
        "key", *[jump_hash(F.col("key"), n) for n in shard_counts]
    )
    assert collect_sorted_rows(shards_df) == [
        (key, *[reference_jump_hash(key, n) for n in shard_counts]) for key in keys
    ]


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    reassigned_counts = Counter(
        row.grown_shard
        for row in find_reassigned_rows(spark.range(20_000), 16, 20, "id").collect()
    )
    assert reassigned_counts == pytest.approx(
        dict.fromkeys(range(16, 20), 1000), rel=0.12
    )


def test_shards_sample_without_python_udfs(spark, sample_dir):
    result_df = document_shards(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    shard_sizes = Counter()
    for doc_id, size, checksum, strategy, shard, slot, new_shard in collect_sorted_rows(
        result_df
    ):
        assert (size, checksum, strategy) == (
            len(texts[doc_id]) + 1,
            zlib.crc32(texts[doc_id]),
            "key",
        )
        assert slot == shard_sizes[shard] and new_shard in (shard, 16)
        shard_sizes[shard] += 1
    assert sorted(shard_sizes) == list(range(16)) and shard_sizes.total() == len(texts)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def test_assigns_and_writes_shards_for_edge_case_rows(spark, tmp_path):
    ids = [None, None, 5, *[7] * 300]
    docs_df = documents(
        spark,
        [None] * len(ids),
        ids,
        **dict.fromkeys(["shard", "place", "_block"], ["own"] * len(ids)),
    )
    sharded_df = with_shards(docs_df, 4)
    assert sharded_df.columns == ["doc_id", "text", "place", "_block", "shard", "slot"]
    rows = sharded_df.collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in shard_sizes for n in range(shard_sizes[shard])
    }
    assert (
        len(rows) == len(ids)
        and len({(row.doc_id, row.shard, row.place) for row in rows}) == 3
    )

    write_shards(docs_df, str(tmp_path / "shards"), 4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df, "doc_id", "shard") == collect_sorted_rows(
        sharded_df, "doc_id", "shard"
    )
    assert with_shards(documents(spark, []), 4).count() == 0
