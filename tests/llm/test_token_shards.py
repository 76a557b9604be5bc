"""Token store decoding and rank/select queries match the tokenizer's ids exactly."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedloom.llm import words
from feedloom.llm.queries import token_shard_checksums
from feedloom.llm.token_shards import Shard, TokenStore
from feedloom.llm.tokenizing import TextEncoder
from feedloom.llm.wavelet import WaveletMatrix
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents, read_sample_rows

FRAGMENTS = [*"ab zé’'s.,1\n\t  \x1c你<|", "  ", "'ll", "<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


@pytest.mark.parametrize(
    ("length", "greatest"),
    [(1, 0), (511, 1), (512, 255), (513, 256), (140_000, 70_000)],
)
def test_wavelet_matrix_access_count_and_occurrences(length, greatest):
    ids = np.append(
        np.random.default_rng(0).zipf(1.3, length - 1) % (greatest + 1), greatest
    )
    matrix = WaveletMatrix.of(ids.astype(np.min_scalar_type(greatest)))
    assert np.array_equal(matrix.to_array(), ids) and np.array_equal(
        matrix.access(np.arange(length)), ids
    )
    for token in (-1, 0, 1, 7, greatest, greatest + 1, 1 << 20):
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token) == np.count_nonzero(ids == token)
        assert matrix.count(token, length // 3, length - 1) == np.count_nonzero(
            ids[length // 3 : -1] == token
        )


def test_packed_bit_plane_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * WaveletMatrix.of(ids).packed.size < 1.03 * np.sum(
        counts * np.log2(len(ids) / counts)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir, name, monkeypatch):
    monkeypatch.setattr(words, "_CACHED_IDS", 256)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_encodings_match()


def test_stores_sample_in_doc_id_order(spark, sample_dir, tokenizer_file):
    rows = sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = reference_token_ids(tokenizer_file, [row["text"] for row in rows])
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, ids, offset in zip(rows, encoded, offsets, strict=False)
    ]
    assert collect_sorted_rows(token_shard_checksums(spark, sample_dir)) == expected


def test_stores_and_queries_edge_case_rows_across_shards(
    spark, tmp_path, tokenizer_file
):
    texts = [*EDGE_CASE_TEXTS, TextGenerator(0).text(30_000), "twice", "twice", "no id"]
    doc_ids = [*range(50, 50 - len(EDGE_CASE_TEXTS), -1), -7, 3, 3, None]
    docs_df = documents(spark, texts, doc_ids, content=texts, file=texts)
    store = TokenStore.write(docs_df, str(tmp_path), tokenizer_file, shard_tokens=40)
    encoded = reference_token_ids(tokenizer_file, texts)
    expected = sorted(
        zip(doc_ids, encoded, strict=True), key=lambda row: (row[0] is not None, row[0])
    )

    assert collect_sorted_rows(store.documents()) == expected
    offsets = list(accumulate((len(token_ids) for _, token_ids in expected), initial=0))
    assert [
        offset
        for _, offset in collect_sorted_rows(store.checksums(), "doc_id", "start")
    ] == offsets[:-1]
    shards = store.manifest().collect()
    assert len(shards) > 4 and all(
        shard.n_tokens <= 40 or shard.n_docs == 1 for shard in shards
    )

    assert (
        collect_sorted_rows(store.lookup(3)) == [(encoded[-2],)] * 2
        and collect_sorted_rows(store.lookup(1000)) == []
    )
    query_token = encoded[len(EDGE_CASE_TEXTS)][5]
    positions = [
        (doc_id, pos)
        for doc_id, token_ids in expected
        for pos, token in enumerate(token_ids)
        if token == query_token
    ]
    assert collect_sorted_rows(store.occurrences(query_token)) == positions
    assert collect_sorted_rows(store.counts([query_token, 50_256, 99_999])) == [
        (query_token, len(positions)),
        (50_256, 2),
        (99_999, 0),
    ]


def test_empty_input_creates_empty_store(spark, tmp_path, tokenizer_file):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), tokenizer_file)
        .checksums()
        .count()
        == 0
    )


def test_rejects_corrupted_shard():
    content = bytearray(
        Shard(
            pa.array([1]), np.array([0, 900]), WaveletMatrix.of(np.arange(900))
        ).to_bytes(0, 0)
    )
    assert Shard.from_bytes(bytes(content)).matrix.length == 900
    content[-6] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(content))
