"""Piece ids match the SentencePiece library's output and decode to the original text."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedloom.llm.pieces import PieceModel
from feedloom.llm.queries import piece_ids
from feedloom.llm.segmenting import BatchSegmenter, Segmenter
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_df,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def model(tokenizer_dir) -> PieceModel:
    return PieceModel.from_file(str(tokenizer_dir / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.serialised)


def best_segmentation_score(word: str, scores: dict[str, float]) -> float:
    totals = [
        scores[piece] + best_segmentation_score(word[len(piece) :], scores)
        for piece in scores
        if word.startswith(piece)
    ]
    return max(totals, default=0)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("abc", max_size=10),
)
def test_segmenter_finds_highest_scoring_segmentation(scores, word):
    pieces = Segmenter(scores).segment(word)
    scores_with_unk = (
        dict.fromkeys("abc", min(scores.values(), default=0) - 10) | scores
    )
    assert "".join(pieces) == word and sum(
        map(scores_with_unk.get, pieces)
    ) == best_segmentation_score(word, scores_with_unk)


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=4), st.integers(-9, -1)),
    st.lists(
        st.text("abé🙂\0", max_size=12) | st.text("ab", min_size=28, max_size=36),
        max_size=8,
    ),
    st.booleans(),
)
def test_batch_segmentation_matches_per_word_segmentation(scores, words, merge_ranks):
    segmenter = Segmenter(scores, merge_ranks)
    assert BatchSegmenter(scores, merge_ranks).segment_all(words).to_pylist() == list(
        map(segmenter.segment, words)
    )


def test_sample_ids_match_sentencepiece(spark, sample_dir, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"]))
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert collect_sorted_rows(piece_ids(spark, sample_dir)) == sorted(
        (doc_id, ids, len(ids), True) for doc_id, ids in encoded
    )


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model, library):
    generator = TextGenerator(6)
    fragments = [*"aeint .=-*\n\t1é你🙂", "  ", "    ", "the", "ing", "====", "aaa"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generator.text(50_000),
        " " * 100,
        "own▁mark",
    ]
    texts += ["".join(generator.random.choices(fragments, k=30)) for _ in range(500)]
    encoded_df = model.encode(
        documents(spark, texts, ids=range(len(texts)), N_PIECES=texts)
    )
    expected = [
        (n, library.encode(text or ""), text != "own▁mark")
        for n, text in enumerate(texts)
    ]
    assert encoded_df.columns == ["doc_id", "text", "ids", "n_pieces", "round_trips"]
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "round_trips") == expected
    assert collect_sorted_rows(model.decode(encoded_df), "doc_id", "text") == [
        (n, library.decode(ids)) for n, ids, _ in expected
    ]


def test_decodes_edge_case_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None],
        [word_id, 10**12],
        [invalid_byte_id],
    ]
    decoded_df = model.decode(
        make_df(spark, doc_id=pa.array(range(6)), ids=pa.array(id_lists))
    )
    texts = [text for _, text in collect_sorted_rows(decoded_df, "doc_id", "text")]
    assert texts == ["", "", "word word", "word ⁇ ", "word ⁇ ", "�"]


def test_merges_consecutive_unknown_characters_without_byte_fallback(
    spark, model, library
):
    pieces = [
        (text, score, 3 if text.startswith("<0x") else piece_type)
        for text, score, piece_type in model.pieces
    ]
    no_fallback_model = PieceModel(
        model.serialised, pieces, is_byte_pair=True, adds_leading_space=True
    )
    ids = no_fallback_model.encode(documents(spark, ["a\t\t\tb"])).first().ids
    assert ids == [
        library.piece_to_id("▁a"),
        library.unk_id(),
        library.piece_to_id("b"),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert model.decode(model.encode(documents(spark, []))).count() == 0
