"""Score text quality with random-indexing word vectors and a small calibrated neural network.

Every word has a sparse random index vector for each position in the context window. A word's vector is the sum of
its neighbours' index vectors over the whole corpus (Kanerva et al., 2000), so words in similar contexts get similar
vectors. Words are case-sensitive, runs of symbols count as words, and all are hashed into a fixed-size vocabulary.

A document's features are the mean and standard deviation of its word vectors, plus its length and its rate of
immediate word repetition, since pooling loses both.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.network import MLPClassifier
from feedloom.llm.tasks import (
    column,
    broadcast_per_worker,
    sum_arrays,
    make_text_udf,
    sanitise_text,
    with_struct_fields,
)
from feedloom.llm.words import Words

_VOCAB_SIZE = 1 << 16
_DIMENSION_BITS = 5
_N_DIMENSIONS = 1 << _DIMENSION_BITS
_N_FEATURES = 2 * _N_DIMENSIONS + 2
_CONTEXT_OFFSETS = (-2, -1, 1, 2)
_WORDS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class QualityModel:
    """L2-normalised word vectors (8 MB regardless of corpus size) and a classifier over their pooled features."""

    vectors: np.ndarray
    network: MLPClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 40_000,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityModel:
        """Fit word vectors on all ``docs``, and train the classifier on those labelled 0 or 1 in ``labels``.

        Training uses at most ``max_training_rows`` labelled documents, sampled by id hash. Null labels, labels with
        no matching document and texts with no words are ignored. Multiple labels for the same id are averaged.
        If there are no labels, the classifier predicts 0.5.
        """
        texts = docs.select(column(id_column), sanitise_text(text_column)).toDF(
            "id", "text"
        )
        vectors = fit_word_vectors(texts.select("text"))

        doc_labels = labels.select(
            column(id_column), column(label_column).cast("double")
        ).toDF("id", "label")
        doc_labels = (
            doc_labels.filter("label IN (0, 1)")
            .groupBy("id")
            .agg(F.avg("label").alias("label"))
        )
        sampled = (
            doc_labels.join(texts, "id", "left_semi")
            .orderBy(F.xxhash64("id"), "id")
            .limit(max_training_rows)
        )
        # Compute features for every row, then deduplicate ids by keeping the minimum feature array.
        vectors_bc = docs.sparkSession.sparkContext.broadcast(vectors)
        pool_udf = make_text_udf(
            lambda batch: _to_list_array(pool_word_vectors(vectors_bc.value, batch)),
            "array<float>",
        )
        pooled = texts.join(F.broadcast(sampled), "id").select(
            "id", "label", pool_udf("text").alias("features")
        )
        train = (
            pooled.groupBy("id", "label")
            .agg(F.min("features").alias("features"))
            .toArrow()
            .sort_by("id")
        )

        features = (
            train["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, _N_FEATURES)
        )
        has_words = features.any(axis=1)
        return cls(
            vectors,
            MLPClassifier.fit(
                features[has_words], train["label"].to_numpy()[has_words]
            ),
        )

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability of label 1 given the full text. Null, empty and blank texts score 0."""
        model_bc = broadcast_per_worker(
            docs.sparkSession, QualityModel, self.vectors, self.network
        )
        score_udf = make_text_udf(
            lambda texts: model_bc.value._score(texts), "struct<score: double>"
        )
        return with_struct_fields(docs, score_udf(sanitise_text(text_column)))

    def _score(self, texts: pa.Array) -> pa.StructArray:
        features = pool_word_vectors(self.vectors, texts)
        return pa.StructArray.from_arrays(
            [self.network.probabilities(features) * features.any(axis=1)], ["score"]
        )


def fit_word_vectors(texts: DataFrame) -> np.ndarray:
    """Compute an L2-normalised context vector per hashed word from the ``text`` column. Unseen words get zeros."""
    summed = sum_arrays(texts, _accumulate_contexts, np.int64).get(
        "contexts", np.zeros(_VOCAB_SIZE * _N_DIMENSIONS)
    )
    contexts = summed.reshape(_VOCAB_SIZE, _N_DIMENSIONS).astype(np.float32)
    return contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return one feature row per text. Texts with no words get all zeros."""
    words = Words.runs(texts)
    hashes = words.hashes()
    vocab_indices = _hashes_to_indices(hashes)
    sums, square_sums = np.zeros((2, len(texts), _N_DIMENSIONS))
    repeat_counts = np.zeros(len(texts))
    for i, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
        for batch_start in range(start, stop, _WORDS_PER_BATCH):
            batch_vectors = vectors.take(
                vocab_indices[batch_start : min(batch_start + _WORDS_PER_BATCH, stop)],
                axis=0,
            )
            ones = np.ones(len(batch_vectors), np.float32)
            sums[i] += ones @ batch_vectors
            square_sums[i] += ones @ np.square(batch_vectors, out=batch_vectors)
        doc_hashes = hashes[start:stop]
        repeat_counts[i] = max(
            np.count_nonzero(doc_hashes[lag:] == doc_hashes[:-lag]) for lag in (1, 2)
        )

    lengths = np.diff(words.bounds)
    divisors = np.maximum(lengths, 1)
    means = sums / divisors[:, None]
    stddevs = np.sqrt(np.maximum(square_sums / divisors[:, None] - means**2, 0))
    return np.column_stack(
        [means, stddevs, np.log1p(lengths) / 10, repeat_counts / divisors]
    ).astype(np.float32)


def _hashes_to_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_VOCAB_SIZE - 1)).astype(np.int64)


def _accumulate_contexts(totals: dict[str, np.ndarray], batch: pa.RecordBatch) -> None:
    """Add each neighbour's index vector (one +1 and one -1 at hash-derived positions) to the word's context vector."""
    if not totals:
        totals["contexts"] = np.zeros(_VOCAB_SIZE * _N_DIMENSIONS, np.int64)
    words = Words.runs(batch["text"])
    hashes = words.hashes()
    row_starts = _hashes_to_indices(hashes) << _DIMENSION_BITS
    doc_indices = np.repeat(
        np.arange(len(batch), dtype=np.int32), np.diff(words.bounds)
    )
    hash_bits = (hashes // np.uint64(_VOCAB_SIZE)).astype(np.int64)
    for offset in _CONTEXT_OFFSETS:
        left = slice(None, -abs(offset))
        right = slice(abs(offset), None)
        word, neighbour = (left, right) if offset > 0 else (right, left)
        same_doc = (doc_indices[word] == doc_indices[neighbour]).astype(np.int64)
        for ufunc in (np.add, np.subtract):
            ufunc.at(
                totals["contexts"],
                row_starts[word] | hash_bits[neighbour] & (_N_DIMENSIONS - 1),
                same_doc,
            )
            hash_bits >>= _DIMENSION_BITS


def _to_list_array(features: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(features) + 1, dtype=np.int32) * _N_FEATURES, features.ravel()
    )
