"""Latent semantic analysis of passages using a randomised SVD of their TF-IDF matrix (Halko et al., 2011).

The matrix A has one L2-normalised row per passage and one column per hashed term, and is never materialised.
In each pass, tasks compute their rows' contribution to ``A'A Q`` for a thin random matrix Q, so the driver only handles
fixed-size matrices. The right singular vectors are recovered from the final product with the Nyström method.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from feedloom.llm.tasks import sum_arrays
from feedloom.llm.words import DIGIT, LETTER, SPACE, SYMBOL, Words

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
N_TERMS = 1 << 15

# Term 0 pads the last passage of a text and has zero weight.
_PADDING = 0
_OVERSAMPLING = 8
_ROWS_PER_BATCH = 512
_RARE_TERM_THRESHOLD = 32


def split_normalised_words(texts: pa.Array) -> Words:
    """Split texts into lower-cased alphanumeric tokens."""
    return Words.runs(pc.utf8_lower(texts), {DIGIT: LETTER, SYMBOL: SPACE})


@dataclass(frozen=True)
class HashedTerms:
    """64-bit ``hashes`` of the lower-cased alphanumeric tokens in a batch, with per-text offsets in ``bounds``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedTerms:
        words = split_normalised_words(texts)
        return cls(words.hashes(), words.bounds)

    def columns(self) -> np.ndarray:
        """Return each word's term id, which is its column index in the TF-IDF matrix."""
        return (1 + self.hashes % np.uint64(N_TERMS - 1)).astype(np.uint16)

    def in_rows(self, width: int, n_rows: np.ndarray) -> np.ndarray:
        """Arrange term ids in rows of ``width``. Each text starts a new row and is padded to its ``n_rows`` rows."""
        row_offsets = lengths_to_offsets(n_rows)
        term_ids = np.full(row_offsets[-1] * width, _PADDING, np.uint16)
        term_ids[concat_ranges(row_offsets[:-1] * width, np.diff(self.bounds))] = (
            self.columns()
        )
        return term_ids.reshape(-1, width)

    def passages(self) -> np.ndarray:
        """Return one row of sorted term ids per non-overlapping passage."""
        return np.sort(
            self.in_rows(
                PASSAGE_WORDS, -(-np.diff(self.bounds) // PASSAGE_WORDS)
            ).astype(np.int32),
            axis=1,
        )


@dataclass(frozen=True)
class PassageWindows:
    """Sliding windows with 50% overlap, stored as a text index, a word offset and the first of two ``halves`` rows."""

    texts: np.ndarray
    first_words: np.ndarray
    first_halves: np.ndarray
    halves: np.ndarray

    @classmethod
    def over(cls, terms: HashedTerms) -> PassageWindows:
        """Build windows that cover every word. Texts without words produce no windows."""
        lengths = np.diff(terms.bounds)
        n_halves = np.maximum(-(-lengths // STRIDE), 2) * (lengths > 0)
        n_windows = np.maximum(n_halves - 1, 0)
        positions = concat_ranges(np.zeros_like(n_windows), n_windows)
        text_indices = offsets_to_parent_indices(lengths_to_offsets(n_windows))
        return cls(
            text_indices,
            positions * STRIDE,
            lengths_to_offsets(n_halves)[text_indices] + positions,
            terms.in_rows(STRIDE, n_halves),
        )

    def covering(self, text_idx: int, start: int, stop: int) -> slice:
        """Return the slice of windows that overlap the word range ``[start, stop)`` of a text."""
        first, last = np.searchsorted(self.texts, [text_idx, text_idx + 1]).tolist()
        return slice(
            first + max(start // STRIDE - 1, 0),
            min(first + (stop - 1) // STRIDE + 1, last),
        )

    def columns(self, selection: np.ndarray | slice) -> np.ndarray:
        """Return one row of term ids per selected window."""
        return self.halves[self.first_halves[selection, None] + np.arange(2)].reshape(
            -1, PASSAGE_WORDS
        )

    def embed(self, term_vectors: np.ndarray, selection: slice) -> np.ndarray:
        """Return a unit-length embedding per selected window, or zeros if none of its words has a vector.

        Terms are deduplicated within each window so that a repeated word cannot dominate the embedding.
        """
        term_ids = np.sort(self.columns(selection).astype(np.int32), axis=1)
        return _normalise_rows(
            _gather_and_sum(term_vectors, term_ids * _is_first_in_row(term_ids))
        )


@dataclass(frozen=True)
class LatentSpace:
    """Passage-level IDF weights and the top singular values with their right singular vectors."""

    idf: np.ndarray
    singular_values: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(
        cls, texts: DataFrame, rank: int = 128, n_passes: int = 1, seed: int = 0
    ) -> LatentSpace:
        """Fit the SVD on all passages in the ``text`` column, using one IDF pass and ``n_passes`` multiplication passes.

        More passes separate topics better. A single pass leaves a random component in each word vector, which helps
        distinguish passages on the same topic. A small corpus may yield fewer than ``rank`` singular vectors.
        """
        counts = sum_arrays(texts, _count_passages, np.int64).get(
            "counts", np.zeros(N_TERMS)
        )
        idf = np.log((counts[_PADDING] + 2) / (counts + 1)).astype(np.float32)
        idf[_PADDING] = 0

        basis = np.random.default_rng(seed).standard_normal(
            (N_TERMS, rank + _OVERSAMPLING), np.float32
        )
        product = _gram_product(texts, idf, basis)
        for _ in range(n_passes - 1):
            basis = np.linalg.qr(product).Q
            product = _gram_product(texts, idf, basis)

        eigenvalues, eigenvectors = np.linalg.eigh(
            (basis.T @ product).astype(np.float64)
        )
        is_significant = eigenvalues > max(eigenvalues[-1], 0) * 1e-5
        factor = product @ (
            eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
        ).astype(np.float32)
        sigma_squared, eigenvectors = np.linalg.eigh(
            (factor.T @ factor).astype(np.float64)
        )
        top_indices = np.flatnonzero(
            sigma_squared > sigma_squared.max(initial=0) * 1e-6
        )[::-1][:rank]
        singular_values = np.sqrt(sigma_squared[top_indices])
        return cls(
            idf,
            singular_values,
            factor
            @ (eigenvectors[:, top_indices] / singular_values).astype(np.float32),
        )

    def term_vectors(self) -> np.ndarray:
        """Return unit term vectors scaled by IDF, so that frequent words do not dominate cosine similarity."""
        return _normalise_rows(self.directions) * self.idf[:, None]


def _count_passages(totals: dict[str, np.ndarray], batch: pa.RecordBatch) -> None:
    """Count the passages containing each term, storing the total passage count at the padding index."""
    passages = HashedTerms.of(batch["text"]).passages()
    counts = np.bincount(
        (passages * _is_first_in_row(passages)).ravel(), minlength=N_TERMS
    )
    counts[_PADDING] = len(passages)
    totals["counts"] = totals.get("counts", 0) + counts


def _gram_product(texts: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix ``A'A`` by ``basis``."""
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(
        (idf**2, basis * idf[:, None])
    )

    def accumulate_batch(totals: dict[str, np.ndarray], batch: pa.RecordBatch) -> None:
        squared_idf, weighted_basis = broadcast_weights.value
        if not totals:
            totals["product"] = np.zeros_like(weighted_basis)
        passages = HashedTerms.of(batch["text"]).passages()
        projected = (
            _gather_and_sum(weighted_basis, passages)
            / _squared_norms(passages, squared_idf)[:, None]
        )
        _accumulate_by_term(totals["product"], passages, projected)

    product = sum_arrays(texts, accumulate_batch, np.float32).get(
        "product", np.zeros_like(basis)
    )
    broadcast_weights.unpersist()
    return product.reshape(basis.shape) * idf[:, None]


def _is_first_in_row(passages: np.ndarray) -> np.ndarray:
    return np.diff(passages, axis=1, prepend=np.int32(-1)) != 0


def _squared_norms(passages: np.ndarray, squared_idf: np.ndarray) -> np.ndarray:
    """Return each TF-IDF row's squared L2 norm. A term's occurrences get weights 1, 3, 5, ..., summing to ``tf**2``."""
    positions = np.arange(PASSAGE_WORDS, dtype=np.int8)
    occurrence_idx = positions - np.maximum.accumulate(
        positions * _is_first_in_row(passages), axis=1
    )
    return np.einsum(
        "pw,pw->p",
        squared_idf.take(passages),
        (2 * occurrence_idx + 1).astype(np.float32),
    )


def _gather_and_sum(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``table[indices].sum(axis=1)`` in batches that fit in the CPU cache."""
    sums = np.zeros((len(indices), table.shape[1]), table.dtype)
    for start in range(0, len(indices), _ROWS_PER_BATCH):
        batch_sums = sums[start : start + _ROWS_PER_BATCH]
        for term_ids in indices[start : start + _ROWS_PER_BATCH].T:
            batch_sums += table.take(term_ids, axis=0)
    return sums


def _accumulate_by_term(
    totals: np.ndarray, passages: np.ndarray, values: np.ndarray
) -> None:
    """Add each passage's ``values`` row to its terms' totals, looping over frequent terms and vectorising the rest."""
    order = np.argsort(passages.ravel().astype(np.uint16), kind="stable")
    sorted_terms = passages.ravel()[order]
    passage_indices = order // PASSAGE_WORDS
    offsets = find_run_offsets(sorted_terms)
    frequency_order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[frequency_order]
    counts = np.diff(offsets)[frequency_order]

    n_frequent = np.count_nonzero(counts > _RARE_TERM_THRESHOLD)
    for start, count in zip(
        starts[:n_frequent].tolist(), counts[:n_frequent].tolist(), strict=True
    ):
        for offset in range(start, start + count, _ROWS_PER_BATCH):
            batch_indices = passage_indices[
                offset : min(offset + _ROWS_PER_BATCH, start + count)
            ]
            totals[sorted_terms[start]] += np.ones(
                len(batch_indices), np.float32
            ) @ values.take(batch_indices, axis=0)
    for offset in range(n_frequent, len(starts), _ROWS_PER_BATCH):
        batch_starts = starts[offset : offset + _ROWS_PER_BATCH]
        batch_counts = counts[offset : offset + _ROWS_PER_BATCH]
        sums = totals.take(sorted_terms[batch_starts], axis=0)
        for step in range(batch_counts[0]):
            n_active = np.count_nonzero(batch_counts > step)
            sums[:n_active] += values.take(
                passage_indices[batch_starts[:n_active] + step], axis=0
            )
        totals[sorted_terms[batch_starts]] = sums


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("rd,rd->r", vectors, vectors))
    return vectors / np.maximum(norms, np.float32(1e-18))[:, None]
