"""Identify the languages in each document with a mixture model (based on Lui, Lau and Baldwin, 2014).

Each language is modelled by hashed byte n-gram counts, which assign a likelihood to every word. Each word is assumed
to come from one of the document's languages. Expectation-maximisation (EM) estimates their proportions, and a language
is added to the mixture only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from feedloom.llm.tasks import (
    SLICE_BYTES,
    column,
    broadcast_per_worker,
    sum_arrays,
    make_text_udf,
    sanitise_text,
    with_struct_fields,
)
from feedloom.llm.words import DIGIT, SPACE, SYMBOL, Words, to_utf8_bytes

UNDETERMINED = "und"

_MAX_ORDER = 4
_BUCKET_BITS = 18
_N_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.02
_N_EM_ITERATIONS = 6
# Floor the relative likelihood so that a single word, such as a name or an address, cannot rule out a language.
_MIN_LIKELIHOOD = 1e-4
_LANGUAGE_SHARES_TYPE = "array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (based on share of the training text) and n-gram bucket log-likelihoods."""

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, language_column: str = "lang", text_column: str = "text"
    ) -> LanguageModel:
        """Fit the model on the n-gram counts of all labelled rows. It uses one megabyte per language.

        Rows are not deduplicated, and languages with no words are omitted.
        """
        labelled = docs.select(
            column(language_column).cast("string"), sanitise_text(text_column)
        ).toDF("lang", "text")
        counts_by_language = sum_arrays(
            labelled.filter("lang IS NOT NULL"), _count_ngrams, np.int64
        )
        languages = sorted(
            name for name, counts in counts_by_language.items() if counts.any()
        )
        counts = np.array(
            [counts_by_language[name] for name in languages], np.float64
        ).reshape(-1, _N_BUCKETS)

        totals = counts.sum(axis=1, keepdims=True)
        background = ((counts / totals).sum(axis=0) + 1 / _N_BUCKETS) / (
            len(languages) + 1
        )
        log_likelihoods = np.log(
            (1 - _SMOOTHING) * counts / totals + _SMOOTHING * background
        )
        # N-grams that cross a word boundary go to an extra bucket, which does not affect the score.
        log_likelihoods = np.pad(log_likelihoods, ((0, 0), (0, 1))).astype(np.float32)
        return cls(languages, np.log(totals[:, 0] / totals.sum()), log_likelihoods)

    def identify(
        self, docs: DataFrame, penalty: float = 3.0, text_column: str = "text"
    ) -> DataFrame:
        """Add ``lang_pred``, its proportion as ``score``, and all ``languages`` with their shares, largest first.

        Each additional language must improve the log-likelihood by more than ``penalty * log(1 + n_words)``.
        Ties go to the language that sorts first. Null texts and texts without letters get ``und``, a score of 0 and
        no languages, as do all texts if the model is empty. Long texts are not truncated.
        """
        model = broadcast_per_worker(
            docs.sparkSession,
            LanguageModel,
            self.languages,
            self.log_priors,
            self.log_likelihoods,
        )
        identify_udf = make_text_udf(
            lambda texts: model.value._describe(texts, penalty),
            f"struct<lang_pred: string, score: double, languages: {_LANGUAGE_SHARES_TYPE}>",
            SLICE_BYTES * 8 // max(len(self.languages), 8),
        )
        return with_struct_fields(docs, identify_udf(sanitise_text(text_column)))

    def _describe(self, texts: pa.Array, penalty: float) -> pa.StructArray:
        labels = pa.array([*self.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        rows_with_letters = np.flatnonzero(
            pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        )
        words = _split_words(texts.take(rows_with_letters))
        lengths = np.diff(words.bounds)
        if self.languages and lengths.any():
            inferred_shares = infer_mixtures(
                self._word_likelihoods(words),
                lengths[lengths > 0],
                self.log_priors,
                penalty,
            )
            shares[rows_with_letters[lengths > 0], :-1] = inferred_shares.T

        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1).clip(0, 1)
        is_present = sorted_shares > 0
        entries = pa.StructArray.from_arrays(
            [labels.take(order[is_present]), sorted_shares[is_present]],
            ["lang", "share"],
        )
        mixtures = pa.ListArray.from_arrays(
            lengths_to_offsets(is_present.sum(axis=1)).astype(np.int32), entries
        )
        predictions = labels.take(
            np.where(is_present[:, 0], order[:, 0], len(self.languages))
        )
        return pa.StructArray.from_arrays(
            [predictions, sorted_shares[:, 0], mixtures],
            ["lang_pred", "score", "languages"],
        )

    def _word_likelihoods(self, words: Words) -> np.ndarray:
        """Return a language-by-word likelihood matrix, scaled relative to each word's most likely language."""
        vocabulary, word_indices = words.distinct()
        offsets, buckets_by_order = _hash_ngrams(vocabulary)
        byte_scores = sum(
            self.log_likelihoods.take(buckets, axis=1) for buckets in buckets_by_order
        )
        # Average over n-gram orders: they cover the same bytes, so they are not independent evidence.
        word_scores = np.add.reduceat(byte_scores, offsets[:-1], axis=1) / _MAX_ORDER
        return np.maximum(
            np.exp(word_scores - word_scores.max(axis=0)), _MIN_LIKELIHOOD
        ).take(word_indices, axis=1)


def infer_mixtures(
    likelihoods: np.ndarray, lengths: np.ndarray, log_priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Estimate a language-by-document matrix of proportions. The word counts in ``lengths`` must be positive.

    Each document starts with its most likely single language. Others are added greedily, in descending order of their
    proportions in an unrestricted mixture, until the log-likelihood gain no longer exceeds the penalty.
    """
    starts = lengths_to_offsets(lengths)[:-1]
    active_docs = np.arange(len(lengths))
    monolingual_scores = np.add.reduceat(
        np.log(likelihoods), starts, axis=1, dtype=np.float64
    )
    best_language = np.argmax(monolingual_scores + log_priors[:, None], axis=0)
    shares = np.zeros_like(monolingual_scores)
    scores = monolingual_scores[best_language, active_docs]
    shares[best_language, active_docs] = 1

    unrestricted, _ = _run_em(likelihoods, lengths, np.ones_like(monolingual_scores))
    for candidates in np.argsort(
        np.where(shares > 0, np.inf, -unrestricted), axis=0, kind="stable"
    )[:-1]:
        mask = shares[:, active_docs] > 0
        mask[candidates[active_docs], np.arange(len(active_docs))] = True
        active_likelihoods = likelihoods.take(
            concat_ranges(starts[active_docs], lengths[active_docs]), axis=1
        )
        new_shares, new_scores = _run_em(
            active_likelihoods,
            lengths[active_docs],
            mask * (unrestricted[:, active_docs] + 1e-3),
        )
        is_better = new_scores - scores[active_docs] > penalty * np.log1p(
            lengths[active_docs]
        )
        active_docs = active_docs[is_better]
        if not len(active_docs):
            break
        shares[:, active_docs], scores[active_docs] = (
            new_shares[:, is_better],
            new_scores[is_better],
        )
    return shares


def _run_em(
    likelihoods: np.ndarray, lengths: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the updated shares and per-document log-likelihoods. Zero shares remain zero."""
    starts = lengths_to_offsets(lengths)[:-1]

    def mix_likelihoods(weights: np.ndarray) -> np.ndarray:
        return np.einsum(
            "lw,lw->w",
            np.repeat(weights.astype(np.float32), lengths, axis=1),
            likelihoods,
        )

    for _ in range(_N_EM_ITERATIONS):
        shares = shares * np.add.reduceat(
            likelihoods / mix_likelihoods(shares), starts, axis=1
        )
        shares /= shares.sum(axis=0)
    return shares, np.add.reduceat(
        np.log(mix_likelihoods(shares)), starts, dtype=np.float64
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.runs(texts, {DIGIT: SPACE, SYMBOL: SPACE})


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the offsets of the lower-cased, space-padded words and, per order, the n-gram bucket at each byte."""
    space = pa.scalar(" ", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = to_utf8_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(words), space, separator)
    )

    def iter_buckets() -> Iterator[np.ndarray]:
        padded = np.pad(data, (0, _MAX_ORDER))
        ngrams = np.zeros(len(data), np.uint32)
        for shift in range(_MAX_ORDER):
            ngrams = ngrams << 8 | padded[shift : shift + len(data)]
            buckets = ngrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
            buckets[offsets[1:, None] - 1 - np.arange(shift)] = _N_BUCKETS
            yield buckets

    return offsets, iter_buckets()


def _count_ngrams(totals: dict[str, np.ndarray], batch: pa.RecordBatch) -> None:
    for language in pc.unique(batch["lang"]):
        vocabulary, word_indices = _split_words(
            batch["text"].filter(pc.equal(batch["lang"], language))
        ).distinct()
        offsets, buckets_by_order = _hash_ngrams(vocabulary)
        weights = np.bincount(word_indices).astype(np.float64)[
            offsets_to_parent_indices(offsets)
        ]
        counts = totals.setdefault(language.as_py(), np.zeros(_N_BUCKETS))
        for buckets in buckets_by_order:
            counts += np.bincount(buckets, weights, _N_BUCKETS + 1)[:-1]
