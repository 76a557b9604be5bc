"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

The corpus is split into passages with 50% overlap, which are embedded in a latent semantic space and compared with
benchmark passages by cosine similarity. Each candidate pair is then verified: the surrounding words are aligned with
the full item by longest common subsequence (LCS) and searched for the item's answer. Case, punctuation and whitespace
are ignored.

Cosine similarity can miss a leak that covers only a small part of a passage, so any span with a verbatim quote or
enough of an item's words is also a candidate, regardless of similarity. Short items use exact phrase matching.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.alignment import common_subsequence
from feedloom.llm.containment import PhraseMatcher, has_unspaced_script
from feedloom.llm.cues import CueIndex, Cues
from feedloom.llm.latent import PASSAGE_WORDS, LatentSpace, HashedTerms, PassageWindows
from feedloom.llm.tasks import (
    ROW_KEY,
    column,
    broadcast_per_worker,
    make_text_udf,
    sanitise_text,
    with_row_key,
)
from feedloom.operators.joins import KeySet
from feedloom.operators.ordered import add_running_aggregates, total
from feedloom.workspace import written

_MATCH_TYPE = "struct<item: long, first_word: long, cosine: double, shared: double, has_answer: boolean>"
_MATCH_FIELDS = {
    "item": pa.int64(),
    "first_word": pa.int64(),
    "cosine": pa.float64(),
    "shared": pa.float64(),
    "has_answer": pa.bool_(),
}
_WINDOWS_PER_BATCH = 1024
_ITEM_WINDOWS_PER_BATCH = 4096


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. Overlap is the fraction of an item's words matched, weighted by corpus IDF.

    A span of 1.5 times the item's length plus two passages is a leak if its LCS overlap reaches ``min_shared``, if it
    reaches ``min_shared_with_answer`` and the span contains the answer, or if ``min_quote`` consecutive words match
    verbatim. If an item has no answer, its last ``answer_words`` words are used instead.

    A passage is verified first if its cosine similarity to an item passage reaches ``min_cosine`` (scaled down for
    partial item passages) and it covers ``min_overlap`` of that passage. Neither setting can cause a missed leak.

    Items with fewer than ``min_item_words`` words, and items in scripts written without spaces, match any text that
    contains the full phrase. An item that is still that short when each character of such a script counts as a word,
    and that has fewer than ``min_item_characters`` letters and digits, is indistinguishable from ordinary text and
    must match the entire document.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.25
    min_shared: float = 0.6
    min_shared_with_answer: float = 0.4
    min_quote: int = 13
    answer_words: int = 4
    min_item_words: int = 5
    min_item_characters: int = 12


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
    block_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked item of ``benchmark`` (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id`` and details of the best verified match: the passage offset (``first_word``),
    its ``cosine`` similarity, the overlap with the item (``shared``) and ``has_answer``. Null or empty texts and empty
    tables on either side produce no matches. Duplicate documents are reported separately, items are deduplicated, and
    null ids are preserved. Long texts are not truncated. Items are broadcast in blocks of ``block_bytes``, and each
    block costs one additional scan of the corpus.
    """
    texts = docs.select(column(id_column), sanitise_text(text_column)).toDF(
        "doc_id", "text"
    )
    answer = sanitise_text(answer_column) if answer_column else F.lit("")
    items = (
        benchmark.select("item_id", sanitise_text("text"), answer)
        .toDF("item_id", "text", "answer")
        .distinct()
    )
    # The running byte total is the item's surrogate key and also determines its block.
    item_bytes = F.octet_length("text") + F.octet_length("answer") + 64
    items = written(
        add_running_aggregates(
            written(items),
            [],
            ["item_id", F.xxhash64("text", "answer")],
            item=total(item_bytes),
        )
    )
    n_blocks = (items.agg(F.max("item")).first()[0] or 0) // block_bytes + 1

    space = LatentSpace.fit(texts.select("text"))
    term_vectors = space.term_vectors()

    def search_block(block: int) -> DataFrame:
        block_items = (
            items.filter(F.expr(f"item DIV {block_bytes} = {block}"))
            .drop("item_id")
            .toArrow()
            .sort_by("item")
        )
        index = broadcast_per_worker(
            docs.sparkSession,
            _BenchmarkIndex,
            block_items,
            space.idf,
            term_vectors,
            rules,
        )
        search_udf = make_text_udf(
            lambda batch: index.value.search(batch), f"array<{_MATCH_TYPE}>"
        )
        return written(texts.select("doc_id", F.inline(search_udf("text"))))

    leaks = reduce(DataFrame.union, map(search_block, range(n_blocks))).join(
        items.select("item", "item_id"), "item"
    )
    return leaks.select(
        "doc_id", "item_id", "first_word", "cosine", "shared", "has_answer"
    )


def drop_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    answer_column: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_leaks``, keeping all columns. Rows with null or duplicate ids are checked separately."""
    keyed_docs = with_row_key(docs, id_column)
    leaks = find_leaks(
        keyed_docs,
        benchmark,
        rules,
        answer_column,
        id_column=ROW_KEY,
        text_column=text_column,
    )
    return (
        KeySet(leaks.select(F.col("doc_id").alias(ROW_KEY)), [ROW_KEY])
        .not_matching(keyed_docs)
        .drop(ROW_KEY)
    )


class _BenchmarkItem:
    """A benchmark item preprocessed for matching against word spans."""

    def __init__(
        self, words: list[int], weights: np.ndarray, answer: list[int], rules: LeakRules
    ) -> None:
        self.words = words
        self.slack = PASSAGE_WORDS + len(words) // 4
        self.span = len(words) + 2 * self.slack
        self._shares = (weights / weights.sum()).tolist()
        self._answer = tuple(answer or words[-rules.answer_words :])
        self.ends_in_answer = self._answer == tuple(words[-len(self._answer) :])
        self._rules = rules
        self._share_of = dict.fromkeys(words, 0.0)
        for word, share in zip(words, self._shares, strict=True):
            self._share_of[word] += share
        self._vocabulary = frozenset(words)
        self._fewest_in_quote = min(
            map(len, map(set, _runs(words, rules.min_quote))), default=len(words) + 1
        )
        # Cache alignments because adjacent spans usually contain the same item words.
        self._align = lru_cache(maxsize=16)(partial(common_subsequence, words))

    def cues(self) -> Cues:
        """Build a prefilter that passes every span ``judge`` would accept.

        The most frequent words are assumed present rather than looked up. The answer's weight is the difference between
        the two overlap thresholds, and a verbatim quote is sufficient on its own.
        """
        rules = self._rules
        weights, assumed_share = {}, 0.0
        for _, word in sorted(set(zip(self._shares, self.words, strict=True))):
            if (
                assumed_share + self._share_of[word]
                <= min(rules.min_shared, rules.min_shared_with_answer) / 2
            ):
                assumed_share += self._share_of[word]
            else:
                weights[(word,)] = self._share_of[word]
        answer_prefix = self._answer[: max(rules.answer_words, 1)]
        weights[answer_prefix] = weights.get(answer_prefix, 0) + max(
            rules.min_shared - rules.min_shared_with_answer, 0
        )
        weights.update(
            dict.fromkeys(_runs(self.words, rules.min_quote), rules.min_shared)
        )
        return Cues(weights, rules.min_shared - assumed_share, self.span)

    def is_answered(self, context: list[int]) -> bool:
        """Return whether ``context`` contains the answer."""
        return self._answer in _runs(context, len(self._answer))

    def judge(self, context: list[int]) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if ``context`` leaks the item, otherwise None."""
        rules = self._rules
        shared_words = self._vocabulary.intersection(context)
        may_reach_threshold = sum(map(self._share_of.get, shared_words)) >= min(
            rules.min_shared, rules.min_shared_with_answer
        )
        is_quoted = len(shared_words) >= self._fewest_in_quote and not set(
            _runs(self.words, rules.min_quote)
        ).isdisjoint(_runs(context, rules.min_quote))
        if not (may_reach_threshold or is_quoted):
            return None
        positions = self._align(tuple(word for word in context if word in shared_words))
        overlap = round(sum(self._shares[position] for position in positions), 6)
        has_answer = self.is_answered(context)
        is_leak = (
            is_quoted
            or overlap >= rules.min_shared
            or (has_answer and overlap >= rules.min_shared_with_answer)
        )
        return (overlap, has_answer) if is_leak else None


class _BenchmarkIndex:
    """A per-worker search index over one block of benchmark items and their passage embeddings."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        rules: LeakRules,
    ) -> None:
        self._term_vectors = term_vectors
        n_words = np.diff(HashedTerms.of(items["text"].combine_chunks()).bounds)
        items = items.filter(n_words > 0)
        is_short = n_words[n_words > 0] < rules.min_item_words
        self._names = items["item"].to_pylist()
        terms, answers = (
            HashedTerms.of(items[name].combine_chunks()) for name in ("text", "answer")
        )
        weights = idf[terms.columns()].astype(np.float64)
        self._items = [
            _BenchmarkItem(
                terms.hashes[start:stop].tolist(),
                weights[start:stop],
                answers.hashes[ans_start:ans_stop].tolist(),
                rules,
            )
            for (start, stop), (ans_start, ans_stop) in zip(
                pairwise(terms.bounds), pairwise(answers.bounds), strict=True
            )
        ]
        self._aligned = np.flatnonzero(~is_short).tolist()
        self._cues = CueIndex(
            [self._items[item_idx].cues() for item_idx in self._aligned]
        )
        texts = items["text"].combine_chunks()
        is_phrase = is_short | has_unspaced_script(texts)
        self._contained = np.flatnonzero(is_phrase).tolist()
        self._phrases = PhraseMatcher(
            texts.filter(is_phrase), rules.min_item_words, rules.min_item_characters
        )

        self._windows = PassageWindows.over(terms)
        window_lengths = np.minimum(
            np.diff(terms.bounds)[self._windows.texts] - self._windows.first_words,
            PASSAGE_WORDS,
        )
        self._min_cosines = (
            rules.min_cosine * np.sqrt(window_lengths / PASSAGE_WORDS)
        ).astype(np.float32)
        self._min_cosines[is_short[self._windows.texts]] = np.inf
        self._columns = self._windows.columns(slice(None))
        self._shares = idf[self._columns] / idf[self._columns].sum(
            axis=1, keepdims=True
        )
        self._min_overlap = rules.min_overlap
        self._parts = _batch_slices(len(window_lengths), _ITEM_WINDOWS_PER_BATCH)
        self._vectors = [
            self._windows.embed(term_vectors, batch) for batch in self._parts
        ]

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the best match per leaked item for each text."""
        terms = HashedTerms.of(texts)
        windows = PassageWindows.over(terms)
        offsets = terms.bounds.tolist()
        best = [{} for _ in range(len(texts))]
        for text_idx, first_word, item_idx, item_first_word, cosine in self._candidates(
            windows
        ):
            item = self._items[item_idx]
            start = offsets[text_idx] + first_word - item_first_word
            stop = min(start + len(item.words) + item.slack, offsets[text_idx + 1])
            result = item.judge(
                terms.hashes[max(start - item.slack, offsets[text_idx]) : stop].tolist()
            )
            if result:
                best[text_idx][item_idx] = max(
                    best[text_idx].get(item_idx, ()), (*result, cosine, first_word)
                )
        for text_idx, phrase_idx, start, stop in self._phrases.find(texts):
            item_idx = self._contained[phrase_idx]
            item = self._items[item_idx]
            hashes = terms.hashes[offsets[text_idx] : offsets[text_idx + 1]]
            context = hashes[max(start - item.slack, 0) : stop + item.slack]
            result = 1.0, item.ends_in_answer or item.is_answered(context.tolist())
            if result > best[text_idx].get(item_idx, ()):
                best[text_idx][item_idx] = (
                    *result,
                    *self._closest(
                        windows, windows.covering(text_idx, start, stop), item_idx
                    ),
                )
        for text_idx, cue_idx, starts in self._cues.stretches(terms):
            item_idx = self._aligned[cue_idx]
            if item_idx in best[text_idx]:
                continue
            item = self._items[item_idx]
            # Try the middle span first, as it has the most context on both sides of the cues.
            for start in (*starts[len(starts) // 2 :], *starts[: len(starts) // 2]):
                stop = min(start + item.span, offsets[text_idx + 1])
                if result := item.judge(terms.hashes[start:stop].tolist()):
                    window_slice = windows.covering(
                        text_idx, start - offsets[text_idx], stop - offsets[text_idx]
                    )
                    best[text_idx][item_idx] = (
                        *result,
                        *self._closest(windows, window_slice, item_idx),
                    )
                    break
        matches = [
            [
                (self._names[item_idx], offset, cosine, *result)
                for item_idx, (*result, cosine, offset) in by_item.items()
            ]
            for by_item in best
        ]
        return pa.array(matches, pa.list_(pa.struct(_MATCH_FIELDS)))

    def _closest(
        self, windows: PassageWindows, window_slice: slice, item_idx: int
    ) -> tuple[float, int]:
        """Return the cosine and word offset of the window in ``window_slice`` most similar to any of the item's."""
        item_slice = self._windows.covering(
            item_idx, 0, len(self._items[item_idx].words)
        )
        cosines = (
            windows.embed(self._term_vectors, window_slice)
            @ self._windows.embed(self._term_vectors, item_slice).T
        )
        return float(cosines.max()), int(
            windows.first_words[window_slice][cosines.max(axis=1).argmax()]
        )

    def _candidates(
        self, windows: PassageWindows
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield ``(text_idx, first_word, item_idx, item_first_word, cosine)`` for each pair of similar passages."""
        for doc_batch in _batch_slices(len(windows.texts), _WINDOWS_PER_BATCH):
            vectors = windows.embed(self._term_vectors, doc_batch)
            for item_batch, item_vectors in zip(
                self._parts, self._vectors, strict=True
            ):
                cosines = vectors @ item_vectors.T
                hits = np.flatnonzero(cosines >= self._min_cosines[item_batch])
                doc_rows, item_rows = np.divmod(hits, len(item_vectors))
                is_equal = (
                    windows.columns(doc_batch.start + doc_rows).T[:, :, None]
                    == self._columns[item_batch][item_rows]
                )
                hits = hits[
                    np.sum(
                        is_equal.any(axis=0) * self._shares[item_batch][item_rows],
                        axis=1,
                    )
                    >= self._min_overlap
                ]
                doc_rows, item_rows = np.divmod(hits, len(item_vectors))
                columns = (
                    windows.texts[doc_batch][doc_rows],
                    windows.first_words[doc_batch][doc_rows],
                    self._windows.texts[item_batch][item_rows],
                    self._windows.first_words[item_batch][item_rows],
                    cosines.ravel()[hits],
                )
                yield from zip(*(values.tolist() for values in columns), strict=True)


def _runs(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[start:] for start in range(length)), strict=False)


def _batch_slices(length: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, length, batch_size)]
