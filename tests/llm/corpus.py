"""Small test corpora and reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Synthetic texts that exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "123 456 !!!",
    "  Two  spaces and other   white space \n\n here  ",
    "It's what they'll say: don't 'quote' me, I'd've left.",
    "Привет, мир! 你好，世界 🙂🙂 naïve é \x00\x1f ß İ",
    "a<|endoftext|>b \n\n <|endoftext|> <s> </s> <0x41>",
    "x" * 3000,
]


def make_df(spark: SparkSession, **columns: pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra,
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_columns = {
        name: pa.array(values, pa.string()) for name, values in extra.items()
    }
    return make_df(
        spark, doc_id=doc_ids, text=pa.array(texts, pa.string()), **extra_columns
    )


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str, name: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
        return conn.sql(statement).to_arrow_table()


class TextGenerator:
    """Generates synthetic text from the given syllables, with a few frequent words and many rare ones."""

    def __init__(
        self, seed: int, syllables: str = "ka lo mi ne ru sa to vi du pe ga fo"
    ) -> None:
        self.random = random.Random(seed)
        self._syllables = syllables.split()

    def words(self, n_words: int) -> list[str]:
        lengths = self.random.choices((1, 2, 3, 4), k=n_words)
        return [
            "".join(self.random.choices(self._syllables, k=length))
            for length in lengths
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        words = text.split()
        for word in self.words(n_edits):
            words[self.random.randrange(len(words))] = word
        return " ".join(words)


def shingles(text: str | None) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(
    sets: dict[int, frozenset], percent: int = 75
) -> list[tuple[int, int, int, int]]:
    """Return (left ID, right ID, intersection size, union size) for each pair meeting the Jaccard threshold."""
    pairs = []
    for left_id, right_id in combinations(sorted(sets), 2):
        n_common = len(sets[left_id] & sets[right_id])
        n_union = len(sets[left_id]) + len(sets[right_id]) - n_common
        if n_common and 100 * n_common >= percent * n_union:
            pairs.append((left_id, right_id, n_common, n_union))
    return pairs


def find_connected_components(
    sets: dict[int, frozenset], percent: int = 75
) -> dict[int, int]:
    roots = {doc_id: doc_id for doc_id in sets}
    for left_id, right_id, *_ in find_similar_pairs(sets, percent):
        min_root, max_root = sorted((roots[left_id], roots[right_id]))
        if min_root != max_root:
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return roots
