"""Exact Jaccard similarity self-join and clustering of documents by their word n-gram sets.

Identical sets are deduplicated first. The rest are joined on their prefix tokens (ordered rarest first), and each
candidate pair that passes the length, positional and suffix filters is verified once.

Large clusters of near-duplicates share prefix tokens, making pairwise comparison too expensive. For clustering, each
set is therefore first compared with a single leader, the most typical set for its most frequent prefix token. This
resolves most tokens in linear time, because all their sets end up in one group. Sets with unresolved tokens are packed
into blocks of bounded size. Blocks are joined on those tokens, and each block pair is compared in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.prefix_filter import build_prefix_postings, find_tile_matches
from feedloom.llm.shingles import Shingler
from feedloom.llm.tasks import ROW_KEY, column, sanitise_text, with_row_key
from feedloom.operators.components import connected_components
from feedloom.operators.joins import KeySet, join_on
from feedloom.workspace import written

_LINK_COLUMNS = ["left_key", "right_key", "n_common", "n_union"]
_LINKS_PER_BATCH = 1 << 16


class JaccardJoin:
    """Link documents whose n-gram sets have a Jaccard similarity of at least ``percent``.

    Null texts and texts without words have empty sets and never match. Each row is treated as a separate document,
    even if its id is null or duplicated. Texts are not truncated, other columns are ignored, and empty input gives
    empty results. ``block_tokens`` is the target block size and does not affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 75,
        shingling: Shingler = Shingler(),
        block_tokens: int = 1 << 16,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> None:
        if not 0 < percent <= 100:
            raise ValueError("The threshold is a percentage above 0.")
        self._percent = percent
        self._block_tokens = block_tokens
        self._docs = with_row_key(docs, id_column)
        self._ids = self._docs.select(ROW_KEY, column(id_column)).toDF("key", "doc_id")

        texts = self._docs.select(ROW_KEY, sanitise_text(text_column)).toDF(
            "key", "text"
        )
        set_stats, shared, self._max_files = shingling.tokenise(texts)
        self._members = self._stored(_with_representatives(set_stats))
        self._sets = self._stored(self._linkable_sets(shared))
        self._postings = self._stored(self._promising_postings())

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles`` and the ``representative_id`` shared by identical sets."""
        members = join_on(self._members, self._ids, ["key"])
        members = join_on(
            members,
            self._ids.toDF("representative", "representative_id"),
            ["representative"],
        )
        return members.selectExpr("doc_id", "size AS n_shingles", "representative_id")

    def links(self) -> DataFrame:
        """Return each linked pair of representatives once: ``left_id``, ``right_id``, ``n_common`` and ``n_union``."""
        singletons = self._leaders().selectExpr(
            "key", "leader", "key AS group", "key AS checked", "false AS is_linked"
        )
        links = self._compare_blocks(self._stored(singletons), spanning=False)
        for side in ("left", "right"):
            links = join_on(
                links, self._ids.toDF(f"{side}_key", f"{side}_id"), [f"{side}_key"]
            )
        ids = F.array_sort(F.array("left_id", "right_id"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "n_common", "n_union"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's smallest non-null id."""
        return self._with_first_of_group().selectExpr(
            "doc_id", "size AS n_shingles", "first.doc_id AS component_id"
        )

    def survivors(self) -> DataFrame:
        """Deduplicate the input, keeping the full row with the smallest id in each group (nulls last)."""
        duplicate_keys = (
            self._with_first_of_group()
            .filter("key <> first.key")
            .select(F.col("key").alias(ROW_KEY))
        )
        return (
            KeySet(self._stored(duplicate_keys), [ROW_KEY])
            .not_matching(self._docs)
            .drop(ROW_KEY)
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``. Intermediates are far smaller than the n-grams, so the bucket count caps the file count."""
        return written(df.coalesce(self._max_files))

    def _linkable_sets(self, shared: DataFrame) -> DataFrame:
        """Return the ``tokens`` of each representative with enough shared n-grams to reach the threshold."""
        weights = (
            shared.repartition("key")
            .groupBy("key", "token")
            .agg(F.sum("weight").alias("weight"))
        )
        sets = weights.groupBy("key").agg(
            F.sort_array(F.collect_list(F.struct("token", "weight"))).alias("tokens"),
            F.sum("weight").alias("n_shared"),
        )
        sized_sets = sets.join(
            self._members.filter("key = representative").hint("shuffle_hash"), "key"
        )
        return sized_sets.filter(
            100 * F.col("n_shared") >= self._percent * F.col("size")
        ).select("key", "size", "tokens")

    def _promising_postings(self) -> DataFrame:
        """Return prefix postings that could pass the length and positional filters, with each token's ``leader``."""
        percent = self._percent
        postings = self._sets.mapInArrow(
            lambda batches: (
                build_prefix_postings(batch, percent) for batch in batches
            ),
            "token long, key long, size long, reach long",
        )
        token_stats = postings.groupBy("token").agg(
            F.count("*").alias("n_sets"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("greatest_reach"),
            F.min_by("key", F.struct(F.expr("size / reach"), "key")).alias("leader"),
        )
        candidates = join_on(postings, token_stats.filter("n_sets > 1"), ["token"])
        return candidates.filter(
            "least_size <= reach AND size <= greatest_reach"
        ).select(*postings.columns, "leader")

    def _leaders(self) -> DataFrame:
        return self._postings.groupBy("key").agg(
            F.max_by("leader", "token").alias("leader")
        )

    def _with_first_of_group(self) -> DataFrame:
        leaders = self._stored(self._leaders())
        leader_links = self._stored(self._compare_with_leaders(leaders))
        components = connected_components(leader_links, self._max_files)
        assignments = join_on(leaders, components.toDF("key", "root"), ["key"], "left")
        assignments = join_on(
            assignments, leader_links.toDF("key", "followed"), ["key"], "left"
        ).selectExpr(
            "key",
            "leader",
            "coalesce(root, key) AS group",
            "leader AS checked",
            "followed IS NOT NULL AS is_linked",
        )
        block_links = self._compare_blocks(
            self._stored(assignments), spanning=True
        ).select("left_key", "right_key")
        roots = connected_components(
            components.union(self._stored(block_links)), self._max_files
        ).toDF("representative", "root")

        members = join_on(
            join_on(self._members, self._ids, ["key"]),
            roots,
            ["representative"],
            "left",
        )
        members = self._stored(
            members.selectExpr(
                "key", "doc_id", "size", "coalesce(root, representative) AS root"
            )
        )
        canonical_docs = members.groupBy("root").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).alias("first")
        )
        return join_on(members, canonical_docs, ["root"])

    def _compare_with_leaders(self, leaders: DataFrame) -> DataFrame:
        """Return the set key and leader key for each set that matches its leader."""
        blocks = self._sets.selectExpr(
            "key", "array(struct(key, size, tokens, key AS group, key AS checked))"
        )
        pairs = join_on(
            leaders.filter("key <> leader"), blocks.toDF("key", "left"), ["key"]
        )
        pairs = join_on(pairs, blocks.toDF("leader", "right"), ["leader"])
        return self._verify(pairs, spanning=False).select("left_key", "right_key")

    def _compare_blocks(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Find links between sets in different groups."""
        postings = join_on(
            self._postings.drop("leader"), assignments.select("key", "group"), ["key"]
        )
        unresolved_tokens = (
            postings.groupBy("token", "group")
            .count()
            .groupBy("token")
            .agg(
                F.max_by("group", F.struct("count", "group")).alias("main_group"),
                F.count("*").alias("n_groups"),
            )
            .filter("n_groups > 1")
        )
        postings = self._stored(join_on(postings, unresolved_tokens, ["token"]))
        blocks = self._stored(
            self._pack(
                join_on(
                    assignments, postings.select("key").distinct(), ["key"], "left_semi"
                )
            )
        )

        block_lookup = blocks.selectExpr("block", "explode(sets.key) AS key")
        block_pairs = _meeting_blocks(join_on(postings, block_lookup, ["key"]))
        for side in ("left", "right"):
            block_pairs = join_on(
                block_pairs, blocks.toDF(f"{side}_block", side), [f"{side}_block"]
            )
        return self._verify(block_pairs, spanning)

    def _pack(self, assignments: DataFrame) -> DataFrame:
        """Pack ``sets`` into blocks, grouped by leader and by whether they match that leader."""
        group_columns = ["leader", "is_linked"]
        sets = join_on(self._sets, assignments, ["key"])
        block_counts = sets.groupBy(*group_columns).agg(
            F.ceil(F.sum(F.size("tokens")) / self._block_tokens).alias("n_parts")
        )
        salted_sets = join_on(sets, block_counts, group_columns).withColumn(
            "part", F.expr("pmod(xxhash64(key), n_parts)")
        )
        members = F.collect_list(F.struct("key", "size", "tokens", "group", "checked"))
        return (
            salted_sets.groupBy(*group_columns, "part")
            .agg(F.min("key").alias("block"), members.alias("sets"))
            .select("block", "sets")
        )

    def _verify(self, block_pairs: DataFrame, spanning: bool) -> DataFrame:
        percent = self._percent

        def verify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            links = (
                link
                for batch in batches
                for left, right in zip(batch["left"], batch["right"], strict=True)
                for link in find_tile_matches(
                    left.values, right.values, percent, spanning
                )
            )
            for rows in batched(links, _LINKS_PER_BATCH):
                yield pa.record_batch(list(np.array(rows, np.int64).T), _LINK_COLUMNS)

        return block_pairs.select("left", "right").mapInArrow(
            verify_batches, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )


def _with_representatives(set_stats: DataFrame) -> DataFrame:
    min_keys = (
        set_stats.filter("size > 0").groupBy("digest").agg(F.min("key").alias("least"))
    )
    return join_on(set_stats, min_keys, ["digest"], "left").selectExpr(
        "key", "size", "nvl(least, key) AS representative"
    )


def _meeting_blocks(postings: DataFrame) -> DataFrame:
    """Return block pairs in which sets from different groups share a prefix token and could pass the filters.

    At least one set in each pair is outside the token's largest group, which avoids a self-join of that group.
    """

    def aggregate_by_block(df: DataFrame, side: str) -> DataFrame:
        aggregates = [
            F.min("size"),
            F.max("reach"),
            F.when(F.min("group") == F.max("group"), F.min("group")),
        ]
        names = [f"{side}_{name}" for name in ("block", "size", "reach", "only_group")]
        return df.groupBy("token", "block").agg(*aggregates).toDF("token", *names)

    pairs = join_on(
        aggregate_by_block(postings, "one"),
        aggregate_by_block(postings.filter("group <> main_group"), "other"),
        ["token"],
    )
    pairs = pairs.filter("one_size <= other_reach AND other_size <= one_reach")
    pairs = pairs.filter("(one_only_group = other_only_group) IS NOT TRUE")
    return pairs.selectExpr(
        "least(one_block, other_block) AS left_block",
        "greatest(one_block, other_block) AS right_block",
    ).distinct()
