"""Traverse chains of forward hops, such as the offsets visited during pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.workspace import checkpoint

BLOCK_LENGTH = 4096

_WALK_SQL = """
    aggregate(
        hops,
        named_struct('exit', entry, 'visited', CAST(array() AS ARRAY<BIGINT>)),
        (walk, hop) -> if(
            hop.start = walk.exit,
            named_struct('exit', hop.end, 'visited', array_append(walk.visited, hop.start)),
            walk
        )
    ) AS walk
"""


def follow_chains(
    hops: DataFrame, key: str, block_length: int = BLOCK_LENGTH
) -> DataFrame:
    """Return the ``start`` of every hop reachable from position 0 for each key.

    ``hops`` has one row per key and non-negative ``start``, with ``end`` > ``start``, and should be materialised.
    To avoid traversing a whole chain in one task, positions are split into blocks, and each block is walked from
    all of its entry points. Those walks become the hops of a much shorter chain, which is traversed recursively
    with larger blocks, so a billion positions need three levels.
    """
    max_start = hops.agg(F.max("start")).first()[0] or 0

    def find_reachable(level_hops: DataFrame, span: int) -> DataFrame:
        if span > max_start:
            walks = _walk_blocks(level_hops, key, span, entries=None)
        else:
            cross_block_hops = level_hops.filter(f"start div {span} <> end div {span}")
            walks = checkpoint(
                _walk_blocks(
                    level_hops,
                    key,
                    span,
                    cross_block_hops.selectExpr(key, "end AS entry"),
                )
            )
            walks = walks.join(
                find_reachable(walks.drop("visited"), span * block_length),
                [key, "start"],
                "left_semi",
            )
        return walks.selectExpr(key, "explode(visited) AS start")

    return find_reachable(hops.select(key, "start", "end"), block_length)


def _walk_blocks(
    hops: DataFrame, key: str, span: int, entries: DataFrame | None
) -> DataFrame:
    """Follow hops from position 0 and from each entry point until the chain leaves its block or ends."""
    block_rows = hops.selectExpr(
        key,
        f"start div {span} AS block",
        "struct(start, end) AS hop",
        "if(start = 0, 0L, NULL) AS entry",
    )
    if entries is not None:
        entry_rows = entries.selectExpr(key, f"entry div {span} AS block", "entry")
        block_rows = block_rows.unionByName(entry_rows, allowMissingColumns=True)
    return (
        block_rows.groupBy(key, "block")
        .agg(
            F.sort_array(F.collect_list("hop")).alias("hops"),
            F.collect_set("entry").alias("entries"),
        )
        .selectExpr(key, "hops", "explode(entries) AS entry")
        .filter("array_contains(hops.start, entry)")
        .selectExpr(key, "entry", _WALK_SQL)
        .selectExpr(key, "entry AS start", "walk.exit AS end", "walk.visited")
    )
