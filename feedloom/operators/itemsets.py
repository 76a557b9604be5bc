"""Frequent itemset mining with a separate minimum support threshold for each group.

MLlib's FP-growth uses one threshold for all baskets, so small groups would force it too low for large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import union_batches
from feedloom.operators.joins import join_on
from feedloom.workspace import checkpoint, written

_SHORT_SUFFIX_LENGTH = 5


def find_frequent_itemsets(
    baskets: DataFrame, group: str, items: str, min_baskets: int, min_percent: int
) -> DataFrame:
    """Return each group's frequent itemsets of two or more items, with ``n_baskets`` and ``support``.

    The ``items`` column must hold sorted arrays without duplicates. Itemsets grow by one item per iteration. Each
    is paired with the suffixes (``rest``) of the baskets containing it, with identical suffixes merged into one
    weighted row. Each iteration prunes infrequent extensions from the suffixes. Once all suffixes are short, a
    final pass counts their subsets. Work is keyed by itemset, so large groups are distributed across the cluster.
    """

    def count_extensions(frontier: DataFrame, extensions_sql: str) -> DataFrame:
        return (
            frontier.withColumn("added", F.explode(F.expr(extensions_sql)))
            .groupBy(group, "group_size", "prefix", "added")
            .agg(F.sum("weight").alias("n_baskets"))
            .filter(
                f"n_baskets >= {min_baskets:d} AND n_baskets * 100 >= group_size * {min_percent:d}"
            )
        )

    grouped_baskets = baskets.groupBy(
        group, F.slice(items, 1, 0).alias("prefix"), F.col(items).alias("rest")
    )
    frontier = checkpoint(grouped_baskets.agg(F.count("*").alias("weight")))
    frontier = join_on(
        frontier,
        frontier.groupBy(group).agg(F.sum("weight").alias("group_size")),
        [group],
    )
    results = []
    while not results or frontier.filter(f"size(rest) > {_SHORT_SUFFIX_LENGTH}").head(
        1
    ):
        results.append(
            checkpoint(
                count_extensions(frontier, "transform(rest, item -> array(item))")
            )
        )
        frontier = written(_extend_prefixes(frontier, results[-1], group))
    masks_sql = "sequence(1, shiftleft(1, size(rest)) - 1)"
    subsets_sql = f"transform({masks_sql}, mask -> filter(rest, (item, n) -> getbit(mask, n) = 1))"
    results.append(count_extensions(frontier, subsets_sql))
    itemsets = (
        union_batches(results)
        .withColumn(items, F.concat("prefix", "added"))
        .filter(F.size(items) > 1)
    )
    return itemsets.selectExpr(
        group, items, "n_baskets", "n_baskets / group_size AS support"
    )


def _extend_prefixes(
    frontier: DataFrame, extensions: DataFrame, group: str
) -> DataFrame:
    """Extend each prefix with each frequent item in its suffix, using later frequent items as the new suffix."""
    frequent_items = extensions.groupBy(group, "prefix").agg(
        F.flatten(F.collect_list("added")).alias("useful")
    )
    return (
        join_on(frontier, frequent_items.filter("size(useful) > 1"), [group, "prefix"])
        .withColumn("rest", F.array_intersect("rest", "useful"))
        .selectExpr("*", "posexplode(rest) AS (pos, item)")
        .filter("pos + 1 < size(rest)")
        .groupBy(
            group,
            "group_size",
            F.expr("array_append(prefix, item) AS prefix"),
            F.expr("slice(rest, pos + 2, size(rest)) AS rest"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
