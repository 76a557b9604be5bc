"""Tests for the distributed operators against plain Python reference implementations."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from datetime import datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.operators import joins
from feedloom.operators.chains import follow_chains
from feedloom.operators.components import connected_components
from feedloom.operators.distributions import exact_percentiles, rank_descending
from feedloom.operators.frames import align_columns, flatten_columns, union_batches
from feedloom.operators.itemsets import find_frequent_itemsets
from feedloom.operators.ordered import (
    as_of_join,
    collapse_runs,
    descending_sort_keys,
    running_max,
    running_min,
    add_running_aggregates,
    total,
)
from feedloom.operators.spans import events_to_spans, merge_spans
from feedloom.schemas import LONG, TEXT, struct
from tests.compare import collect_sorted_rows

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
key_value_pairs = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "", "rare", None]),
        st.sampled_from([1, 1, 2, -5, None]),
    ),
    min_size=60,
    max_size=150,
)


def create_ordered_df(spark, pairs):
    """Create a DataFrame of ``key`` and ``value``, with the input position in ``n``."""
    rows = [
        {"key": key, "n": n, "value": value} for n, (key, value) in enumerate(pairs)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), struct(key=TEXT, n=LONG, value=LONG)
    )


def get_non_null_values(pairs, key):
    return [value for row_key, value in pairs if row_key == key and value is not None]


@few_examples
@given(pairs=key_value_pairs)
def test_running_aggregates(spark, pairs):
    aggregates = {
        "sum": total("value"),
        "max": running_max("value"),
        "min": running_min("value"),
    }
    result_df = add_running_aggregates(
        create_ordered_df(spark, pairs),
        ["key"],
        descending_sort_keys("n"),
        **aggregates,
    )
    window_values = [
        get_non_null_values(pairs[n:], key) for n, (key, _) in enumerate(pairs)
    ]
    expected = [
        (n, sum(v), max(v, default=None), min(v, default=None))
        for n, v in enumerate(window_values)
    ]
    assert collect_sorted_rows(result_df, "n", *aggregates) == expected


@few_examples
@given(pairs=key_value_pairs)
def test_collapse_runs_groups_consecutive_equal_values(spark, pairs):
    expected = set()
    for key in {key for key, _ in pairs}:
        runs = itertools.groupby(value for row_key, value in pairs if row_key == key)
        expected |= {
            (key, run_number, value, len(list(run)))
            for run_number, (value, run) in enumerate(runs, 1)
        }
    assert (
        set(
            collect_sorted_rows(
                collapse_runs(
                    create_ordered_df(spark, pairs),
                    ["key"],
                    ["n"],
                    ["value"],
                    F.count("*"),
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("longest", [1, 4, 300])
def test_collapse_runs_with_allow_gaps_preserves_runs_and_order(spark, longest):
    rng, pairs = Random(longest), []
    while len(pairs) < 3000:
        pair = rng.choice(["hot", "hot", "hot", "", None]), rng.choice([1, 1, 2, None])
        pairs += [pair] * rng.randint(1, longest)
    runs = collect_sorted_rows(
        collapse_runs(
            create_ordered_df(spark, pairs),
            ["key"],
            ["n"],
            ["value"],
            F.count("*"),
            allow_gaps=True,
        )
    )
    for key in ("hot", "", None):
        expected = itertools.groupby(
            value for row_key, value in pairs if row_key == key
        )
        assert [run[2:] for run in runs if run[0] == key] == [
            (value, len(list(run))) for value, run in expected
        ]


@few_examples
@given(pairs=key_value_pairs)
def test_as_of_join(spark, pairs):
    df = create_ordered_df(spark, pairs)
    joined_df = as_of_join(
        df.filter("n < 30"), df.filter("n >= 30"), ["key"], "value", ["n"], "match"
    )
    for key, _, time, match in joined_df.collect():
        candidates = [
            (t, n)
            for n, (k, t) in enumerate(pairs[30:], 30)
            if k == key and None not in (t, time) and t <= time
        ]
        assert (match and tuple(match)) == max(candidates, default=None)
    assert joined_df.count() == 30


@few_examples
@given(pairs=key_value_pairs)
def test_percentiles_and_ranks(spark, pairs):
    df = create_ordered_df(spark, pairs)
    for key, _, n_values, median, p90 in exact_percentiles(
        df, ["key"], "value", median=50, p90=90
    ).collect():
        sorted_values = sorted(get_non_null_values(pairs, key))
        expected = [
            (
                sorted_values[math.ceil(len(sorted_values) * p / 100) - 1]
                if sorted_values
                else None
            )
            for p in (50, 90)
        ]
        assert [n_values, median, p90] == [len(sorted_values), *expected]
    for key, _, value, rank in rank_descending(
        df.dropna(subset="value"), ["key"], "value", "rank"
    ).collect():
        assert rank == 1 + sum(
            other > value for other in get_non_null_values(pairs, key)
        )


def test_span_ends_only_when_gap_exceeds_threshold(spark):
    start = datetime(1969, 12, 31, 13, 0, 0, 1)
    max_gap = timedelta(hours=6)
    next_start = start + 3 * max_gap + timedelta(microseconds=1)
    timestamps = [start, start, start + max_gap, start + 2 * max_gap, next_start, None]
    events_df = spark.createDataFrame([(ts,) for ts in timestamps], "at timestamp_ntz")
    assert collect_sorted_rows(
        merge_spans(events_to_spans(events_df, [], "at"), [], 6)
    ) == [(start, start + 2 * max_gap, 4), (next_start, next_start, 1)]


@pytest.mark.parametrize("block_length", [4, 4096])
def test_chains_are_followed_across_blocks(spark, block_length):
    rng = Random(3)
    edges = {
        (key, start): start + rng.choice([1, 2, 3, 21])
        for key in range(12)
        for start in range(200)
        if rng.random() > key / 100
    }
    expected = []
    for key in range(12):
        position = 0
        while (key, position) in edges:
            expected.append((key, position))
            position = edges[key, position]
    edges_df = spark.createDataFrame(
        [(*source, end) for source, end in edges.items()],
        "key long, start long, end long",
    )
    assert collect_sorted_rows(follow_chains(edges_df, "key", block_length)) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(4)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [*itertools.pairwise(chain), *((2500, leaf) for leaf in range(2000, 3000))]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_connected_components_respects_max_files(spark):
    edges_df = (
        spark.range(40, numPartitions=8)
        .filter("id % 4 <> 3")
        .selectExpr("id", "id + 1 AS next")
    )
    components_df = connected_components(edges_df, max_files=1)
    assert collect_sorted_rows(components_df) == [
        (node, node - node % 4) for node in range(40) if node % 4
    ]
    assert len(components_df.inputFiles()) == 1


def test_connected_components_with_many_iterations_does_not_stall_planning(spark):
    edges_df = spark.range(100_000).selectExpr("id", "id + 1 AS next")
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("root").count()
    ) == [(0, 100_000)]


def test_frequent_itemsets_apply_min_support_per_group(spark):
    rng = Random(5)
    baskets = [
        (group, [item for item in "abcdefgh" if rng.random() < density])
        for group, density, size in [(1, 0.8, 120), (2, 0.5, 12), (3, 1.0, 2)]
        for _ in range(size)
    ]
    group_sizes = Counter(group for group, _ in baskets)
    itemset_counts = Counter(
        (group, itemset)
        for group, items in baskets
        for n in range(2, 9)
        for itemset in itertools.combinations(items, n)
    )
    expected = sorted(
        (g, list(s), n, n / group_sizes[g])
        for (g, s), n in itemset_counts.items()
        if n >= 3 and n * 4 >= group_sizes[g]
    )
    baskets_df = spark.createDataFrame(baskets, "shop long, items array<string>")
    assert (
        collect_sorted_rows(
            find_frequent_itemsets(
                baskets_df, "shop", "items", min_baskets=3, min_percent=25
            )
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
@pytest.mark.parametrize("keys", [[2, 2, 4, 9], [None, 4]])
def test_key_set_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, broadcast_bytes, keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    target_keys = [None, 1, 2, 2, 3, 4, 5]
    target_df, batch_df = (
        spark.createDataFrame([(key,) for key in ids], "id long")
        for ids in (target_keys, keys)
    )
    key_set = joins.KeySet(batch_df, ["id"])
    assert collect_sorted_rows(key_set.matching(target_df)) == [
        (key,) for key in target_keys if key in keys
    ]
    assert collect_sorted_rows(key_set.not_matching(target_df)) == [
        (key,) for key in target_keys if key not in keys
    ]
    unmatched_df = joins.join_on(
        batch_df, key_set.known_in(target_df), ["id"], "left_anti"
    )
    assert collect_sorted_rows(unmatched_df) == [
        (key,) for key in keys if key not in target_keys
    ]


@pytest.mark.parametrize(("max_keys", "hot_keys"), [(1, [None]), (10, [None, 1])])
def test_split_hot_keys_isolates_most_frequent_keys_without_losing_rows(
    spark, monkeypatch, max_keys, hot_keys
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_keys)
    keys = [None, None, None, None, 0, 1, 1, 1, 2, 2]
    regular_df, hot_df = joins.split_hot_keys(
        spark.createDataFrame([(key,) for key in keys], "id long"), ["id"]
    )
    assert collect_sorted_rows(hot_df) == [(key,) for key in keys if key in hot_keys]
    assert collect_sorted_rows(regular_df) == [
        (key,) for key in keys if key not in hot_keys
    ]


@pytest.mark.parametrize("n_rows", [0, 100, 100_000])
def test_split_hot_keys_by_share_is_independent_of_input_size(spark, n_rows):
    df = spark.range(n_rows).selectExpr("greatest(id % 10, 2) AS key")
    regular_df, hot_df = joins.split_hot_keys(df, ["key"], share=0.2)
    assert (
        collect_sorted_rows(hot_df) == [(2,)] * (n_rows * 3 // 10)
        and regular_df.count() == n_rows * 7 // 10
    )


def test_flatten_columns_expands_structs_and_listed_map_keys_but_not_arrays(spark):
    nested_df = spark.sql(
        "SELECT map('22', named_struct('answer', 'x')) AS data, named_struct('a.b', array(1)) AS s"
    )
    flat_df = flatten_columns(nested_df, {"data": ["22", "28"]})
    assert flat_df.first().asDict() == {
        "data.22.answer": "x",
        "data.28.answer": None,
        "s.a.b": [1],
    }


def test_missing_columns_are_filled_with_null(spark):
    union_df = union_batches(
        [spark.sql("SELECT 1 AS a"), spark.sql("SELECT 'x' AS b, 1 AS a")]
    )
    assert collect_sorted_rows(
        align_columns(union_df, struct(b=TEXT, c=LONG, a=TEXT))
    ) == [(None, None, "1"), ("x", None, "1")]
