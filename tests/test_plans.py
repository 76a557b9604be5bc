"""Tests for the physical plan properties that let the jobs scale to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom import workspace
from feedloom.loading.mappings import AnswerMapping, RatingMapping, ReportMapping
from feedloom.operators import ordered
from feedloom.operators.frames import create_empty_df
from feedloom.operators.joins import KeySet, join_on
from feedloom.plans import ratings
from feedloom.plans.choices import option_shares, owner_option_shares
from feedloom.plans.loads import create_load_on_copy
from feedloom.plans.maintenance import answer_store_repair
from feedloom.plans.ratings import worst_agents
from feedloom.schemas import LONG, struct
from feedloom.sinks.table import ParquetTable
from feedloom.sources.pages import decode_pages, explode_records
from feedloom.sources.tables import read_table
from tests.builders import write_tables
from tests.compare import session_settings


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.001")


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    truncation_limits = {
        "spark.sql.debug.maxToStringFields": "1000",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(df.sparkSession, truncation_limits):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def capture_checkpoint_plans(module, monkeypatch) -> list[str]:
    """Patch ``module.checkpoint`` and return a list that collects the executed plan of each subsequent call."""
    plans = []

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_executed_plan(df))
        return workspace.checkpoint(df)

    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return plans


def skewed_df(spark) -> DataFrame:
    """Create a DataFrame in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )


@pytest.mark.parametrize(
    "mapping",
    [RatingMapping(), AnswerMapping(), ReportMapping()],
    ids=lambda m: m.layout.name,
)
def test_page_transform_parses_json_once_without_shuffle_or_python_udfs(
    spark, sample, mapping
):
    pages_df = read_table(spark, sample, mapping.feed.pages_table)
    plan = get_executed_plan(
        mapping.transform(explode_records(decode_pages(pages_df, mapping.feed)))
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_small_batch_join_does_not_shuffle_target(spark, sample):
    key_set = KeySet(spark.range(5, 9), ["id"])
    plan = get_executed_plan(
        key_set.matching(read_table(spark, sample, "rating_store").select("id"))
    )
    assert "hashpartitioning" not in plan and "ReadSchema: struct<id:bigint>" in plan
    assert "GreaterThanOrEqual(id,5), LessThanOrEqual(id,8)" in plan


def test_load_lower_bound_is_pushed_down_to_source_scan(spark, sample):
    load = create_load_on_copy(spark, sample, AnswerMapping(), lookback_seconds=100)
    classified_df = load._judge(
        read_table(spark, sample, "nested_responses"), "1730000100"
    )
    assert "GreaterThanOrEqual(start_date,1730000000)" in get_executed_plan(
        classified_df
    )


def test_join_is_eliminated_for_missing_table(spark):
    assert "Join" not in get_executed_plan(
        KeySet(spark.range(5), ["id"]).matching(create_empty_df(spark, struct(id=LONG)))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_with_own_aggregate_splits_skewed_partition(spark, how):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = skewed_df(spark)
    with session_settings(spark, skew_conf):
        joined_df = join_on(df, df.groupBy("key").count(), ["key"], how)
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.expr("sum(id * count)"))
        )


def test_ordered_scan_distributes_hot_key_across_blocks(spark):
    block_sizes_df = (
        ordered._assign_blocks(skewed_df(spark), ["key"], ["id"])
        .groupBy("key", "_block", "_may_span")
        .count()
    )
    max_block_size, n_summaries = block_sizes_df.selectExpr(
        "max(count)", "count_if(_may_span)"
    ).first()
    assert (
        max_block_size < 60_000 / 8
        and n_summaries <= 2 * ordered.get_num_boundaries(spark)
    )


def test_block_boundaries_are_not_parsed_per_row(spark):
    assert "from_json" not in get_executed_plan(
        ordered.add_row_number(skewed_df(spark), ["key"], ["id"], "place")
    )


def test_repair_shuffles_once_by_id_regardless_of_revision_count(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(ParquetTable, "replace", lambda _table, df: df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(answer_store_repair(spark, sample))
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange hashpartitioning\(id#\d+L, \d+\)", plan
    )


def test_streaks_shuffle_text_columns_only_for_bad_ratings(spark, sample, monkeypatch):
    plans = capture_checkpoint_plans(ratings, monkeypatch)
    ratings.bad_rating_streaks(spark, sample)
    (shuffle,) = re.findall("Exchange .*", plans[0])
    assert not re.search(r"[( ](status|country|city|ticket_id|survey)#", shuffle)


def test_streaks_sort_ratings_into_blocks_once(spark, sample, monkeypatch):
    plans = capture_checkpoint_plans(ratings, monkeypatch)
    ratings.bad_rating_streaks(spark, sample)
    assert len(re.findall(r"Sort \[agent_name.*mscw_dttm", plans[1])) == 1


def test_owner_option_shares_use_one_shuffle_and_two_sorts_without_hot_keys(
    spark, tmp_path
):
    rows = [
        {
            "id": 1,
            "survey_id": 1,
            "question_id": n,
            "ownerid_value": 1,
            "option_name": "A",
        }
        for n in range(500)
    ]
    plan = get_executed_plan(
        owner_option_shares(spark, write_tables(tmp_path, answer_store=rows))
    )
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 2


def test_top_n_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        get_executed_plan(worst_agents(spark, sample)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_executed_plan(option_shares(spark, sample))
    assert "PushedFilters: [IsNotNull(question_id), IsNotNull(option_name)]" in plan
    assert (
        "ReadSchema: struct<id:bigint,survey_id:bigint,question_id:bigint,option_name:string>"
        in plan
    )


def test_staging_writes_to_shared_directory_and_cleans_up(spark):
    with workspace.staged(spark, spark.range(3)) as staged_df:
        files = staged_df.inputFiles()
    assert files and all(
        workspace.get_shared_root(spark).removeprefix("file:") in file for file in files
    )
    file_system, path = workspace.resolve_hadoop_path(spark, files[0])
    assert not file_system.exists(path)


def test_shared_root_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(spark)
