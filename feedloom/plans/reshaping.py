"""Queries that flatten nested feed records into tables and rebuild nested documents from them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.records import get_first_param, is_complete, get_ticket_variable
from feedloom.functions.text import split_ticket_once
from feedloom.functions.times import desk_time
from feedloom.operators.frames import (
    create_empty_df,
    flatten_columns,
    quoted,
    union_batches,
)
from feedloom.operators.picking import get_earliest_deliveries, get_latest_deliveries
from feedloom.operators.unnest import (
    explode_answers,
    explode_options,
    get_non_null_params,
    pivot_params,
)
from feedloom.schemas import KEYED_FEED, LONG, TEXT, struct
from feedloom.session import run_concurrently
from feedloom.sinks.exports import export_json_lines, export_parquet
from feedloom.sources.pages import decode_pages, explode_records, read_pages
from feedloom.sources.tables import read_table
from feedloom.workspace import checkpoint, new_temp_path

STAGED_KEYS = {
    "url_variables": ["ticket", "channel"],
    "survey_data": ["22", "28", "30", "31", "35"],
}
MAX_PIVOT_COLUMNS = 10_000

JOIN_FLAT_TABLES_SQL = """
    SELECT r.*, p.ownerid_value, p.ticket_value, a.question_id, a.question_name, a.answer_text, a.option_name
    FROM {responses} r
    LEFT JOIN {params} p ON p.answer_id = r.id
    LEFT JOIN (
        SELECT * FROM {questions} q LEFT JOIN {options} o USING (answer_id, question_id)
    ) a ON a.answer_id = r.id
"""


def keyed_records_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all landed keyed pages into a staging table with one column per nested path."""
    decoded = decode_pages(read_pages(spark, data_dir, KEYED_FEED), KEYED_FEED)
    records = explode_records(
        decoded, "fetch_id", "total AS total_count", "n_records AS page_records"
    )
    projected = records.select(
        "fetch_id", "pos", "total_count", "page_records", *KEYED_FEED.record.names
    )
    return flatten_columns(projected, STAGED_KEYS, separator="_")


def keyed_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode completed rating forms into one row per question, so new questions need no schema change."""
    ticket, agent = split_ticket_once(get_ticket_variable())
    forms = get_latest_deliveries(
        read_table(spark, data_dir, "keyed_responses"),
        "status",
        "survey_data",
        ticket.alias("ticket_id"),
        agent.alias("agent_name"),
        desk_time("date_submitted").alias("mscw_dttm"),
    )
    answers = forms.filter(is_complete()).selectExpr(
        "*", "explode(survey_data) AS (question, given)"
    )
    return answers.select(
        "id", "question", "given.answer", "ticket_id", "agent_name", "mscw_dttm"
    )


def response_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every delivered questionnaire into one row per question entry."""
    questions = explode_answers(
        read_table(spark, data_dir, "nested_responses"), "delivery_id"
    )
    return questions.withColumn("n_options", F.array_size("options")).drop("options")


def selected_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected option, with its response and question ids."""
    questions = explode_answers(
        read_table(spark, data_dir, "nested_responses"), "delivery_id"
    )
    selected = explode_options(questions, "delivery_id").filter("selected")
    return selected.select(
        "delivery_id",
        "question_pos",
        "option_pos",
        "answer_id",
        "question_id",
        "option_name",
    )


def params_pivot(
    spark: SparkSession,
    data_dir: str,
    wide_dir: str | None = None,
    max_columns: int = MAX_PIVOT_COLUMNS,
) -> DataFrame:
    """Write a wide table with one column per parameter name, and return its non-null values unpivoted.

    The names define the schema, so they must be collected to the driver. If there are more than ``max_columns``,
    ``ValueError`` is raised before anything is written, since Spark cannot plan arbitrarily wide tables.
    """
    params = get_non_null_params(read_table(spark, data_dir, "nested_responses"))
    names = [
        row.name
        for row in params.select("name")
        .distinct()
        .orderBy("name")
        .take(max_columns + 1)
    ]
    if len(names) > max_columns:
        raise ValueError(
            f"The parameters have more than {max_columns} names; first_param_value lists them as rows."
        )
    wide = export_parquet(
        pivot_params(params, names), wide_dir or new_temp_path(spark, "params-wide")
    )
    if not names:
        return create_empty_df(
            spark, struct(answer_id=LONG, column_name=TEXT, value=TEXT)
        )
    values = F.posexplode(F.array(*map(quoted, wide.columns[1:]))).alias(
        "place", "value"
    )
    unpivoted = wide.select("answer_id", values).filter("value IS NOT NULL")
    return unpivoted.select(
        "answer_id",
        F.get(F.lit(wide.columns[1:]), "place").alias("column_name"),
        "value",
    )


def split_responses(deliveries: DataFrame) -> dict[str, DataFrame]:
    """Normalize each response's earliest delivery into ``responses``, ``params``, ``questions`` and ``options``."""
    header_columns = ["survey_id", "start_date", "finish_date", "status"]
    owner = get_first_param("ownerid").alias("ownerid_value")
    ticket = get_first_param("ticket").alias("ticket_value")
    responses = checkpoint(
        get_earliest_deliveries(deliveries, *header_columns, owner, ticket, "answer")
    )
    questions = explode_answers(responses)
    return {
        "responses": responses.select("id", *header_columns),
        "params": responses.selectExpr(
            "id AS answer_id", "ownerid_value", "ticket_value"
        ),
        "questions": questions.drop("options"),
        "options": explode_options(questions)
        .filter("selected")
        .select("answer_id", "question_id", "option_name"),
    }


def materialize_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Write each table as Parquet to ``base_dir/<name>`` and return DataFrames that read the written files."""
    writes = [
        partial(export_parquet, table, f"{base_dir}/{name}")
        for name, table in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def answers_long_joined(
    spark: SparkSession,
    data_dir: str,
    statement: str = JOIN_FLAT_TABLES_SQL,
    tables_dir: str | None = None,
) -> DataFrame:
    """Materialize responses as four flat tables and run SQL over them, by default to rebuild the long table.

    ``statement`` references the tables as ``{responses}``, ``{params}``, ``{questions}`` and ``{options}``. Options
    are joined on question id, so a duplicate id within a response fans out: each of its entries gets the options
    of all of them.
    """
    tables = split_responses(read_table(spark, data_dir, "nested_responses"))
    return spark.sql(
        statement,
        **materialize_tables(
            spark, tables, tables_dir or new_temp_path(spark, "flat-tables")
        ),
    )


def feeds_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the deliveries of both feeds by column name."""
    keyed_ticket, _ = split_ticket_once(get_ticket_variable())
    columns_by_feed = {
        "keyed": [keyed_ticket.alias("ticket"), "date_submitted", "country", "city"],
        "nested": [
            get_first_param("ticket").alias("ticket"),
            "survey_id",
            "start_date",
            "finish_date",
        ],
    }
    return union_batches(
        read_table(spark, data_dir, f"{feed}_responses").select(
            F.lit(feed).alias("feed"),
            "delivery_id",
            "received_at",
            F.col("id").cast("string"),
            "status",
            *columns,
        )
        for feed, columns in columns_by_feed.items()
    )


def responses_renested(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the long table as one nested JSON document per response, and return a DataFrame that reads the export.

    Duplicate rows are aggregated before the shuffle, so a document is no larger than its questionnaire.
    """
    date_bounds = [
        F.min("start_date").alias("start_date"),
        F.max("finish_date").alias("finish_date"),
    ]
    question = F.expr(
        "if(question_id IS NULL, NULL, struct(question_id, answer_text, options))"
    )
    documents = (
        read_table(spark, data_dir, "answer_store")
        .groupBy("survey_id", "id", "question_id")
        .agg(
            *date_bounds,
            F.max("answer_text").alias("answer_text"),
            F.sort_array(F.collect_set("option_name")).alias("options"),
        )
        .groupBy("survey_id", "id")
        .agg(*date_bounds, F.sort_array(F.collect_list(question)).alias("questions"))
    )
    return export_json_lines(
        documents, export_dir or new_temp_path(spark, "responses-json")
    )


def question_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each survey's codebook: question text versions, numbered by first use, with their selected options."""
    version_groups = (
        read_table(spark, data_dir, "answer_store")
        .filter("question_id IS NOT NULL AND question_name IS NOT NULL")
        .groupBy("survey_id", "question_id", "question_name")
    )
    version_details = version_groups.agg(
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
        F.sort_array(F.collect_set("option_name")).alias("options"),
    )
    # Count in a separate aggregation to keep the option sets out of the much larger shuffle on response id.
    response_counts = version_groups.agg(F.count_distinct("id").alias("n_responses"))
    window = Window.partitionBy("survey_id", "question_id").orderBy(
        F.asc_nulls_last("first_start"), "question_name"
    )
    join_keys = ["survey_id", "question_id", "question_name"]
    return response_counts.join(version_details, join_keys).select(
        *join_keys,
        F.row_number().over(window).alias("version"),
        "n_responses",
        "first_start",
        "last_start",
        "options",
    )


QUERIES = (
    keyed_records_flatten,
    keyed_answers_long,
    response_questions,
    selected_options,
    params_pivot,
    answers_long_joined,
    feeds_union,
    responses_renested,
    question_catalog,
)
