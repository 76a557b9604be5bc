"""The fast and fallback JSON parsers match a Python reference on synthetic pages with one mutation each."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from feedloom.functions import documents
from feedloom.functions.records import get_answer, get_selected_option_names
from feedloom.plans.feeds import payload_schema_drift
from feedloom.schemas import FEEDS, KEYED_FEED, LONG, NESTED_FEED, Feed, struct
from feedloom.sources.pages import decode_pages, explode_records
from feedloom.sources.tables import read_table
from tests.builders import (
    entry,
    make_form,
    make_keyed_page,
    make_questionnaire,
    write_tables,
)
from tests.compare import collect_sorted_rows

RECORDS = {
    KEYED_FEED.name: make_form(
        1, country="Serbia", answers={"30": 'a "url_variables":[] in text'}
    ),
    NESTED_FEED.name: make_questionnaire(
        1,
        5,
        entry(1, "text", A=True, B="true"),
        entry(2, C=1),
        params=[("ticket", "T1")],
    ),
}
FUZZ_VALUES = [
    None,
    True,
    False,
    0,
    -7,
    1.5,
    2**63,
    "",
    "12",
    "true",
    "[x",
    "{x",
    "NaN",
    [],
    [1],
    [{}],
    {},
    {"id": 3},
]


def generate_mutations(value: object) -> Iterator[object]:
    """Yield variants of a JSON value, replacing one node at a time with each fuzz value."""
    yield from FUZZ_VALUES
    if isinstance(value, dict):
        for key, member in value.items():
            yield from (
                {**value, key: mutated} for mutated in generate_mutations(member)
            )
    elif isinstance(value, list):
        for n, element in enumerate(value):
            yield from (
                [*value[:n], mutated, *value[n + 1 :]]
                for mutated in generate_mutations(element)
            )


def coerce_to_type(value: object, data_type: DataType) -> object:
    """Coerce a value to a Spark data type, treating a missing struct as one with all-null fields."""
    match data_type:
        case StructType():
            members = value if isinstance(value, dict) else {}
            return {
                field.name: coerce_to_type(members.get(field.name), field.dataType)
                for field in data_type
            }
        case ArrayType():
            return (
                [coerce_to_type(element, data_type.elementType) for element in value]
                if isinstance(value, list)
                else None
            )
        case MapType():
            return (
                {key: coerce_to_type(value[key], data_type.valueType) for key in value}
                if isinstance(value, dict)
                else None
            )
        case LongType():
            return value if type(value) is int and abs(value) < 2**63 else None
        case StringType():
            return str(value) if type(value) in (str, int, float) else None
    return value


@pytest.mark.parametrize(
    "separators", [(",", ":"), (" , ", " : ")], ids=["compact", "spaced"]
)
@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_malformed_value_does_not_affect_other_fields(spark, feed: Feed, separators):
    payloads = list(
        generate_mutations(
            {feed.total_field: 2, feed.list_field: [RECORDS[feed.name]] * 2}
        )
    )
    pages_df = spark.createDataFrame(
        [(json.dumps(payload, separators=separators),) for payload in payloads],
        "body string",
    )
    payload_col = F.struct(
        F.col("total").alias(feed.total_field), F.col("records").alias(feed.list_field)
    )
    decoded_rows = (
        decode_pages(pages_df, feed)
        .select("body", F.to_json(payload_col, {"ignoreNullFields": "false"}))
        .collect()
    )
    envelope_schema = struct(
        **{feed.total_field: LONG, feed.list_field: ArrayType(feed.record)}
    )
    assert len(decoded_rows) == len(payloads)
    for body, actual_json in decoded_rows:
        assert coerce_to_type(
            json.loads(actual_json), envelope_schema
        ) == coerce_to_type(json.loads(body), envelope_schema), body


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_typical_pages_do_not_need_fallback_parser(
    spark, data_root, monkeypatch, feed: Feed
):
    pages_df = read_table(spark, str(data_root / "sf0.01"), feed.pages_table)
    n_records = decode_pages(pages_df, feed).agg(F.sum("n_records")).first()[0]
    monkeypatch.setattr(documents, "_carefully", lambda _schema: "NULL")
    assert (
        decode_pages(pages_df, feed).agg(F.sum("n_records")).first()[0]
        >= 0.95 * n_records
    )


def decode_on_both_paths(spark, feed: Feed, records: list[str]):
    """Decode each record twice: paired with an empty record, and with one that forces the fallback parser."""
    bodies = [
        (index, f'{{"{feed.list_field}":[{record},{sibling}]}}')
        for index, record in enumerate(records)
        for sibling in ("{}", '{"status":"[x"}')
    ]
    decoded_df = decode_pages(
        spark.createDataFrame(bodies, "number int, body string"), feed
    )
    return explode_records(decoded_df, "number").filter("pos = 0")


def test_record_decodes_identically_on_fast_and_fallback_paths(spark):
    numbers = [
        "7.0",
        "1.50",
        "-0.0",
        "1e3",
        "2.5E-400",
        "1e999",
        "7",
        "123456789012345678901234567890",
    ]
    answers = {f'"22":{{"answer":{number}}}': number for number in numbers}
    answers |= {
        '"22":{"answer":"first"},"22":{"answer":"last"}': "last",
        r'"22":{"answer":"\" 1.50,"}': '" 1.50,',
    }
    records_df = decode_on_both_paths(
        spark, KEYED_FEED, [f'{{"survey_data":{{{members}}}}}' for members in answers]
    )
    assert collect_sorted_rows(records_df.select("number", get_answer("22"))) == sorted(
        2 * list(enumerate(answers.values()))
    )


def test_only_exact_literals_mark_option_as_selected(spark):
    literals = {
        "true": 1,
        "1": 1,
        "1.0": 1,
        "1.00": 0,
        "1e0": 0,
        "0.1E1": 0,
        '"1"': 0,
        "[1.0]": 0,
        "1.5": 0,
    }
    record = json.dumps(make_questionnaire(1, 0, entry(1, A="literal")))
    records_df = decode_on_both_paths(
        spark,
        NESTED_FEED,
        [record.replace('"literal"', literal) for literal in literals],
    )
    selected_counts_df = records_df.select(
        "number", F.size(get_selected_option_names(F.col("answer")[0]))
    )
    assert collect_sorted_rows(selected_counts_df) == sorted(
        2 * list(enumerate(literals.values()))
    )


def test_rejects_spoofed_end_marker_and_malformed_json(spark):
    markers = ["1", '"1"', '"d41d8cd98f00b204e9800998ecf8427e"']
    bodies = [
        (f'{{"data":[{{"id":"9"}}]}},{{"_end_of_body":{marker}}}]}} junk',)
        for marker in markers
    ]
    bodies += [('{"data":[],1.5:2}',), ('{"data":[01.5]}',)]
    decoded_df = decode_pages(spark.createDataFrame(bodies, "body string"), KEYED_FEED)
    assert collect_sorted_rows(decoded_df, "fault") == [("not_json",)] * len(bodies)


def test_schema_drift_detects_fields_at_any_depth(spark, tmp_path):
    nested_record = json.loads('{"a":[' * 12 + "null,1.5" + "]}" * 12)
    drift_df = payload_schema_drift(
        spark,
        write_tables(
            tmp_path,
            keyed_pages=[
                make_keyed_page(1, [nested_record, nested_record, [nested_record], 7])
            ],
        ),
    )
    leaf_path = ".".join(["a[]"] * 12)
    assert collect_sorted_rows(drift_df, "path", "json_type", "n_values")[-2:] == [
        (leaf_path, "null", 2),
        (leaf_path, "number", 2),
    ]
    assert drift_df.count() == 25
