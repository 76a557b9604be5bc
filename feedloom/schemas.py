"""Declared shapes of the two feeds, the landed tables and the load targets.

Nothing is inferred from data, so an empty or sparse batch has the same columns as a full one.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
BYTES = BinaryType()


def struct(*leading: StructType, **fields: DataType) -> StructType:
    """The fields of the ``leading`` structs, followed by the named ones."""
    named = [StructField(name, kind) for name, kind in fields.items()]
    return StructType([member for part in leading for member in part] + named)


@dataclass(frozen=True)
class Feed:
    """Where a service's replies are landed and how a page of them is wrapped."""

    name: str
    pages_table: str
    responses_table: str
    request_column: str
    total_field: str
    list_field: str
    record: StructType


@dataclass(frozen=True)
class TableSpec:
    """A target's columns, the characters that its bounded texts may hold, and the time that groups its files."""

    name: str
    schema: StructType
    widths: Mapping[str, int] = field(default_factory=dict)
    by_day: str | None = None


_KEYED_RECORD_SCHEMA = struct(
    id=TEXT,
    status=TEXT,
    date_submitted=TEXT,
    country=TEXT,
    city=TEXT,
    url_variables=MapType(TEXT, struct(value=TEXT)),
    survey_data=MapType(TEXT, struct(answer=TEXT)),
)


def _build_nested_record_schema(answer_value: DataType) -> StructType:
    options = ArrayType(struct(option_name=TEXT, answer_value=answer_value))
    question_answer = struct(answer=struct(answer_text=TEXT, options=options))
    return struct(
        id=LONG,
        survey_id=LONG,
        start_date=LONG,
        finish_date=LONG,
        status=TEXT,
        additional_params=ArrayType(struct(name=TEXT, value=TEXT)),
        answer=ArrayType(
            struct(
                question_id=LONG, question_name=TEXT, question_answer=question_answer
            )
        ),
    )


KEYED_FEED = Feed(
    name="keyed",
    pages_table="keyed_pages",
    responses_table="keyed_responses",
    request_column="page",
    total_field="total_count",
    list_field="data",
    record=_KEYED_RECORD_SCHEMA,
)
NESTED_FEED = Feed(
    name="nested",
    pages_table="nested_pages",
    responses_table="nested_responses",
    request_column="page_offset",
    total_field="answer_count",
    list_field="answers",
    record=_build_nested_record_schema(answer_value=VariantType()),
)
FEEDS = (KEYED_FEED, NESTED_FEED)

# Column names, order and widths of the three targets, which their readers depend on.
RATING_STORE = TableSpec(
    "rating_store",
    struct(
        id=LONG,
        status=TEXT,
        country=TEXT,
        city=TEXT,
        survey=TEXT,
        ticket_id=TEXT,
        agent_name=TEXT,
        mscw_dttm=TIME,
    ),
    {
        "status": 100,
        "country": 100,
        "city": 100,
        "survey": 100,
        "ticket_id": 100,
        "agent_name": 100,
    },
    by_day="mscw_dttm",
)
ANSWER_STORE = TableSpec(
    "answer_store",
    struct(
        id=LONG,
        survey_id=LONG,
        start_date=LONG,
        finish_date=LONG,
        status=TEXT,
        ownerid_value=LONG,
        ticket_value=TEXT,
        question_id=LONG,
        question_name=TEXT,
        answer_text=TEXT,
        option_name=TEXT,
    ),
    {
        "status": 10,
        "ticket_value": 100,
        "question_name": 1000,
        "answer_text": 2000,
        "option_name": 1000,
    },
)
REPORT_SCHEMA = struct(
    id=TEXT,
    date_submitted=TEXT,
    country=TEXT,
    ticket_number=TEXT,
    agent=TEXT,
    q22=TEXT,
    q28=TEXT,
    q31=TEXT,
    q30=TEXT,
    load_date=DATE,
)
REPORT_LOG = TableSpec(
    "report_log", struct(REPORT_SCHEMA, batch_id=LONG, page=LONG, pos=INT)
)
REPORT_SORT_KEYS = ("batch_id", "page", "pos")

FILE_STORE = TableSpec("file_store", struct(path=TEXT, download_id=LONG, content=BYTES))

_DELIVERY_SCHEMA = struct(delivery_id=LONG, received_at=TIME)
_REPLY_SCHEMA = struct(fetched_at=TIME, status_code=INT, body=TEXT)

TABLE_SCHEMAS: Mapping[str, StructType] = {
    "keyed_pages": struct(
        struct(fetch_id=LONG, pull_id=LONG, page=LONG), _REPLY_SCHEMA
    ),
    "nested_pages": struct(
        struct(fetch_id=LONG, pull_id=LONG, survey_id=LONG, page_offset=LONG),
        _REPLY_SCHEMA,
    ),
    "keyed_responses": struct(_DELIVERY_SCHEMA, _KEYED_RECORD_SCHEMA),
    "nested_responses": struct(
        _DELIVERY_SCHEMA, _build_nested_record_schema(answer_value=TEXT)
    ),
    "file_manifest": struct(path=TEXT, requested_at=TIME),
    "link_replies": struct(
        lookup_id=LONG, path=TEXT, replied_at=TIME, status_code=INT, body=TEXT
    ),
    "download_replies": struct(
        download_id=LONG, href=TEXT, replied_at=TIME, status_code=INT, content=BYTES
    ),
    **{
        layout.name: layout.schema
        for layout in (RATING_STORE, ANSWER_STORE, REPORT_LOG)
    },
}
