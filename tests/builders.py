"""Build small tables for tests. All names, text and addresses are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedloom.schemas import TABLE_SCHEMAS

BAD, GOOD = "Плохо", "Хорошо"
NOON = datetime(2024, 10, 1, 12)


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write every table as Parquet and return the directory path. Unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_form(
    response_id: object,
    submitted_at: str | None = "2024-10-01 12:00:00 EST",
    rating: str | None = BAD,
    **fields,
) -> dict:
    """Build a keyed record. ``ticket`` populates ``url_variables`` and ``answers`` populates ``survey_data``."""
    answers = {
        **({"22": rating} if rating is not None else {}),
        **fields.pop("answers", {}),
    }
    ticket = fields.pop("ticket", "100_kim")
    return {
        "id": str(response_id),
        "status": "Complete",
        "date_submitted": submitted_at,
        "url_variables": {} if ticket is None else {"ticket": {"value": ticket}},
        "survey_data": {
            question: {"answer": answer} for question, answer in answers.items()
        },
        **fields,
    }


def entry(
    question: int | None, text: str | None = None, name: str = "Why", **options: object
) -> dict:
    """Build a question entry. Extra keyword arguments map option names to their values."""
    option_records = [
        {"option_name": option, "answer_value": value}
        for option, value in options.items()
    ]
    answer = {"answer_text": text, "options": option_records or None}
    return {
        "question_id": question,
        "question_name": name,
        "question_answer": {"answer": answer},
    }


def make_questionnaire(
    response_id: int | None,
    start: int | None,
    *entries: dict,
    params: Sequence = (),
    **fields,
) -> dict:
    """Build a nested record."""
    return {
        "id": response_id,
        "survey_id": 9,
        "start_date": start,
        "finish_date": None if start is None else start + 60,
        "status": "done",
        "additional_params": [{"name": name, "value": value} for name, value in params],
        "answer": list(entries),
        **fields,
    }


def make_deliveries(*records: dict, first_id: int = 1) -> list[dict]:
    return [
        {"delivery_id": n, "received_at": NOON, **record}
        for n, record in enumerate(records, first_id)
    ]


def make_keyed_page(
    fetch_id: int, records: Sequence | str | None, total: int | None = None, **columns
) -> dict:
    """Build a ``keyed_pages`` row. If ``records`` is a string or None, it is used as the raw body."""
    if isinstance(records, list | tuple):
        records = json.dumps(
            {"total_count": len(records) if total is None else total, "data": records}
        )
    return {
        "fetch_id": fetch_id,
        "pull_id": 1,
        "page": 1,
        "fetched_at": NOON,
        "body": records,
        **columns,
    }


def make_nested_page(
    fetch_id: int, records: Sequence | str | None, total: int | None = None, **columns
) -> dict:
    """Build a ``nested_pages`` row. If ``records`` is a string or None, it is used as the raw body."""
    if isinstance(records, list | tuple):
        records = json.dumps(
            {
                "answer_count": len(records) if total is None else total,
                "answers": records,
            }
        )
    request = {"pull_id": 1, "survey_id": 9, "page_offset": 0}
    return {
        "fetch_id": fetch_id,
        **request,
        "fetched_at": NOON,
        "body": records,
        **columns,
    }


def link(lookup_id: int, path: str, href: str | None) -> dict:
    return {
        "lookup_id": lookup_id,
        "path": path,
        "replied_at": NOON,
        "body": json.dumps({"href": href}),
    }


def download(
    download_id: int, href: str, content: bytes | None, status: int | None = 200
) -> dict:
    return {
        "download_id": download_id,
        "href": href,
        "replied_at": NOON,
        "status_code": status,
        "content": content,
    }
