"""Tests for column expressions on boundary and out-of-range values."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feedloom.functions import text, times
from tests.compare import session_settings


@pytest.fixture(
    autouse=True,
    params=[("UTC", "true"), ("America/New_York", "false")],
    ids=["utc", "new_york"],
)
def any_session(request, spark):
    time_zone, ansi_enabled = request.param
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield


def evaluate(spark, column_fn, values, data_type="string"):
    """Map each input value to the column function's result, returning multiple columns as a tuple."""
    result_cols = column_fn(F.col("value").cast(data_type))
    df = spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))
    if isinstance(result_cols, tuple):
        return {
            row[0]: tuple(row[1:]) for row in df.select("value", *result_cols).collect()
        }
    return dict(df.select("value", result_cols).collect())


def test_as_integer_parses_only_64_bit_integer_strings(spark):
    expected = {"7": 7, " +007 ": 7, "-9223372036854775808": -(2**63)}
    expected |= dict.fromkeys(
        ["9223372036854775808", "1.0", "1e3", "\t7", "7\n", "٧", "", "-", "1 2", None]
    )
    assert evaluate(spark, text.as_integer, expected) == expected


def test_ticket_split_functions_differ_on_second_underscore(spark):
    common_cases = {
        "1_a": ("1", "a"),
        "1": ("1", None),
        "1_": ("1", ""),
        "_": ("", ""),
        "": ("", None),
        None: (None, None),
    }
    expected_once = {**common_cases, "1_a_b": ("1", "a_b")}
    expected_tokens = {**common_cases, "1_a_b": ("1", "a"), "1__b": ("1", "")}
    assert evaluate(spark, text.split_ticket_once, expected_once) == expected_once
    assert evaluate(spark, text.split_ticket_tokens, expected_tokens) == expected_tokens


def test_words_extracts_lowercase_letter_sequences(spark):
    expected = {"ЁЖ, ёж!No2x_y 😀": ["ёж", "ёж", "no", "x", "y"], "№1": [], None: None}
    assert evaluate(spark, text.words, expected) == expected


def test_enclosing_folders_returns_unnormalised_prefixes(spark):
    expected = {
        "a/b/c.zip": ["", "a/", "a/b/"],
        "c": [""],
        "/a//": ["", "/", "/a/", "/a//"],
    }
    assert evaluate(spark, text.enclosing_folders, expected) == expected


def test_source_time_requires_valid_timestamp_and_ignores_time_zone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    expected = dict.fromkeys(
        [
            "2024-03-10 02:30:00",
            "2024-03-10 02:30:00 EDT",
            "2024-03-10 02:30:00 GMT -5",
        ],
        dst_gap_time,
    )
    expected |= dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-03-10",
            "2024-03-10 02:30:00Z",
            "0000-01-01 00:00:00",
            "",
        ]
    )
    assert evaluate(spark, times.source_time, expected) == expected


def test_desk_time_offset_crosses_year_boundary(spark):
    assert evaluate(spark, times.desk_time, ["2024-12-31 16:00:00 EST"]).popitem()[
        1
    ] == datetime(2025, 1, 1)


def test_epoch_to_timestamp_returns_utc_or_null_if_out_of_range(spark):
    expected = {
        1_700_000_200: datetime(2023, 11, 14, 22, 16, 40),
        -62_135_596_800: datetime.min,
        253_402_300_799: datetime.max.replace(microsecond=0),
        **dict.fromkeys([-62_135_596_801, 253_402_300_800, 2**63 - 1]),
    }
    assert evaluate(spark, times.epoch_to_timestamp, expected, "bigint") == expected


def test_extracts_timestamp_parts_in_dst_gap(spark):
    def extract_parts(ts):
        return (
            times.format_cursor(ts, "+"),
            *times.split_date_time(ts),
            times.hour_of(ts),
            times.week_of(ts),
        )

    assert evaluate(
        spark, extract_parts, ["2024-03-10 02:30:59.9"], "timestamp_ntz"
    ).popitem()[1] == (
        "2024-03-10+02:30:59",
        date(2024, 3, 10),
        "02:30:59",
        datetime(2024, 3, 10, 2),
        date(2024, 3, 4),
    )


def test_format_cursor_returns_null_for_out_of_range_years(spark):
    expected = {
        "+10000-01-01 00:00:00": None,
        "0000-12-31 23:00:00": None,
        "0001-01-01": "0001-01-01 00:00:00",
    }
    assert evaluate(spark, times.format_cursor, expected, "timestamp_ntz") == expected


def test_load_date_defaults_to_current_date(spark):
    row = (
        spark.range(1)
        .select(
            times.load_date() == F.current_date(), times.load_date(date(2025, 1, 1))
        )
        .first()
    )
    assert tuple(row) == (True, date(2025, 1, 1))
