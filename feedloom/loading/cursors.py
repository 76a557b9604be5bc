"""Cursor expressions and filters for incremental loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import source_time
from feedloom.schemas import REPORT_SORT_KEYS, TIME


def last_line_time() -> Column:
    """Return an aggregate for the source time of the report's last row, which may not be the latest timestamp."""
    return source_time(F.max_by("date_submitted", F.struct(*REPORT_SORT_KEYS)))


def is_since(
    df: DataFrame,
    column: str,
    cursor: str | None,
    *,
    lookback_seconds: int = 0,
    inclusive: bool = True,
) -> Column:
    """Return a predicate for rows at or after the cursor minus the lookback, or all rows if the cursor is None.

    ``column`` holds timestamps or epoch seconds. The bound is inclusive by default because more responses can
    arrive within the same second.
    """
    if cursor is None:
        return F.lit(True)
    data_type = df.schema[column].dataType
    lookback = F.lit(lookback_seconds).cast(
        "interval second" if data_type == TIME else "bigint"
    )
    lower_bound = F.lit(cursor).cast(data_type) - lookback
    return F.col(column) >= lower_bound if inclusive else F.col(column) > lower_bound


def filter_since(
    df: DataFrame,
    column: str,
    cursor: str | None,
    *,
    lookback_seconds: int = 0,
    inclusive: bool = True,
) -> DataFrame:
    """Return the rows that satisfy ``is_since``."""
    return df.filter(
        is_since(
            df, column, cursor, lookback_seconds=lookback_seconds, inclusive=inclusive
        )
    )
