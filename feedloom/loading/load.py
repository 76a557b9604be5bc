"""Incremental load logic shared by all three targets."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import format_cursor
from feedloom.loading.cursors import filter_since, is_since
from feedloom.loading.mappings import RecordMapping, Target
from feedloom.operators.checks import reject_reason
from feedloom.operators.joins import KeySet
from feedloom.operators.picking import first_per_key, last_per_key
from feedloom.schemas import INT, LONG, TEXT, struct
from feedloom.session import in_background
from feedloom.sinks.journal import Journal
from feedloom.sinks.table import ParquetTable
from feedloom.sources.pages import decode_pages, explode_records
from feedloom.workspace import checkpoint, staged

REJECTS_SCHEMA = struct(arrival_id=LONG, pos=INT, reason=TEXT, record=TEXT)
QUARANTINE_SCHEMA = struct(
    feed=TEXT, fetch_id=LONG, pull_id=LONG, status_code=INT, reason=TEXT, body=TEXT
)

_APPLIED_SCHEMA = struct(id=LONG, arrival_id=LONG)
_ARRIVAL_KEY = ("arrival_id", "pos")
_UNREADABLE_PAGE_SQL = "if(fault IS NULL, NULL, struct(fetch_id, pull_id, status_code, fault AS reason, body))"


class RejectedRecordsError(ValueError):
    """Raised when records fail validation during a strict load."""


@dataclass(frozen=True)
class Load:
    """Incrementally loads a feed's landed pages or individual deliveries into ``target``.

    ``folder`` stores rejected records, quarantined pages and the starting cursor of any unfinished run.
    The load window starts ``lookback_seconds`` before the target's cursor. It is unbounded if the lookback is
    ``None`` or the target is missing or empty. A ``strict`` load publishes nothing if any record is rejected.
    """

    mapping: RecordMapping
    target: Target
    folder: str
    lookback_seconds: int | None = 0
    strict: bool = False

    @property
    def rejects(self) -> ParquetTable:
        """Table of records that failed validation, stored as JSON with their fetch or delivery ID."""
        return ParquetTable(self.target.spark, f"{self.folder}/rejects", REJECTS_SCHEMA)

    @property
    def quarantine(self) -> ParquetTable:
        """Table of unreadable pages with their raw bodies."""
        return ParquetTable(
            self.target.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA
        )

    def cursor(self) -> str | None:
        """Return the last run's starting cursor if it did not finish, otherwise the target's current cursor."""
        _, last_run = self._runs.last()
        return (
            last_run["cursor"]
            if last_run.get("open")
            else self.mapping.cursor(self.target)
        )

    def feed_time(self) -> str | None:
        """Return the next run's start time formatted for a feed request, or None to request the full history."""
        if self.lookback_seconds is None:
            return None
        start = self.mapping.feed_time(F.lit(self.cursor())) - F.lit(
            self.lookback_seconds
        ).cast("interval second")
        return self.target.spark.range(1).select(format_cursor(start)).first()[0]

    def append_new(self, source_df: DataFrame) -> DataFrame:
        """Append the first occurrence of each response not already in the target, and return the appended rows."""
        with self._run(source_df) as records:
            return self.mapping.append(self._unseen(records), self.target)

    def append_all(self, source_df: DataFrame) -> DataFrame:
        """Append without deduplicating within the batch or against the target, and return the appended rows."""
        with self._run(source_df) as records:
            return self.mapping.append(records, self.target)

    def append_in_slices(
        self, source_df: DataFrame, n_slices: int
    ) -> Iterator[DataFrame]:
        """Like ``append_new``, but publish and yield a large backlog in time slices, newest first.

        The first slice advances the target's cursor past all the others. If the run is then interrupted or
        abandoned, its journal entry stays open, so the next run in any mode still loads the remaining records.
        """
        time_col = self.mapping.time_column
        with (
            self._run(source_df) as records,
            staged(self.target.spark, self._unseen(records)) as new_records,
        ):
            quantiles = F.percentile_approx(
                time_col, [i / n_slices for i in range(n_slices)]
            ).cast("array<string>")
            lower_bounds = (new_records.agg(quantiles).first()[0] or [])[1:]
            remaining = new_records
            for lower_bound in reversed(lower_bounds):
                is_newer = F.col(time_col) >= F.lit(lower_bound).cast(
                    new_records.schema[time_col].dataType
                )
                yield self.mapping.append(remaining.filter(is_newer), self.target)
                remaining = new_records.filter(~is_newer.eqNullSafe(True))
            yield self.mapping.append(remaining, self.target)

    def merge(self, source_df: DataFrame) -> DataFrame:
        """Upsert the latest version of each response, replacing all its rows, and return the upserted IDs.

        A merge advances the cursor, which can leave a response's latest version outside the load window and an
        older one inside. Windowed merges therefore track the ``arrival_id`` applied to each response and skip
        older versions.
        """
        if not isinstance(self.target, ParquetTable):
            raise TypeError("Only a Parquet target can be merged into.")
        with self._run(source_df) as records:
            applied = ParquetTable(
                self.target.spark,
                f"{self.folder}/applied",
                _APPLIED_SCHEMA,
                compacted_by="id",
            )
            latest = last_per_key(records, ["id"], _ARRIVAL_KEY)
            has_window = self.lookback_seconds is not None
            if has_window and not applied.is_empty():
                history = KeySet(records, ["id"]).matching(applied.read())
                last_applied = history.groupBy("id").agg(
                    F.max("arrival_id").alias("applied_id")
                )
                latest = latest.join(last_applied, "id", "left").filter(
                    "(arrival_id < applied_id) IS NOT TRUE"
                )
            changes = checkpoint(latest)
            self.target.merge(self.mapping.rows(changes), KeySet(changes, ["id"]))
            if has_window:
                applied.append(changes)
        return changes.select("id")

    @property
    def _runs(self) -> Journal:
        return Journal(self.target.spark, f"{self.folder}/runs")

    @contextmanager
    def _run(self, source_df: DataFrame) -> Iterator[DataFrame]:
        """Decode and validate the input once, store rejects and unreadable pages, and yield the valid records.

        The cursor is journaled before the target is modified, and the entry is closed only if the run completes.
        """
        spark = self.target.spark
        cursor = self._record_cursor()
        with (
            staged(spark, self._judge(source_df, cursor)) as checked_df,
            in_background(spark, partial(self._quarantine_pages, checked_df)),
            in_background(
                spark, partial(self._reject_records, checked_df)
            ) as rejects_future,
        ):
            if self.strict:
                rejects_future.result()
            yield checked_df.filter("reason IS NULL").drop(
                "unreadable_page", "record", "reason"
            )
        if self.lookback_seconds is not None:
            self._runs.add({"cursor": cursor, "open": False})

    def _record_cursor(self) -> str | None:
        if self.lookback_seconds is None:
            return None
        cursor = self.cursor()
        self._runs.add({"cursor": cursor, "open": True})
        return cursor

    def _judge(self, source_df: DataFrame, cursor: str | None) -> DataFrame:
        """Return one mapped row per eligible record in the load window, plus invalid rows with a ``reason``.

        If the input already has the time column, the filter is pushed down to the scan so older rows are not read.
        """
        feed = self.mapping.feed
        is_eligible = self.mapping.wanted()
        time_col = self.mapping.time_column
        lookback = self.lookback_seconds or 0
        if time_col in source_df.columns:
            source_df = filter_since(
                source_df, time_col, cursor, lookback_seconds=lookback
            )
        if "body" in source_df.columns:
            lineage_exprs = [
                "fetch_id AS arrival_id",
                f"{_UNREADABLE_PAGE_SQL} AS unreadable_page",
            ]
            records = explode_records(
                decode_pages(source_df, feed), *lineage_exprs, keep_empty=True
            )
            records = records.filter(
                F.isnotnull("unreadable_page") | (F.isnotnull("pos") & is_eligible)
            )
        else:
            lineage_exprs = ["delivery_id AS arrival_id", "INT(NULL) AS pos"]
            records = source_df.filter(is_eligible).selectExpr(
                *lineage_exprs, *feed.record.names
            )
        passthrough_cols = [
            name for name in records.columns if name not in feed.record.names
        ]
        mapped = self.mapping.apply(
            records, *passthrough_cols, F.struct(*feed.record.names).alias("record")
        )
        # The generator blocks predicate pushdown, which would evaluate every check a second time.
        return (
            mapped.withColumn(
                "reason", F.explode(F.array(reject_reason(self.mapping.checks())))
            )
            .filter(
                F.isnotnull("reason")
                | is_since(mapped, time_col, cursor, lookback_seconds=lookback)
            )
            .withColumn("record", F.expr("if(reason IS NULL, NULL, to_json(record))"))
        )

    def _quarantine_pages(self, checked_df: DataFrame) -> None:
        if "unreadable_page" in checked_df.columns:
            pages = checked_df.select("unreadable_page.*").filter("reason IS NOT NULL")
            self.quarantine.append_missing(
                pages.withColumn("feed", F.lit(self.mapping.feed.name)), ["fetch_id"]
            )

    def _reject_records(self, checked_df: DataFrame) -> None:
        rejected = checked_df.filter("reason IS NOT NULL")
        if "unreadable_page" in checked_df.columns:
            rejected = rejected.filter("pos IS NOT NULL")
        self.rejects.append_missing(rejected, _ARRIVAL_KEY)
        if self.strict and (n_rejected := rejected.count()):
            raise RejectedRecordsError(
                f"{n_rejected} records do not fit; see {self.rejects.location}."
            )

    def _unseen(self, records: DataFrame) -> DataFrame:
        """Return the first occurrence of each response not already in the target.

        The deduplication and the anti join share one shuffle on ``id``.
        """
        deduplicated = first_per_key(records, ["id"], _ARRIVAL_KEY)
        if self.target.is_empty():
            return deduplicated
        return deduplicated.join(
            KeySet(records, ["id"]).known_in(self.target.read()), "id", "left_anti"
        )
