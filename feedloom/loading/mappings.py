"""Mappings from feed records to target table rows.

A mapping first projects each record to a single row for validation, time filtering and deduplication. Only the
records selected for loading are exploded, so a response is always loaded or rejected as a whole.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.records import (
    BAD_RATING,
    COMMENT_QUESTION,
    RATING_QUESTION,
    REASON_QUESTION,
    SOLVED_QUESTION,
    get_answer,
    get_entry_text,
    get_first_param,
    is_complete,
    get_selected_option_names,
    get_ticket_variable,
)
from feedloom.functions.text import as_integer, split_ticket_once, split_ticket_tokens
from feedloom.functions.times import (
    DESK_SHIFT_HOURS,
    desk_time,
    epoch_to_timestamp,
    load_date,
    shift_hours,
    source_time,
)
from feedloom.loading.cursors import filter_since, last_line_time
from feedloom.operators.checks import Check, split_rejects, build_length_checks
from feedloom.schemas import (
    ANSWER_STORE,
    KEYED_FEED,
    NESTED_FEED,
    RATING_STORE,
    REPORT_SCHEMA,
    REPORT_LOG,
    Feed,
    TableSpec,
)
from feedloom.sinks.database import DatabaseTable
from feedloom.sinks.table import ParquetTable

Target = ParquetTable | DatabaseTable


class RecordMapping(ABC):
    """Base class for the target-specific logic of a load."""

    feed: ClassVar[Feed]
    layout: ClassVar[TableSpec]
    time_column: ClassVar[str]

    def wanted(self) -> Column:
        """Return a predicate that selects the records eligible for the target."""
        return F.lit(True)

    @abstractmethod
    def columns(self) -> list[Column | str]:
        """Return the columns to project from each record, including ``id`` and the time column."""

    @abstractmethod
    def checks(self) -> list[Check]:
        """Return the validation checks that a mapped row must pass to be loaded."""

    @abstractmethod
    def feed_time(self, cursor: Column) -> Column:
        """Convert a cursor string to a timestamp in the feed's time zone."""

    def rows(self, mapped: DataFrame) -> DataFrame:
        """Convert mapped records to output rows."""
        return mapped.select(*self.layout.schema.names)

    def cursor(self, target: Target) -> str | None:
        """Return the time column value from which to resume loading ``target``, if any."""
        return target.greatest(self.time_column)

    def append(self, mapped: DataFrame, target: Target) -> DataFrame:
        """Append mapped records, which include ``arrival_id`` and ``pos``, and return the appended rows."""
        return target.append(self.rows(mapped))

    def transform(self, records: DataFrame, since: str | None = None) -> DataFrame:
        """Return output rows for valid, eligible records at or after ``since``. Requires no target or shuffle."""
        valid_df, _ = split_rejects(
            self.apply(records.filter(self.wanted())), self.checks()
        )
        return self.rows(filter_since(valid_df, self.time_column, since))

    def apply(self, records: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Project each record to its mapped columns, alongside ``passthrough_cols``.

        The projection is wrapped in a generator because Catalyst would otherwise push the checks below it and
        recompute every validated column for each check.
        """
        return records.select(
            *passthrough_cols, F.inline(F.array(F.struct(*self.columns())))
        )


@dataclass(frozen=True)
class RatingMapping(RecordMapping):
    """Maps each completed rating form to a typed row with its ticket, agent and help desk local time."""

    question: str = RATING_QUESTION
    shift_hours: int = DESK_SHIFT_HOURS

    feed = KEYED_FEED
    layout = RATING_STORE
    time_column = "mscw_dttm"

    def wanted(self) -> Column:
        return is_complete()

    def columns(self) -> list[Column | str]:
        ticket, agent = split_ticket_once(get_ticket_variable())
        return [
            as_integer("id").alias("id"),
            "status",
            "country",
            "city",
            get_answer(self.question).alias("survey"),
            ticket.alias("ticket_id"),
            agent.alias("agent_name"),
            desk_time("date_submitted", self.shift_hours).alias("mscw_dttm"),
        ]

    def checks(self) -> list[Check]:
        return [
            Check("id", "not_integer", "id IS NULL"),
            Check("mscw_dttm", "bad_time", "mscw_dttm IS NULL"),
            *build_length_checks(self.layout.widths),
        ]

    def feed_time(self, cursor: Column) -> Column:
        return shift_hours(cursor.cast("timestamp_ntz"), -self.shift_hours)


@dataclass(frozen=True)
class AnswerMapping(RecordMapping):
    """Maps each response to one row per question entry and selected option, with its owner and ticket.

    An entry with no selected options still produces one row, as does a response with no entries. Entries and
    options are nested in the record, so two generators flatten them without a join.
    """

    owner_param: str = "ownerid"
    ticket_param: str = "ticket"

    feed = NESTED_FEED
    layout = ANSWER_STORE
    time_column = "start_date"

    def columns(self) -> list[Column | str]:
        def project_entry(entry: Column) -> Column:
            return F.struct(
                entry["question_id"].alias("question_id"),
                entry["question_name"].alias("question_name"),
                get_entry_text(entry).alias("answer_text"),
                get_selected_option_names(entry).alias("options"),
            )

        owner = get_first_param(self.owner_param)
        return [
            "id",
            "survey_id",
            "start_date",
            "finish_date",
            "status",
            owner.isNotNull().alias("has_owner"),
            as_integer(owner).alias("ownerid_value"),
            get_first_param(self.ticket_param).alias("ticket_value"),
            F.transform("answer", project_entry).alias("entries"),
        ]

    def checks(self) -> list[Check]:
        return [
            Check("id", "missing", "id IS NULL"),
            Check(
                "ownerid_value", "not_integer", "has_owner AND ownerid_value IS NULL"
            ),
            *build_length_checks(
                self.layout.widths,
                question_name="entries.question_name",
                answer_text="entries.answer_text",
                option_name="flatten(array_compact(entries.options))",
            ),
        ]

    def feed_time(self, cursor: Column) -> Column:
        return epoch_to_timestamp(cursor.cast("bigint"))

    def rows(self, mapped: DataFrame) -> DataFrame:
        entries = mapped.selectExpr("*", "inline_outer(entries)")
        return super().rows(
            entries.selectExpr("*", "explode_outer(options) AS option_name")
        )


@dataclass(frozen=True)
class ReportMapping(RecordMapping):
    """Maps each completed form with a bad rating to a row of the cumulative report.

    A cursor-based load needs a valid timestamp, so it rejects forms without one. Streaming loads do not need
    the timestamp and disable ``needs_time``.
    """

    run_date: date | None = None
    needs_time: bool = True
    rating: str = BAD_RATING
    rating_question: str = RATING_QUESTION
    reason_question: str = REASON_QUESTION
    solved_question: str = SOLVED_QUESTION
    comment_question: str = COMMENT_QUESTION

    feed = KEYED_FEED
    layout = REPORT_LOG
    time_column = "submitted_at"

    def wanted(self) -> Column:
        return is_complete() & (get_answer(self.rating_question) == self.rating)

    def columns(self) -> list[Column | str]:
        ticket, agent = split_ticket_tokens(get_ticket_variable())
        return [
            "id",
            "date_submitted",
            "country",
            ticket.alias("ticket_number"),
            agent.alias("agent"),
            get_answer(self.rating_question).alias("q22"),
            get_answer(self.reason_question).alias("q28"),
            get_answer(self.solved_question).alias("q31"),
            get_answer(self.comment_question).alias("q30"),
            load_date(self.run_date).alias("load_date"),
            source_time("date_submitted").alias("submitted_at"),
        ]

    def checks(self) -> list[Check]:
        time_checks = (
            [Check("date_submitted", "bad_time", "submitted_at IS NULL")]
            if self.needs_time
            else []
        )
        return [Check("id", "missing", "id IS NULL"), *time_checks]

    def feed_time(self, cursor: Column) -> Column:
        return cursor.cast("timestamp_ntz")

    def rows(self, mapped: DataFrame) -> DataFrame:
        return mapped.select(*REPORT_SCHEMA.names)

    def cursor(self, target: Target) -> str | None:
        return target.read().agg(last_line_time().cast("string")).first()[0]

    def append(self, mapped: DataFrame, target: Target) -> DataFrame:
        """Append one batch. ``page`` and ``pos`` record the arrival order, so no sort is needed."""
        batch_id = int(target.greatest("batch_id") or 0) + 1
        sort_keys = {
            "batch_id": F.lit(batch_id),
            "page": F.col("arrival_id"),
            "pos": F.zeroifnull("pos"),
        }
        return self.rows(target.append(mapped.withColumns(sort_keys)))
