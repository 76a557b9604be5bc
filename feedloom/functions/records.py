"""Column expressions for extracting fields from keyed and nested feed records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.documents import to_json_text

# Rating form constants: the completed status, the question ids, and the answer value for a "bad" rating.
COMPLETE = "Complete"
RATING_QUESTION = "22"
REASON_QUESTION = "28"
COMMENT_QUESTION = "30"
SOLVED_QUESTION = "31"
BAD_RATING = "Плохо"

# JSON literals that mark an option as selected in the nested feed.
SELECTED_LITERALS = ("true", "1", "1.0")


def is_complete(status: str = COMPLETE) -> Column:
    """Check whether a keyed record has the completed status."""
    return F.col("status") == status


def is_bad(rating: Column | str) -> Column:
    """Check whether a rating equals ``BAD_RATING`` exactly; null if the rating is null."""
    return (F.col(rating) if isinstance(rating, str) else rating) == BAD_RATING


def get_answer(question_id: str) -> Column:
    """Return a keyed record's answer to the given question, or null if absent."""
    return F.try_element_at("survey_data", F.lit(question_id))["answer"]


def get_ticket_variable() -> Column:
    """Return the ``<ticket>_<agent>`` URL variable from a keyed record's form link."""
    return F.expr("url_variables['ticket'].value")


def get_first_param(name: str) -> Column:
    """Return the first non-null value of a nested record's parameter, matching the name case-insensitively."""
    matching_params = F.filter(
        "additional_params",
        lambda param: (F.lower(param["name"]) == name.lower())
        & param["value"].isNotNull(),
    )
    return F.get(matching_params, 0)["value"]


def get_entry_text(entry: Column) -> Column:
    """Return the free-text answer from a nested record's question entry."""
    return entry["question_answer"]["answer"]["answer_text"]


def get_entry_options(entry: Column) -> Column:
    """Return a question entry's answer options."""
    return entry["question_answer"]["answer"]["options"]


def is_selected(option: Column) -> Column:
    """Check whether an option's value is in ``SELECTED_LITERALS``. Quoted literals and other numbers do not match."""
    return to_json_text(option["answer_value"]).isin(*SELECTED_LITERALS)


def get_selected_option_names(entry: Column) -> Column:
    """Return the names of a question entry's selected options in order, or null if it has no options array."""
    return F.filter(get_entry_options(entry), is_selected)["option_name"]
