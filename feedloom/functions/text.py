"""Column expressions for parsing and splitting strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_integer(text: Column | str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, returning null on invalid input or overflow.

    Leading and trailing spaces are allowed. A plain cast would also accept tabs and, outside ANSI mode, decimals.
    """
    return F.regexp_extract(text, r"\A *([+-]?[0-9]+) *\z", 1).try_cast("bigint")


def split_ticket_once(ticket_variable: Column | str) -> tuple[Column, Column]:
    """Split into ticket and agent on the first underscore: ``1_a_b`` gives ``1`` and ``a_b``."""
    return F.substring_index(ticket_variable, "_", 1), F.get(
        F.split(ticket_variable, "_", 2), 1
    )


def split_ticket_tokens(ticket_variable: Column | str) -> tuple[Column, Column]:
    """Return the first two underscore-delimited tokens: ``1_a_b`` gives ``1`` and ``a``."""
    return F.substring_index(ticket_variable, "_", 1), F.get(
        F.split(ticket_variable, "_", 3), 1
    )


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into runs of Unicode letters, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def enclosing_folders(path: Column | str) -> Column:
    """Return all ancestor directories: ``a/b/c.zip`` gives the root (empty string), ``a/`` and ``a/b/``."""
    depths = F.sequence(F.lit(0), F.regexp_count(path, F.lit("/")))

    def get_ancestor(depth: Column) -> Column:
        prefix = F.call_function("substring_index", path, F.lit("/"), depth)
        return F.when(depth == 0, "").otherwise(F.concat(prefix, F.lit("/")))

    return F.transform(depths, get_ancestor)
