"""Validate rows against target column types and length limits. Invalid rows are rejected, never truncated."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A validation rule for a target column. ``failed`` and ``length`` are SQL expressions."""

    column_name: str
    problem: str
    failed: str
    length: str = "CAST(NULL AS INT)"


def build_length_checks(
    max_lengths: Mapping[str, int], **array_exprs: str
) -> list[Check]:
    """Build a length check per string column. ``array_exprs`` gives the SQL array for columns not yet exploded."""
    checks = []
    for name, max_length in max_lengths.items():
        length_sql = f"length({name})"
        if name in array_exprs:
            length_sql = (
                f"array_max(transform({array_exprs[name]}, value -> length(value)))"
            )
        checks.append(
            Check(name, "too_long", f"{length_sql} > {max_length}", length_sql)
        )
    return checks


def reject_reason(checks: Sequence[Check]) -> Column:
    """Return a string column listing every failed check, or null for valid rows."""
    reasons_sql = ", ".join(
        f"if({check.failed}, '{check.column_name}: {check.problem}', NULL)"
        for check in checks
    )
    return F.expr(f"nullif(concat_ws('; ', {reasons_sql}), '')")


def split_rejects(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows, adding a ``reason`` to the latter."""
    checked = df.withColumn("reason", reject_reason(checks))
    return checked.filter("reason IS NULL").drop("reason"), checked.filter(
        "reason IS NOT NULL"
    )


def list_violations(
    df: DataFrame, checks: Sequence[Check], *keep_cols: str
) -> DataFrame:
    """Return one row per failed check, with ``keep_cols``, ``column_name``, ``problem`` and ``max_length``."""
    violations_sql = ", ".join(
        f"if({check.failed}, named_struct('column_name', '{check.column_name}', "
        f"'problem', '{check.problem}', 'max_length', {check.length}), NULL)"
        for check in checks
    )
    return df.selectExpr(*keep_cols, f"inline(array_compact(array({violations_sql})))")
