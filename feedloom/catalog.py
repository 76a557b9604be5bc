"""Discover the package's queries and look them up by name."""

from __future__ import annotations

import importlib
import inspect
import json
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from feedloom import models, plans, streaming

_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    float: float,
    bool: json.loads,
    date: date.fromisoformat,
}


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions listed in each query module's ``QUERIES``, keyed by name."""
    queries = {}
    for package in (plans, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for query in getattr(importlib.import_module(module.name), "QUERIES", ()):
                queries[query.__name__] = query
    return queries


def get_query_description(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def parse_query_params(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments using the query's type hints."""
    type_hints = typing.get_type_hints(query)
    params = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        param_type = (typing.get_args(type_hints.get(name)) or [type_hints.get(name)])[
            0
        ]
        if name == "data_dir" or param_type not in _PARSERS_BY_TYPE:
            raise ValueError(f"{query.__name__} has no setting {name!r}.")
        is_list = typing.get_origin(type_hints[name]) is Sequence
        params[name] = (
            [_PARSERS_BY_TYPE[param_type](part) for part in raw_value.split(",")]
            if is_list
            else _PARSERS_BY_TYPE[param_type](raw_value)
        )
    return params
