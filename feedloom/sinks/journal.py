"""A commit log of sequentially numbered JSON files. The latest entry holds the current state."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

from feedloom.workspace import resolve_hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits an entry first."""


class Journal:
    """An append-only log of durable state in which each entry is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def count(self) -> int:
        """Count the entries. Numbering is contiguous, so an exponential search avoids listing the directory."""
        fs, _ = resolve_hadoop_path(self._spark, self._folder)
        path_class = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

        def is_missing(entry_number: int) -> bool:
            return not fs.exists(path_class(self._entry(entry_number)))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def last(self) -> tuple[int, dict[str, Any]]:
        """Return the entry count and the latest payload, or ``(0, {})`` if the journal is empty."""
        n_entries = self.count()
        if n_entries == 0:
            return 0, {}
        fs, entry_path = resolve_hadoop_path(self._spark, self._entry(n_entries))
        with closing(fs.open(entry_path)) as stream:
            return n_entries, json.loads(bytes(stream.readAllBytes()))

    def add(self, payload: dict[str, Any], after: int | None = None) -> None:
        """Commit an entry. If ``after`` is given, fail if another writer has committed past that entry number."""
        fs, entry_path = resolve_hadoop_path(
            self._spark, self._entry((self.count() if after is None else after) + 1)
        )
        _, temp_path = resolve_hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(payload, indent=1).encode())
        if fs.exists(entry_path) or not fs.rename(temp_path, entry_path):
            raise ConcurrentWriteError(
                f"{self._folder} was changed by another writer; run the job again."
            )

    def _entry(self, entry_number: int) -> str:
        return f"{self._folder}/{entry_number:012d}.json"
