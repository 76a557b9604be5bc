"""Replay stored tables through a stream, to backfill a new stream's table or to test restart recovery."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import run_concurrently
from feedloom.sources.tables import read_table, get_table_location
from feedloom.streaming.job import MAX_BYTES_PER_BATCH, StreamJob, read_landing_stream
from feedloom.workspace import (
    glob_paths,
    resolve_hadoop_path,
    new_temp_path,
    get_size_bytes,
)

# The path of a prepared file and its destination in the landing folder.
_FileMove = tuple[str, str]


class Replay:
    """Replays the unmodified rows of stored tables into a landing folder in arrival order, one batch at a time.

    Rows are range-partitioned into files by arrival order. A batch is a size-limited run of consecutive files, and
    the next is moved in only after the stream has processed it. This preserves arrival order regardless of the
    source file layout or the batch boundaries. One boundary always falls at the approximate median.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.folder = new_temp_path(spark, "replay")
        self._spark = spark
        self._data_dir = data_dir
        self._landing_dir = f"{self.folder}/landing"
        self._batches: dict[str, list[list[_FileMove]]] = {}

    def stream(self, name: str) -> DataFrame:
        """Return a stream that ``run`` will feed from a table whose first column defines the arrival order."""
        df = read_table(self._spark, self._data_dir, name)
        order_col = F.col(df.columns[0])
        median = df.agg(F.percentile_approx(order_col, 0.5, 100)).first()[0]
        splits = {
            "earlier": df.filter(order_col <= median),
            "later": df.filter(order_col > median),
        }
        prepared = run_concurrently(
            self._spark,
            *[partial(self._prepare, name, *split) for split in splits.items()],
        )
        self._batches[name] = [
            batch for files in prepared for batch in self._in_batches(name, files)
        ]
        return read_landing_stream(self._spark, self._landing_dir, name, max_bytes=None)

    def run(self, job: StreamJob) -> DataFrame:
        """Run the job on each batch, restarting from its checkpoint every time, and return its table's rows."""
        for batches in zip_longest(*self._batches.values(), fillvalue=()):
            for move in chain(*batches):
                self._land(*move)
            job.catch_up()
        return job.table.read()

    def _prepare(self, name: str, split_name: str, df: DataFrame) -> list[str]:
        folder = f"{self.folder}/prepared/{name}/{split_name}"
        df.repartitionByRange(df.columns[0]).write.parquet(folder)
        files = glob_paths(self._spark, f"{folder}/part-*")
        return sorted(
            files,
            key=lambda file: (
                int(file.rpartition("/part-")[2].partition("-")[0]),
                len(file),
                file,
            ),
        )

    def _in_batches(self, name: str, files: Sequence[str]) -> Iterator[list[_FileMove]]:
        batch, batch_bytes = [], 0
        for file in files:
            file_bytes = get_size_bytes(self._spark, file)
            if batch and batch_bytes + file_bytes > MAX_BYTES_PER_BATCH:
                yield batch
                batch, batch_bytes = [], 0
            batch.append(
                (
                    file,
                    f"{get_table_location(self._landing_dir, name)}/{file.rpartition('/')[2]}",
                )
            )
            batch_bytes += file_bytes
        yield batch

    def _land(self, source: str, destination: str) -> None:
        file_system, source_path = resolve_hadoop_path(self._spark, source)
        if not file_system.rename(
            source_path, resolve_hadoop_path(self._spark, destination)[1]
        ):
            raise OSError(f"Could not land {source}.")
