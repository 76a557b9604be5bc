"""Shared streaming utilities for reading a landing folder and applying each micro-batch to a table.

No stream uses a watermark, because feedback can arrive days late and must still be counted. Spark replays the
last batch after a failure, so every job either writes idempotently or skips batches that are already committed
to its table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.loading.mappings import Target
from feedloom.schemas import TABLE_SCHEMAS
from feedloom.sources.tables import ensure_landing_folder

MAX_BYTES_PER_BATCH = 64 << 30

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamJob:
    """A job that updates ``table`` by calling ``apply`` on each batch of ``updates``, checkpointing in ``folder``."""

    updates: DataFrame
    apply: Callable[[DataFrame, int], object]
    table: Target
    folder: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval`` such as ``"5 minutes"``, stop once caught up.

        State is never evicted, so it is stored in RocksDB instead of on the heap unless the session sets a provider.
        """
        conf = self.updates.sparkSession.conf
        conf.set(
            _STATE_STORE_PROVIDER_KEY,
            conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.updates.writeStream.outputMode("update")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    name: str,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in a table's landing folder as a stream, using the table's declared schema.

    Spark splits a backlog larger than ``max_bytes`` by file modification time, which may differ from arrival order.
    Jobs that depend on arrival order should pass None, so that each batch includes all available files.
    """
    location = ensure_landing_folder(spark, landing_dir, name)
    limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(recursiveFileLookup=True, **limit)
        .parquet(location)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    grouped = stream.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
