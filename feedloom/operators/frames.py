"""DataFrame utilities for schema alignment, partitioning, unions and flattening."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StructType


def quoted(name: str) -> str:
    """Quote a column name for Spark SQL so that it can contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    existing_cols = {name.lower() for name in df.columns}
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name.lower() in existing_cols else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets Catalyst prune the joins and unions that use it."""
    return align_columns(spark.range(1).filter("false"), schema)


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialised DataFrame by ``key`` if it has at most half as many partitions as there are cores.

    Spark sizes partitions by compressed bytes, which underestimates expensive work such as JSON parsing.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if df.rdd.getNumPartitions() * 2 <= n_cores else df
    )


def with_partition_group(df: DataFrame, n_groups: int = 256) -> DataFrame:
    """Add a ``lane`` column derived from the partition ID, for two-stage aggregation of partition summaries."""
    return df.withColumn("lane", F.spark_partition_id() % n_groups)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def flatten_columns(
    df: DataFrame,
    map_keys: Mapping[str, Sequence[str]] | None = None,
    separator: str = ".",
) -> DataFrame:
    """Flatten nested fields into top-level columns, named by joining each path with ``separator``.

    Maps are expanded using the keys listed for their path in ``map_keys``. Arrays and other maps are unchanged.
    """
    keys_by_path = map_keys or {}

    def flatten_field(
        value: Column, path: str, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            children = [(field.name, field.dataType) for field in data_type]
        elif isinstance(data_type, MapType) and path in keys_by_path:
            children = [(key, data_type.valueType) for key in keys_by_path[path]]
        else:
            yield value.alias(path)
            return
        for name, child_type in children:
            yield from flatten_field(
                value[name], f"{path}{separator}{name}", child_type
            )

    columns = [
        flatten_field(F.col(quoted(field.name)), field.name, field.dataType)
        for field in df.schema
    ]
    return df.select(*[leaf for column in columns for leaf in column])
