"""Read tables stored as ``<name>.parquet`` under a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedloom.schemas import TABLE_SCHEMAS
from feedloom.sinks.table import ParquetTable, scan_parquet
from feedloom.workspace import resolve_hadoop_path, new_temp_path


def get_table_location(data_dir: str, name: str) -> str:
    """Return a table's location under the data directory."""
    return f"{data_dir}/{name}.parquet"


def ensure_landing_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Create a table's landing folder if it does not exist, and return its location."""
    location = get_table_location(data_dir, name)
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    return location


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> Sequence[str]:
    """Return the current Parquet paths of a plain Parquet table or a versioned load target."""
    table = ParquetTable(spark, get_table_location(data_dir, name), TABLE_SCHEMAS[name])
    return table.version().paths if table.is_versioned() else [table.location]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return scan_parquet(
        spark, get_table_paths(spark, data_dir, name), TABLE_SCHEMAS[name]
    )


def create_working_copy(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Create a copy of a table in shared storage that can be modified without affecting the original."""
    working_copy = ParquetTable(spark, new_temp_path(spark, name), TABLE_SCHEMAS[name])
    return working_copy.start_from(get_table_paths(spark, data_dir, name))
