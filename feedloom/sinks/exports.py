"""Export DataFrames to CSV, JSON Lines and Parquet. Exports never overwrite an existing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# RFC 4180 quoting. The line separator is explicit because auto-detection would normalize line breaks inside fields.
_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark pads part numbers to five digits, so beyond this limit file names would no longer sort in row order.
_MAX_FILES = 100_000


def write_ordered_csv(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str], folder: str
) -> None:
    """Write headerless CSV files that are globally sorted by ``order_by`` when read in file name order.

    Nulls and empty strings both become empty fields. Every field is quoted so that readers cannot mistake
    leading characters for a byte order mark or a comment marker.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    file_limit = [_MAX_FILES] if n_partitions > _MAX_FILES else []
    sorted_df = df.repartitionByRange(*file_limit, *order_by).sortWithinPartitions(
        *order_by
    )
    sorted_df.select(*columns).write.options(
        **_CSV_OPTIONS, quoteAll=True, emptyValue="", maxRecordsPerFile=0
    ).csv(folder)


def read_ordered_csv(
    spark: SparkSession, folder: str, schema: StructType, any_line_end: bool = False
) -> DataFrame:
    """Read ordered CSV files, adding a 1-based ``line_number`` across all files.

    Multiline CSV files are not splittable, so monotonically increasing IDs preserve the row order within a file.
    ``any_line_end`` auto-detects line endings, but also normalizes line breaks inside fields.
    """
    options = {
        name: value
        for name, value in _CSV_OPTIONS.items()
        if not (any_line_end and name == "lineSep")
    }
    lines_df = (
        spark.read.schema(schema)
        .options(**options, multiLine=True, mode="FAILFAST")
        .csv(folder)
    )
    lines_df = lines_df.selectExpr(
        "*", "_metadata.file_name AS _file", "monotonically_increasing_id() AS _read"
    )
    offset_window = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    counts_df = lines_df.groupBy("_file").count()
    offsets_df = counts_df.select(
        "_file", F.zeroifnull(F.sum("count").over(offset_window)).alias("_offset")
    )
    numbered_df = lines_df.withColumn(
        "_line", F.row_number().over(Window.partitionBy("_file").orderBy("_read"))
    )
    return numbered_df.join(offsets_df, "_file").selectExpr(
        "_offset + _line AS line_number", *schema.names
    )


def export_json_lines(df: DataFrame, folder: str) -> DataFrame:
    """Write JSON Lines with explicit null fields and return the data read back from the output."""
    df.write.json(folder, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(folder, mode="FAILFAST")


def export_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write plain Parquet files and return the data read back from the output."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
