"""Read raw text feeds as DataFrames with ``line_id`` and ``line`` columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from nextpick.operators.joins import lookup_join
from nextpick.operators.ordering import with_prefix_sums
from nextpick.sources.tables import read_input, table_path
from nextpick.sources.workspace import materialize


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read one feed from the standard ``file_lines`` table."""
    return read_lines(spark, table_path(data_dir, "file_lines"), feed)


def read_lines(
    spark: SparkSession, path: str, feed: str, input_format: str = "parquet"
) -> DataFrame:
    """Read one feed from a ``parquet`` table of lines, or all lines from plain ``text`` files."""
    if input_format == "parquet":
        return (
            read_input(spark, path, "file_lines")
            .filter(col("feed") == feed)
            .drop("feed")
        )
    if input_format == "text":
        return _read_numbered_lines(spark, path)
    raise ValueError(f"input_format must be 'parquet' or 'text', got {input_format!r}")


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines, numbered from 1 by file path and position. Only per-split counts are shuffled."""
    split_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path).select(
        "value",
        *(f"_metadata.{name}" for name in split_keys),
        monotonically_increasing_id().alias("read_no"),
    )
    split_stats = materialize(
        lines.groupBy(split_keys).agg(
            count("*").alias("n_lines"), F.min("read_no").alias("first")
        ),
        "splits",
    )
    offsets = with_prefix_sums(
        split_stats, [], split_keys, {"lines_before": col("n_lines")}
    )
    return lookup_join(lines, offsets, split_keys).selectExpr(
        "lines_before + read_no - first + 1 AS line_id", "value AS line"
    )
