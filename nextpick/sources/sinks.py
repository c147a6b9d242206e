"""Writers for job outputs. Each output has a named path under the output directory and is overwritten on rerun."""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from nextpick.session import parallel_map
from nextpick.sources.files import (
    exists,
    list_file_names,
    is_complete,
    mark_complete,
    qualify_path,
    write_json,
)
from nextpick.sources.tables import CSV_OPTIONS, schema_ddl, read_csv

log = logging.getLogger("nextpick")

_SMALL_ROW_GROUP_BYTES = 4 << 20


def write_table(
    rows: DataFrame, output_dir: str, name: str, has_long_rows: bool = False
) -> DataFrame:
    """Write Parquet and return the written table.

    Readers decode thousands of rows per batch, but a batch never spans row groups, so tables with
    potentially very large rows use small row groups to limit memory usage.
    """
    path = f"{output_dir}/{name}"
    options = {"parquet.block.size": _SMALL_ROW_GROUP_BYTES} if has_long_rows else {}
    rows.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_model_table(rows: DataFrame, model_dir: str, table: str) -> DataFrame:
    """Write a model table to the path expected by ``read_model_table``."""
    return write_table(rows, model_dir, f"{table}.parquet")


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write independent tables concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            parallel_map(
                spark, lambda name: write_table(tables[name], output_dir, name), tables
            ),
        )
    )


def write_by_status(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write valid rows to ``status=ok`` and quarantine the rest in other ``status`` partitions, in one pass.

    Raw text in a ``line`` column is kept for the quarantined rows only. Returns all written rows.
    """
    path = f"{output_dir}/{name}"
    if "line" in rows.columns:
        rows = rows.withColumn("line", when(col("status") != "ok", col("line")))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "status"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_csv(
    rows: DataFrame,
    output_dir: str,
    name: str,
    separator: str = ",",
    header: bool = True,
) -> DataFrame:
    """Write CSV, one file per task, and return the rows as read back from the files."""
    path = f"{output_dir}/{name}"
    rows.write.mode("overwrite").options(
        sep=separator, header=header, **CSV_OPTIONS
    ).csv(path)
    return read_csv(
        rows.sparkSession, path, schema_ddl(rows), separator, header, multi_line=True
    )


def write_lines(lines: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a single string column as text files and read them back as column ``line``."""
    path = f"{output_dir}/{name}"
    lines.write.mode("overwrite").text(path)
    return lines.sparkSession.read.text(path, lineSep="\n").toDF("line")


def write_date_partition(rows: DataFrame, table_dir: str, ds: int) -> None:
    """Overwrite partition ``ds`` of a table. Existing rows remain readable until the new ones are committed."""
    spark = rows.sparkSession
    partition_dir = f"{table_dir}/ds={ds}"
    files_before = list_file_names(spark, partition_dir)
    writer = (
        rows.withColumn("ds", lit(ds))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy("ds").parquet(table_dir, compression="zstd")
    if list_file_names(spark, partition_dir) == files_before:
        # No files changed, so the input was empty and dynamic overwrite was a no-op. Write an empty partition.
        write_table(rows.limit(0), table_dir, f"ds={ds}")
    mark_complete(spark, partition_dir)


def register_date_partition(
    spark: SparkSession, table_name: str, table_dir: str, schema: str, ds: int
) -> None:
    """Register a written partition in the catalog, creating an external table at ``table_dir`` if needed."""
    location = qualify_path(spark, table_dir).replace("'", "''")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema}, ds int) "
        f"USING parquet PARTITIONED BY (ds) LOCATION '{location}'",
        {"name": table_name},
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS PARTITION (ds = {ds:d})",
        {"name": table_name},
    )
    spark.catalog.refreshTable(table_name)


def has_date_partition(spark: SparkSession, table_dir: str, ds: int) -> bool:
    return is_complete(spark, f"{table_dir}/ds={ds}")


def read_date_partitions(
    spark: SparkSession, table_dir: str, schema: str, dates: Sequence[int]
) -> DataFrame:
    return (
        spark.read.schema(f"{schema}, ds int")
        .parquet(table_dir)
        .filter(col("ds").isin(*dates))
    )


def new_run_dir(spark: SparkSession, output_dir: str) -> str:
    """Return an unused directory path named by UTC timestamp (yyyyMMddHHmmss), so earlier runs are preserved."""
    timestamp = datetime.now(UTC)
    while exists(spark, run_dir := f"{output_dir}/{timestamp:%Y%m%d%H%M%S}"):
        timestamp += timedelta(seconds=1)
    return run_dir


def find_latest_run(spark: SparkSession, model_dir: str) -> str:
    """Return ``model_dir`` if it contains a completed training run, otherwise its latest completed run directory."""
    run_names = sorted(
        filter(str.isdigit, list_file_names(spark, model_dir)), reverse=True
    )
    for run_dir in (model_dir, *(f"{model_dir}/{name}" for name in run_names)):
        if exists(spark, f"{run_dir}/model") and exists(
            spark, f"{run_dir}/report.json"
        ):
            return run_dir
    raise FileNotFoundError(f"No trained model in {model_dir}")


def write_report(spark: SparkSession, output_dir: str, **metrics: Any) -> None:
    """Log job metrics and write them to ``report.json`` in the output directory."""
    log.info("%s: %s", output_dir, json.dumps(metrics))
    write_json(spark, f"{output_dir}/report.json", metrics)


def show_top_rows(
    rows: DataFrame, order_by: Sequence[Column | str], count: int
) -> None:
    """Print the first ``count`` rows sorted by ``order_by``. A count of 0 prints nothing and runs no Spark job."""
    if count > 0:
        rows.orderBy(*order_by).limit(count).show(count, truncate=False)
