"""Helpers for reading file streams and running checkpointed ``foreachBatch`` queries.

After a restart, Spark retries an unfinished micro-batch with the same batch ID. Handlers use that ID
as the table version when committing, which gives exactly-once semantics. No stream has a
watermark, because late-arriving rows must still be processed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nextpick.session import temporary_settings
from nextpick.settings import get_parallelism
from nextpick.sources.tables import SCHEMAS, read_input, table_path
from nextpick.sources.workspace import new_scratch_dir, short_lived_scratch

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamSpec:
    """A streaming DataFrame of new or updated rows, and the handler called with each micro-batch and its ID."""

    rows: DataFrame
    handle: Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession, input_dir: str, table_name: str, files_per_batch: int
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the schema of the given standard table."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def run_streams(output_dir: str, follow: bool, **specs: StreamSpec) -> None:
    """Process all unprocessed files; with ``follow``, keep running and wait for new ones."""
    active_queries = []
    try:
        for name, spec in specs.items():
            active_queries.append(
                _start_query(spec, f"{output_dir}/checkpoints/{name}", follow)
            )
        # Poll the queries in turn so that a failure in any of them is raised.
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _start_query(spec: StreamSpec, checkpoint_dir: str, follow: bool) -> StreamingQuery:
    """Start a query with one shuffle partition per core, as the count is fixed at first start and never coalesced."""
    spark = spec.rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(spark):
            spec.handle(batch_df, batch_id)

    writer = spec.rows.writeStream.outputMode("update").foreachBatch(process_batch)
    if not follow:
        writer = writer.trigger(availableNow=True)
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": get_parallelism(spark)}
    ):
        return writer.start(checkpointLocation=checkpoint_dir)


def replay(
    spark: SparkSession, data_dir: str, table_name: str, job: Callable[..., DataFrame]
) -> DataFrame:
    """Run a streaming job over a stored table in several micro-batches and return the job's final table.

    A table with enough files is streamed in place. Otherwise its rows are first copied, unchanged,
    into several files in a scratch directory.
    """
    input_dir = table_path(data_dir, table_name)
    df = read_input(spark, input_dir, table_name)
    if len(df.inputFiles()) < REPLAY_BATCHES:
        input_dir = new_scratch_dir(spark, "arrivals")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / REPLAY_BATCHES)
        ).parquet(input_dir)
    files_per_batch = math.ceil(
        len(read_input(spark, input_dir, table_name).inputFiles()) / REPLAY_BATCHES
    )
    return job(
        spark,
        input_dir,
        new_scratch_dir(spark, "stream"),
        files_per_batch=files_per_batch,
    )
