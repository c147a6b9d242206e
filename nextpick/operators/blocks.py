"""Distribute a table to tasks that stream rows: broadcast it if small, otherwise read it in blocks."""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, repeat
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import ArrayType, DataType, StructType

from nextpick.operators.batches import group_batches_by_bytes
from nextpick.settings import Limit, get_parallelism
from nextpick.sources.files import open_in_task
from nextpick.sources.tables import create_local_df
from nextpick.sources.workspace import materialize

BlockTask = Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]]
MergeFn = Callable[[pa.Table, pa.Table], pa.Table]

_RESULT_BYTES_PER_ROW = 4096
_LOOKUP_TASKS_PER_CORE = 3
_READS_PER_BLOCK = 64


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data across all cores, as Spark would otherwise coalesce it."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def repartition_for_fitting(
    df: DataFrame, n_rows: int, min_rows_per_task: int
) -> DataFrame:
    """Repartition the input of an iterative Spark ML fit, capping the task count to limit scheduling overhead.

    The shuffle is skipped if there are already enough rows and input files to use every core.
    """
    n_cores = get_parallelism(df.sparkSession)
    n_tasks = min(n_cores, n_rows // min_rows_per_task + 1)
    return df if n_tasks == n_cores <= len(df.inputFiles()) else df.repartition(n_tasks)


def group_by_partition_id(df: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by an int column with values from 0 to ``n_groups`` - 1, using one partition per group.

    Above ``Limit.GROUP_TASKS``, groups are spread evenly over the tasks, each of which still holds one at a time.
    """
    return df.repartitionById(
        min(n_groups, Limit.GROUP_TASKS.of(df.sparkSession)), key
    ).groupBy(key)


def collect_if_small(
    df: DataFrame, row_bytes: int, limit: Limit = Limit.BROADCAST_BYTES
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds the size limit."""
    max_rows = _max_rows_within_limit(limit, df, row_bytes)
    collected = df.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def collect_model_part(df: DataFrame, row_bytes: int, description: str) -> pa.Table:
    """Collect a model component that is needed in full, such as a network's layers. Raise if it is too large."""
    collected = collect_if_small(df, row_bytes, Limit.MODEL_BYTES)
    if collected is None:
        raise ValueError(
            f"Too many {description} for one model; check the input or raise {Limit.MODEL_BYTES.key}"
        )
    return collected


def map_with_table(
    df: DataFrame,
    lookup_df: DataFrame,
    row_bytes: int,
    task: BlockTask,
    schema: str,
    fold: MergeFn | None = None,
) -> DataFrame:
    """Run ``task(batches, table)`` so that each row of ``df`` is paired with each row of ``lookup_df`` once.

    ``df`` is never shuffled. ``lookup_df`` is broadcast if it is within the broadcast limit. Otherwise
    it is written in blocks, partitioned by its first column, and each task reads the blocks in sequence
    for every chunk of its input. ``fold`` merges the results for the same rows from two blocks. A large
    ``lookup_df`` is evaluated more than once, so it should be materialized.
    """
    spark = df.sparkSession
    collected = collect_if_small(lookup_df, row_bytes)
    if collected is not None:
        if collected.num_rows == 0:
            return create_local_df(spark, [], schema)
        broadcast_table = spark.sparkContext.broadcast(collected)
        return df.mapInArrow(
            lambda batches: task(batches, broadcast_table.value), schema
        )

    n_blocks = math.ceil(
        lookup_df.count()
        / _max_rows_within_limit(Limit.BLOCK_BYTES, lookup_df, row_bytes)
    )
    block_paths = [
        unquote(uri)
        for uri in materialize(
            lookup_df.repartition(n_blocks, lookup_df.columns[0]), "blocks"
        ).inputFiles()
    ]
    chunk_bytes = Limit.BLOCK_BYTES.of(spark)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in group_batches_by_bytes(
            batches, chunk_bytes, _RESULT_BYTES_PER_ROW
        ):
            # Use map() because a loop variable would keep the previous block in memory while the next is read.
            results = map(
                task,
                map(iter, repeat(chunk)),
                filter(len, map(_read_block, block_paths)),
            )
            if fold:
                yield from reduce(
                    fold, map(pa.Table.from_batches, results)
                ).to_batches()
            else:
                yield from chain.from_iterable(results)

    return df.mapInArrow(process_partition, schema)


def make_table_reader(df: DataFrame) -> Callable[[], Iterator[pa.RecordBatch]]:
    """Materialize ``df`` and return a function that any task can call to stream its record batches."""
    locations = [unquote(uri) for uri in materialize(df, "lookup").inputFiles()]

    def read_batches() -> Iterator[pa.RecordBatch]:
        for file_system, path in map(open_in_task, locations):
            with pq.ParquetFile(
                path, filesystem=file_system, pre_buffer=False, buffer_size=1 << 20
            ) as file:
                yield from file.iter_batches(use_threads=False)

    return read_batches


def coalesce_for_lookup(df: DataFrame) -> DataFrame:
    """Coalesce partitions to amortize the cost of reading a lookup table at the start of each task."""
    return df.coalesce(
        _LOOKUP_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )


def map_shards(
    df: DataFrame, lookup_df: DataFrame, n_shards: int, task: BlockTask, schema: str
) -> DataFrame:
    """Run ``task(batches, entries)`` once per value of column ``shard``, from 0 to ``n_shards`` - 1.

    Unlike a cogroup, each shard runs in its own task, and only its ``lookup_df`` entries are held in
    memory while the rows of ``df`` are streamed. A shard without entries produces no output.
    """

    sides = {"entry": lookup_df.drop("shard"), "row": df.drop("shard")}

    def wrap_for_union(side_df: DataFrame, side_name: str) -> DataFrame:
        structs = {
            name: (
                struct(*payload_df.columns)
                if name == side_name
                else _placeholder_value(payload_df.schema)
            )
            for name, payload_df in sides.items()
        }
        return side_df.select(
            col("shard").cast("int"), lit(side_name == "row"), *structs.values()
        ).toDF("shard", "is_row", *structs)

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leading_batches = []
        for batch in batches:
            leading_batches.append(batch)
            if batch["is_row"].true_count:
                break
        entry_batches = list(_unwrap(leading_batches, "entry"))
        if entry_batches:
            yield from task(
                _unwrap(chain(leading_batches[-1:], batches), "row"),
                pa.Table.from_batches(entry_batches),
            )

    union_df = wrap_for_union(lookup_df, "entry").union(wrap_for_union(df, "row"))
    return (
        union_df.repartitionById(n_shards, "shard")
        .sortWithinPartitions("is_row")
        .mapInArrow(process_shard, schema)
    )


def _placeholder_value(data_type: DataType) -> Column:
    """Build a placeholder without null arrays, as consecutive null arrays take quadratic time to convert to Arrow."""
    if isinstance(data_type, StructType):
        return struct(
            *(
                _placeholder_value(field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return (array() if isinstance(data_type, ArrayType) else lit(None)).cast(data_type)


def _read_block(location: str) -> pa.Table:
    """Read a Parquet block in batches, because decoding needs several times the memory of the decoded rows."""
    file_system, path = open_in_task(location)
    with pq.ParquetFile(
        path, filesystem=file_system, pre_buffer=False, buffer_size=1 << 20
    ) as file:
        batches = file.iter_batches(
            1 + file.metadata.num_rows // _READS_PER_BLOCK, use_threads=False
        )
        return pa.Table.from_batches(batches, file.schema_arrow)


def _unwrap(batches, side_name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_entries = batch["is_row"].false_count
        structs = (
            batch[side_name][n_entries:]
            if side_name == "row"
            else batch[side_name][:n_entries]
        )
        if len(structs):
            yield pa.RecordBatch.from_struct_array(structs)


def _max_rows_within_limit(limit: Limit, df: DataFrame, row_bytes: int) -> int:
    return max(1, limit.of(df.sparkSession) // max(1, row_bytes))
