"""Size limits that control how work is partitioned into tasks. They do not affect results.

Each can be set on the session as ``spark.nextpick.<name>``.
"""

from enum import Enum

from pyspark.sql import SparkSession


class Limit(Enum):
    """A configurable size limit, defined by its config name and default value."""

    # Maximum rows per group sorted by a single task; larger groups are split into ranges of this size.
    SLICE_ROWS = ("sliceRows", 40_000)
    # Maximum size of a table that is collected or broadcast.
    BROADCAST_BYTES = ("broadcastBytes", 64 << 20)
    # Per-task block size for a table that is too large to broadcast.
    BLOCK_BYTES = ("blockBytes", 256 << 20)
    # Maximum size of a neural network, forest, coefficient vector or slate, which every task must load in full.
    MODEL_BYTES = ("modelBytes", 256 << 20)
    # Maximum table size for map-side lookups of array elements; larger tables are joined on each element.
    LOOKUP_BYTES = ("lookupBytes", 576 << 20)
    # Maximum number of tasks that numbered groups are distributed across; additional groups share those tasks.
    GROUP_TASKS = ("groupTasks", 50_000)
    # Number of items along each side of a tile of the item-item matrix.
    TILE_ITEMS = ("tileItems", 2048)
    # Users with more items than this are not expanded into item pairs when only the top-k neighbours are needed.
    HEAVY_USER_ITEMS = ("heavyUserItems", 32_768)
    # Maximum catalogue size for matrix-based similarity; larger catalogues use joins.
    MATRIX_ITEMS = ("matrixItems", 100_000)
    # Number of consecutive events per user stored in a single row.
    STRETCH_EVENTS = ("stretchEvents", 1024)

    @property
    def key(self) -> str:
        return f"spark.nextpick.{self.value[0]}"

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or its default."""
        limit = int(spark.conf.get(self.key, str(self.value[1])))
        if limit < 1:
            raise ValueError(f"{self.key} must be positive, got {limit}")
        return limit


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for compute-bound stages: one per core.

    A cluster may scale up later, so outside local mode this is at least ``spark.sql.shuffle.partitions``.
    """
    sc = spark.sparkContext
    if is_local_mode(spark):
        return sc.defaultParallelism
    return max(
        sc.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
