"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nextpick.session import temporary_settings
from nextpick.settings import is_local_mode
from nextpick.sources.files import TempDirectory

_app_dirs: dict[tuple[str, str], TempDirectory] = {}
_app_dirs_lock = threading.Lock()
_step_dir: ContextVar[TempDirectory | None] = ContextVar("step_folder", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(TempDirectory(spark, f"file://{tempfile.gettempdir()}").path)
    return sc.getCheckpointDir()


def _get_app_dir(spark: SparkSession) -> TempDirectory:
    shared_dir = _get_shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    with _app_dirs_lock:
        if cache_key not in _app_dirs:
            _app_dirs[cache_key] = TempDirectory(spark, shared_dir)
        return _app_dirs[cache_key]


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, deleted when the enclosing ``short_lived_scratch`` block or application exits."""
    parent_dir = _step_dir.get() or _get_app_dir(spark)
    return f"{parent_dir.path}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block on exit, so long-running jobs do not fill the disk."""
    temp_dir = TempDirectory(spark, _get_app_dir(spark).path)
    token = _step_dir.set(temp_dir)
    try:
        yield
    finally:
        _step_dir.reset(token)
        temp_dir.discard()


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    read_as: StructType | None = None,
) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates lineage, enables downstream column pruning, and gives Spark accurate size statistics
    for choosing broadcast joins on small tables and skew join optimization on large ones.
    """
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(read_as or df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute()``, then delete the intermediate tables it created."""
    path = new_scratch_dir(spark, prefix)
    with short_lived_scratch(spark):
        df = compute()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch data on return. The job's result must be read from its own output."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with short_lived_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as soon as each action finishes instead of waiting for garbage collection."""
    return temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
