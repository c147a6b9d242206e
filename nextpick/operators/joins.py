"""Joins with explicit control over which side may be broadcast.

Without hints, Spark may broadcast the wrong side, because its size estimates ignore the rows added
by an explode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from nextpick.settings import Limit, get_parallelism
from nextpick.sources.workspace import materialize

_SAMPLES_PER_HOT_KEY = 16
_SALTS_PER_TASK = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join without ever broadcasting ``df``.

    ``lookup_df`` is broadcast if its files are within the session's broadcast threshold. Otherwise both
    sides are shuffled, and adaptive query execution (AQE) splits any skewed partition.
    """
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return (
        shuffle_join(df, lookup_df, on)
        if how == "inner"
        else df.join(lookup_df, on, how)
    )


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``lookup_join``, salting hot keys so that no single task receives all of a hot key's rows.

    Unless ``lookup_df`` is broadcast, hot keys are detected by sampling. Their rows are spread over many
    salts, and only their lookup rows are replicated to each salt. AQE alone detects skew from shuffle
    bytes, so it misses narrow rows that become expensive after the join. ``sample_from`` can be a
    DataFrame that is cheaper to sample than ``df`` and has a similar key distribution.
    """
    n_salts = None if _fits_broadcast(lookup_df) else salt_count(df, key, sample_from)
    if n_salts is None:
        return lookup_join(df, lookup_df, key, how)
    salted_df = df.withColumn("_salt", pmod(row_salt(df), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return shuffle_join(salted_df, replicated_df, [key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, having: str = "true"
) -> DataFrame:
    """Add group aggregates to a materialized ``df``. Unlike a window, this never moves a whole group to one task."""
    return salted_lookup_join(
        df, materialize(df.groupBy(key).agg(*aggregates).filter(having), "totals"), key
    )


def salt_count(
    df: DataFrame, key: str, sample_from: DataFrame | None = None
) -> Column | None:
    """Return an expression for the number of salts per ``key`` value, or None if there are no hot keys.

    Hot keys get n salts and all others get 1. Only the n most frequent keys can need salting, because
    any other key holds less than 1/n of the rows.
    """
    spark = df.sparkSession
    n_salts = _SALTS_PER_TASK * get_parallelism(spark)
    key_hash = f"xxhash64(try_cast({key} AS {df.schema[key].dataType.simpleString()}))"
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / (2 * Limit.SLICE_ROWS.of(spark)))
    sample_df = (
        (df if sample_from is None else sample_from)
        .select(key)
        .sample(fraction, seed=0)
    )
    counts_df = (
        sample_df.groupBy(expr(key_hash))
        .count()
        .filter(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_hashes = ", ".join(
        str(hash_value)
        for hash_value, _ in counts_df.orderBy(desc("count")).take(n_salts)
    )
    return (
        expr(f"if({key_hash} IN ({hot_hashes}), {n_salts}, 1)") if hot_hashes else None
    )


def row_salt(df: DataFrame) -> Column:
    """Hash each row with its source partition id, so that even duplicate rows can get different salts."""
    hashable_cols = [
        df[index] for index, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype
    ]
    return F.hash(spark_partition_id(), *hashable_cols)


def shuffle_join(
    left_df: DataFrame, right_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, for cases where both sides grow with the input data."""
    return left_df.join(right_df.hint("merge"), on, how)


def left_join_stored(
    changes_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a much larger stored table.

    If there are few changes, a semi join filters the stored table during the scan, avoiding a full shuffle.
    """
    return shuffle_join(
        changes_df,
        stored_df.join(changes_df, list(keys), "left_semi"),
        list(keys),
        "left",
    )


def _fits_broadcast(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().optimizedPlan()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return plan.stats().sizeInBytes() <= threshold
