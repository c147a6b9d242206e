"""Uniform item sampling by dense index. No rejection sampling is used, so every draw terminates."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_union,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from nextpick.functions.arrays import collect_sorted, count_matching_prefix
from nextpick.functions.draws import random_int
from nextpick.operators.batches import to_list_column, flatten_lists, combine_chunks
from nextpick.operators.blocks import (
    coalesce_for_lookup,
    repartition_across_cores,
    make_table_reader,
)
from nextpick.operators.joins import lookup_join, salted_lookup_join
from nextpick.operators.ordering import dense_index, with_prefix_sums
from nextpick.settings import Limit
from nextpick.sources.tables import schema_ddl
from nextpick.sources.workspace import materialize

_BYTES_PER_POOL_ITEM = 96


def with_negative_sample(
    events: DataFrame, user_col: str, n_items: int, seed: int
) -> DataFrame:
    """Add ``neg_idx``, a random item index that is not among the user's ``item_idx`` values.

    ``events`` must be numbered and materialized. Each event samples a rank among the user's unseen
    items; adding the number of seen items that precede it gives the item's index. ``neg_idx`` is null
    if the user has seen all ``n_items``.
    """
    chunk_size = Limit.STRETCH_EVENTS.of(events.sparkSession)
    unseen_rank = random_int(n_items - col("n_seen"), seed, user_col, "event_no")
    sampled = _skip_seen_by_search(
        events.filter(col("n_events") <= chunk_size), user_col, unseen_rank, chunk_size
    )
    long_histories = events.filter(col("n_events") > chunk_size)
    if long_histories.isEmpty():
        return sampled
    return sampled.unionByName(
        _skip_seen_by_merge(long_histories, user_col, unseen_rank)
    )


def _skip_seen_by_search(
    events: DataFrame, user_col: str, unseen_rank: Column, max_seen: int
) -> DataFrame:
    """Compute ``neg_idx`` for short histories by binary search over the user's sorted seen items."""
    n_skipped = count_matching_prefix(
        col("seen"),
        lambda item, position: item - position <= col("unseen_rank"),
        max_seen,
    )
    seen_items = sort_array(collect_set("item_idx"))
    histories = events.groupBy(user_col).agg(
        seen_items.alias("seen"),
        size(seen_items).alias("n_seen"),
        collect_list(struct(*events.drop(user_col).columns)).alias("events"),
    )
    ranked = histories.select(user_col, "seen", "n_seen", inline("events")).withColumn(
        "unseen_rank", unseen_rank
    )
    return ranked.select(
        *events.columns, (col("unseen_rank") + n_skipped).alias("neg_idx")
    )


def _skip_seen_by_merge(
    events: DataFrame, user_col: str, unseen_rank: Column
) -> DataFrame:
    """Compute ``neg_idx`` for histories of any length.

    Sorts the draws together with the seen items and counts the seen items preceding each draw.
    """
    seen_items = events.select(user_col, "item_idx").distinct()
    seen_items = materialize(
        with_prefix_sums(
            seen_items, [user_col], ["item_idx"], {"place": lit(1)}, {"n_seen": lit(1)}
        ),
        "seen",
    )
    seen_markers = seen_items.selectExpr(
        user_col, "item_idx - place AS unseen_rank", "0 AS is_draw"
    )
    draws = salted_lookup_join(
        events,
        materialize(seen_items.filter("place = 0").select(user_col, "n_seen"), "sizes"),
        user_col,
    ).withColumns({"unseen_rank": unseen_rank, "is_draw": lit(1)})
    merged = draws.unionByName(seen_markers, allowMissingColumns=True)
    counted = with_prefix_sums(
        merged, [user_col], ["unseen_rank", "is_draw"], {"skipped": 1 - col("is_draw")}
    )
    return counted.filter("is_draw = 1").select(
        *events.columns, expr("unseen_rank + skipped").alias("neg_idx")
    )


def sample_candidates(
    positives: DataFrame, pool: DataFrame, n_negatives: int, seed: int
) -> DataFrame:
    """Add ``candidates`` to (user, item) rows: ``n_negatives`` other pool items followed by the positive item.

    ``pool`` has one column of distinct items. Sampling is without replacement and returns all other items
    if there are too few. Only indices are sampled; they are resolved to items by a lookup in each task,
    or by a join if the pool is very large.
    """
    user_col, positive_col = positives.columns
    item_index = dense_index(pool.toDF("item"), "item", "item_idx")
    pool_size = item_index.count()
    indexed_positives = salted_lookup_join(
        positives, item_index.toDF(positive_col, "own_idx"), positive_col, "left"
    )
    n_eligible = lit(pool_size).cast("long") - isnotnull("own_idx").cast("int")

    def append_unique_rank(acc: Column, step: Column) -> Column:
        """Apply one step of Floyd's algorithm: append the draw, or its upper bound ``highest`` if it is a duplicate."""
        return F.slice(
            array_union(acc, array(step["draws"], step["highest"])), 1, size(acc) + 1
        )

    def to_keyed_index(rank: Column) -> Column:
        item_idx = rank + when(rank >= col("own_idx"), 1).otherwise(0)
        return struct(
            xxhash64(user_col, lit(seed), item_idx).alias("order"),
            item_idx.alias("item_idx"),
        )

    empty_array = array().cast("array<bigint>")
    upper_bounds = when(
        n_eligible > 0,
        sequence(greatest(n_eligible - n_negatives, lit(0)), n_eligible - 1),
    ).otherwise(empty_array)
    has_duplicates = size(array_distinct("draws")) < size("draws")
    ranks = when(
        has_duplicates,
        aggregate(arrays_zip("draws", "highest"), empty_array, append_unique_rank),
    )
    sampled = (
        repartition_across_cores(indexed_positives, user_col)
        .withColumn("highest", upper_bounds)
        .withColumn(
            "draws",
            transform(
                "highest", lambda bound: random_int(bound + 1, seed, user_col, bound)
            ),
        )
        .withColumn(
            "drawn",
            sort_array(transform(ranks.otherwise(col("draws")), to_keyed_index))[
                "item_idx"
            ],
        )
        .select(user_col, positive_col, "drawn")
    )
    fits_in_memory = (
        0 < pool_size * _BYTES_PER_POOL_ITEM <= Limit.LOOKUP_BYTES.of(pool.sparkSession)
    )
    resolved = (
        _resolve_items_by_lookup(sampled, item_index)
        if fits_in_memory
        else _resolve_items_by_join(sampled, item_index)
    )
    return resolved.select(
        user_col,
        positive_col,
        array_append("items", col(positive_col)).alias("candidates"),
    )


def _resolve_items_by_lookup(df: DataFrame, item_index: DataFrame) -> DataFrame:
    """Replace the indices in ``drawn`` with the corresponding ``items``, using an in-memory lookup per task."""
    read_index = make_table_reader(item_index)

    def resolve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = combine_chunks(
            pa.Table.from_batches(read_index()).sort_by("item_idx")["item"]
        )
        for batch in batches:
            indices, offsets = flatten_lists(batch["drawn"])
            yield batch.drop_columns("drawn").append_column(
                "items", to_list_column(items.take(indices), np.diff(offsets))
            )

    return coalesce_for_lookup(df).mapInArrow(
        resolve_batches,
        f"{schema_ddl(df.drop('drawn'))}, items array<{item_index.dtypes[0][1]}>",
    )


def _resolve_items_by_join(df: DataFrame, item_index: DataFrame) -> DataFrame:
    keys = df.drop("drawn").columns
    exploded = df.select(*keys, posexplode_outer("drawn").alias("place", "item_idx"))
    items = array_compact(collect_sorted("place", "item")).alias("items")
    return (
        lookup_join(exploded, item_index, "item_idx", "left").groupBy(*keys).agg(items)
    )
