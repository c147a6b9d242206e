"""Exact top-k item neighbours by co-occurrence, without generating all pairs of the heaviest users.

A user with a million items generates half a trillion pairs, almost none of which reach the top k. The
contribution of these heavy users to a pair depends only on which of them have each item, so every item
gets a ``mask``: the list of its heavy users, of any length. Among pairs with no light (non-heavy) user in
common, items with the same mask share the same few top neighbours. Those candidates, together with the
light users' pairs, contain every top-k pair.

The light users' pairs are not materialized as rows either. Each task receives a block of items and the
baskets that contain them, counts all their pairs, and emits only those that can still reach the top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    isnull,
    lit,
    nth_value,
    sqrt,
    struct,
)

from nextpick.functions.numbers import rounded_sort_key
from nextpick.operators.batches import to_numpy, flatten_lists
from nextpick.operators.blocks import repartition_across_cores
from nextpick.operators.joins import lookup_join, salted_lookup_join, shuffle_join
from nextpick.operators.ordering import with_prefix_sums, top_per_group
from nextpick.operators.pairs import (
    Preferences,
    both_directions,
    pair_sums,
    product_steps,
)
from nextpick.operators.similarity import COOCCURRENCE, item_similarity
from nextpick.settings import Limit
from nextpick.sources.workspace import materialize

SIMILARITY_DECIMALS = 9
_SHARED_HEAVY_USER_COUNT = "size(array_intersect(mask_i, mask_j))"
_BYTES_PER_PAIR = 256


def top_neighbours(preferences: Preferences, count: int) -> DataFrame:
    """Return the top ``count`` neighbours of each item, breaking ties by the lower ``item_j``.

    The output columns are ``item_i``, ``item_j``, ``n_both``, ``similarity`` and ``rank_no``.
    """
    spark = preferences.rows.sparkSession
    if preferences.n_items <= min(
        Limit.TILE_ITEMS.of(spark), Limit.HEAVY_USER_ITEMS.of(spark)
    ):
        candidates = item_similarity(preferences, "cooccurrence")
    else:
        candidates = _candidate_pairs(preferences, count)
    order_by = [
        rounded_sort_key(col("similarity"), SIMILARITY_DECIMALS).desc(),
        "item_j",
    ]
    return top_per_group(candidates, ["item_i"], order_by, count)


def _candidate_pairs(preferences: Preferences, count: int) -> DataFrame:
    """Return a superset of the top-k pairs. Counts and similarities are exact for the top-k pairs."""
    interactions = preferences.rows
    spark = preferences.rows.sparkSession
    pairs_per_block = max(1, Limit.BLOCK_BYTES.of(spark) // _BYTES_PER_PAIR)
    basket_sizes = interactions.groupBy("user").agg(F.count("*").alias("size"))
    basket_sizes = materialize(
        basket_sizes.withColumn(
            "is_heavy", col("size") > Limit.HEAVY_USER_ITEMS.of(spark)
        ),
        "basket-sizes",
    )
    flagged = materialize(
        salted_lookup_join(interactions, basket_sizes, "user"), "sized"
    )
    mask = expr("sort_array(collect_list(user)) AS mask")
    item_stats = flagged.groupBy("item").agg(
        F.count("*").alias("n"), expr("sum(if(is_heavy, 0, size)) AS n_pairs")
    )
    item_stats = item_stats.join(
        flagged.filter("is_heavy").groupBy("item").agg(mask), "item", "left"
    ).withColumns(
        {
            "mask": coalesce("mask", array()),
            "is_popular": col("n_pairs") > pairs_per_block,
        }
    )
    prefix_exprs = {"code": lit(1), "pairs_before": expr("if(is_popular, 0, n_pairs)")}
    items = materialize(
        with_prefix_sums(
            materialize(item_stats, "item-totals"), [], ["item"], prefix_exprs
        ),
        "item-masks",
    )

    block_expr = f"if(is_popular, NULL, pairs_before div {pairs_per_block}) AS block"
    encoded_items = items.selectExpr(
        "item", "code", "n", "size(mask) AS n_heavy", block_expr
    )
    light_interactions = salted_lookup_join(
        flagged.filter("NOT is_heavy AND size > 1").select("user", "item"),
        encoded_items,
        "item",
    )
    pairs = _light_user_pairs(
        materialize(light_interactions.drop("item"), "coded"), count
    )
    if not basket_sizes.filter("is_heavy").isEmpty():
        heavy_pairs = _heavy_user_pairs(flagged, items, count).withColumn(
            "n_both", lit(0)
        )
        pairs = (
            pairs.unionByName(heavy_pairs)
            .groupBy("code_i", "code_j")
            .agg(F.sum("n_both").alias("n_both"))
        )
    for suffix in "ji":
        pairs = lookup_join(
            pairs,
            _select_with_suffix(items, suffix, "code", "item", "n", "mask"),
            f"code_{suffix}",
        )
    pair_counts = pairs.withColumn(
        "n_both", expr(f"n_both + {_SHARED_HEAVY_USER_COUNT}")
    )
    return pair_counts.selectExpr(
        "item_i", "item_j", "n_both", f"{COOCCURRENCE} AS similarity"
    )


def _select_with_suffix(items: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return items.selectExpr(*(f"{name} AS {name}_{suffix}" for name in columns))


def _light_user_pairs(interactions: DataFrame, count: int) -> DataFrame:
    """Return candidate pairs (``code_i``, ``code_j``) with ``n_both``, their number of shared light users.

    An item with too many pairs for one block has a null ``block``. Its pairs are counted in its users'
    partitions instead.
    """
    interactions = repartition_across_cores(interactions, "user")
    basket_items = collect_list(struct("code", "n", "n_heavy"))
    baskets = interactions.groupBy("user").agg(
        *(basket_items[name].alias(name) for name in ("code", "n", "n_heavy"))
    )
    block_baskets = interactions.groupBy("user", "block").agg(
        collect_list("code").alias("own")
    )
    block_baskets = shuffle_join(block_baskets, baskets, "user").drop("user")

    by_block = repartition_across_cores(
        block_baskets.filter("block IS NOT NULL"), "block"
    ).groupBy("block")
    pruned_pairs = by_block.applyInArrow(
        lambda block: _count_block_pairs(block, count),
        "code_i long, code_j long, n_both long",
    )
    popular_pairs = block_baskets.filter("block IS NULL").selectExpr(
        "explode(own) AS code_i", "code"
    )
    popular_pairs = popular_pairs.selectExpr(
        "code_i", "explode(code) AS code_j"
    ).filter("code_i != code_j")
    return pruned_pairs.union(popular_pairs.groupBy("code_i", "code_j").count())


def _count_block_pairs(baskets: pa.Table, count: int) -> pa.Table:
    """Count the pairs of each basket's ``own`` items and prune those that cannot reach the top ``count``."""
    (block_items, block_offsets), (basket_items, basket_offsets) = flatten_lists(
        baskets["own"]
    ), flatten_lists(baskets["code"])
    codes, basket_items = np.unique(
        to_numpy(basket_items, np.int64), return_inverse=True
    )
    block_items, (n, n_heavy) = np.searchsorted(
        codes, to_numpy(block_items, np.int64)
    ), np.empty((2, len(codes)))
    n[basket_items], n_heavy[basket_items] = (
        to_numpy(flatten_lists(baskets[name])[0]) for name in ("n", "n_heavy")
    )
    index_batches = product_steps(
        *(
            np.repeat(values, np.diff(block_offsets))
            for values in (basket_offsets[:-1], np.diff(basket_offsets))
        )
    )
    pair_keys = np.concatenate(
        [
            block_items[left] * len(codes) + basket_items[right]
            for left, right in index_batches
        ]
    )
    pair_keys, n_both = np.unique(pair_keys, return_counts=True)
    i, j = np.divmod(pair_keys, len(codes))
    i, j, n_both = (values[i != j] for values in (i, j, n_both))

    # Heavy users add at most the smaller of the two items' heavy-user counts to a pair.
    max_heavy_overlap = np.minimum(n_heavy[i], n_heavy[j])
    norm = np.sqrt(n[i] * n[j])
    lower_bound = n_both / norm
    upper_bound = (n_both + max_heavy_overlap) / norm
    scale = 10**SIMILARITY_DECIMALS
    group_offset = i * 4 * scale
    n_neighbours = np.bincount(i)
    sorted_keys = np.sort(group_offset - (lower_bound * scale).astype(np.int64))
    kth_position = (
        np.cumsum(n_neighbours) - n_neighbours + np.minimum(n_neighbours, count) - 1
    )
    candidates = np.flatnonzero(
        group_offset - (upper_bound * scale).astype(np.int64)
        <= sorted_keys[kth_position[i]] + 2
    )

    # The sort is stable, so exact ties remain ordered by j.
    candidates = candidates[np.lexsort((lower_bound[candidates], i[candidates]))]
    is_dominated = np.zeros(len(candidates), bool)
    current = candidates[count:]
    lagged = candidates[: len(current)]
    is_dominated[count:] = (
        (i[current] == i[lagged])
        & (lower_bound[current] == lower_bound[lagged])
        & (max_heavy_overlap[current] == 0)
    )
    selected = candidates[~is_dominated]
    return pa.table(
        {
            "code_i": codes[i[selected]],
            "code_j": codes[j[selected]],
            "n_both": n_both[selected],
        }
    )


def _heavy_user_pairs(
    interactions: DataFrame, items: DataFrame, count: int
) -> DataFrame:
    """Return the pairs (``code_i``, ``code_j``) that can reach the top ``count`` through heavy users alone."""
    items_i = _select_with_suffix(items, "i", "code", "mask")
    items_j = _select_with_suffix(items, "j", "item", "n", "mask")
    rounding_tolerance = (
        2 * 10.0**-SIMILARITY_DECIMALS * items.agg(sqrt(F.max("n"))).first()[0]
    )

    # Only the least popular items of each mask can be top neighbours, so heavy-user pairs are
    # generated for those items only. Any one of them then represents all items with the same mask.
    same_mask_items = items_j.filter("size(mask_j) > 0").withColumn(
        "mask_i", col("mask_j")
    )
    eligible_items = materialize(
        _select_heavy_user_candidates(same_mask_items, count, rounding_tolerance),
        "delegates",
    )
    eligible_interactions = lookup_join(
        interactions.filter("is_heavy"),
        eligible_items.selectExpr("item_j AS item"),
        "item",
        "left_semi",
    )
    representatives = eligible_items.groupBy("mask_i").agg(
        F.min("item_j").alias("item_i")
    )
    cooccurrences = lookup_join(
        both_directions(
            pair_sums(Preferences(eligible_interactions, eligible_items.count()))
        ),
        representatives,
        "item_i",
    )
    neighbours = lookup_join(
        cooccurrences.select("mask_i", "item_j").union(eligible_items).distinct(),
        items_j,
        "item_j",
    )
    mask_candidates = lookup_join(
        _select_heavy_user_candidates(neighbours, count, rounding_tolerance),
        _select_with_suffix(items, "j", "item", "code"),
        "item_j",
    )
    pairs = salted_lookup_join(
        items_i, materialize(mask_candidates, "shortlists"), "mask_i"
    )
    return pairs.filter("code_i != code_j").select("code_i", "code_j")


def _select_heavy_user_candidates(
    neighbours: DataFrame, count: int, rounding_tolerance: float
) -> DataFrame:
    """For each ``mask_i``, select the ``item_j`` that can reach the top ``count`` through heavy users alone.

    Keeps ``count + 1`` items, since an item cannot be its own neighbour, plus any that are close
    enough to the cutoff to tie once similarities are rounded.
    """
    scored = neighbours.withColumn(
        "strength", expr(f"{_SHARED_HEAVY_USER_COUNT} / sqrt(n_j)")
    )
    top_per_score = top_per_group(scored, ["mask_i", "strength"], ["item_j"], count + 1)
    score_window = Window.partitionBy("mask_i").orderBy(desc("strength"))
    cutoff = nth_value("strength", count + 1).over(
        score_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = top_per_score.withColumn("bar", cutoff).filter(
        isnull("bar") | (col("strength") >= col("bar") - rounding_tolerance)
    )
    return candidates.select("mask_i", "item_j")
