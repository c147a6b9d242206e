"""Skew-tolerant ranks and prefix sums within groups.

A window function sends a whole group to one task, so a small sample is first checked for hot keys.
If there are none, the plan is a single window. Otherwise each hot group is range-partitioned at
sampled boundaries into slices that are summed in parallel, and each slice is then offset by the
totals of the preceding slices. Sampling only affects the boundaries; results are exact either way.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    rand,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from nextpick.functions.arrays import count_matching_prefix
from nextpick.settings import Limit
from nextpick.sources.workspace import materialize

_SAMPLES_PER_SLICE = 8
_MAX_SAMPLES = 1 << 18


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int | Column,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies a constant limit before the shuffle, so a hot group shuffles only ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", row_number).filter(col("rank_no") <= count)


def dense_index(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add each key's 0-based ascending rank as ``name`` and materialize the result. Keys must be distinct."""
    return materialize(
        with_prefix_sums(materialize(rows, "keys"), [], [key], {name: lit(1)}), "index"
    )


def with_prefix_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add exclusive prefix sums of ``before`` and whole-group sums of ``totals`` within each group.

    ``order_by`` is ascending, and ties are ordered arbitrarily. ``sample_from`` is an optional DataFrame
    to sample for skew detection. It should be cheaper to read than ``rows`` and have similar key and
    sort values, such as the input of the join or deduplication that produced ``rows``.
    """
    totals = totals or {}
    group_hash = xxhash64(lit(0), *keys)
    # The random tiebreaker lets a boundary fall inside a run of identical rows.
    position = struct(
        group_hash.alias("_group"), *order_by, rand(0).alias("_tie")
    ).alias("_position")
    boundaries = _find_skew_boundaries(
        (rows if sample_from is None else sample_from).select(position)
    )
    if not boundaries:
        return rows.withColumns(_build_window_sums(keys, order_by, before, totals))

    sliced = materialize(
        _with_slice_id(rows.select("*", position), boundaries), "slices"
    )
    slice_sums = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(
            *(F.sum(value).alias(name) for name, value in {**before, **totals}.items())
        )
    )
    cross_slice_sums = _build_window_sums(
        keys,
        ["_slice"],
        *({name: col(name) for name in exprs} for exprs in (before, totals)),
    )
    slice_id = struct(*keys, "_slice").alias("_slice_id")
    offsets = slice_sums.select(
        slice_id,
        struct(*(c.alias(name) for name, c in cross_slice_sums.items())).alias(
            "_across"
        ),
    )

    local_sums = _build_window_sums([*keys, "_slice"], order_by, before, totals)
    sums = {
        name: local_sums[name] + coalesce(f"_across.{name}", lit(0)) for name in before
    }
    sums |= {name: coalesce(f"_across.{name}", local_sums[name]) for name in totals}
    # Safe to broadcast: there is one offset row per slice, and fewer slices than _MAX_SAMPLES.
    joined = sliced.select("*", slice_id).join(broadcast(offsets), "_slice_id", "left")
    return joined.withColumns(sums).drop("_slice", "_slice_id", "_across")


def _build_window_sums(
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, Column],
    totals: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*(keys or [lit(0)])).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {
        name: coalesce(F.sum(value).over(preceding_frame), lit(0))
        for name, value in before.items()
    }
    return sums | {
        name: F.sum(value).over(full_frame) for name, value in totals.items()
    }


def _find_skew_boundaries(positions: DataFrame) -> list[dict]:
    """Return sorted boundaries, about one slice apart, for the groups that span at least two slices."""
    sample = _collect_sorted_sample(
        positions, _SAMPLES_PER_SLICE / Limit.SLICE_ROWS.of(positions.sparkSession)
    )
    if len(sample) == _MAX_SAMPLES:
        sample = _collect_sorted_sample(positions, _MAX_SAMPLES / 2 / positions.count())
    group_counts = Counter(position["_group"] for position in sample)
    hot_positions = [
        position
        for position in sample
        if group_counts[position["_group"]] >= 2 * _SAMPLES_PER_SLICE
    ]
    return hot_positions[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]


def _collect_sorted_sample(positions: DataFrame, fraction: float) -> list[dict]:
    sample = positions.sample(min(fraction, 1.0), seed=1 << 40).limit(_MAX_SAMPLES)
    return json.loads(
        sample.agg(to_json(sort_array(collect_list("_position")))).first()[0]
    )


def _with_slice_id(rows: DataFrame, boundaries: list[dict]) -> DataFrame:
    """Replace ``_position`` with ``_slice``: the number of boundaries at or before it, or null outside hot groups."""
    position = col("_position")
    schema = f"array<{rows.schema['_position'].dataType.simpleString()}>"
    boundary_array = sort_array(from_json(lit(json.dumps(boundaries)), schema))
    hot_groups = ", ".join(sorted({str(boundary["_group"]) for boundary in boundaries}))
    slice_no = count_matching_prefix(
        boundary_array, lambda boundary, _: boundary <= position, len(boundaries)
    )
    return rows.withColumn(
        "_slice", when(expr(f"_position._group IN ({hot_groups})"), slice_no)
    ).drop("_position")
