"""Expressions on array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)


def last_category(paths: Column) -> Column:
    """Return the leaf category of the last category path, or null if either is missing."""
    return try_element_at(try_element_at(paths, lit(-1)), lit(-1))


def swap_adjacent(values: Column) -> Column:
    """Swap each pair of adjacent elements. In an odd-length array, the last element stays in place."""

    def get_paired_element(value: Column, index: Column) -> Column:
        paired_index = index.bitwiseXOR(1)
        return when(paired_index < size(values), get(values, paired_index)).otherwise(
            value
        )

    return transform(values, get_paired_element)


def collect_sorted(order_by: Column | str, value: Column | str) -> Column:
    """Aggregate a group's values, including nulls, into an array sorted by ``order_by``."""
    order_by, value = (
        col(column) if isinstance(column, str) else column
        for column in (order_by, value)
    )
    return sort_array(
        collect_list(struct(order_by.alias("place"), value.alias("value")))
    )["value"]


def count_matching_prefix(
    values: Column, predicate: Callable[[Column, Column], Column], max_length: int
) -> Column:
    """Count the elements that satisfy ``predicate(value, index)`` by binary search. Matches must form a prefix."""

    def advance(count: Column, step: Column) -> Column:
        index = count + step - 1
        return when(predicate(get(values, index), index), count + step).otherwise(count)

    steps = [1 << bit for bit in reversed(range(max_length.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
