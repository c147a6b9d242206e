"""Item lookups against a catalogue, which is broadcast only if its files are small."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    flatten,
    lit,
)

from nextpick.functions.arrays import collect_sorted, last_category
from nextpick.operators.joins import salted_lookup_join


def with_labels(
    df: DataFrame, join_key: str, catalogue_df: DataFrame, **labels: str
) -> DataFrame:
    """Left-join string columns from the catalogue on ``join_key``, filling missing values with ''.

    The catalogue's first column is its id, and ``labels`` maps output column names to its other columns.
    """
    labels_df = catalogue_df.select(catalogue_df.columns[0], *labels.values()).toDF(
        join_key, *labels
    )
    label_cols = [coalesce(name, lit("")).alias(name) for name in labels]
    return salted_lookup_join(df, labels_df, join_key, "left").select(
        *df.columns, *label_cols
    )


def get_product_categories(products_df: DataFrame) -> DataFrame:
    """Return the ``asin`` and ``category`` of each product."""
    return products_df.select(
        "asin", last_category(col("categories")).alias("category")
    )


def lookup_list_values(
    df: DataFrame, key: str, array_cols: Mapping[str, str], lookup_df: DataFrame
) -> DataFrame:
    """Replace each element of the array columns with its value in the two-column ``lookup_df``, preserving order.

    ``df`` has one row per ``key``, and ``array_cols`` maps output column names to its array columns.
    Unmatched and null elements map to null; null and empty arrays are unchanged.
    """
    sizes = array(
        *(array_size(source_col) for source_col in array_cols.values())
    ).alias("sizes")
    concatenated = flatten(array_compact(array(*array_cols.values()))).alias("entries")
    # Compute the sizes before the explode, which would otherwise copy the arrays into every exploded row.
    exploded_df = df.select(key, sizes, concatenated).selectExpr(
        key, "sizes", "posexplode_outer(entries) AS (place, entry)"
    )
    joined_df = salted_lookup_join(
        exploded_df, lookup_df.toDF("entry", "value"), "entry", "left"
    )
    regrouped_df = joined_df.groupBy(key, "sizes").agg(
        collect_sorted("place", "value").alias("values")
    )

    output_cols, start = [], lit(1)
    for position, name in enumerate(array_cols):
        size = col("sizes")[position]
        output_cols.append(F.slice("values", start, size).alias(name))
        start += coalesce(size, lit(0))
    return regrouped_df.select(key, *output_cols)
