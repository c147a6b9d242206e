"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node min
aggregation followed by a join, so no task has to hold all of a node's edges at once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from nextpick.operators.joins import salted_lookup_join
from nextpick.sources.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of a two-column edge list. A component's root is its smallest id."""
    endpoints_df = pairs_df.toDF("a", "b").filter("a != b")
    edges_df = materialize(
        endpoints_df.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct(),
        "edges",
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "edges")), "edges"
        )
    return edges_df.toDF("node", "root")


def _with_min_neighbour(edges_df: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``, the minimum smaller neighbour of each edge's ``join_key`` node ('high' or 'low'), or null."""
    min_neighbours_df = materialize(
        edges_df.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest")),
        "lowest",
    )
    return salted_lookup_join(edges_df, min_neighbours_df, join_key, "left")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    return _with_min_neighbour(edges_df, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour(edges_df, "high")
        .select(high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes_df.filter("is_high = 1 AND degree > 1").count() == 0
