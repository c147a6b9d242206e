"""Approximate nearest-neighbour search for catalogues too large for brute force.

As in an inverted file (IVF) index, the vectors are clustered into cells and each query probes only its
nearest cells. The number of probes depends on the data, so it is calibrated on a sample's exact neighbours.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, explode, get, lit, xxhash64

from nextpick.operators.batches import split_batches_by_rows, to_vector_column
from nextpick.operators.blocks import repartition_across_cores
from nextpick.operators.joins import shuffle_join
from nextpick.operators.matching import match_batches, matches_schema, merge_matches
from nextpick.operators.nearest import (
    COSINE_DECIMALS,
    CosineScorer,
    broadcast_nearest_neighbours,
    to_unit_vectors,
    vector_bytes,
)
from nextpick.operators.ordering import top_per_group
from nextpick.settings import Limit
from nextpick.sources.tables import schema_ddl
from nextpick.sources.workspace import materialize

_CALIBRATION_PROBES = 256
_TRAINING_VECTORS_PER_CELL = 64
_MAX_GROUP_VECTORS = 8192


def find_approximate_neighbours(
    vectors_df: DataFrame,
    width: int,
    count: int,
    recall: float = 0.92,
    min_cell_size: int = 512,
    seed: int = 1234,
) -> DataFrame:
    """Return ``key`` and ``matches`` for each row of ``key`` and ``vector``, with roughly the given ``recall``."""
    # Among duplicate vectors, only the first count + 1 can ever be returned as neighbours.
    targets_df = materialize(
        top_per_group(vectors_df, ["vector"], ["key"], count + 1).drop("rank_no"),
        "targets",
    )
    centroids = _centres(targets_df, width, min_cell_size, seed)
    n_probes = _visits_for_recall(
        vectors_df, targets_df, centroids, count, recall, seed
    )

    index_df = materialize(
        _assign_nearest_cells(targets_df, centroids, 1).selectExpr(
            "key", "vector", "cells[0] AS cell"
        ),
        "homes",
    )
    query_cells_df = materialize(
        _assign_nearest_cells(vectors_df, centroids, n_probes), "routes"
    )
    first_probes_df = query_cells_df.selectExpr(
        "key", "vector", "double('inf') AS bar", "cells[0] AS cell"
    )
    first_matches_df = materialize(
        _search_cells(first_probes_df, index_df, count), "nearby"
    )

    # The k-th match in the nearest cell sets a pruning threshold. Worse candidates from other cells
    # cannot reach the top k, so they are dropped before the shuffle.
    thresholds_df = first_matches_df.groupBy("key").agg(
        F.min(get("matches.sort_key", count - 1)).alias("bar")
    )
    queries_df = shuffle_join(query_cells_df, thresholds_df, "key", "left").fillna(
        math.inf, ["bar"]
    )
    other_probes_df = queries_df.selectExpr(
        "key", "vector", "bar", f"explode(slice(cells, 2, {n_probes})) AS cell"
    )
    other_matches_df = _search_cells(other_probes_df, index_df, count).filter(
        "size(matches) > 0"
    )
    return merge_matches(first_matches_df.unionByName(other_matches_df), ["key"], count)


def _search_cells(probes_df: DataFrame, index_df: DataFrame, count: int) -> DataFrame:
    """Return ``key`` and the top ``matches`` in each probed cell, keeping those with a sort key of at most ``bar``."""
    group_counts_df = _count_groups_per_cell(index_df, "n_parts").join(
        _count_groups_per_cell(probes_df, "n_lanes"), "cell"
    )

    def group_by_grid(side: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        """Split an oversized cell into a grid of groups, bucketing targets by ``part`` and queries by ``lane``."""
        # Safe to broadcast: there is one row per centroid, and the centroids are within the broadcast limit.
        bucketed_df = side.join(broadcast(group_counts_df), "cell").selectExpr(
            *side.columns,
            f"pmod(xxhash64(key), n_{hash_col}s) AS {hash_col}",
            f"explode(sequence(0, n_{replica_col}s - 1)) AS {replica_col}",
        )
        return repartition_across_cores(bucketed_df, "cell", "part", "lane").groupBy(
            "cell", "part", "lane"
        )

    def search_group(queries: pa.Table, targets: pa.Table) -> pa.Table:
        result_batches = match_batches(
            CosineScorer(),
            queries.to_batches(),
            targets,
            ["key", "bar"],
            count,
            COSINE_DECIMALS,
        )
        return pa.Table.from_batches(list(result_batches))

    cogrouped = group_by_grid(probes_df, "lane", "part").cogroup(
        group_by_grid(index_df, "part", "lane")
    )
    cell_matches_df = cogrouped.applyInArrow(
        search_group,
        matches_schema(probes_df, ["key", "bar"], index_df, CosineScorer()),
    )
    return cell_matches_df.selectExpr(
        "key", "filter(matches, found -> found.sort_key <= bar) AS matches"
    )


def _centres(
    targets_df: DataFrame, width: int, min_cell_size: int, seed: int
) -> np.ndarray:
    n_targets = targets_df.count()
    max_cells = Limit.BROADCAST_BYTES.of(targets_df.sparkSession) // vector_bytes(width)
    n_cells = min(n_targets // min_cell_size, 4 * math.isqrt(n_targets), max_cells)
    if n_cells < 2:
        return np.ones((1, width))
    sample_df = targets_df.sample(
        min(1.0, n_cells * _TRAINING_VECTORS_PER_CELL / n_targets), seed
    )
    raw_df = sample_df.select(array_to_vector("vector").alias("raw"))
    normalized_df = Normalizer(inputCol="raw", outputCol="features").transform(raw_df)
    centroids = np.array(
        KMeans(k=n_cells, initMode="random", maxIter=8, seed=seed)
        .fit(normalized_df)
        .clusterCenters()
    )
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
    )


def _visits_for_recall(
    vectors_df: DataFrame,
    targets_df: DataFrame,
    centroids: np.ndarray,
    count: int,
    recall: float,
    seed: int,
) -> int:
    """Return the minimum number of cells to probe per query to reach ``recall`` on a random sample."""
    if len(centroids) == 1:
        return 1
    sample_df = vectors_df.orderBy(xxhash64(lit(seed), "key")).limit(
        _CALIBRATION_PROBES
    )
    ground_truth_df = broadcast_nearest_neighbours(
        sample_df, targets_df, centroids.shape[1], count
    ).join(sample_df, "key")
    pairs_df = ground_truth_df.select(
        col("vector").alias("probe"), explode("matches.id").alias("key")
    ).join(targets_df, "key")
    cell_ranks = []
    for batch in split_batches_by_rows(pairs_df.toArrow().to_batches(), 256):
        similarities = to_unit_vectors(batch["probe"]) @ centroids.T
        target_cells = (to_unit_vectors(batch["vector"]) @ centroids.T).argmax(axis=1)
        cell_ranks.append(
            (
                similarities
                >= similarities[np.arange(len(target_cells)), target_cells, None]
            ).sum(axis=1)
        )
    return int(np.quantile(np.concatenate(cell_ranks), recall, method="higher"))


def _assign_nearest_cells(
    vectors_df: DataFrame, centroids: np.ndarray, n_cells: int
) -> DataFrame:
    """Add ``cells``, the ``n_cells`` cells nearest to each vector, nearest first."""
    broadcast_centroids = vectors_df.sparkSession.sparkContext.broadcast(centroids)
    batch_size = max(16, (1 << 22) // len(centroids))

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, batch_size):
            similarities = (
                to_unit_vectors(batch["vector"]) @ broadcast_centroids.value.T
            )
            cells = np.argpartition(similarities, -n_cells)[:, -n_cells:]
            order = np.argsort(-np.take_along_axis(similarities, cells, axis=1))
            yield batch.append_column(
                "cells", to_vector_column(np.take_along_axis(cells, order, axis=1))
            )

    return vectors_df.mapInArrow(
        assign_cells, f"{schema_ddl(vectors_df)}, cells array<bigint>"
    )


def _count_groups_per_cell(side: DataFrame, name: str) -> DataFrame:
    return side.groupBy("cell").agg(ceil(F.count("*") / _MAX_GROUP_VECTORS).alias(name))
