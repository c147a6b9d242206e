"""Exact nearest-neighbour search by cosine similarity. Inputs have two columns: ``key`` and a non-zero ``vector``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from nextpick.operators.batches import to_matrix, combine_chunks
from nextpick.operators.blocks import map_with_table, repartition_across_cores
from nextpick.operators.matching import (
    NO_MATCH,
    Scorer,
    find_top_matches,
    match_batches,
    matches_schema,
    merge_matches,
    find_positions,
)

COSINE_DECIMALS = 9


def vector_bytes(width: int) -> int:
    """Estimate the memory in bytes that one vector and its key use in a task."""
    return 8 * width + 64


def to_unit_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = to_matrix(column)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CosineScorer(Scorer):
    """Scores by cosine similarity. Self-matches are excluded, but other keys with an identical vector are not."""

    def load(self, catalogue: pa.Table) -> None:
        super().load(catalogue)
        self.directions = to_unit_vectors(catalogue["vector"])

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        similarities = to_unit_vectors(batch["vector"]) @ self.directions.T
        self_idx = find_positions(combine_chunks(batch["key"]), self.ids)
        similarities[self_idx >= 0, self_idx[self_idx >= 0]] = NO_MATCH
        return similarities


def find_exact_neighbours(vectors_df: DataFrame, width: int, count: int) -> DataFrame:
    """Return ``key`` and ``matches`` for every vector. The cost is quadratic; see ``find_approximate_neighbours``."""
    return find_top_matches(
        repartition_across_cores(vectors_df, "key"),
        ["key"],
        vectors_df,
        vector_bytes(width),
        CosineScorer(),
        count,
        COSINE_DECIMALS,
    )


def broadcast_nearest_neighbours(
    queries_df: DataFrame, vectors_df: DataFrame, width: int, count: int
) -> DataFrame:
    """Return ``key`` and ``matches`` for each query, broadcasting the queries to avoid shuffling ``vectors_df``."""

    def match_queries(
        batches: Iterator[pa.RecordBatch], query_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = pa.Table.from_batches([batch])
            yield from match_batches(
                CosineScorer(),
                query_block.to_batches(),
                block,
                ["key"],
                count,
                COSINE_DECIMALS,
            )

    schema = matches_schema(queries_df, ["key"], vectors_df, CosineScorer())
    batch_matches_df = map_with_table(
        vectors_df, queries_df, vector_bytes(width), match_queries, schema
    )
    return merge_matches(batch_matches_df, ["key"], count)
