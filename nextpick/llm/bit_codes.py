"""Approximate Euclidean nearest-neighbour search with one-bit quantisation (Gao and Long, "RaBitQ", 2024).

Each vector is centred, normalised and randomly rotated, and its sign bits form its code. Two scalars are
stored with the code: the radius (distance from the centroid) and the alignment (cosine similarity between
vector and code). The inner product of a query and a code, divided by the alignment, is an unbiased estimate
of the true inner product. The alignment also bounds the error, and exact distances are computed only for
vectors that could be in the top k within that bound.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from nextpick.llm.texts import pack_binary, unpack_binary
from nextpick.operators.batches import split_batches_by_rows, to_matrix, to_numpy
from nextpick.operators.blocks import group_by_partition_id
from nextpick.operators.ordering import top_per_group
from nextpick.sources.files import open_in_task
from nextpick.sources.workspace import materialize

# Scan order determines which neighbours are occasionally missed, so these sizes are independent of the cluster.
_MIN_FILES = 8
_FILE_BYTES = 64 << 20
_BLOCK_BYTES = 16 << 20
_MIN_TASKS = 1024
_TASK_QUERIES = 2048
_TASK_VECTORS = 1 << 24
# Number of best-estimate candidates per requested neighbour to score first, to tighten the pruning threshold.
_INITIAL_CANDIDATES = 4
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantiser:
    """The centroid and rotation matrix shared by indexed vectors and queries."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> "Quantiser":
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((len(centre), len(centre)))
        )
        return cls(centre, q * np.sign(np.diag(r)))

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred, normalised and rotated vectors, and their distances from the centroid."""
        residuals = vectors - self.centre
        radii = np.linalg.norm(residuals, axis=1)
        return residuals / np.where(radii > 0, radii, 1)[:, None] @ self.rotation, radii

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Quantise vectors into the ``code``, ``radius`` and ``alignment`` columns."""
        directions, radii = self.directions(vectors)
        bits = np.packbits(directions > 0, axis=1)
        alignments = np.where(
            radii > 0, np.abs(directions).sum(axis=1) / math.sqrt(len(self.centre)), 1
        )
        codes = pack_binary(bits.ravel(), bits.shape[1] * np.arange(len(bits) + 1))
        return {
            "code": codes,
            "radius": pa.array(radii),
            "alignment": pa.array(alignments),
        }

    def estimates(
        self, block: pa.Table | pa.RecordBatch, queries: np.ndarray, confidence: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each query's estimated squared distances to a block of codes, and their lower bounds."""
        dim = len(self.centre)
        radii = to_numpy(block["radius"])
        alignments = to_numpy(block["alignment"])
        bits = np.unpackbits(
            unpack_binary(block["code"])[0].reshape(len(block), -1), axis=1, count=dim
        )
        scaled_codes = (2 * bits.astype(np.float32) - 1) / (
            math.sqrt(dim) * alignments[:, None]
        ).astype(np.float32)
        error_bounds = confidence * np.sqrt(
            np.maximum(alignments**-2 - 1, 1e-9) / max(dim - 1, 1)
        )
        for query_batch in np.array_split(queries, math.ceil(len(queries) / 64)):
            directions, query_radii = self.directions(query_batch)
            for cosines, query_radius in zip(
                directions.astype(np.float32) @ scaled_codes.T, query_radii
            ):
                estimates = (
                    radii * (radii - 2 * query_radius * cosines) + query_radius**2
                )
                yield estimates, estimates - 2 * query_radius * radii * error_bounds


@dataclass(frozen=True)
class BitCodeIndex:
    """Parquet files of (vec_id, embedding, code, radius, alignment) in shared storage, and their quantiser."""

    files: tuple[str, ...]
    n_vectors: int
    quantiser: Quantiser

    @classmethod
    def build(cls, vectors_df: DataFrame, seed: int = 0) -> "BitCodeIndex":
        """Index all valid (vec_id, embedding) rows, using their mean as the centroid.

        A row is invalid if its id is null, or if its vector is null, is all zeros, contains a null or
        non-finite value, or does not have the most common dimension. Duplicate ids keep the
        lexicographically smallest vector. Other columns are ignored.
        """
        valid_df = materialize(_get_valid_vectors(vectors_df), "vectors")
        dim_counts_df = valid_df.groupBy(size("embedding").alias("width")).count()
        dim, n_vectors = dim_counts_df.orderBy(desc("count"), "width").first() or (1, 0)
        valid_df = valid_df.filter(size("embedding") == dim)
        means = dict(
            valid_df.select(posexplode("embedding")).groupBy("pos").avg("col").collect()
        )
        # Round the centroid so that floating-point summation order cannot flip code bits between runs.
        quantiser = Quantiser.around(
            np.array([float(f"{means.get(i, 0):.4g}") for i in range(dim)]), seed
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_rows(batches, 4096):
                columns = dict(zip(batch.column_names, batch.columns))
                yield pa.record_batch(
                    columns | quantiser.encode(to_matrix(batch["embedding"]))
                )

        schema = "vec_id bigint, embedding array<double>, code binary, radius double, alignment double"
        n_files = max(_MIN_FILES, math.ceil(n_vectors * 8 * dim / _FILE_BYTES))
        codes_df = (
            valid_df.repartition(n_files, "vec_id")
            .sortWithinPartitions("vec_id")
            .mapInArrow(encode, schema)
        )
        return cls(
            tuple(sorted(map(unquote, materialize(codes_df, "codes").inputFiles()))),
            n_vectors,
            quantiser,
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        confidence: float = 2.5,
        block_bytes: int = _BLOCK_BYTES,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each valid (vec_id, embedding) query, excluding its own id.

        Returns (query_id, rank, vec_id, score). The score is the exact distance, with ties broken by the
        smaller id. ``confidence`` is the width of the error bound in standard deviations; the default
        misses fewer than 1% of neighbours. The result is empty if the index or the query set is empty.

        The index is not shuffled. Each task holds a group of queries and scans one shard of the files,
        ``block_bytes`` at a time, pruning each block against the nearest neighbours found so far.
        """
        quantiser = self.quantiser
        files = self.files
        dim = len(self.quantiser.centre)
        queries_df = materialize(
            _get_valid_vectors(queries_df).filter(size("embedding") == dim), "queries"
        )
        block_rows = max(1, block_bytes // (8 * dim + 512))
        n_groups = max(
            1, math.ceil(queries_df.count() / min(block_rows, _TASK_QUERIES))
        )
        n_shards = min(
            len(files),
            math.ceil(max(_MIN_TASKS / n_groups, self.n_vectors / _TASK_VECTORS)),
        )

        def search_shard(task_queries: pa.Table) -> pa.Table:
            blocks = _read_blocks(
                files[task_queries["shard"][0].as_py() :: n_shards], block_rows
            )
            return _search_blocks(quantiser, k, confidence, blocks, task_queries)

        group_id = pmod(xxhash64("vec_id"), lit(n_groups))
        sharded_df = queries_df.withColumn(
            "shard", explode(sequence(lit(0), lit(n_shards - 1)))
        )
        sharded_df = sharded_df.withColumn(
            "task", (group_id * n_shards + col("shard")).cast("int")
        )
        task_groups = group_by_partition_id(sharded_df, "task", n_groups * n_shards)
        candidates_df = task_groups.applyInArrow(
            search_shard, "query_id bigint, vec_id bigint, score double"
        )
        ranked_df = top_per_group(candidates_df, ["query_id"], ["score", "vec_id"], k)
        return ranked_df.select(
            "query_id", col("rank_no").alias("rank"), "vec_id", "score"
        )


def _get_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        typed_df.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


class _TopKNeighbours:
    """The ``k`` nearest neighbours found so far for one query, sorted by ascending exact distance."""

    def __init__(self, query_id: int, query_vector: np.ndarray, k: int):
        self.query_id = query_id
        self._target = query_vector
        self._k = k
        self.ids = np.empty(0, np.int64)
        self.distances = np.empty(0)

    def rerank(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        estimates: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> None:
        """Compute exact distances for the vectors in a block whose lower bound could place them in the top k."""
        candidates = np.flatnonzero(
            (lower_bounds <= self._reach()) & (ids != self.query_id)
        )
        n_initial = _INITIAL_CANDIDATES * self._k
        if len(candidates) > n_initial:
            initial, remaining = np.split(
                candidates[np.argpartition(estimates[candidates], n_initial)],
                [n_initial],
            )
            self._measure(ids[initial], vectors[initial])
            candidates = remaining[lower_bounds[remaining] <= self._reach()]
        self._measure(ids[candidates], vectors[candidates])

    def _reach(self) -> float:
        """Return the squared-distance pruning threshold, with a small tolerance so rounding does not drop ties."""
        return (
            self.distances[-1] ** 2 * (1 + 1e-9)
            if len(self.ids) == self._k
            else math.inf
        )

    def _measure(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        ids = np.concatenate([self.ids, ids])
        distances = np.concatenate(
            [self.distances, np.sqrt(np.square(vectors - self._target).sum(axis=1))]
        )
        top_indices = np.lexsort((ids, distances))[: self._k]
        self.ids, self.distances = ids[top_indices], distances[top_indices]


def _read_blocks(files: Iterable[str], block_rows: int) -> Iterator[pa.RecordBatch]:
    for file_system, path in map(open_in_task, files):
        with pq.ParquetFile(path, filesystem=file_system) as file:
            yield from file.iter_batches(block_rows, use_threads=False)


def _search_blocks(
    quantiser: Quantiser,
    k: int,
    confidence: float,
    blocks: Iterable[pa.RecordBatch],
    queries: pa.Table,
) -> pa.Table:
    query_vectors = to_matrix(queries["embedding"])
    results = [
        _TopKNeighbours(query_id, vector, k)
        for query_id, vector in zip(queries["vec_id"].to_pylist(), query_vectors)
    ]
    for block in blocks:
        ids = to_numpy(block["vec_id"], np.int64)
        vectors = to_matrix(block["embedding"])
        for top_k, (estimates, lower_bounds) in zip(
            results, quantiser.estimates(block, query_vectors, confidence)
        ):
            top_k.rerank(ids, vectors, estimates, lower_bounds)
    query_columns = (
        (np.full(len(top_k.ids), top_k.query_id), top_k.ids, top_k.distances)
        for top_k in results
    )
    return pa.table(
        [np.concatenate(column) for column in zip(*query_columns)], _RESULT_SCHEMA
    )
