"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

Identical shingle sets are deduplicated before the join. Each set gets prefix signatures (``prefixes``),
and all sets with a given signature are bucketed by its *pivot*, the most representative of those sets.
Near duplicates share most signatures and hence most pivots, so a set is shuffled a few times rather than
once per signature. Any two sets in a bucket are a candidate pair, verified exactly in tiles of bounded size.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from nextpick.llm.components import connected_components
from nextpick.llm.prefixes import PrefixScheme
from nextpick.llm.selection import select_documents, document_key_columns
from nextpick.llm.shingles import build_shingle_profiles
from nextpick.llm.texts import unpack_binary
from nextpick.operators.batches import split_batches_by_rows, to_numpy
from nextpick.operators.joins import (
    lookup_join,
    salted_lookup_join,
    shuffle_join,
    with_group_aggregates,
)
from nextpick.settings import get_parallelism
from nextpick.sources.workspace import (
    eager_shuffle_cleanup,
    materialize,
    materialize_with_cleanup,
)

# Target number of shingles per bucket slice. A fixed overhead per set also bounds the number of sets in a slice.
_SLICE_SHINGLES = 1 << 18
_SET_OVERHEAD = 1024
_MATRIX_CELLS = 1 << 22


class JaccardJoin:
    """Jaccard similarity self-join of a (doc_id, text) DataFrame.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    set of ``shingle_words``-word shingles, or by the whole word sequence if it is shorter. Null or
    blank text has an empty set and matches nothing. Every row counts as a document, including duplicate
    rows and rows with a null ID. Other columns are ignored, and empty input produces empty results.
    Shingles are compared by their 64-bit hashes.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        scheme: PrefixScheme = PrefixScheme(),
        slice_shingles: int = _SLICE_SHINGLES,
    ):
        self._percent = scheme.percent
        self._slice_shingles = slice_shingles
        self._profiles = materialize(
            build_shingle_profiles(docs, shingle_words, scheme.percent), "profiles"
        )
        by_digest = self._profiles.filter("set_digest IS NOT NULL").groupBy(
            "set_digest"
        )
        set_aggs = (
            first(name).alias(name) for name in ("n_shingles", "shared", "frequencies")
        )
        distinct_sets = by_digest.agg(
            F.min(_dedup_sort_key()).alias("first"), *set_aggs
        )
        self._sets = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id()), "sets"
        )
        self._members = self._sliced(_build_candidate_buckets(self._sets, scheme))

    def pairs(self) -> DataFrame:
        """Return (doc_id, other_id, similarity) for each matching pair of distinct sets, using each set's smallest ID."""
        tiles = _build_comparison_tiles(self._members, self._members)
        edges = self._verified(
            tiles, _find_all_edges, "node bigint, other bigint, similarity double"
        )
        edges = materialize(edges.distinct(), "links")
        id_lookup = self._sets.select("node", "first.doc_id")
        doc_pairs = salted_lookup_join(edges, id_lookup, "node")
        doc_pairs = salted_lookup_join(
            doc_pairs, id_lookup.toDF("other", "other_id"), "other", sample_from=edges
        )
        is_ordered = coalesce(col("doc_id") <= col("other_id"), isnull("other_id"))
        sorted_ids = when(is_ordered, array("doc_id", "other_id")).otherwise(
            array("other_id", "doc_id")
        )
        return doc_pairs.select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )

    def components(self) -> DataFrame:
        """Return one row per document: doc_id, n_shingles, component_id, copy_of, text_hash and is_first.

        ``component_id`` is the smallest ID in the connected component, and ``copy_of`` is the smallest ID
        with an identical shingle set; null IDs sort last. ``is_first`` flags the (doc_id, text_hash) that
        represents its component.
        """
        roots = self._roots()
        sets = materialize(
            _with_component_root(
                self._sets.select("set_digest", "first", "node"), roots
            ),
            "rooted",
        )
        sets = with_group_aggregates(sets, "root", F.min("first").alias("leader"))
        documents = self._profiles.select(
            "doc_id", "text_hash", "n_shingles", "set_digest"
        )
        matchable = salted_lookup_join(
            documents.filter("set_digest IS NOT NULL"), sets, "set_digest"
        )
        singletons = documents.filter("set_digest IS NULL").withColumns(
            {"first": _dedup_sort_key(), "leader": _dedup_sort_key()}
        )
        return singletons.unionByName(matchable.select(singletons.columns)).select(
            "doc_id",
            "n_shingles",
            col("leader.doc_id").alias("component_id"),
            col("first.doc_id").alias("copy_of"),
            "text_hash",
            (col("leader") == _dedup_sort_key()).alias("is_first"),
        )

    def _roots(self) -> DataFrame:
        """Compute connected components, skipping verification of pairs already known to be connected.

        The first pass verifies each bucket slice independently, replicating the pivot and one random member
        to every slice to connect them. This resolves a large near-duplicate cluster in linear time. The second
        pass compares the outliers (sets outside their bucket's largest component) with all slices of the bucket.
        """
        all_slices = sequence(lit(0), col("n_slices") - 1)
        is_anchor = col("node").isin(col("pivot"), col("anchor"))
        slices = explode(when(is_anchor, all_slices).otherwise(array("slice"))).alias(
            "slice"
        )
        tiles = self._members.select("pivot", slices, lit(0).alias("visit"), "node")
        roots = connected_components(
            self._verified(tiles, _find_spanning_edges, "node bigint, root bigint")
        )

        large_buckets = materialize(
            _with_component_root(self._members.filter("n_slices > 1"), roots),
            "large-crowds",
        )
        if large_buckets.isEmpty():
            return roots
        main_roots = (
            large_buckets.groupBy("pivot", "root")
            .count()
            .groupBy("pivot")
            .agg(max_by("root", "count").alias("main"))
        )
        # Prune outliers that would miss the threshold even if the bucket's smallest set had all their shared shingles.
        may_match = (100 + self._percent) * col("n_shared") >= self._percent * (
            col("size") + col("least_size")
        )
        outliers = salted_lookup_join(
            large_buckets, materialize(main_roots, "main"), "pivot"
        ).filter((col("root") != col("main")) & may_match)
        if (outliers := self._sliced(outliers)).isEmpty():
            return roots
        tiles = _build_comparison_tiles(outliers, large_buckets)
        return connected_components(
            roots.union(
                self._verified(tiles, _find_spanning_edges, "node bigint, root bigint")
            )
        )

    def _sliced(self, buckets: DataFrame) -> DataFrame:
        """Add each member's ``slice``, and its bucket's ``n_slices``, random ``anchor`` and ``least_size``."""
        bucket_cost = F.sum(
            least(col("n_shared") + _SET_OVERHEAD, lit(self._slice_shingles // 2))
        )
        members = with_group_aggregates(
            materialize(buckets.select("pivot", "node", "size", "n_shared"), "crowds"),
            "pivot",
            ceil(bucket_cost / self._slice_shingles).alias("n_slices"),
            min_by("node", xxhash64("pivot", "node")).alias("anchor"),
            F.min("size").alias("least_size"),
        )
        return materialize(
            members.withColumn("slice", pmod(xxhash64("node"), "n_slices")), "members"
        )

    def _verified(
        self,
        tiles: DataFrame,
        find_edges: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        percent = self._percent
        tile_keys = ["pivot", "slice", "visit"]
        with_shingles = shuffle_join(
            tiles, self._sets.select("node", "n_shingles", "shared"), "node"
        )
        repartitioned = with_shingles.repartition(
            get_parallelism(tiles.sparkSession), *tile_keys
        )
        return repartitioned.groupBy(*tile_keys).applyInArrow(
            lambda tile: find_edges(tile, percent), schema
        )


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Materialize ``JaccardJoin.components`` and clean up all intermediate data."""
    spark = docs.sparkSession
    scheme = PrefixScheme(percent)
    with eager_shuffle_cleanup(spark):
        return materialize_with_cleanup(
            spark,
            "components",
            lambda: JaccardJoin(docs, shingle_words, scheme).components(),
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate cluster, preserving all columns.

    Rows with the same ID and text are deduplicated to a single row.
    """
    components = near_duplicate_components(docs, shingle_words, percent)
    representatives = (
        components.filter("is_first").select("doc_id", "text_hash").distinct()
    )
    return select_documents(docs, document_key_columns(), components, representatives)


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")


def _with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _build_comparison_tiles(probes: DataFrame, members: DataFrame) -> DataFrame:
    """Build one tile for each combination of probe slice and member slice within a bucket."""
    probes = probes.withColumnsRenamed({"slice": "visit", "n_slices": "n_visits"})

    def replicate(
        df: DataFrame, other_df: DataFrame, count_col: str, index_col: str
    ) -> DataFrame:
        with_counts = salted_lookup_join(
            df,
            materialize(other_df.select("pivot", count_col).distinct(), "counts"),
            "pivot",
        )
        replicated = with_counts.withColumn(
            index_col, explode(sequence(lit(0), col(count_col) - 1))
        )
        return replicated.select("pivot", "slice", "visit", "node")

    return replicate(probes, members, "n_slices", "slice").union(
        replicate(members, probes, "n_visits", "visit")
    )


def _build_candidate_buckets(sets: DataFrame, scheme: PrefixScheme) -> DataFrame:
    """Return distinct (pivot, node, size, n_shared) rows, assigning each set to the pivots of its shared signatures."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, 256):
            (shared, offsets), (frequencies, _) = unpack_binary(
                batch["shared"], np.uint64
            ), unpack_binary(batch["frequencies"])
            sizes = to_numpy(batch["n_shingles"], np.int64)
            signatures = [
                scheme.signatures(int(size), shared[start:end], frequencies[start:end])
                for size, (start, end) in zip(sizes, pairwise(offsets))
            ]
            typicality = (
                np.add.reduceat(frequencies, offsets[:-1], dtype=np.int64) / sizes
            )
            set_stats = pa.record_batch(
                {
                    "node": batch["node"],
                    "size": sizes,
                    "n_shared": np.diff(offsets),
                    "typicality": typicality,
                }
            )
            exploded = set_stats.take(
                np.repeat(np.arange(len(sizes)), list(map(len, signatures)))
            )
            yield exploded.append_column(
                "signature", pa.array(np.concatenate(signatures).view(np.int64))
            )

    schema = (
        "node bigint, size bigint, n_shared bigint, typicality double, signature bigint"
    )
    postings = materialize(
        sets.select("node", "n_shingles", "shared", "frequencies").mapInArrow(
            compute_signatures, schema
        ),
        "signatures",
    )
    pivot = F.max(struct("typicality", "node")).node.alias("pivot")
    bucketed = with_group_aggregates(
        postings,
        "signature",
        pivot,
        count("*").alias("n_holders"),
        having="n_holders > 1",
    )
    return bucketed.select("pivot", "node", "size", "n_shared").distinct()


def _compute_similarities(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's sorted distinct nodes and their pairwise similarity matrix, with 0 below the threshold."""
    nodes, first_rows = np.unique(to_numpy(tile["node"], np.int64), return_index=True)
    sizes = to_numpy(tile["n_shingles"], np.int64)[first_rows]
    shingles, offsets = unpack_binary(tile["shared"].take(first_rows), np.uint64)
    order = np.argsort(shingles)
    node_indices = np.repeat(np.arange(len(nodes)), np.diff(offsets))[order]
    shingles = shingles[order]
    is_repeat = shingles[1:] == shingles[:-1]
    is_shared = np.r_[is_repeat, False] | np.r_[False, is_repeat]
    node_indices = node_indices[is_shared]
    col_indices = np.cumsum(np.r_[True, ~is_repeat][is_shared]) - 1

    overlaps = np.zeros((len(nodes), len(nodes)), np.int64)
    chunk_width = _MATRIX_CELLS // len(nodes)
    for first_col in range(0, col_indices.max(initial=-1) + 1, chunk_width):
        start, end = np.searchsorted(col_indices, [first_col, first_col + chunk_width])
        incidence = np.zeros(
            (len(nodes), col_indices[end - 1] - first_col + 1), np.float32
        )
        incidence[node_indices[start:end], col_indices[start:end] - first_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    unions = sizes[:, None] + sizes - overlaps
    return nodes, np.where(100 * overlaps >= percent * unions, overlaps / unions, 0)


def _find_all_edges(tile: pa.Table, percent: int) -> pa.Table:
    nodes, similarities = _compute_similarities(tile, percent)
    rows, cols = np.nonzero(np.triu(similarities, 1))
    return pa.table(
        {
            "node": nodes[rows],
            "other": nodes[cols],
            "similarity": similarities[rows, cols],
        }
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return an edge from each non-root node to its root, the smallest node reachable within the tile."""
    nodes, similarities = _compute_similarities(tile, percent)
    adjacency = similarities > 0
    roots = np.full(len(nodes), -1)
    for root in range(len(nodes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_non_root = nodes[roots] != nodes
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})
