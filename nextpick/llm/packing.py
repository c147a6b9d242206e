"""Pack documents into fixed-length token windows using best-fit decreasing bin packing.

Only documents longer than a window are split, into full windows plus a remainder. Pieces are then assigned,
longest first, to the open window with the smallest remaining capacity that fits (Ding et al., "Fewer Truncations
Improve Language Modeling", 2024). Pieces are hash-partitioned into shards, which are packed in parallel.
"""

import math
import os
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from nextpick.llm.texts import (
    pack_binary,
    concat_ranges,
    rebatch_by_text_bytes,
    encode_utf8,
)
from nextpick.llm.tokens import BlockTokenizer
from nextpick.operators.batches import to_numpy, combine_chunks
from nextpick.operators.blocks import group_by_partition_id
from nextpick.operators.joins import salt_count
from nextpick.sources.workspace import materialize

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_BLOCK_BYTES = 8 << 20
_DOCUMENTS_PER_BATCH = 256


class OpenWindows:
    """Partially filled windows, indexed by a segment tree over remaining capacity.

    Each node stores the largest remaining capacity of any window in its range, or 0 if there is none.
    """

    def __init__(self, window: int):
        self._n_leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._n_leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, window_id: int, capacity: int) -> None:
        self._by_room[capacity].append(window_id)
        self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``length`` tokens and return its ID and remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        capacity = node - self._n_leaves
        window_id = self._by_room[capacity].pop()
        self._refresh(capacity)
        return window_id, capacity

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        max_capacity = capacity if self._by_room[capacity] else 0
        while node and self._tree[node] != max_capacity:
            self._tree[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._tree[node ^ 1])


def pack_best_fit(lengths: list[int], window: int) -> Iterator[tuple[int, int]]:
    """Yield the window ID and offset of each piece, packing them in input order."""
    open_windows, n_windows = OpenWindows(window), 0
    for length in lengths:
        if not 0 < length <= window:
            raise ValueError(f"A piece must hold 1 to {window} tokens, got {length}")
        window_id, capacity = open_windows.take_tightest(length) or (n_windows, window)
        n_windows += window_id == n_windows
        if capacity > length:
            open_windows.add(window_id, capacity - length)
        yield window_id, window - capacity


def tokenise_and_split(
    docs: DataFrame,
    window: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each (doc_id, text) row, append ``end_id``, and split it into pieces of at most ``window`` tokens.

    ``start`` is the piece's token offset in the document, and ``ids`` holds its token IDs as little-endian
    uint32. Null or empty text yields only ``end_id``. Every row counts as a document, including rows with
    a null or duplicate ID, and other columns are ignored. ``tokenizer_path`` is a ``tokenizers`` JSON file
    and defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    path = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    # Broadcast so that workers reuse the tokenizer across tasks. Creating one per task would leak its word cache.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(str(path))
    )

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for block in rebatch_by_text_bytes(batches, _BLOCK_BYTES):
            tokenizer = tokenizer or BlockTokenizer(broadcast_tokenizer.value)
            encoded = tokenizer.encode(block["text"])
            for batch_start in range(0, block.num_rows, _DOCUMENTS_PER_BATCH):
                doc_ids = combine_chunks(
                    block["doc_id"].slice(batch_start, _DOCUMENTS_PER_BATCH)
                )
                yield _pieces(
                    doc_ids, list(islice(encoded, len(doc_ids))), window, end_id
                )
            pa.default_memory_pool().release_unused()

    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8(make_valid_utf8("text")).alias("text")
    )
    return texts.mapInArrow(tokenise_partition, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, window: int = 1024, shard_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (doc_id, start, length) row; other columns pass through.

    Sequences are filled contiguously from offset 0. Each task holds about ``shard_pieces`` rows in memory, so
    drop ``ids`` first if only the layout is needed. Ties in length are broken by doc_id, then start.
    Empty input produces no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    keyed = pieces.select(
        xxhash64("doc_id", "start", "length").alias("key"), struct("*").alias("piece")
    )
    n_salts = salt_count(keyed, "key")
    salt = lit(0) if n_salts is None else pmod(monotonically_increasing_id(), n_salts)

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        rows = pa.Table.from_struct_array(shard["piece"]).sort_by(sort_keys)
        window_ids, offsets = np.array(
            list(pack_best_fit(to_numpy(rows["length"], np.int64).tolist(), window))
        ).T
        sequence_ids = window_ids * n_shards + key[0].as_py()
        return rows.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    schema = (
        StructType(pieces.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    shard_id = (
        pmod(xxhash64("key", salt.cast("long")), lit(n_shards))
        .cast("int")
        .alias("shard")
    )
    return group_by_partition_id(
        keyed.select(shard_id, "piece"), "shard", n_shards
    ).applyInArrow(pack_shard, schema)


def assemble_sequences(
    packed_pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and the doc IDs and lengths of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            rpad(token_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _pieces(
    doc_ids: pa.Array, encoded: list[np.ndarray], window: int, end_id: int
) -> pa.RecordBatch:
    token_counts = np.fromiter(map(len, encoded), np.int64)
    token_ids = np.insert(
        np.concatenate(encoded), np.cumsum(token_counts), end_id
    ).astype("<u4", copy=False)
    n_pieces = token_counts // window + 1
    doc_indices = np.repeat(np.arange(len(encoded)), n_pieces)
    starts = window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
    doc_tokens = token_counts[doc_indices] + 1
    lengths = np.minimum(doc_tokens - starts, window)
    columns = [
        doc_ids.take(doc_indices),
        starts,
        lengths,
        doc_tokens,
        pack_binary(token_ids, np.r_[0, np.cumsum(lengths)]),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
    )
