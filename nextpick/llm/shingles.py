"""Word shingling and shingle document frequencies.

A shingle unique to one document is in no intersection, so such shingles only need to be counted. To find
the shared ones, each block of documents sends each distinct shingle once to the task that owns its hash
range. This pre-aggregation limits skew: even a shingle in a third of all documents costs one entry per block.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from nextpick.llm.selection import document_key_columns
from nextpick.llm.texts import (
    ROW_BYTES,
    pack_binary,
    concat_ranges,
    find_run_bounds,
    rebatch_by_text_bytes,
    unpack_binary,
    encode_utf8,
)
from nextpick.operators.batches import to_numpy, flatten_lists, combine_chunks
from nextpick.operators.blocks import group_by_partition_id
from nextpick.settings import get_parallelism

# Document indices within a block must fit in 16 bits.
_BLOCK_BYTES = (1 << 14) * ROW_BYTES
# Target bytes of input text per hash range.
_RANGE_BYTES = 8 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A request lists a block's shingles in one hash range, each with its first document index and document count.
# A block's manifest (non-null doc_ids) lists its documents and the remaining (shingle, document index) postings.
_MESSAGE_SCHEMA = (
    "hash_range int, block bigint, shingles binary, holders binary, counts binary, "
    "doc_ids array<bigint>, text_hashes array<bigint>"
)
_PROFILE_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, shared binary, frequencies binary"
_NULL_DOC_LIST = pa.scalar(None, pa.list_(pa.int64()))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return one row per (doc_id, text) with ``text_hash``, ``n_shingles`` and the document's shared shingles.

    ``shared`` holds the 64-bit hashes of shingles that also occur in other documents, in a global order of
    ascending frequency. ``frequencies`` holds one byte per shingle: floor(log2(document frequency)).
    ``set_digest`` is identical for identical sets. All three are null unless at least ``percent`` of the
    document's shingles are shared, since it cannot otherwise reach that similarity with any other document.
    """
    texts = docs.select(*document_key_columns(), encode_utf8(col("text")).alias("text"))
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_ranges = max(
        get_parallelism(docs.sparkSession), math.ceil(n_bytes / _RANGE_BYTES)
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in enumerate(
            rebatch_by_text_bytes(batches, _BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _build_frequency_requests(
                block, block_id, shingle_words, n_ranges
            )

    # Sort so that a retried task builds the same blocks; some of their messages may already have been consumed.
    requests = texts.sortWithinPartitions("text_hash", "doc_id").mapInArrow(
        build_requests, _MESSAGE_SCHEMA
    )
    responses = group_by_partition_id(requests, "hash_range", n_ranges).applyInArrow(
        _build_frequency_responses, _MESSAGE_SCHEMA
    )
    return responses.groupBy("block").applyInArrow(
        lambda messages: _profiles(messages, percent), _PROFILE_SCHEMA
    )


def hash_shingles(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle in a binary column, including duplicates."""
    strings = combine_chunks(texts).cast(pa.binary()).view(pa.string())
    tokens, bounds = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(strings)))
    is_word = to_numpy(pc.binary_length(tokens), bool)
    words = tokens.view(pa.binary()).dictionary_encode()
    vocabulary_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(words.dictionary, object)), np.uint64
    )
    word_hashes = np.r_[
        vocabulary_hashes[to_numpy(words.indices, np.int32)[is_word]],
        np.zeros(shingle_words, np.uint64),
    ]
    bounds = np.r_[0, np.cumsum(is_word)][bounds]

    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    row_indices = np.repeat(np.arange(len(n_words), dtype=np.int32), n_shingles)
    starts = concat_ranges(bounds[:-1], n_shingles)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_words):
        hashes = mix_hash64(
            hashes + word_hashes[starts + offset] * (n_words > offset)[row_indices]
        )
    return hashes, row_indices


def _build_frequency_requests(
    block: pa.Table, block_id: int, shingle_words: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    shingles, doc_indices = hash_shingles(block["text"], shingle_words)
    order = np.argsort(shingles, kind="stable")
    shingles, doc_indices = shingles[order], doc_indices[order].astype(np.uint16)
    is_first_doc = np.ones(len(order), bool)
    is_extra_doc = np.zeros(len(order), bool)
    is_first_doc[1:] = shingles[1:] != shingles[:-1]
    is_extra_doc[1:] = ~is_first_doc[1:] & (doc_indices[1:] != doc_indices[:-1])
    is_distinct = is_first_doc | is_extra_doc

    set_sizes = np.bincount(doc_indices[is_distinct], minlength=block.num_rows)
    manifest_columns = [
        pack_binary(values, [0, len(values)])
        for values in (shingles[is_extra_doc], doc_indices[is_extra_doc], set_sizes)
    ]
    key_columns = [
        pa.ListArray.from_arrays([0, block.num_rows], combine_chunks(block[name]))
        for name in ("doc_id", "text_hash")
    ]
    yield _build_message_batch(
        np.array([xxhash.xxh3_64_intdigest(block_id.to_bytes(8)) % n_ranges]),
        block_id,
        manifest_columns + key_columns,
    )

    doc_counts = np.bincount(np.cumsum(is_first_doc)[is_distinct])[1:].astype(np.uint16)
    shingles, doc_indices = shingles[is_first_doc], doc_indices[is_first_doc]
    hash_ranges = (shingles >> np.uint64(32)).astype(np.int64) * n_ranges >> 32
    # Sort by document index within each hash range so that the indices compress well.
    order = np.argsort(hash_ranges << 16 | doc_indices)
    bounds = find_run_bounds(hash_ranges)
    columns = [
        pack_binary(values[order], bounds)
        for values in (shingles, doc_indices, doc_counts)
    ]
    yield _build_message_batch(
        hash_ranges[bounds[:-1]],
        block_id,
        columns + [pa.repeat(_NULL_DOC_LIST, len(bounds) - 1)] * 2,
    )


def _build_message_batch(
    hash_ranges: np.ndarray, block_id: int, columns: list[pa.Array]
) -> pa.RecordBatch:
    names = [
        "hash_range",
        "block",
        "shingles",
        "holders",
        "counts",
        "doc_ids",
        "text_hashes",
    ]
    return pa.record_batch(
        [hash_ranges.astype(np.int32), np.full(len(hash_ranges), block_id), *columns],
        names=names,
    )


def _build_frequency_responses(messages: pa.Table) -> pa.Table:
    """Filter each request to its shared shingles and replace counts with log2 frequencies. Manifests pass through."""
    manifests, requests = _split_messages_by_type(messages)
    shingles, bounds = unpack_binary(requests["shingles"], np.uint64)
    _, codes = np.unique(shingles, return_inverse=True)
    doc_frequencies = np.bincount(
        codes, unpack_binary(requests["counts"], np.uint16)[0]
    )[codes]
    shared_indices = np.flatnonzero(doc_frequencies > 1)
    doc_indices = unpack_binary(requests["holders"], np.uint16)[0]
    response_columns = {
        "shingles": shingles[shared_indices],
        "holders": doc_indices[shared_indices],
        "counts": np.log2(doc_frequencies[shared_indices]).astype(np.uint8),
    }
    for name, values in response_columns.items():
        column = pack_binary(values, np.searchsorted(shared_indices, bounds)).cast(
            requests[name].type
        )
        requests = requests.set_column(requests.column_names.index(name), name, column)
    return pa.concat_tables(
        [
            manifests,
            requests.filter(np.diff(np.searchsorted(shared_indices, bounds)) > 0),
        ]
    )


def _split_messages_by_type(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_manifest = messages["doc_ids"].is_valid()
    return messages.filter(is_manifest), messages.filter(pc.invert(is_manifest))


def _profiles(messages: pa.Table, percent: int) -> pa.Table:
    manifest, responses = _split_messages_by_type(messages)
    set_sizes = unpack_binary(manifest["counts"], np.int64)[0]
    response_shingles, extra_shingles = (
        unpack_binary(table["shingles"], np.uint64)[0]
        for table in (responses, manifest)
    )
    doc_indices = np.concatenate(
        [
            unpack_binary(table["holders"], np.uint16)[0]
            for table in (responses, manifest)
        ]
    )
    frequencies = unpack_binary(responses["counts"])[0]
    order = np.argsort(response_shingles)
    frequencies = np.r_[
        frequencies,
        frequencies[order[np.searchsorted(response_shingles[order], extra_shingles)]],
    ]
    shingles = np.r_[response_shingles, extra_shingles]

    n_shared = np.bincount(doc_indices, minlength=len(set_sizes))
    is_candidate = (set_sizes > 0) & (100 * n_shared >= percent * set_sizes)
    posting_indices = np.flatnonzero(is_candidate[doc_indices])
    posting_indices = posting_indices[
        np.lexsort(
            (
                shingles[posting_indices],
                frequencies[posting_indices],
                doc_indices[posting_indices],
            )
        )
    ]
    shingles, bounds = (
        shingles[posting_indices],
        np.r_[0, np.cumsum(n_shared * is_candidate)],
    )
    doc_ids, text_hashes = (
        combine_chunks(manifest[name]).flatten() for name in ("doc_ids", "text_hashes")
    )
    # A set with unique shingles cannot equal any other set, so seed its digest with the text hash.
    seeds = np.where(n_shared < set_sizes, to_numpy(text_hashes, np.uint64), 0).tolist()
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end], seed)
        for (start, end), seed in zip(pairwise(bounds), seeds)
    ]
    set_columns = [
        pa.array(digests, pa.binary()),
        pack_binary(shingles, bounds),
        pack_binary(frequencies[posting_indices], bounds),
    ]
    columns = [
        doc_ids,
        text_hashes,
        set_sizes,
        *(pc.if_else(is_candidate, column, None) for column in set_columns),
    ]
    return pa.table(
        columns,
        names=[
            "doc_id",
            "text_hash",
            "n_shingles",
            "set_digest",
            "shared",
            "frequencies",
        ],
    )
