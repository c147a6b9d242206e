import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nextpick.llm import queries
from nextpick.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenise_and_split,
    pack_pieces,
)
from nextpick.llm.tokens import BlockTokenizer
from nextpick.settings import Limit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import read_table_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "é",
    "😀",
    "日本",
    "12",
    ".",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "the", "Word", "<", "<|endoftext|>"]), max_size=12
).map("".join)


@cache
def tokenizers(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text()
    return Tokenizer.from_str(tokenizer_json), BlockTokenizer(
        Tokenizer.from_str(tokenizer_json)
    )


def reference_token_ids(text):
    return [*tokenizers()[0].encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(TEXTS | st.text(), max_size=6))
def test_block_tokenizer_matches_base_tokenizer(name, texts):
    base_tokenizer, block_tokenizer = tokenizers(name)
    encoded = block_tokenizer.encode(
        pa.chunked_array([[text.encode() for text in texts]], pa.binary())
    )
    assert [ids.tolist() for ids in encoded] == [
        base_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 40).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_selects_bin_with_least_remaining_capacity(case):
    window, lengths = case
    remaining_capacities = []
    for length, (bin_index, offset) in zip(
        lengths, pack_best_fit(lengths, window), strict=True
    ):
        if feasible_capacities := [
            capacity for capacity in remaining_capacities if capacity >= length
        ]:
            assert remaining_capacities[bin_index] == min(feasible_capacities)
        else:
            assert bin_index == len(remaining_capacities)
            remaining_capacities.append(window)
        assert offset == window - remaining_capacities[bin_index]
        remaining_capacities[bin_index] -= length


def count_tokens_by_sequence(pieces, window):
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= window
    return token_counts


def test_packs_every_token_of_standard_documents_exactly_once(spark, medium_dir):
    pieces = queries.packed_pieces(spark, medium_dir).collect()
    expected = []
    for row in read_table_rows(medium_dir, "documents"):
        ids = np.array(reference_token_ids(row["text"]), "<u4")
        chunks = [
            (start, ids[start : start + 1024]) for start in range(0, len(ids), 1024)
        ]
        expected += [
            (row["doc_id"], start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks
        ]
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert np.mean(list(count_tokens_by_sequence(pieces, 1024).values())) > 0.98 * 1024


def test_packs_edge_case_rows_across_many_shards(spark, tiny_limits):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        "a" + " a" * 63,
        *(generate_text(n, n) for n in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (3, "same id"),
        *[(-1, "one hot row")] * 300,
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, "documents", rows), "ids", "start", "length"
    )
    pieces = with_conflicting_columns(
        tokenise_and_split(docs, window=64), "offset", "shard", "piece"
    )
    packed_df = pack_pieces(pieces, window=64, shard_pieces=100)
    packed_rows = packed_df.collect()
    encoded = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    chunks = [
        (doc_id, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    expected = Counter(
        (doc_id, start, np.array(ids, "<u4").tobytes()) for doc_id, start, ids in chunks
    )
    assert (
        Counter((piece.doc_id, piece.start, bytes(piece.ids)) for piece in packed_rows)
        == expected
    )
    n_shards = -(-len(packed_rows) // 100)
    assert (
        len(
            {
                piece.sequence_id % n_shards
                for piece in packed_rows
                if piece.doc_id == -1
            }
        )
        > 1
    )

    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df, 64, pad_id=7).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in packed_rows
    )
    for sequence_id, n_tokens in count_tokens_by_sequence(packed_rows, 64).items():
        assert np.frombuffer(sequences[sequence_id], "<u4")[n_tokens:].tolist() == [
            7
        ] * (64 - n_tokens)


def test_handles_empty_input(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenise_and_split(create_corpus_df(spark, "documents", [])))
        ).collect()
        == []
    )


def test_packing_is_unchanged_when_shards_share_tasks(spark, set_limits):
    pieces = spark.range(2000).selectExpr(
        "id AS doc_id", "0L AS start", "1 + pmod(xxhash64(id), 1024) AS length"
    )
    expected = sorted(pack_pieces(pieces, shard_pieces=100).collect())
    set_limits({Limit.GROUP_TASKS: 3})
    packed_rows = (
        pack_pieces(pieces, shard_pieces=100)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:-1] for row in packed_rows) == expected and {
        row.task for row in packed_rows
    } == {0, 1, 2}
