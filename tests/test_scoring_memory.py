import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest
from nextpick.operators.batches import to_list_column
from nextpick.operators.blocks import map_with_table
from nextpick.settings import Limit
from tests.support import rows_of


def make_similarity_block(similarities, has_link):
    """Build an Arrow table with one row per similarity matrix column, in reverse column order."""
    ids = np.arange(similarities.shape[1])[::-1]
    column, source = np.nonzero(has_link.T[ids])
    links = pa.StructArray.from_arrays(
        [source, similarities[source, ids[column]]], ["item_i", "similarity"]
    )
    return pa.table(
        {"item_j": ids, "links": to_list_column(links, has_link.sum(axis=0)[ids])}
    )


def make_basket_batch(ratings, has_rated):
    lengths = has_rated.sum(axis=1)
    items = to_list_column(np.nonzero(has_rated)[1], lengths)
    values = to_list_column(ratings[has_rated], lengths)
    return pa.record_batch(
        {"user": np.arange(len(ratings)), "items": items, "values": values}
    )


def test_task_releases_each_block_before_reading_the_next(spark, set_limits):
    set_limits({Limit.BROADCAST_BYTES: 8, Limit.BLOCK_BYTES: 800_000})
    freed_bytes = []

    def task(batches, block):
        initial_bytes = pa.total_allocated_bytes()
        weakref.finalize(
            block,
            lambda: freed_bytes.append(initial_bytes - pa.total_allocated_bytes()),
        )
        yield pa.record_batch(
            {
                "n_rows": [len(block)],
                "freed": pa.array([freed_bytes], pa.list_(pa.int64())),
            }
        )

    rows = rows_of(
        map_with_table(
            spark.range(1),
            spark.range(300_000),
            8,
            task,
            "n_rows bigint, freed array<bigint>",
        )
    )
    assert sum(n_rows for n_rows, _ in rows) == 300_000
    assert [n_bytes > 700_000 for n_bytes in rows[-1][1]] == [True, True]
