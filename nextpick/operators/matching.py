"""Score rows against a full catalogue in matrix blocks, emitting only the selected scores as rows."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    get,
    posexplode,
    sort_array,
)

from nextpick.operators.batches import (
    split_batches_by_rows,
    to_list_column,
    to_numpy,
    flatten_lists,
    combine_chunks,
)
from nextpick.operators.blocks import map_with_table
from nextpick.operators.ordering import top_per_group
from nextpick.sources.tables import schema_ddl

_CELLS_PER_STEP = 1 << 19
# NumPy's max reduction is slow with fewer column groups than this.
_MIN_GROUPS = 128
NO_MATCH = -np.inf


class Scorer:
    """Scores batches of rows against one block of a catalogue, whose first column is its id."""

    details: ClassVar[tuple[str, ...]] = ()

    def prepare(self, block: pa.Table) -> None:
        """Sort a block by id and load it. Ids must be ascending, because ties go to the lower column index."""
        self.load(block.sort_by(block.column_names[0]))

    def load(self, catalogue: pa.Table) -> None:
        self.ids = combine_chunks(catalogue.column(0))

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a score matrix of input rows by catalogue entries. A score of NO_MATCH excludes an entry."""
        raise NotImplementedError

    def describe(
        self, batch: pa.RecordBatch, row_idx: np.ndarray, entry_idx: np.ndarray
    ) -> list[np.ndarray]:
        """Return the values of the ``details`` fields for the selected matches only."""
        return []

    def rule_out(self, scores: np.ndarray, excluded_ids: pa.ListArray) -> np.ndarray:
        """Set the scores of each row's ``excluded_ids`` to NO_MATCH."""
        ids, offsets = flatten_lists(excluded_ids)
        row_idx = np.repeat(np.arange(len(excluded_ids)), np.diff(offsets))
        entry_idx = find_positions(ids, self.ids)
        scores[row_idx[entry_idx >= 0], entry_idx[entry_idx >= 0]] = NO_MATCH
        return scores


def find_positions(ids: pa.Array, known_ids: pa.Array) -> np.ndarray:
    """Return the index of each id in ``known_ids``, or -1 if it is not found."""
    return to_numpy(pc.index_in(ids, value_set=known_ids).fill_null(-1), np.int64)


def find_top_matches(
    df: DataFrame,
    keys: Sequence[str],
    catalogue_df: DataFrame,
    entry_bytes: int,
    scorer: Scorer,
    count: int,
    decimals: int,
) -> DataFrame:
    """Return ``keys`` and ``matches``, each row's top ``count`` entries as structs of id, score and details.

    Matches are ordered by score rounded to ``decimals``, descending, then by id.
    """
    task = partial(match_batches, scorer, keys=keys, count=count, decimals=decimals)
    schema = matches_schema(df, keys, catalogue_df, scorer)
    return map_with_table(
        df,
        catalogue_df,
        entry_bytes,
        task,
        schema,
        fold=partial(_merge_top_matches, count=count),
    )


def matches_schema(
    df: DataFrame, keys: Sequence[str], catalogue_df: DataFrame, scorer: Scorer
) -> str:
    detail_fields = "".join(f", {name} double" for name in scorer.details)
    match_type = f"struct<sort_key double, id {catalogue_df.dtypes[0][1]}, score double{detail_fields}>"
    return f"{schema_ddl(df.select(*keys))}, matches array<{match_type}>"


def match_batches(
    scorer: Scorer,
    batches: Iterable[pa.RecordBatch],
    block: pa.Table,
    keys: Sequence[str],
    count: int,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each row's top matches within one block of the catalogue. Runs inside a task."""
    fields = ["sort_key", "id", "score", *scorer.details]
    for batch, scores in _score_batches(scorer, batches, block):
        row_idx, entry_idx, sort_key = _top_k_cells(scores, count, decimals)
        values = [
            sort_key,
            scorer.ids.take(entry_idx),
            scores[row_idx, entry_idx],
            *scorer.describe(batch, row_idx, entry_idx),
        ]
        matches = to_list_column(
            pa.StructArray.from_arrays(values, fields),
            np.bincount(row_idx, minlength=len(scores)),
        )
        yield batch.select(keys).append_column("matches", matches)


def merge_matches(per_block: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Merge each row's matches from any number of blocks.

    Only the ``count`` arrays with the best first elements can contribute to the result.
    """
    candidates_df = top_per_group(
        per_block, keys, [get("matches", 0).asc_nulls_last()], count
    )
    sorted_matches = sort_array(flatten(collect_list("matches")))
    return candidates_df.groupBy(*keys).agg(
        F.slice(sorted_matches, 1, count).alias("matches")
    )


def explode_matches(matches_df: DataFrame, rank_col: str, **fields: str) -> DataFrame:
    """Return one row per match with a 1-based ``rank_col``. ``fields`` maps output names to match struct fields."""
    keys = matches_df.drop("matches").columns
    exploded_df = matches_df.select(
        *keys, posexplode("matches").alias("place", "match")
    )
    field_cols = [col(f"match.{field}").alias(name) for name, field in fields.items()]
    return exploded_df.select(*keys, (col("place") + 1).alias(rank_col), *field_cols)


def find_all_matches(
    df: DataFrame,
    keys: Sequence[str],
    catalogue_df: DataFrame,
    entry_bytes: int,
    scorer: Scorer,
) -> DataFrame:
    """Return ``keys``, ``id`` and ``score`` for every match that the scorer does not exclude."""

    def match_block(
        batches: Iterator[pa.RecordBatch], block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        for batch, scores in _score_batches(scorer, batches, block):
            row_idx, entry_idx = np.nonzero(scores > NO_MATCH)
            matches = (
                batch.select(keys)
                .take(row_idx)
                .append_column("id", scorer.ids.take(entry_idx))
            )
            yield matches.append_column("score", pa.array(scores[row_idx, entry_idx]))

    schema = (
        f"{schema_ddl(df.select(*keys))}, id {catalogue_df.dtypes[0][1]}, score double"
    )
    return map_with_table(df, catalogue_df, entry_bytes, match_block, schema)


def _merge_top_matches(left: pa.Table, right: pa.Table, count: int) -> pa.Table:
    """Merge the matches for the same rows from two blocks, keeping the top ``count`` per row."""
    flattened = [flatten_lists(side["matches"]) for side in (left, right)]
    matches = pa.concat_arrays([values for values, _ in flattened])
    row_idx = np.concatenate(
        [np.repeat(np.arange(len(left)), np.diff(offsets)) for _, offsets in flattened]
    )
    sort_table = pa.table(
        {
            "row": row_idx,
            "sort_key": matches.field("sort_key"),
            "id": matches.field("id"),
        }
    )
    sorted_idx = to_numpy(
        pc.sort_indices(
            sort_table, [(name, "ascending") for name in sort_table.column_names]
        ),
        np.int64,
    )
    lengths = np.bincount(row_idx, minlength=len(left))
    top_idx = sorted_idx[
        np.arange(len(row_idx)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        < count
    ]
    top_matches = to_list_column(matches.take(top_idx), np.minimum(lengths, count))
    return left.drop_columns("matches").append_column("matches", top_matches)


def _top_k_cells(
    scores: np.ndarray, count: int, decimals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, column index and sort key of each row's top ``count`` scores.

    Each row's results are ordered by ascending sort key, and ties go to the lower column index.
    """
    # The maxima of ``count`` column groups are distinct cells, so their minimum is a lower bound for the top scores.
    n_groups = min(scores.shape[1], max(3 * count, _MIN_GROUPS))
    group_maxima = (
        scores[:, : scores.shape[1] // n_groups * n_groups]
        .reshape(len(scores), -1, n_groups)
        .max(axis=1)
    )
    kth = max(n_groups - count, 0)
    cutoff = np.partition(group_maxima, kth, axis=1)[:, kth] - 2 * 10.0**-decimals
    row_idx, col_idx = _nonzero_cells(
        scores >= np.maximum(cutoff, np.finfo(scores.dtype).min)[:, None]
    )
    values = scores[row_idx, col_idx]
    sort_key = 0.0 - np.sign(values) * np.floor(np.abs(values) * 10.0**decimals + 0.5)

    n_candidates = np.bincount(row_idx, minlength=len(scores))[:, None]
    is_filled = np.arange(n_candidates.max()) < n_candidates
    padded = np.full(is_filled.shape, np.inf)
    padded[is_filled] = sort_key
    sorted_idx = (
        np.argsort(padded, axis=1, kind="stable")
        + np.cumsum(n_candidates, axis=0)
        - n_candidates
    )
    top_idx = sorted_idx[:, :count][is_filled[:, :count]]
    return row_idx[top_idx], col_idx[top_idx], sort_key[top_idx]


def _nonzero_cells(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.nonzero`` of a 2-D mask via the flattened array, which is several times faster."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _score_batches(
    scorer: Scorer, batches: Iterable[pa.RecordBatch], block: pa.Table
) -> Iterator[tuple]:
    scorer.prepare(block)
    for batch in split_batches_by_rows(
        batches, max(16, _CELLS_PER_STEP // block.num_rows)
    ):
        yield batch, scorer.scores(batch)
