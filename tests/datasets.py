"""Edge-case variants of the standard tables. All data quality issues here are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

MODEL_TABLES = ["product_vectors", "movie_vectors", "net_layers", "tree_nodes"]
NULLABLE_COLUMNS = {
    "ratings": ["user_id", "movie_id", "rating", "rated_at"],
    "movies": ["title", "genres"],
    "reviews": ["reviewer_id", "asin", "unix_review_time", "overall"],
    "products": ["title", "categories"],
    "campaign_calls": [
        "age",
        "job",
        "balance",
        "campaign",
        "previous",
        "poutcome",
        "y",
    ],
    "file_lines": ["line"],
    "rank_requests": [],
    "eval_scores": ["reviewer_id", "asin", "label", "score"],
}
# Columns to skew by assigning one hot key to about a third of the rows.
SKEW_KEYS = {
    "ratings": ["user_id"],
    "reviews": ["reviewer_id"],
    "eval_scores": ["model", "step", "reviewer_id"],
}
TABLES_ALLOWING_DUPLICATES = ["ratings", "reviews", "rank_requests", "eval_scores"]
EXTRA_RATINGS = [
    {"user_id": -1, "movie_id": 2**62, "rating": 0.0, "rated_at": -1},
    {"user_id": -1, "movie_id": -5, "rating": 0.0, "rated_at": -86_401},
    {"user_id": -1, "movie_id": 7, "rating": float("inf"), "rated_at": 0},
    {"user_id": -2, "movie_id": -5, "rating": -1.0, "rated_at": None},
    {"user_id": -2, "movie_id": -5, "rating": 2.0, "rated_at": None},
    {"user_id": -3, "movie_id": 8, "rating": float("nan"), "rated_at": 5},
]


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write shuffled copies of the tables with nulls, duplicates, one heavily duplicated row and hot keys."""
    rng = np.random.default_rng(7)
    for name in [*NULLABLE_COLUMNS, *MODEL_TABLES]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        is_hot = rng.random(table.num_rows) < 1 / 3
        for column in SKEW_KEYS.get(name, []):
            table = _replace(
                table,
                column,
                pc.if_else(is_hot, table[column].drop_null()[0], table[column]),
            )
        for column in NULLABLE_COLUMNS.get(name, []):
            masked_indices = pa.array(
                np.arange(table.num_rows), mask=rng.random(table.num_rows) < 0.02
            )
            table = _replace(table, column, table[column].take(masked_indices))
        if name in TABLES_ALLOWING_DUPLICATES:
            duplicate_indices = [
                *rng.choice(table.num_rows, table.num_rows // 10),
                *[1] * 80,
            ]
            table = pa.concat_tables([table, table.take(duplicate_indices)])
        if name == "ratings":
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(EXTRA_RATINGS, table.schema)]
            )
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the model tables unchanged and write the data tables with no rows."""
    for name in [*NULLABLE_COLUMNS, *MODEL_TABLES]:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _replace(table: pa.Table, column: str, values: pa.ChunkedArray) -> pa.Table:
    return table.set_column(table.column_names.index(column), column, values)
