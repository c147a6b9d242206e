"""Test helpers for comparing results and reading tables without Spark."""

import json
import math
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from nextpick.sources.tables import SCHEMAS


def rows_of(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each shuffle."""

    def collect_counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return collect_counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return collect_counts(node.plan())
        node_counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node.nodeName() == "Exchange"
            else []
        )
        children = node.children()
        return node_counts + [
            count
            for index in range(children.size())
            for count in collect_counts(children.apply(index))
        ]

    df.collect()
    return collect_counts(df._jdf.queryExecution().executedPlan())


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_rows(spark, data_dir: Path, table: str, rows: list[tuple]) -> str:
    path = f"{data_dir}/{table}.parquet"
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode(
        "append"
    ).parquet(path)
    return path


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))
    return str(path)


def read_report(output_dir: Path | str) -> dict:
    return json.loads(Path(output_dir, "report.json").read_text())


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(
            rows_of(rows) if isinstance(rows, DataFrame) else rows, key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def review_histories(data_dir: str, asin_table: str) -> dict[str, list[str]]:
    """Return each reviewer's ASINs in event-time order, keeping only those present in ``asin_table``."""
    asins = {row["asin"] for row in read_table_rows(data_dir, asin_table)}
    events = defaultdict(list)
    for row in read_table_rows(data_dir, "reviews"):
        if (
            row["reviewer_id"] is not None
            and row["unix_review_time"] is not None
            and row["asin"] in asins
        ):
            events[row["reviewer_id"]].append((row["unix_review_time"], row["asin"]))
    return {
        reviewer: [asin for _, asin in sorted(history)]
        for reviewer, history in events.items()
    }


def rating_histories(
    data_dir: str, movies: set[int] | None = None
) -> dict[int, list[tuple[int, int]]]:
    """Return each user's distinct (timestamp, movie) pairs in sorted order."""
    events = defaultdict(set)
    for row in read_table_rows(data_dir, "ratings"):
        user, movie, timestamp = row["user_id"], row["movie_id"], row["rated_at"]
        if None not in (user, movie, timestamp) and (movies is None or movie in movies):
            events[user].add((timestamp, movie))
    return {user: sorted(history) for user, history in events.items()}


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _row_sort_key(row: tuple) -> tuple[str, str]:
    def is_exact(value) -> bool:
        return (
            all(map(is_exact, value))
            if isinstance(value, list)
            else not isinstance(value, float)
        )

    return repr([value for value in row if is_exact(value)]), repr(row)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
