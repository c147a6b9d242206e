"""Schemas and readers for the input tables, stored as Parquet or as CSV with a header."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextpick.sources.files import exists

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "reviews": (
        "reviewer_id string, asin string, unix_review_time bigint, overall double, "
        "helpful array<int>, review_text string"
    ),
    "products": "asin string, title string, price double, brand string, categories array<array<string>>",
    "campaign_calls": (
        "call_id bigint, age int, job string, marital string, education string, in_default string, "
        "balance int, housing string, loan string, contact string, call_day int, call_month string, "
        "duration int, campaign int, pdays int, previous int, poutcome string, y string"
    ),
    "file_lines": "line_id bigint, feed string, line string",
    "rank_requests": (
        "request_id bigint, reviewer_id string, history array<string>, candidates array<string>, "
        "top_n int, requested_at timestamp_ntz"
    ),
    "eval_scores": (
        "model string, step int, reviewer_id string, asin string, label int, score double, scored_at timestamp_ntz"
    ),
    "product_vectors": "asin string, embedding array<float>, bias float",
    "movie_vectors": "movie_id bigint, input_vec array<float>, output_vec array<float>, bias float",
    "word_vectors": "word string, n_tokens bigint, vector array<float>",
    "net_layers": "net string, layer_no int, activation string, weights array<array<float>>, bias array<float>",
    "tree_nodes": (
        "tree_no int, node_no int, kind string, feature string, threshold double, "
        "left_values array<string>, leaf_weight double"
    ),
}

# RFC 4180 quoting with whitespace preserved. A null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to something else; U+FFFF is reserved and never appears in input.
_NULL_SENTINEL = chr(0xFFFF)


def schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame backed by a local relation, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table from ``<data_dir>/<table>.parquet``."""
    return read_input(spark, table_path(data_dir, table), table)


def read_model_table(spark: SparkSession, model_dir: str, table: str) -> DataFrame:
    """Read one table of a saved model. Model directories use the same layout as data directories."""
    if not exists(spark, table_path(model_dir, table)):
        raise FileNotFoundError(
            f"No stored model in {model_dir}: the table {table} is missing"
        )
    return read_table(spark, model_dir, table)


def read_input(
    spark: SparkSession, path: str, table: str, input_format: str = "parquet"
) -> DataFrame:
    """Read ``parquet``, ``csv`` or ``multiline-csv`` files from any path using a standard table's schema."""
    if input_format == "parquet":
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    if input_format in ("csv", "multiline-csv"):
        separator = ";" if table == "campaign_calls" else ","
        return read_csv(
            spark,
            path,
            SCHEMAS[table],
            separator,
            multi_line=input_format == "multiline-csv",
        )
    raise ValueError(
        f"input_format must be 'parquet', 'csv' or 'multiline-csv', got {input_format!r}"
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None,
    separator: str = ",",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV, matching fields to ``schema`` by position. Malformed fields become null.

    Without a schema, names and types are inferred in an extra pass. ``multi_line`` allows line breaks
    in quoted fields but makes files non-splittable, so each file is read by a single task.
    """
    reader = spark.read.options(
        sep=separator, header=header, multiLine=multi_line, **CSV_OPTIONS
    )
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, nullValue=_NULL_SENTINEL)
