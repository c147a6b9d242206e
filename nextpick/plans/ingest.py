"""Ingest raw text feeds into typed tables, quarantining malformed lines.

``input_format`` is 'text' for plain files and 'parquet' for a table of lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from nextpick.functions.arrays import last_category
from nextpick.session import temporary_settings
from nextpick.sources.feeds import read_lines
from nextpick.sources.parsers import (
    JSON_SETTINGS,
    parse_point_lines,
    parse_product_lines,
    parse_rating_lines,
    parse_review_lines,
    valid_rows,
)
from nextpick.sources.sinks import write_by_status
from nextpick.sources.tables import read_input, table_path
from nextpick.sources.workspace import new_scratch_dir, materialize


def ingest_ratings(
    spark: SparkSession, lines_path: str, output_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Load a ratings CSV with a header into ``ratings`` and return every line with its parse status."""
    parsed = parse_rating_lines(read_lines(spark, lines_path, "ratings", input_format))
    return write_by_status(parsed, output_dir, "ratings").drop("line")


def ingest_reviews(
    spark: SparkSession, dump_path: str, output_dir: str, input_format: str = "parquet"
) -> DataFrame:
    """Load a JSON Lines review dump into ``reviews`` and return every line with its parse status."""
    with temporary_settings(spark, JSON_SETTINGS):
        parsed = parse_review_lines(
            read_lines(spark, dump_path, "reviews", input_format)
        )
        return write_by_status(parsed, output_dir, "reviews").drop("line")


def ingest_products(
    spark: SparkSession,
    dump_path: str,
    reviews_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Load products that have reviews from a dump of dict literals into ``products`` and return the valid rows."""
    parsed = parse_product_lines(read_lines(spark, dump_path, "meta", input_format))
    reviewed_asins = materialize(
        read_input(spark, reviews_path, "reviews")
        .selectExpr("asin", "true AS is_reviewed")
        .distinct(),
        "reviewed",
    )
    reviewed_or_rejected = parsed.join(reviewed_asins, "asin", "left").filter(
        "is_reviewed OR status != 'ok'"
    )
    products = reviewed_or_rejected.select(
        *parsed.columns, last_category(col("categories")).alias("category")
    )
    return valid_rows(write_by_status(products, output_dir, "products"))


def ingest_points(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    input_format: str = "parquet",
    allow_unlabelled: bool = False,
) -> DataFrame:
    """Load LIBSVM-style sparse points into ``points`` and return every line with its parse status."""
    parsed = parse_point_lines(
        read_lines(spark, lines_path, "points", input_format), allow_unlabelled
    )
    return write_by_status(parsed, output_dir, "points")


def rating_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the ratings feed as typed rows with status 'ok', 'header' or 'rejected'."""
    return ingest_ratings(
        spark, table_path(data_dir, "file_lines"), new_scratch_dir(spark, "ratings")
    )


def review_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the reviews feed as typed rows with status 'ok' or 'rejected'."""
    return ingest_reviews(
        spark, table_path(data_dir, "file_lines"), new_scratch_dir(spark, "reviews")
    )


def product_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product metadata feed and return the valid rows for products that have reviews."""
    paths = table_path(data_dir, "file_lines"), table_path(data_dir, "reviews")
    return ingest_products(spark, *paths, new_scratch_dir(spark, "products"))


def sparse_points_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the points feed and return the valid rows as sparse vectors of equal dimension."""
    points = valid_rows(
        ingest_points(
            spark, table_path(data_dir, "file_lines"), new_scratch_dir(spark, "points")
        )
    )
    n_features = points.selectExpr(
        "coalesce(max(array_max(feature_indices)) + 1, 0)"
    ).scalar()
    return points.select(
        "line_id",
        "label",
        n_features.alias("n_features"),
        "feature_indices",
        "feature_values",
    )
