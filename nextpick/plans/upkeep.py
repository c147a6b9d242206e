"""Incremental table maintenance: upserts, co-occurrence count updates and date partition backfills."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from nextpick.functions.arrays import last_category
from nextpick.functions.numbers import SECONDS_PER_DAY
from nextpick.operators.incremental import CooccurrenceCounts
from nextpick.operators.joins import shuffle_join, left_join_stored
from nextpick.operators.neighbours import top_neighbours
from nextpick.operators.ratings import (
    RATING_COLUMNS,
    current_ratings,
    get_rating_changes,
)
from nextpick.plans.collaborative import TOP_N, movie_audiences
from nextpick.session import parallel_map
from nextpick.sources.feeds import read_lines
from nextpick.sources.parsers import (
    parse_product_lines,
    parse_rating_lines,
    rejected_lines,
    valid_rows,
)
from nextpick.sources.sinks import (
    has_date_partition,
    read_date_partitions,
    write_date_partition,
    write_table,
)
from nextpick.sources.tables import SCHEMAS, read_input, table_path
from nextpick.sources.versions import UpsertTable
from nextpick.sources.workspace import new_scratch_dir, materialize

BACKFILL_DATES = (20161025, 20171025, 20181025)


def merge_rating_delivery(
    spark: SparkSession,
    ratings_path: str,
    delivery_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Upsert a CSV batch into the current ratings table, bootstrapping it from ``ratings_path`` on the first run.

    Only ratings newer than the stored ones are written, so stale or replayed batches change nothing.
    Returns the merged table, with each row's ``outcome`` for this batch.
    """
    table = UpsertTable(
        spark,
        f"{output_dir}/current_ratings",
        f"{SCHEMAS['ratings']}, outcome string",
        RATING_COLUMNS[:2],
    )
    if table.latest_version() < 0:
        initial_ratings = current_ratings(read_input(spark, ratings_path, "ratings"))
        table.write_snapshot(
            initial_ratings.withColumn("outcome", lit("inserted")), version=0
        )
    version = table.latest_version() + 1

    parsed = parse_rating_lines(
        read_lines(spark, delivery_path, "ratings", input_format)
    )
    _write_quarantine(parsed, output_dir, version)
    table.commit(get_rating_changes(table.read(), valid_rows(parsed)), version)
    return table.read(with_version=True).selectExpr(
        *RATING_COLUMNS, f"if(version = {version}, outcome, 'kept') AS outcome"
    )


def merge_product_dump(
    spark: SparkSession,
    products_path: str,
    dump_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Upsert a metadata dump into the product table, bootstrapping it from ``products_path`` on the first run.

    The last valid line for a product overwrites its entire row. Returns the merged table, with each
    row's ``outcome`` for this dump and its previous category as ``old_category``.
    """
    schema = "asin string, title string, category string, old_category string, outcome string"
    table = UpsertTable(spark, f"{output_dir}/catalogue", schema, ["asin"])
    category = last_category(col("categories")).alias("category")
    if table.latest_version() < 0:
        products = read_input(spark, products_path, "products").select(
            "asin", "title", category
        )
        table.write_snapshot(
            products.selectExpr(
                "*", "string(NULL) AS old_category", "'inserted' AS outcome"
            ),
            version=0,
        )
    version = table.latest_version() + 1

    parsed = materialize(
        parse_product_lines(read_lines(spark, dump_path, "meta", input_format)),
        "products",
    )
    _write_quarantine(parsed, output_dir, version)
    incoming = (
        valid_rows(parsed)
        .groupBy("asin")
        .agg(max_by(struct("title", category), "line_id").alias("product"))
    )
    existing = table.read().selectExpr(
        "asin", "category AS old_category", "'replaced' AS outcome"
    )
    changes = left_join_stored(
        incoming.select("asin", "product.*"), existing, ["asin"]
    ).fillna("inserted", ["outcome"])
    table.commit(changes, version)
    return table.read(with_version=True).selectExpr(
        "asin",
        "title",
        "category",
        f"if(version = {version}, old_category, category) AS old_category",
        f"if(version = {version}, outcome, 'kept') AS outcome",
    )


def update_cooccurrence(
    spark: SparkSession,
    ratings_path: str,
    delivery_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Add a CSV batch to the stored co-occurrence counts, bootstrapping them from ``ratings_path`` on the first run.

    Returns each movie pair's shared user count before and after the batch, and its updated similarity.
    """
    counts = CooccurrenceCounts(spark, output_dir)
    counts.add(read_input(spark, ratings_path, "ratings"), version=0)
    previous_version = counts.latest_version()

    parsed = parse_rating_lines(
        read_lines(spark, delivery_path, "ratings", input_format)
    )
    _write_quarantine(parsed, output_dir, previous_version + 1)
    counts.add(valid_rows(parsed), previous_version + 1)
    previous_counts = counts.pair_counts(previous_version).withColumnRenamed(
        "n_both", "n_before"
    )
    return shuffle_join(
        counts.similarities(), previous_counts, ["item_i", "item_j"], "left"
    ).selectExpr(
        "item_i AS movie_i",
        "item_j AS movie_j",
        "coalesce(n_before, 0) AS n_before",
        "n_both AS n_after",
        "similarity",
    )


def backfill_neighbours(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    dates: Sequence[int],
    top_n: int = TOP_N,
) -> DataFrame:
    """Write each movie's top N neighbours as of the end of each UTC date (yyyyMMdd), one partition per date.

    Completed partitions are skipped, so an interrupted backfill can safely be rerun.
    """
    ratings = read_input(spark, ratings_path, "ratings")
    table_dir = f"{output_dir}/neighbours"
    cutoffs = {ds: _day_start_epoch(ds) + SECONDS_PER_DAY for ds in dates}

    def write_snapshot(ds: int) -> None:
        neighbours = top_neighbours(
            movie_audiences(ratings.filter(col("rated_at") < cutoffs[ds])), top_n
        )
        snapshot = neighbours.selectExpr(
            "item_i AS movie_id", "rank_no", "item_j AS neighbour_id", "similarity"
        )
        write_date_partition(snapshot, table_dir, ds)

    parallel_map(
        spark,
        write_snapshot,
        [ds for ds in cutoffs if not has_date_partition(spark, table_dir, ds)],
    )
    schema = "movie_id bigint, rank_no int, neighbour_id bigint, similarity double"
    snapshots = read_date_partitions(spark, table_dir, schema, dates)
    return snapshots.select("ds", "movie_id", "rank_no", "neighbour_id", "similarity")


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the ratings feed and return the current ratings."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "file_lines")
    return merge_rating_delivery(
        spark, *paths, new_scratch_dir(spark, "current-ratings")
    )


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product metadata feed and return the product-to-category table."""
    paths = table_path(data_dir, "products"), table_path(data_dir, "file_lines")
    return merge_product_dump(spark, *paths, new_scratch_dir(spark, "catalogue"))


def cooccurrence_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie co-occurrence counts before and after applying the ratings feed."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "file_lines")
    return update_cooccurrence(spark, *paths, new_scratch_dir(spark, "cooccurrence"))


def neighbour_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each movie's top 20 neighbours as of each date in ``BACKFILL_DATES``."""
    return backfill_neighbours(
        spark,
        table_path(data_dir, "ratings"),
        new_scratch_dir(spark, "backfill"),
        BACKFILL_DATES,
    )


def _day_start_epoch(ds: int) -> int:
    return int(datetime.strptime(str(ds), "%Y%m%d").replace(tzinfo=UTC).timestamp())


def _write_quarantine(parsed: DataFrame, output_dir: str, version: int) -> None:
    write_table(rejected_lines(parsed), output_dir, f"quarantine/version={version}")
