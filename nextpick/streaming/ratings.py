"""Streaming jobs that incrementally maintain tables from ratings. Each returns its table after the stream terminates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    reverse,
    sort_array,
    struct,
)

from nextpick.functions.numbers import SECONDS_PER_DAY, floor_divide
from nextpick.operators.incremental import CooccurrenceCounts
from nextpick.operators.joins import left_join_stored
from nextpick.operators.ratings import is_valid_rating, get_rating_changes
from nextpick.operators.sequences import (
    WINDOW_LENGTH,
    latest_rating_events,
    rating_events,
)
from nextpick.session import run_concurrently
from nextpick.sources.tables import SCHEMAS, schema_ddl
from nextpick.sources.versions import AppendTable, UpsertTable
from nextpick.sources.workspace import materialize
from nextpick.streaming.runner import (
    FILES_PER_BATCH,
    StreamSpec,
    read_stream,
    replay,
    run_streams,
)


def keep_latest_ratings(
    spark: SparkSession,
    ratings_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Upsert the latest rating per user and movie into ``current_ratings``; append invalid rows to ``unusable_ratings``.

    The stored table is the only state, and each micro-batch writes only the ratings that changed.
    """
    ratings = read_stream(spark, ratings_dir, "ratings", files_per_batch)
    current_table = UpsertTable(
        spark,
        f"{output_dir}/current_ratings",
        SCHEMAS["ratings"],
        ["user_id", "movie_id"],
    )
    invalid_table = AppendTable(
        spark, f"{output_dir}/unusable_ratings", SCHEMAS["ratings"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: current_table.commit(
                get_rating_changes(current_table.read(), batch_df), batch_id
            ),
            lambda: invalid_table.commit(batch_df.filter(~is_valid_rating()), batch_id),
        )

    run_streams(output_dir, follow, current=StreamSpec(ratings, process_batch))
    return current_table.read()


def keep_daily_counts(
    spark: SparkSession,
    ratings_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``daily_counts``: the rating count and mean rating per movie and UTC day, after deduplication."""
    ratings = read_stream(spark, ratings_dir, "ratings", files_per_batch).filter(
        is_valid_rating() & isnotnull("rated_at")
    )
    epoch_day = floor_divide(col("rated_at"), SECONDS_PER_DAY).alias("epoch_day")
    by_movie_day = ratings.dropDuplicates().groupBy("movie_id", epoch_day)
    counts = by_movie_day.agg(
        count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
    )
    table = UpsertTable(
        spark,
        f"{output_dir}/daily_counts",
        schema_ddl(counts),
        ["movie_id", "epoch_day"],
    )
    run_streams(output_dir, follow, daily_counts=StreamSpec(counts, table.commit))
    return table.read()


def keep_pair_counts(
    spark: SparkSession,
    ratings_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the stored movie and co-occurrence counts, and return the pairs with their similarity."""
    counts = CooccurrenceCounts(spark, output_dir)
    ratings = read_stream(spark, ratings_dir, "ratings", files_per_batch)
    run_streams(output_dir, follow, pair_counts=StreamSpec(ratings, counts.add))
    return counts.similarities().withColumnsRenamed(
        {"item_i": "movie_i", "item_j": "movie_j"}
    )


def keep_recent_history(
    spark: SparkSession,
    ratings_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Maintain ``recent_history``: each user's last nine events. Each micro-batch writes only changed histories.

    The nine stored events are the only state: a late-arriving event is either merged into them
    in event-time order or dropped because it is older than all of them.
    """
    schema = "user_id bigint, events array<struct<rated_at: bigint, movie_id: bigint>>"
    table = UpsertTable(spark, f"{output_dir}/recent_history", schema, ["user_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = (
            latest_rating_events(rating_events(batch_df))
            .groupBy("user_id")
            .agg(collect_list(struct("rated_at", "movie_id")).alias("arrived"))
        )
        joined = left_join_stored(
            materialize(new_events, "arrived"),
            table.read().toDF("user_id", "stored"),
            ["user_id"],
        )
        newest_first = sort_array(
            array_union("arrived", coalesce("stored", "arrived")), asc=False
        )
        histories = joined.withColumn(
            "events", reverse(F.slice(newest_first, 1, WINDOW_LENGTH))
        )
        table.commit(histories.filter("NOT events <=> stored"), batch_id)

    ratings = read_stream(spark, ratings_dir, "ratings", files_per_batch)
    run_streams(output_dir, follow, recent_history=StreamSpec(ratings, process_batch))
    return table.read().selectExpr(
        "user_id",
        "events.movie_id AS history",
        "array_max(events.rated_at) AS last_rated_at",
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ratings stream and return the latest rating per user and movie."""
    return replay(spark, data_dir, "ratings", keep_latest_ratings)


def stream_movie_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ratings stream and return each movie's daily rating count and mean rating."""
    return replay(spark, data_dir, "ratings", keep_daily_counts)


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ratings stream and return movie co-occurrence counts and similarities."""
    return replay(spark, data_dir, "ratings", keep_pair_counts)


def stream_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ratings stream and return each user's last nine movies."""
    return replay(spark, data_dir, "ratings", keep_recent_history)
