"""Build viewing sequences and training samples for the retrieval model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    size,
    stddev_samp,
    struct,
    when,
)

from nextpick.functions.draws import random_split
from nextpick.functions.numbers import is_finite
from nextpick.operators.joins import salted_lookup_join
from nextpick.operators.ordering import dense_index
from nextpick.operators.sequences import (
    example_age,
    numbered_ratings,
    pack_sequences,
    build_history_windows,
)
from nextpick.session import parallel_map
from nextpick.sources.feeds import read_lines
from nextpick.sources.parsers import EVENT_SEPARATOR, parse_sequence_lines, valid_rows
from nextpick.sources.sinks import write_by_status, write_csv, write_table
from nextpick.sources.tables import read_input, read_table, table_path
from nextpick.sources.workspace import new_scratch_dir, materialize

TRAIN_FRACTION = 0.7
SPLIT_SEED = 100


def export_sequences(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
    input_format: str = "parquet",
) -> DataFrame:
    """Export the rated movie IDs and each user's events, serialized as ``movie:time||movie:time``, to CSV.

    Users are split between the ``train`` and ``test`` directories. The files have no header, so
    ``build_window_samples`` can read them directly. Returns the exported sequences.
    """
    ratings = read_input(spark, ratings_path, "ratings", input_format)
    write_csv(
        ratings.select("movie_id").dropna().distinct(),
        output_dir,
        "movies",
        header=False,
    )
    event_text = concat_ws(":", "movie_id", "rated_at")
    sequences = pack_sequences(
        numbered_ratings(ratings), "user_id", event_text, EVENT_SEPARATOR
    )
    sequences = materialize(
        sequences.withColumn("split", random_split(train_share, seed, "user_id")),
        "sequences",
    )

    def export_split(split: str) -> DataFrame:
        exported = write_csv(
            sequences.filter(col("split") == split).drop("split"),
            output_dir,
            split,
            header=False,
        )
        n_events = expr(
            "bigint(length(packed) - length(replace(packed, ':'))) AS n_events"
        )
        return exported.select("user_id", n_events, "packed", lit(split).alias("split"))

    train_df, test_df = parallel_map(spark, export_split, ["train", "test"])
    return train_df.union(test_df)


def build_window_samples(
    spark: SparkSession,
    sequences_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Build sliding-window ``samples`` from serialized sequences: nine movie labels, the target label and example age.

    Also writes ``movie_labels`` and ``sequences``, quarantining rejected lines.
    """
    parsed = parse_sequence_lines(
        read_lines(spark, sequences_path, "sequences", input_format)
    )
    sequences = valid_rows(write_by_status(parsed, output_dir, "sequences"))
    exploded = sequences.withColumn("n_events", size("events")).selectExpr(
        "*", "posexplode(events)"
    )
    events = exploded.selectExpr(
        "line_id", "user_id", "n_events", "pos + 1 AS event_no", "col.*"
    )
    vocabulary = dense_index(events.select("movie_id").distinct(), "movie_id", "label")
    write_table(vocabulary, output_dir, "movie_labels")
    samples = build_history_windows(
        salted_lookup_join(events, vocabulary, "movie_id"), "line_id", "label"
    ).select(
        "line_id",
        "event_no",
        "user_id",
        "history",
        "label",
        example_age("rated_at", events),
    )
    return write_table(samples, output_dir, "samples")


def build_movie_vocabulary(
    spark: SparkSession,
    ratings_path: str,
    output_dir: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Write ``movie_labels``: each rated movie's contiguous label index, row count and distinct user count."""
    ratings = read_input(spark, ratings_path, "ratings", input_format).filter(
        "movie_id IS NOT NULL"
    )
    movie_counts = ratings.groupBy("movie_id").agg(
        count("*").alias("n_rows"), count_distinct("user_id").alias("n_users")
    )
    vocabulary = dense_index(movie_counts, "movie_id", "label").select(
        "movie_id", "label", "n_rows", "n_users"
    )
    return write_table(vocabulary, output_dir, "movie_labels")


def sequence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's serialized viewing sequence to the train or test files and return the exported rows."""
    return export_sequences(
        spark, table_path(data_dir, "ratings"), new_scratch_dir(spark, "sequences")
    )


def window_samples_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retrieval samples from the sequences feed."""
    return build_window_samples(
        spark,
        table_path(data_dir, "file_lines"),
        new_scratch_dir(spark, "window-samples"),
    )


def sliding_window_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retrieval samples directly from ratings: a nine-movie history, the target movie and example age in days."""
    ratings = read_table(spark, data_dir, "ratings")
    age = example_age("rated_at", ratings.dropna(subset=["user_id", "movie_id"]))
    samples = build_history_windows(numbered_ratings(ratings), "user_id", "movie_id")
    return samples.select(
        "user_id", "event_no", "history", col("movie_id").alias("target"), age
    )


def movie_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated movies with their label indices and popularity counts."""
    return build_movie_vocabulary(
        spark, table_path(data_dir, "ratings"), new_scratch_dir(spark, "vocabulary")
    )


def rating_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, missing count, mean, stddev, min and max of ``rated_at`` and ``rating`` in a single pass."""

    def profile_column(column: str) -> Column:
        value = when(is_finite(col(column).cast("double")), col(column).cast("double"))
        return struct(
            lit(column).alias("column_name"),
            count(value).alias("n_values"),
            (count("*") - count(value)).alias("n_missing"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    profiles = array(profile_column("rated_at"), profile_column("rating")).alias(
        "profiles"
    )
    return (
        read_table(spark, data_dir, "ratings").agg(profiles).select(inline("profiles"))
    )
