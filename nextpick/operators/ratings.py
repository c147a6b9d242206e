"""Validation and deduplication of raw ratings and reviews for the recommenders."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnull, struct, when

from nextpick.functions.numbers import is_finite
from nextpick.operators.blocks import repartition_across_cores
from nextpick.operators.joins import salt_count, left_join_stored
from nextpick.settings import Limit, get_parallelism

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
REVIEW_COLUMNS = ("reviewer_id", "asin", "overall", "unix_review_time")
_TASKS_PER_SPLIT = 2


def is_valid_rating(columns: tuple[str, ...] = RATING_COLUMNS) -> Column:
    """Return a predicate for rows with both ids and a finite rating. It is never null, so it is safe to negate."""
    user, item, rating, _ = map(col, columns)
    return user.isNotNull() & item.isNotNull() & rating.isNotNull() & is_finite(rating)


def distinct_user_movie_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct (``user_id``, ``movie_id``) pairs of the valid ratings."""
    return ratings.filter(is_valid_rating()).select("user_id", "movie_id").distinct()


def current_ratings(
    ratings: DataFrame, columns: tuple[str, ...] = RATING_COLUMNS
) -> DataFrame:
    """Return the latest valid rating per user and item.

    Null timestamps count as oldest, and ties go to the higher rating. ``columns`` names the user, item,
    rating and timestamp columns. Also supports streaming DataFrames.
    """
    user_col, item_col, rating_col, time_col = columns
    latest = (
        ratings.filter(is_valid_rating(columns))
        .groupBy(user_col, item_col)
        .agg(F.max(struct(time_col, rating_col)).alias("latest"))
    )
    return latest.select(
        user_col, item_col, f"latest.{rating_col}", f"latest.{time_col}"
    )


def distinct_movies(history: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and non-null ``movie_id``.

    Each user's set is bounded by the catalogue size. Unlike ``distinct``, this does not hold a hash
    table of all of a task's pairs while downstream operators run.
    """
    return history.groupBy("user_id").agg(
        explode(collect_set("movie_id")).alias("movie_id")
    )


def deduplicate_by_user(
    ratings: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``user_id`` and apply ``deduplicate``, so later per-user steps can reuse the shuffle.

    ``deduplicate`` must preserve the columns and return one row per user and movie. Hot users' rows are
    first deduplicated across all tasks, so their final partition receives at most one row per movie.
    The partition count grows with the input, so each task holds only a fraction of an input split.
    """
    spark = ratings.sparkSession
    n_partitions = min(
        _TASKS_PER_SPLIT * ratings.rdd.getNumPartitions(), Limit.GROUP_TASKS.of(spark)
    )
    n_salts = salt_count(ratings.filter("user_id IS NOT NULL"), "user_id")
    if n_salts is not None:
        ratings = ratings.filter(n_salts == 1).unionByName(
            deduplicate(ratings.filter(n_salts > 1))
        )
    by_user = (
        ratings.repartition(n_partitions, "user_id")
        if n_partitions > get_parallelism(spark)
        else repartition_across_cores(ratings, "user_id")
    )
    return deduplicate(by_user)


def get_rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming ratings to upsert (new or newer), with ``outcome`` 'inserted' or 'updated'."""
    version = struct("rated_at", "rating")
    existing_versions = existing.select("user_id", "movie_id", version.alias("stored"))
    joined = left_join_stored(
        current_ratings(incoming), existing_versions, ["user_id", "movie_id"]
    )
    outcome = when(isnull("stored"), "inserted").when(
        version > col("stored"), "updated"
    )
    return joined.select(*RATING_COLUMNS, outcome.alias("outcome")).filter(
        "outcome IS NOT NULL"
    )
