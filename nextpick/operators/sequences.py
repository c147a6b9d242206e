"""Time-ordered user event sequences and the histories used to build samples.

Numbered events are processed in chunks (the ``stretch`` column): runs of one user's consecutive events,
small enough for one task. Most users have a single chunk, while very active users span many.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    inline,
    lit,
    struct,
    when,
)

from nextpick.functions.arrays import collect_sorted
from nextpick.functions.numbers import SECONDS_PER_DAY
from nextpick.operators.blocks import repartition_across_cores
from nextpick.operators.joins import salted_lookup_join
from nextpick.operators.ordering import with_prefix_sums, top_per_group
from nextpick.settings import Limit

RATING_EVENT_COLUMNS = ["user_id", "rated_at", "movie_id"]
REVIEW_EVENT_COLUMNS = ["reviewer_id", "unix_review_time", "asin"]
WINDOW_LENGTH = 9


def rating_events(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    """Return the distinct (user, time, movie) events with no nulls, optionally restricted to ``movies``."""
    events = ratings.select(RATING_EVENT_COLUMNS).filter(
        _all_not_null(RATING_EVENT_COLUMNS)
    )
    return (
        events
        if movies is None
        else salted_lookup_join(events, movies, "movie_id", "left_semi")
    ).distinct()


def filter_complete_reviews(reviews: DataFrame) -> DataFrame:
    """Return the (reviewer, time, asin) rows with no nulls, keeping duplicates."""
    return reviews.select(REVIEW_EVENT_COLUMNS).filter(
        _all_not_null(REVIEW_EVENT_COLUMNS)
    )


def review_events(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the complete reviews whose ``asin`` is in ``products``."""
    return salted_lookup_join(
        filter_complete_reviews(reviews), products.select("asin"), "asin", "left_semi"
    )


def get_excluded_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the reviews that ``review_events`` filters out, with a ``reason`` column."""
    incomplete = reviews.filter(~_all_not_null(REVIEW_EVENT_COLUMNS)).withColumn(
        "reason", lit("incomplete")
    )
    unmatched = salted_lookup_join(
        reviews.filter(_all_not_null(REVIEW_EVENT_COLUMNS)),
        products.select("asin"),
        "asin",
        "left_anti",
    )
    return incomplete.unionByName(
        unmatched.withColumn("reason", lit("unknown_product"))
    )


def number_events(
    events: DataFrame,
    event_columns: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_no``, a 1-based sequence number per user, and ``n_events``, the user's event count.

    ``event_columns`` lists the user column followed by the sort columns. See ``with_prefix_sums`` for
    ``sample_from``.
    """
    user_col, *order_by = event_columns
    numbered = with_prefix_sums(
        events,
        [user_col],
        order_by,
        {"event_no": lit(1)},
        {"n_events": lit(1)},
        sample_from,
    )
    return numbered.withColumn("event_no", expr("int(event_no + 1)"))


def numbered_ratings(ratings: DataFrame, movies: DataFrame | None = None) -> DataFrame:
    return number_events(
        rating_events(ratings, movies), RATING_EVENT_COLUMNS, sample_from=ratings
    )


def numbered_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    return number_events(
        review_events(reviews, products), REVIEW_EVENT_COLUMNS, sample_from=reviews
    )


def latest_rating_events(events: DataFrame, count: int = WINDOW_LENGTH) -> DataFrame:
    """Return each user's latest ``count`` rating events."""
    return top_per_group(
        events, ["user_id"], [desc("rated_at"), desc("movie_id")], count
    ).drop("rank_no")


def leave_last_out() -> Column:
    """Return a numbered event's split: 'history' for a user's first, 'test' for the last, otherwise 'train'."""
    return expr(
        "CASE event_no WHEN 1 THEN 'history' WHEN n_events THEN 'test' ELSE 'train' END"
    )


def example_age(time_col: str, events: DataFrame) -> Column:
    """Return the number of days from ``time_col`` to its maximum in ``events``."""
    return (
        (events.agg(F.max(time_col)).scalar() - col(time_col)) / SECONDS_PER_DAY
    ).alias("example_age")


def with_chunk_id(events: DataFrame) -> DataFrame:
    """Add ``stretch``, a 0-based chunk id per user, to numbered events."""
    return events.withColumn(
        "stretch",
        expr(f"(event_no - 1) div {Limit.STRETCH_EVENTS.of(events.sparkSession)}"),
    )


def sliding_windows(
    events: DataFrame,
    user_col: str,
    output_col: str,
    aggregate: Callable[[WindowSpec], Column],
    length: int = WINDOW_LENGTH,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add ``output_col``, an aggregate of the preceding ``length`` events, dropping events with fewer than that.

    ``events`` must be numbered. ``aggregate`` receives the window frame of the preceding events. The last
    events of each chunk are replicated into the next, so chunks can be processed independently.
    ``enrich`` can add wide columns after the replication, which keeps them out of the shuffle.
    """
    chunk_size = Limit.STRETCH_EVENTS.of(events.sparkSession)
    target_chunks = expr(
        f"explode(sequence((event_no - 1) div {chunk_size}, (event_no - 1 + {length}) div {chunk_size}))"
    )
    chunks = enrich(
        events.filter(col("n_events") > length).withColumn("stretch", target_chunks)
    )
    preceding_frame = (
        Window.partitionBy(user_col, "stretch")
        .orderBy("event_no")
        .rowsBetween(-length, -1)
    )
    aggregated = chunks.withColumn(output_col, aggregate(preceding_frame))
    return aggregated.filter(
        f"event_no > {length} AND stretch = (event_no - 1) div {chunk_size}"
    ).drop("stretch")


def build_history_windows(
    events: DataFrame, user_col: str, item_col: str, length: int = WINDOW_LENGTH
) -> DataFrame:
    """Return the numbered events that have a full preceding window, with its items as ``history``, oldest first."""
    return sliding_windows(
        events, user_col, "history", collect_list(item_col).over, length
    )


def pack_sequences(
    events: DataFrame, user_col: str, text: Column, separator: str
) -> DataFrame:
    """Concatenate ``text`` over each user's numbered events, in order, into ``packed``.

    Chunks are sorted and concatenated in parallel; only the resulting strings are merged in one task.
    """
    by_chunk = with_chunk_id(events).groupBy(user_col, "stretch")
    chunk_strings = by_chunk.agg(
        array_join(collect_sorted("event_no", text), separator).alias("piece")
    )
    return chunk_strings.groupBy(user_col).agg(
        array_join(collect_sorted("stretch", "piece"), separator).alias("packed")
    )


def with_history(
    events: DataFrame, user_col: str, item_col: str, first: str, last: str
) -> DataFrame:
    """Return the events numbered ``first`` to ``last`` with ``history``, the items of all the user's earlier events.

    Both bounds are SQL expressions over ``n_events``. Events stay in their own chunk, and each chunk
    receives the item lists of the preceding chunks. The total size of a user's histories is quadratic in
    their event count, so histories are sliced only after that final shuffle.
    """
    chunk_size = Limit.STRETCH_EVENTS.of(events.sparkSession)
    selected_event = when(
        expr(f"event_no BETWEEN {first} AND {last}"),
        struct(*events.drop(user_col).columns),
    )
    chunks = (
        with_chunk_id(events.filter(f"greatest(event_no, {first}) <= {last}"))
        .groupBy(user_col, "n_events", "stretch")
        .agg(
            collect_sorted("event_no", item_col).alias("items"),
            collect_list(selected_event).alias("picked"),
        )
    )
    target_chunks = expr(
        f"explode(sequence(greatest(stretch, ({first} - 1) div {chunk_size}), ({last} - 1) div {chunk_size}))"
    )
    replicated = chunks.withColumn("home", target_chunks).withColumn(
        "picked", expr("if(home = stretch, picked, NULL)")
    )
    samples = (
        repartition_across_cores(replicated, user_col, "home")
        .groupBy(user_col, "home")
        .agg(
            flatten(collect_sorted("stretch", "items")).alias("items"),
            F.first("picked", True).alias("picked"),
        )
        .select(user_col, "items", inline("picked"))
    )
    return samples.withColumn("history", expr("slice(items, 1, event_no - 1)")).drop(
        "items"
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
